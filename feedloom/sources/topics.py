"""Streams of raw messages, from a broker or from files, with a common schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.feeds import Feed
from feedloom.sources.files import stream_parquet

MESSAGE_SCHEMA = "msg_offset bigint, partition_id bigint, broker_ts timestamp, msg_key string, msg_value binary"

# By default the connector reads each Kafka partition in a single task, regardless of its size.
_PARTITION_SPLIT_OPTIONS = {"maxRecordsPerPartition": "500000"}


class TopicSource(Protocol):
    """Interface for streaming the messages of a feed."""

    @property
    def skips_backlog(self) -> bool:
        """Whether a new stream skips existing messages."""

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Stream the feed's messages, with the columns of `MESSAGE_SCHEMA`."""


@dataclass(frozen=True)
class KafkaTopicSource:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    By default a new job starts at the latest offsets and skips messages that the broker has lost.

    Attributes:
        servers: Comma-separated bootstrap servers, as `host:port`.
        options: Reader options, such as security settings or `maxOffsetsPerTrigger`. These
            override the defaults.
        topic_names: Per-source overrides for the topic name that a feed declares.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    topic_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def skips_backlog(self) -> bool:
        """Whether `startingOffsets` is `latest`, which is the default."""
        return self.options.get("startingOffsets", "latest") == "latest"

    def reader_options(self, feed: Feed) -> dict[str, str]:
        """Build the Kafka connector options for one feed."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic_names.get(feed.source, feed.topic),
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def subscribe(self, spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        """Return a stream of raw Kafka records."""
        return spark.readStream.format("kafka").options(**options).load()

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Subscribe to the feed's topic."""
        return self.subscribe(
            spark, _PARTITION_SPLIT_OPTIONS | self.reader_options(feed)
        ).select(
            col("offset").alias("msg_offset"),
            col("partition").cast("bigint").alias("partition_id"),
            col("timestamp").alias("broker_ts"),
            col("key").cast("string").alias("msg_key"),
            col("value").alias("msg_value"),
        )


@dataclass(frozen=True)
class FileTopicSource:
    """Topics archived as Parquet.

    Attributes:
        paths: The file, folder or glob pattern of each source.
        options: Reader options, such as `maxBytesPerTrigger`.
    """

    paths: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict)

    skips_backlog = False

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read the feed's existing messages as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.paths[feed.source])

    def stream(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read the feed's files as a stream."""
        return stream_parquet(
            spark, self.paths[feed.source], MESSAGE_SCHEMA, self.options
        )

"""Read the tables in a data folder using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from feedloom.feeds import FEEDS, SALES, SOCIAL, WEB, Feed
from feedloom.sources.files import stream_parquet
from feedloom.sources.topics import MESSAGE_SCHEMA, FileTopicSource
from feedloom.storage.files import Location, join

TOPIC_TABLES = {WEB: "web_topic", SALES: "sales_topic", SOCIAL: "social_topic"}
LANDED_TABLES = {WEB: "web_logs", SALES: "sales_transactions", SOCIAL: "social_posts"}

_EVENT_SCHEMA = "event_id bigint, timestamp timestamp, ingest_ts timestamp, source string, payload_json string"
POLL_SCHEMA = (
    "poll_id bigint, app_name string, polled_at timestamp, run_id string, batch_id bigint, "
    "num_input_rows bigint, input_rows_per_second double, processed_rows_per_second double, "
    "duration_ms struct<add_batch: bigint, trigger_execution: bigint>"
)


def landed_schema(feed: Feed) -> StructType:
    """Build a landed table's schema: record ID, the feed's raw fields and arrival timestamp."""
    record_id_field = StructField("record_id", LongType())
    arrived_at_field = StructField("arrived_at", TimestampType())
    return StructType([record_id_field, *feed.schema.fields, arrived_at_field])


SCHEMAS: dict[str, StructType | str] = {
    **dict.fromkeys(TOPIC_TABLES.values(), MESSAGE_SCHEMA),
    **{name: landed_schema(feed) for feed, name in LANDED_TABLES.items()},
    "stored_events": _EVENT_SCHEMA,
    "scored_events": f"{_EVENT_SCHEMA}, prediction_raw string",
    "event_labels": "event_id bigint, label int",
    "model_terms": "term string, model_name string, weight double",
    "offset_commits": (
        "commit_id bigint, source string, partition_id bigint, next_offset bigint, "
        "committed_at timestamp"
    ),
    "progress_polls": POLL_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """A folder in which each table is a Parquet file or folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return join(self.folder, f"{name}.parquet")

    def size(self, *names: str) -> int:
        """Return the total stored size of the given tables, in bytes."""
        return sum(Location(self.spark, self.path(name)).size() for name in names)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table with the given schema, defaulting to its entry in `SCHEMAS`."""
        return self.spark.read.schema(schema or SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream."""
        return stream_parquet(self.spark, self.path(name), SCHEMAS[name])

    def topic(self, feed: Feed) -> DataFrame:
        """Read the raw messages of one feed."""
        return self.read(TOPIC_TABLES[feed])

    def all_topics(self) -> dict[Feed, DataFrame]:
        """Read the raw messages of every feed."""
        return {feed: self.topic(feed) for feed in FEEDS}

    def topic_streams(self) -> FileTopicSource:
        """Return a streaming source for the raw messages of every feed."""
        return FileTopicSource(
            {feed.source: self.path(name) for feed, name in TOPIC_TABLES.items()}
        )

    def landed(self, feed: Feed) -> DataFrame:
        """Read the typed but uncleaned records of one feed."""
        return self.read(LANDED_TABLES[feed])

    def all_landed(self) -> dict[Feed, DataFrame]:
        """Read the typed but uncleaned records of every feed."""
        return {feed: self.landed(feed) for feed in FEEDS}

"""Write unparseable messages to one dead-letter folder per source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.feeds import FEEDS, Feed
from feedloom.operators.envelope import FramesByFeed, union_all
from feedloom.operators.parsing import dead_letters
from feedloom.sources.topics import TopicSource
from feedloom.storage.files import join
from feedloom.storage.parquet import read_output
from feedloom.streaming.queries import StreamGroup, StreamOptions

_DEAD_LETTER_SCHEMA = (
    "source string, broker_ts timestamp, partition_id bigint, msg_offset bigint, "
    "raw_payload string, reason string"
)


def start_dead_letters(
    streams: StreamGroup, messages: FramesByFeed, folder: str
) -> None:
    """Start one stream per feed that appends its dead letters to `<folder>/<source>`."""
    for feed, stream in messages.items():
        dead_letters_df = dead_letters(stream, feed)
        streams.append(
            f"dead_letters_{feed.source}", dead_letters_df, join(folder, feed.source)
        )


def run_dead_letters(
    spark: SparkSession,
    topics: TopicSource,
    folder: str,
    options: StreamOptions,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Run the dead-letter streams on their own until they end. Returns the written letters."""
    with StreamGroup(spark, options) as streams:
        start_dead_letters(
            streams, {feed: topics.stream(spark, feed) for feed in feeds}, folder
        )
        streams.wait()
    return read_dead_letters(spark, folder, feeds)


def read_dead_letters(
    spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read the dead-letter records written so far."""
    schema = StructType.fromDDL(_DEAD_LETTER_SCHEMA)
    return union_all(
        read_output(spark, join(folder, feed.source), schema) for feed in feeds
    )

"""Resume reading from the committed offsets of a stopped consumer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedloom.feeds import FEEDS, Feed
from feedloom.operators.envelope import FramesByFeed, union_feeds
from feedloom.operators.joins import hint_by_size
from feedloom.operators.offsets import (
    TOPIC_PARTITION_KEY,
    is_unread,
    get_starting_offsets,
    build_unread_filters,
)
from feedloom.sources.topics import FileTopicSource
from feedloom.storage.files import join
from feedloom.storage.parquet import publish, read_published
from feedloom.streaming.queries import StreamOptions, run_stream


def resume_from_commits(
    spark: SparkSession,
    topics: FileTopicSource,
    commits: DataFrame,
    output: str,
    options: StreamOptions,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Append the consumer's unread messages to `output` and return them.

    Missing offsets are skipped. A partition with no committed offset starts after its last message,
    and partitions added later are read from the beginning. The first run saves these starting
    offsets with its checkpoint.
    """
    offsets_path = join(options.checkpoints, "positions")
    try:
        starting_offsets = read_published(spark, offsets_path)
    except FileNotFoundError:
        backlog = union_feeds({feed: topics.read(spark, feed) for feed in feeds})
        starting_offsets = publish(get_starting_offsets(backlog, commits), offsets_path)

    unread_df = filter_unread_messages(
        {feed: topics.stream(spark, feed) for feed in feeds}, starting_offsets
    )
    raw_payload = col("msg_value").cast("string").alias("raw_payload")
    payloads_df = unread_df.select(
        *TOPIC_PARTITION_KEY, "msg_offset", "broker_ts", raw_payload
    )
    return run_stream("resumed", payloads_df, output, options)


def filter_unread_messages(
    messages: FramesByFeed, starting_offsets: DataFrame
) -> DataFrame:
    """Return the messages at or after `starting_offsets`, pruning files that precede them."""
    unread_filters = build_unread_filters(starting_offsets)
    return (
        union_feeds(
            messages,
            lambda df, feed: df.filter(unread_filters.get(feed.source, lit(True))),
        )
        .join(hint_by_size(starting_offsets), list(TOPIC_PARTITION_KEY), "left")
        .filter(col("next_offset").isNull() | is_unread())
    )

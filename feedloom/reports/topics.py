"""Topic health reports: offset gaps, outages, hot keys and consumer lag.

Each report takes the messages of all topics with a `source` column. Payloads are never parsed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from feedloom.feeds import WATERMARK_DELAY
from feedloom.functions.clock import (
    MICROSECOND,
    floor_time,
    exceeds_duration,
    add_duration,
    utc_date,
)
from feedloom.functions.measures import total_bytes
from feedloom.operators.envelope import union_all
from feedloom.operators.joins import broadcast_if_small
from feedloom.operators.offsets import (
    TOPIC_PARTITION_KEY,
    is_unread,
    with_committed_offset,
)
from feedloom.operators.running import Series, running_sum
from feedloom.storage.workspace import materialise


def offset_gaps(
    messages: DataFrame, block_bits: int = 8, range_bits: int = 24
) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages of a topic partition.

    One partition can hold much of a topic, so it is never fully sorted. Messages are aggregated
    into blocks of `2 ** block_bits` offsets, and blocks into ranges of `2 ** range_bits` offsets.
    A gap is between two ranges, between two blocks of a range, or within one of the few blocks
    with fewer messages than their offset span. Only those blocks' messages are shuffled.
    """
    offset = col("msg_offset")
    block_keys = [*TOPIC_PARTITION_KEY, "block"]
    message_offsets = messages.select(
        *TOPIC_PARTITION_KEY,
        shiftright(offset, block_bits).alias("block"),
        offset.alias("first_offset"),
        offset.alias("last_offset"),
        col("broker_ts").alias("first_ts"),
        col("broker_ts").alias("last_ts"),
    )
    blocks = materialise(
        _aggregate_offset_ranges(message_offsets, block_keys), "blocks"
    )
    gap_blocks = blocks.filter(col("last_offset") - col("first_offset") >= col("parts"))
    gap_block_offsets = message_offsets.join(
        broadcast_if_small(gap_blocks.select(block_keys)), block_keys, "left_semi"
    )
    blocks_with_range = blocks.withColumn(
        "range", shiftright("first_offset", range_bits)
    )
    return union_all(
        [
            _find_gaps_between_ranges(gap_block_offsets, block_keys),
            _find_gaps_between_ranges(
                blocks_with_range, [*TOPIC_PARTITION_KEY, "range"]
            ),
            _find_gaps_between_ranges(
                _aggregate_offset_ranges(
                    blocks_with_range, [*TOPIC_PARTITION_KEY, "range"]
                ),
                TOPIC_PARTITION_KEY,
            ),
        ]
    )


def idle_periods(
    messages: DataFrame, idle_threshold: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Find idle periods longer than `idle_threshold` and count other sources' messages in each.

    Such a period cannot fit in one time bucket of that width, so each bucket's first and last
    arrival per source are enough to find them all. The message count for a period is the count
    before its end minus the count up to its start. Whole buckets come from a running total, and
    only the two boundary buckets are counted message by message.
    """
    bucket = floor_time("broker_ts", idle_threshold).alias("slot")
    bucketed = messages.select("source", "broker_ts", bucket)
    source_buckets = materialise(
        bucketed.groupBy("source", "slot").agg(
            F.min("broker_ts").alias("first_ts"),
            F.max("broker_ts").alias("last_ts"),
            count("*").alias("messages"),
        ),
        "slots",
    )
    bucket_totals = source_buckets.groupBy("slot").agg(
        F.sum("messages").alias("messages")
    )
    running_totals = running_sum(
        bucket_totals,
        Series("slot", utc_date("slot")),
        include_own=False,
        earlier="messages",
    )

    previous_bucket = lag(struct("slot", "last_ts", "earlier"))
    idle_intervals = (
        source_buckets.join(running_totals.drop("messages"), "slot")
        .withColumn(
            "previous",
            previous_bucket.over(Window.partitionBy("source").orderBy("slot")),
        )
        .filter(exceeds_duration("previous.last_ts", "first_ts", idle_threshold))
    )
    start = struct(
        "previous.slot",
        add_duration("previous.last_ts", MICROSECOND).alias("before"),
        lit(-1).alias("sign"),
    )
    end = struct("slot", col("first_ts").alias("before"), lit(1).alias("sign"))
    boundaries = idle_intervals.select(
        "source",
        col("previous.last_ts").alias("silent_from"),
        col("first_ts").alias("silent_until"),
        (col("earlier") - col("previous.earlier")).alias("in_whole_slots"),
        inline(array(start, end)),
    )

    boundary_adjustment = F.sum(
        when(col("broker_ts") < col("before"), col("sign")).otherwise(0)
    )
    return (
        bucketed.drop("source")
        .join(broadcast_if_small(boundaries), "slot")
        .groupBy("source", "silent_from", "silent_until")
        .agg((F.max("in_whole_slots") + boundary_adjustment).alias("other_messages"))
    )


def hot_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find message keys that account for at least `share` of their source's keyed messages.

    Each task builds a fixed-size frequent-items sketch, which avoids a shuffle by key. The count
    error is less than `share / 8` times the number of keyed messages. To avoid false negatives,
    the reporting threshold is 75% of `share`.
    """
    min_share = 0.75 * share
    top_k = math.ceil(2 / share)
    max_tracked_keys = math.ceil(24 / share)
    top_keys = call_function(
        "approx_top_k", col("msg_key"), lit(top_k), lit(max_tracked_keys)
    )
    source_stats = (
        messages.filter(col("msg_key").isNotNull())
        .groupBy("source")
        .agg(top_keys.alias("top"), count("*").alias("keyed_messages"))
    )
    key_counts = source_stats.select(
        "source", inline("top").alias("msg_key", "messages"), "keyed_messages"
    )
    return key_counts.filter(col("messages") >= col("keyed_messages") * min_share)


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each partition's size and consumer lag. Lag is null without a committed offset."""
    has_commit = col("next_offset").isNotNull()
    unread_bytes = total_bytes(when(is_unread(), col("msg_value")))
    lag_metrics = {
        "unread_messages": when(has_commit, count_if(is_unread())),
        "unread_bytes": when(has_commit, unread_bytes),
        "oldest_unread": F.min(when(is_unread(), col("broker_ts"))),
    }
    return (
        with_committed_offset(messages, commits)
        .groupBy(*TOPIC_PARTITION_KEY, "next_offset")
        .agg(
            count("*").alias("messages"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            *(metric.alias(name) for name, metric in lag_metrics.items()),
        )
        .select(
            *TOPIC_PARTITION_KEY, "messages", "end_offset", "next_offset", *lag_metrics
        )
    )


def _aggregate_offset_ranges(ranges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return ranges.groupBy(*group_keys).agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        min_by("first_ts", "first_offset").alias("first_ts"),
        max_by("last_ts", "last_offset").alias("last_ts"),
        count("*").alias("parts"),
    )


def _find_gaps_between_ranges(
    ranges: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    offset_window = Window.partitionBy(*group_keys).orderBy("first_offset")
    previous_offset = lag("last_offset").over(offset_window)
    return ranges.select(
        *TOPIC_PARTITION_KEY,
        (previous_offset + 1).alias("first_missing"),
        (col("first_offset") - 1).alias("last_missing"),
        (col("first_offset") - 1 - previous_offset).alias("missing"),
        lag("last_ts").over(offset_window).alias("before_ts"),
        col("first_ts").alias("after_ts"),
    ).filter(col("missing") > 0)

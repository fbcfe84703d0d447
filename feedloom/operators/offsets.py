"""Compare messages against a consumer's committed offsets."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, ntile

from feedloom.operators.dedup import keep_latest
from feedloom.operators.joins import broadcast_if_small

TOPIC_PARTITION_KEY = ("source", "partition_id")


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the `next_offset` of each partition's latest commit, even if it rewinds the offset."""
    latest = keep_latest(commits, TOPIC_PARTITION_KEY, ["committed_at", "commit_id"])
    return latest.select(*TOPIC_PARTITION_KEY, "next_offset")


def get_starting_offsets(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return a new consumer's `next_offset` per partition: the committed or else the end offset."""
    end_offsets = messages.groupBy(*TOPIC_PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )
    offsets = end_offsets.join(
        get_committed_offsets(commits), list(TOPIC_PARTITION_KEY), "left"
    )
    return offsets.select(
        *TOPIC_PARTITION_KEY, coalesce("next_offset", "end_offset").alias("next_offset")
    )


def with_committed_offset(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Add the partition's committed `next_offset` to each message, or null if there is none."""
    return messages.join(
        broadcast_if_small(get_committed_offsets(commits)),
        list(TOPIC_PARTITION_KEY),
        "left",
    )


def is_unread() -> Column:
    """Return a predicate for unread messages in the output of `with_committed_offset`."""
    return col("msg_offset") >= col("next_offset")


def build_unread_filters(offsets: DataFrame, max_terms: int = 32) -> dict[str, Column]:
    """Build a Parquet pushdown filter per source that retains every unread message.

    A source's partitions are split into at most `max_terms` ranges. Each range excludes offsets
    below its minimum `next_offset`. Ranges with gaps in their partition ids are skipped, so a
    partition that appears later always passes the filter.
    """
    range_id = ntile(max_terms).over(
        Window.partitionBy("source").orderBy("partition_id")
    )
    ranges = offsets.withColumn("run", range_id).groupBy("source", "run")
    bounds = ranges.agg(
        F.min("partition_id"), F.max("partition_id"), count("*"), F.min("next_offset")
    )
    conditions: dict[str, list[Column]] = {}
    for source, _, first_id, last_id, num_partitions, min_offset in sorted(
        bounds.collect()
    ):
        if last_id - first_id + 1 == num_partitions:
            is_outside = ~col("partition_id").between(first_id, last_id)
            conditions.setdefault(source, []).append(
                is_outside | (col("msg_offset") >= min_offset)
            )
    return {source: reduce(and_, terms) for source, terms in conditions.items()}

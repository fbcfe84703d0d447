"""Count the messages in each micro-batch by parsing outcome.

The counters are written through the stream's own Parquet sink and committed with the batch. Counts
taken from progress reports would be lost if the job crashed between a commit and its report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from feedloom.feeds import FEEDS, Feed
from feedloom.functions.measures import total
from feedloom.operators.envelope import union_all, union_feeds
from feedloom.operators.parsing import DEAD_LETTER, INCOMPLETE, USABLE, classify
from feedloom.operators.subtotals import aggregate_within_partitions
from feedloom.sources.topics import TopicSource
from feedloom.streaming.queries import StreamOptions, run_stream

_OUTCOME_COUNTERS = {
    "dead_letters": DEAD_LETTER,
    "incomplete": INCOMPLETE,
    "usable": USABLE,
}
_COUNTERS = ("messages", "payload_bytes", *_OUTCOME_COUNTERS)


def run_quality_counters(
    spark: SparkSession,
    topics: TopicSource,
    output: str,
    options: StreamOptions,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Append one row of counters per batch, source and task to `output`, and return the table."""
    counters = union_feeds(
        {feed: topics.stream(spark, feed) for feed in feeds}, _count_outcomes_per_task
    )
    output_df = counters.withColumn("batch_ts", current_timestamp())
    return run_stream("quality_counters", output_df, output, options)


def counter_totals(counters: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Sum the counters per source across all batches, with zeros for feeds without messages."""
    sources = explode(lit([feed.source for feed in feeds])).alias("source")
    sources_df = counters.sparkSession.range(1, numPartitions=1).select(sources)
    return (
        union_all([counters, sources_df])
        .groupBy("source")
        .agg(
            *(total(name).alias(name) for name in _COUNTERS),
            F.max("newest_event").alias("newest_event"),
        )
    )


def _count_outcomes_per_task(messages: DataFrame, feed: Feed) -> DataFrame:
    outcome = col("outcome")
    per_message = classify(messages, feed).select(
        lit(1).cast("bigint").alias("messages"),
        zeroifnull(octet_length("msg_value")).cast("bigint").alias("payload_bytes"),
        *(
            (outcome == kind).cast("bigint").alias(name)
            for name, kind in _OUTCOME_COUNTERS.items()
        ),
        when(outcome == USABLE, unix_micros(feed.event_time)).alias("newest_event"),
    )
    sum_aggs = dict.fromkeys(_COUNTERS, "sum")
    per_task = aggregate_within_partitions(
        per_message, [], **sum_aggs, newest_event="max"
    )
    return per_task.withColumn("newest_event", timestamp_micros("newest_event"))

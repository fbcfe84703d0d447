"""Tests that splitting large groups to handle data skew does not change operator results."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import coalesce, col, count, floor, lit, when

from feedloom.operators.joins import broadcast_if_small, join_group_aggregates
from feedloom.operators.running import Series, running_max, running_sum
from feedloom.reports.progress import stalls
from feedloom.reports.topics import hot_keys, offset_gaps
from feedloom.sources.tables import POLL_SCHEMA
from tests.support import timestamp_at, make_df, physical_plan, values


def test_running_aggregates_span_blocks_and_reset_per_series(spark):
    amounts = [3, None, -5, 9, None, None, 2, 1]
    rows = [
        {"name": name, "n": n, "amount": amount}
        for name in ("a", "b")
        for n, amount in enumerate(amounts)
    ]
    df = make_df(spark, rows, "name string, n int, amount bigint")
    series = Series("n", floor(col("n") / 2), ["name"])
    totals_df = running_sum(df, series, total="amount")
    result_df = running_max(totals_df, series, include_own=False, best="amount").filter(
        "name = 'b'"
    )
    totals = accumulate(amount or 0 for amount in amounts)
    maxima = [None, 3, 3, 3, 9, 9, 9, 9]
    assert values(result_df, "n", "total", "best") == list(
        zip(range(8), totals, maxima, strict=True)
    )


def test_group_aggregate_join_salts_hot_keys_and_matches_all_non_null_keys(spark):
    id_col = col("id")
    key = when(id_col < 6000, -1).when(id_col < 8990, id_col % 1000)
    skewed_df = spark.range(9000).withColumn("key", key)
    joined_df = join_group_aggregates(
        skewed_df, ["key"], ["id"], [count("*").alias("size")]
    )
    sizes_df = joined_df.groupBy("key", "size").count()
    assert values(sizes_df.filter("NOT size <=> count"), "key", "size", "count") == [
        (None, None, 10)
    ]
    assert "_salt" in physical_plan(joined_df).partition("Join")[2].splitlines()[0]


@pytest.mark.parametrize(
    ("max_rows", "join"), [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, max_rows, join):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(5), max_rows), "id"
    )
    assert join in physical_plan(joined_df)
    assert joined_df.count() == 5


def test_detects_offset_gaps_within_and_across_blocks_and_ranges(spark):
    increments = random.Random(3).choices([1] * 8 + [2, 3, 5, 40], k=300)
    offsets = list(accumulate(increments, initial=-20))
    partition = {"source": "web", "partition_id": 0}
    rows = [
        {**partition, "msg_offset": n, "broker_ts": timestamp_at(-n)} for n in offsets
    ]
    schema = (
        "source string, partition_id bigint, msg_offset bigint, broker_ts timestamp"
    )
    gaps_df = offset_gaps(make_df(spark, rows, schema), block_bits=2, range_bits=4)
    assert values(
        gaps_df, "first_missing", "last_missing", "before_ts", "after_ts"
    ) == [
        (low + 1, high - 1, timestamp_at(-low), timestamp_at(-high))
        for low, high in pairwise(offsets)
        if high > low + 1
    ]


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    id_col, bucket = col("id"), col("id") % 1000
    key = when(bucket < 333, "third").when(bucket < 343, "").when(bucket < 347, "warm")
    messages_df = spark.range(200_000, numPartitions=7).select(
        lit("web").alias("source"),
        coalesce(key, id_col.cast("string")).alias("msg_key"),
    )
    hot_key_counts = dict(values(hot_keys(messages_df), "msg_key", "messages"))
    assert hot_key_counts == pytest.approx({"third": 66_600, "": 2000}, abs=250)


def test_finds_resume_times_when_many_stalls_end_in_same_minute(spark):
    rng = random.Random(11)
    end_times = [
        timestamp_at(10, micros=rng.randrange(6 * 10 ** rng.randint(1, 7)))
        for _ in range(800)
    ]
    polls = [
        {"app_name": "app", "run_id": "run", "batch_id": batch_id, "polled_at": ts}
        for batch_id, end_time in enumerate(end_times)
        for ts in (timestamp_at(), end_time)
    ]
    expected_resume_times = [
        min((ts for ts in end_times[batch_id + 1 :] if ts > end_time), default=None)
        for batch_id, end_time in enumerate(end_times)
    ]
    stalls_df = stalls(make_df(spark, polls, POLL_SCHEMA))
    assert values(stalls_df, "batch_id", "resumed_at") == list(
        enumerate(expected_resume_times)
    )

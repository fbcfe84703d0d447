"""Metrics and health reports from the polled progress of streaming jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from feedloom.functions.clock import (
    HOUR,
    MICROSECOND,
    MILLISECOND,
    MINUTE,
    floor_time,
    add_duration,
)
from feedloom.functions.measures import total
from feedloom.operators.dedup import keep_earliest
from feedloom.operators.running import Series, running_max
from feedloom.storage.files import join
from feedloom.storage.parquet import append_new, publish
from feedloom.storage.workspace import materialise

_RUN_KEYS = ["app_name", "run_id"]
_BATCH_KEYS = [*_RUN_KEYS, "batch_id"]

# Time bucket widths for locating a stall's end: about 12 days down to 1 microsecond, in 1000x steps.
_SEARCH_WIDTHS = [MICROSECOND * 1000**power for power in (4, 3, 2, 1, 0)]

METRIC_POINT_SCHEMA = (
    "app_name string, run_id string, batch_id bigint, metric_name string, value double, "
    "unit string, polled_at timestamp"
)

# Published metrics as (metric name, source column, unit).
METRICS = (
    ("InputRowsPerSecond", "input_rows_per_second", "Count/Second"),
    ("ProcessedRowsPerSecond", "processed_rows_per_second", "Count/Second"),
    ("BatchDurationMs", "duration_ms.add_batch", "Milliseconds"),
)


def get_first_poll_per_batch(polls: DataFrame) -> DataFrame:
    """Return the earliest poll of each batch.

    A job reports the same progress until its next batch finishes.
    """
    return keep_earliest(polls, ["batch_id", *_RUN_KEYS], ["polled_at", "poll_id"])


def points_of_batches(batches: DataFrame) -> DataFrame:
    """Return one data point per batch and metric in `METRICS`. Null values are published as 0."""
    points = [
        struct(
            lit(name).alias("metric_name"),
            zeroifnull(column).cast("double").alias("value"),
            lit(unit).alias("unit"),
        )
        for name, column, unit in METRICS
    ]
    return batches.select(*_BATCH_KEYS, inline(array(*points)), "polled_at")


def store_metric_points(polls: DataFrame, table: str) -> DataFrame:
    """Append the polled metric points that are not yet in `table`, and return the table.

    The table is clustered by run, and only the polled runs are read to check for existing points.
    """
    points = points_of_batches(get_first_poll_per_batch(polls))
    return append_new(
        points, table, key=[*_BATCH_KEYS, "metric_name"], cluster_by=_RUN_KEYS
    )


def publish_health_reports(
    polls: DataFrame, metric_points: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the `hourly_health`, `stalls` and `restarts` reports under `output_dir`.

    Returns the `restarts` report with each run's `batches`, `input_rows` and `metric_points` counts.
    """
    published = {
        report: publish(report(polls), join(output_dir, report.__name__))
        for report in (hourly_health, stalls, restarts)
    }
    batches_by_run = get_first_poll_per_batch(polls).groupBy(*_RUN_KEYS)
    batch_totals = batches_by_run.agg(
        count("*").alias("batches"), total("num_input_rows").alias("input_rows")
    )
    point_counts = metric_points.groupBy(*_RUN_KEYS).agg(
        count("*").alias("metric_points")
    )
    runs = (
        published[restarts]
        .join(batch_totals, _RUN_KEYS)
        .join(point_counts, _RUN_KEYS, "left")
    )
    return runs.fillna({"metric_points": 0})


def hourly_health(polls: DataFrame, trigger: timedelta = MINUTE) -> DataFrame:
    """Return throughput, batch durations, and overrun and lagging batch counts per job and hour.

    The 95th percentile is exact, computed from each hour's histogram of batch durations.
    """
    input_rate = col("input_rows_per_second")
    processing_rate = col("processed_rows_per_second")
    is_overrun = col("duration_ms.trigger_execution") > trigger // MILLISECOND
    duration_histogram = (
        get_first_poll_per_batch(polls)
        .groupBy(
            "app_name",
            floor_time("polled_at", HOUR).alias("hour_start"),
            col("duration_ms.add_batch").alias("duration"),
        )
        .agg(
            count("*").alias("batches"),
            count("duration_ms.add_batch").alias("timed"),
            F.sum("num_input_rows").alias("input_rows"),
            count_if(is_overrun).alias("overruns"),
            count_if(~isnan(input_rate) & (input_rate > processing_rate)).alias(
                "behind_batches"
            ),
        )
    )
    duration = col("duration")
    hour_window = Window.partitionBy("app_name", "hour_start")
    cumulative_count = F.sum("timed").over(hour_window.orderBy(duration))
    reaches_p95 = cumulative_count * 100 >= F.sum("timed").over(hour_window) * 95
    total_duration_ms = F.sum(duration.cast("double") * col("timed"))
    return (
        duration_histogram.withColumn("covers_enough", reaches_p95)
        .groupBy("app_name", "hour_start")
        .agg(
            F.sum("batches").alias("batches"),
            total("input_rows").alias("input_rows"),
            try_divide(total_duration_ms, F.sum("timed")).alias("mean_batch_ms"),
            F.min(when(col("covers_enough"), duration)).alias("p95_batch_ms"),
            F.max(duration).alias("max_batch_ms"),
            F.sum("overruns").alias("overruns"),
            F.sum("behind_batches").alias("behind_batches"),
        )
    )


def restarts(polls: DataFrame) -> DataFrame:
    """Return each job run, the downtime before it, and whether it resumed from the checkpoint."""
    runs = polls.groupBy(*_RUN_KEYS).agg(
        F.min("polled_at").alias("first_poll"),
        F.max("polled_at").alias("last_poll"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min("poll_id").alias("least_poll_id"),
    )
    # The struct sorts by start time, so the maximum over earlier runs is the previous run.
    run_struct = struct(
        "first_poll", "least_poll_id", "last_poll", "first_batch", "last_batch"
    )
    series = Series("run", floor_time("first_poll", HOUR), ["app_name"])
    with_previous = running_max(
        runs.withColumn("run", run_struct), series, include_own=False, previous="run"
    )

    previous_last_batch = col("previous.last_batch")
    start_kind = (
        when(previous_last_batch.isNull(), "first")
        .when(col("first_batch") > previous_last_batch, "continued")
        .when(col("first_batch") == previous_last_batch, "repeated")
        .otherwise("reset")
    )
    return with_previous.select(
        *runs.drop("least_poll_id").columns,
        start_kind.alias("start_kind"),
        (unix_millis("first_poll") - unix_millis("previous.last_poll")).alias(
            "downtime_ms"
        ),
    )


def stalls(polls: DataFrame, at_least: timedelta = 5 * MINUTE) -> DataFrame:
    """Find batches a run kept reporting for `at_least`, and when it next reported a later batch.

    Progress reports can be out of order, so the resume time is found by a coarse-to-fine search:
    first in wide time buckets, then in narrower ones within the two candidate buckets, down to
    individual polls. The polls are read once, and only stalled runs are searched.
    """
    grouping_sets = [_BATCH_KEYS, [*_RUN_KEYS, "polled_at"]]
    summaries = polls.groupingSets(grouping_sets, *_BATCH_KEYS, "polled_at").agg(
        F.min("polled_at").alias("first_poll"),
        F.max("polled_at").alias("last_poll"),
        count("*").alias("polls"),
        F.max("batch_id").alias("newest_batch"),
    )
    is_poll_group = col("polled_at").isNotNull()
    is_stalled = col("last_poll") >= add_duration("first_poll", at_least)
    summaries = materialise(summaries.filter(is_poll_group | is_stalled), "polls")
    stalled = summaries.filter(~is_poll_group).drop("polled_at", "newest_batch")
    poll_times = summaries.filter(is_poll_group).select(
        *_RUN_KEYS, "polled_at", "newest_batch"
    )
    poll_times = materialise(
        poll_times.join(stalled.select(*_RUN_KEYS).distinct(), _RUN_KEYS), "instants"
    )

    root_bucket = timestamp_micros(lit(0))
    candidates = stalled.withColumn("spans", array(root_bucket))
    parent_bucket = root_bucket
    for width in _SEARCH_WIDTHS:
        bucket = floor_time("polled_at", width)
        parent_key = struct(*_RUN_KEYS, parent_bucket.alias("span")).alias("place")
        buckets = poll_times.groupBy(parent_key, bucket.alias("at"))
        candidates = _narrow_stall_search(
            candidates, buckets.agg(F.max("newest_batch").alias("newest_batch"))
        )
        parent_bucket = bucket
    return candidates.withColumn("resumed_at", col("spans")[1]).drop("spans")


def _narrow_stall_search(candidates: DataFrame, buckets: DataFrame) -> DataFrame:
    """Replace each stall's candidate buckets (`spans`) with two child buckets with a later batch.

    The first is the last such bucket starting at or before the stall's last poll, so its report may
    predate the end of the stall. The second is the first one after that poll. Either may be null.
    """
    stall_columns = candidates.drop("spans").columns
    is_child_bucket = struct(*_RUN_KEYS, "span") == col("place")
    bucket_start = col("at")
    last_poll = col("last_poll")
    end_bucket = F.max(when(bucket_start <= last_poll, bucket_start))
    next_bucket = F.min(when(bucket_start > last_poll, bucket_start))
    return (
        candidates.select(*stall_columns, explode("spans").alias("span"))
        .join(
            buckets, is_child_bucket & (col("newest_batch") > col("batch_id")), "left"
        )
        .groupBy(*stall_columns)
        .agg(array(end_bucket, next_bucket).alias("spans"))
    )

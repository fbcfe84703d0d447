"""Event-time windows over streams: volume per source and the web feed's error rate."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when, window

from feedloom.feeds import WATERMARK_DELAY, WEB
from feedloom.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    to_interval_string,
    exceeds_duration,
)
from feedloom.functions.measures import total_bytes
from feedloom.functions.records import is_complete
from feedloom.operators.dedup import (
    WATERMARK_COLUMN,
    deduplicate_stream,
    with_watermark,
)
from feedloom.operators.subtotals import aggregate_within_partitions
from feedloom.streaming.queries import StreamOptions, run_stream
from feedloom.streaming.upsert import upsert_stream

_REQUEST_COUNT_COLUMNS = ("requests", "failed_requests")


def run_source_volume(
    events: DataFrame,
    output: str,
    options: StreamOptions,
    window_duration: timedelta = HOUR,
    lateness: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Append event and byte counts per source and window once the watermark closes the window."""
    is_delayed = exceeds_duration("timestamp", "ingest_ts", lateness)
    volume_df = (
        with_watermark(events, lateness=lateness)
        .groupBy(
            window(WATERMARK_COLUMN, to_interval_string(window_duration)),
            "source",
            floor_time("timestamp", window_duration).alias("window_start"),
        )
        .agg(
            count("*").alias("events"),
            total_bytes("payload_json").alias("payload_bytes"),
            count_if(is_delayed).alias("delayed_events"),
        )
    )
    return run_stream("source_volume", volume_df.drop("window"), output, options)


def run_error_windows(
    web_records: DataFrame,
    table_path: str,
    options: StreamOptions,
    window_duration: timedelta = 10 * MINUTE,
    slide_duration: timedelta = 5 * MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Upsert request and server error counts per sliding window, including open windows.

    A request counts as failed if any of its duplicates has a 5xx status, and that duplicate may
    arrive in a later batch. Requests and failures are therefore emitted as separate events and
    deduplicated independently.
    """
    is_server_error = col("status").between(500, 599)
    events = web_records.filter(is_complete(WEB)).select(
        *WEB.key,
        explode(when(is_server_error, lit([0, 1])).otherwise(lit([0]))).alias(
            "failure"
        ),
    )
    deduplicated_df = deduplicate_stream(
        with_watermark(events, lateness=lateness), [*WEB.key, "failure"]
    )
    increments = deduplicated_df.select(
        window(
            "timestamp",
            to_interval_string(window_duration),
            to_interval_string(slide_duration),
        )["start"].alias("window_start"),
        (1 - col("failure")).cast("bigint").alias("requests"),
        col("failure").cast("bigint").alias("failed_requests"),
    )
    partial_counts = aggregate_within_partitions(
        increments, ["window_start"], **dict.fromkeys(_REQUEST_COUNT_COLUMNS, "sum")
    )
    window_counts = upsert_stream(
        partial_counts, table_path, _sum_window_counts, options
    )
    return window_counts.withColumn(
        "error_share", col("failed_requests") / col("requests")
    )


def _sum_window_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in _REQUEST_COUNT_COLUMNS)
    )

"""Monitoring for topics, watermarks and running jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.feeds import FEEDS
from feedloom.operators.envelope import union_feeds
from feedloom.reports import lateness, progress, topics
from feedloom.sources.tables import Tables
from feedloom.storage.workspace import new_temp_path


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offset ranges per partition, which a loss-tolerant consumer silently skips.

    Returns each range with its length and the arrival times of the messages before and after it,
    which identify the period that producers need to resend.
    """
    return topics.offset_gaps(union_feeds(Tables(spark, data_dir).all_topics()))


def feed_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic outages longer than the watermark delay, with other topics' traffic during each.

    An idle feed holds back the global watermark. If the other topics kept receiving messages, the
    outage was caused by the feed's producers rather than the broker.
    """
    return topics.idle_periods(union_feeds(Tables(spark, data_dir).all_topics()))


def hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message keys that account for at least 1% of a topic and could cause partition skew.

    Counts are estimated from a sketch, to within 0.125% of the number of keyed messages. Keys
    slightly below 1% may also be included.
    """
    return topics.hot_keys(union_feeds(Tables(spark, data_dir).all_topics()))


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's size and the stopped consumer's lag.

    Only retained messages count as unread, so missing offsets don't inflate the lag. The lag is
    null for a partition with no committed offset.
    """
    tables = Tables(spark, data_dir)
    return topics.consumer_lag(
        union_feeds(tables.all_topics()), tables.read("offset_commits")
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between event time and arrival time, per feed and day.

    Returns p50, p90, p95 and p99 in milliseconds. A watermark delay below p99 risks dropping about
    1% of rows.
    """
    return lateness.delay_quantiles(union_feeds(Tables(spark, data_dir).all_landed()))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be dropped as late for watermark delays from one minute to one day.

    Each feed is simulated independently with a one-minute trigger interval. Returns the count and
    fraction of late rows per feed and delay.
    """
    return lateness.simulate_watermark_delays(
        union_feeds(Tables(spark, data_dir).all_landed())
    )


def repeat_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that would be written for watermark delays from one minute to one day.

    Each feed is simulated independently with a one-minute trigger interval. A duplicate is dropped
    as late, suppressed because its key is still in state, written because earlier copies were late,
    or written again because its key has expired from state.
    """
    return lateness.simulate_deduplication(Tables(spark, data_dir).all_landed())


def shared_watermark_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's watermark per minute and which feed holds back the global watermark.

    Returns a row for every minute in which data arrived. While one feed remains in `held_by`, state
    for the other feeds cannot be evicted.
    """
    landed = union_feeds(Tables(spark, data_dir).all_landed())
    return lateness.watermark_timeline(landed, [feed.source for feed in FEEDS])


def progress_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the input rate, processing rate and duration of each polled batch, without duplicates.

    A job repeats its last progress report until another batch finishes, so only the first poll of
    each batch is used.
    """
    polls = Tables(spark, data_dir).read("progress_polls")
    return progress.store_metric_points(polls, new_temp_path(spark, "metrics"))


def progress_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deployment's hourly throughput, batch durations, overruns and lagging batches.

    A batch overruns if its trigger takes over a minute, and lags if its input rate exceeds its
    processing rate. Either indicates a need for more executors.
    """
    return progress.hourly_health(Tables(spark, data_dir).read("progress_polls"))


def stalled_query_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report queries stalled on the same batch for at least five minutes, and when they resumed.

    Repeated progress reports make a stalled job look healthy on a dashboard. `resumed_at` is null
    if the run made no further progress.
    """
    return progress.stalls(Tables(spark, data_dir).read("progress_polls"))


def query_restart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deployment's runs, their downtime, and whether they resumed from the checkpoint.

    `start_kind` compares a run's first batch with the previous run's last batch. `reset` means the
    batch ID decreased, as happens when a checkpoint is lost.
    """
    return progress.restarts(Tables(spark, data_dir).read("progress_polls"))

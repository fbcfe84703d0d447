"""Streaming jobs for individual feeds and tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedloom.feeds import FEEDS, SALES, SOCIAL, WEB
from feedloom.functions.clock import utc_date
from feedloom.operators.envelope import union_feeds
from feedloom.plans.backlog import delivery_by_day, build_drain_options
from feedloom.plans.deploy import CURRENT, deploy_model
from feedloom.reports.topics import hot_keys
from feedloom.sources.deliveries import Inbox, replay
from feedloom.sources.tables import LANDED_TABLES, TOPIC_TABLES, Tables
from feedloom.storage.files import join
from feedloom.storage.workspace import new_temp_path
from feedloom.streaming.attribution import run_attribution
from feedloom.streaming.counters import counter_totals, run_quality_counters
from feedloom.streaming.deliveries import clean_deliveries, quarantine_late_rows
from feedloom.streaming.incidents import run_incidents
from feedloom.streaming.resume import resume_from_commits
from feedloom.streaming.upsert import upsert_latest
from feedloom.streaming.windows import run_error_windows, run_source_volume


def web_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the web logs in daily deliveries, dropping late rows and deduplicating requests.

    A row is late if it is at least ten minutes behind the maximum event time of earlier deliveries.
    Returns the written requests, each with its delivery day.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "web")
    options = build_drain_options(tables, work_dir, LANDED_TABLES[WEB])
    with _replay_daily_deliveries(tables.landed(WEB)) as inbox:
        cleaned = clean_deliveries(inbox, WEB, join(work_dir, "requests"), options)
    return cleaned.select("record_id", *WEB.cleaned_fields, "delivery_day")


def sales_stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales in daily deliveries, keeping the first arrival per ID within the watermark.

    Late rows are dropped. To bound state size, a transaction ID is evicted once the watermark is
    ten minutes past the written sale's event time. A duplicate arriving after that is written again.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "sales")
    options = build_drain_options(tables, work_dir, LANDED_TABLES[SALES])
    with _replay_daily_deliveries(tables.landed(SALES)) as inbox:
        cleaned = clean_deliveries(inbox, SALES, join(work_dir, "sales"), options)
    return cleaned.select("record_id", *SALES.cleaned_fields, "arrived_at")


def late_rows_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feeds in daily deliveries with a global watermark, and quarantine late rows.

    The slowest feed determines the watermark. Rows behind it are quarantined so they can be
    backfilled. Returns each late row once, with the watermark in effect when it was processed.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "late")
    with _replay_daily_deliveries(union_feeds(tables.all_landed())) as inbox:
        late_rows = quarantine_late_rows(
            inbox,
            sources=[feed.source for feed in FEEDS],
            output=join(work_dir, "on_time"),
            quarantine=join(work_dir, "late"),
            options=build_drain_options(tables, work_dir, *LANDED_TABLES.values()),
        )
    return late_rows.select(
        "source", "record_id", "timestamp", "delivery_day", "watermark"
    ).distinct()


def social_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the social topic into a table holding the latest ingested version of each post.

    Unlike the ingest job, this applies corrections no matter how late they arrive. Returns one
    cleaned row per post, with the number of valid messages received for it.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "posts")
    topic_table = TOPIC_TABLES[SOCIAL]
    options = build_drain_options(tables, work_dir, topic_table)
    posts = upsert_latest(
        tables.stream(topic_table), SOCIAL, join(work_dir, "posts"), options
    )
    return posts.select(*SOCIAL.cleaned_fields, "broker_ts", "copies")


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead-lettered, incomplete and valid messages per batch, and total them per source.

    Counters are committed with each batch, so a restart doesn't double-count. The totals also
    include bytes read and the latest event time among valid messages.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "counters")
    output_path = join(work_dir, "counters")
    options = build_drain_options(tables, work_dir, *TOPIC_TABLES.values())
    return counter_totals(
        run_quality_counters(spark, tables.topic_streams(), output_path, options)
    )


def stream_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the unified table and append per-source volume for each closed hourly window.

    An event-time window closes when the watermark reaches its end. Each row has the event count,
    payload bytes, and the number of events ingested over ten minutes after their event time.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "volume")
    options = build_drain_options(tables, work_dir, "stored_events")
    return run_source_volume(
        tables.stream("stored_events"), join(work_dir, "hours"), options
    )


def web_stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the server error rate of distinct web requests over ten-minute sliding windows.

    Windows slide every five minutes. A request counts as failed if any of its rows has a 5xx
    status. The output includes open windows, so alerts don't have to wait for the watermark.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "errors")
    logs_table = LANDED_TABLES[WEB]
    options = build_drain_options(tables, work_dir, logs_table)
    return run_error_windows(
        tables.stream(logs_table), join(work_dir, "windows"), options
    )


def sales_post_attribution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to its buyer's latest post in the preceding 24 hours.

    Each sale is appended once, after the slower topic's watermark passes it and no more matching
    posts can arrive. Returns the written sales, each with the buyer's recent post count.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "attribution")
    topic_tables = TOPIC_TABLES[SALES], TOPIC_TABLES[SOCIAL]
    # Both topics are keyed by user, so hot message keys identify hot users without parsing payloads.
    messages = union_feeds({feed: tables.topic(feed) for feed in (SALES, SOCIAL)})
    hot_users = hot_keys(messages, share=0.05).select("source", "msg_key").collect()
    return run_attribution(
        *map(tables.stream, topic_tables),
        output=join(work_dir, "sales"),
        options=build_drain_options(tables, work_dir, *topic_tables),
        hot_buyers=[user for source, user in hot_users if source == SALES.source],
        hot_authors=[user for source, user in hot_users if source == SOCIAL.source],
    )


def flagged_incident_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unified table as a stream and sessionize each actor's flagged events into incidents.

    An incident ends after a 30-minute gap in flagged events for a visitor, buyer or author. It is
    appended once the watermark reaches that end, with its time span, event count and maximum score.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "incidents")
    events = tables.stream("stored_events")
    model_path = deploy_model(tables, CURRENT)
    options = build_drain_options(tables, work_dir, "stored_events")
    return run_incidents(events, model_path, join(work_dir, "incidents"), options)


def topic_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a stopped consumer's committed offsets, skipping any missing offsets.

    Each partition uses its latest commit, even if that rewinds the offset. A partition with no
    commit starts at its end offset. Returns the consumed messages as unparsed text.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "resume")
    return resume_from_commits(
        spark,
        topics=tables.topic_streams(),
        commits=tables.read("offset_commits"),
        output=join(work_dir, "messages"),
        options=build_drain_options(tables, work_dir, *TOPIC_TABLES.values()),
    )


@contextmanager
def _replay_daily_deliveries(landed: DataFrame) -> Iterator[Inbox]:
    with_delivery_day = landed.withColumn("delivery_day", utc_date("arrived_at"))
    with replay(with_delivery_day, delivery_by_day("arrived_at")) as deliveries:
        yield deliveries.land_all()

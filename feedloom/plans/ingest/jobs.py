"""The main ingest job and its variants."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, unix_micros, when
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from feedloom.batch.backfill import backfill, recover_dead_letters, top_up_from_topics
from feedloom.feeds import Feed
from feedloom.operators.envelope import union_feeds, unwrap_envelope
from feedloom.plans.backlog import (
    AFTER_STOP,
    BEFORE_STOP,
    delivery_by_cutoff,
    build_backlog_ingest_job,
    delivery_by_day,
)
from feedloom.plans.deploy import CURRENT, deploy_model
from feedloom.reports.progress import publish_health_reports
from feedloom.scoring.endpoint import digest_scorer
from feedloom.sources.deliveries import replay
from feedloom.sources.tables import Tables
from feedloom.storage.workspace import new_temp_path
from feedloom.streaming.dead_letters import read_dead_letters, run_dead_letters
from feedloom.streaming.ingest import IngestJob, run_ingest, start_ingest
from feedloom.streaming.progress import read_metric_points, read_polls
from feedloom.streaming.state import remembered_keys, state_summary

STOP_TIME = datetime(2025, 3, 13, tzinfo=timezone.utc)

APP_FEED = Feed(
    source="app",
    topic="app_events",
    schema=StructType()
    .add("event_id", LongType())
    .add("ts", TimestampType())
    .add("user_id", LongType())
    .add("event_type", StringType())
    .add("value", DoubleType())
    .add("props", StringType()),
    event_time="ts",
    required=("ts", "user_id"),
    key=("event_id",),
    defaults={"event_type": "unknown", "value": 0.0},
    computed={"event_type": "lower(event_type)"},
)

_EVENT_COLUMNS = ("source", "record_key", "timestamp", "payload_json")


def unified_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three topics into one clean table partitioned by source, with dead-letter output.

    The backlog is processed in a single micro-batch, so no message is late. Returns the written
    events: one complete record per source and `record_key`, with its event time and its cleaned
    fields as JSON.
    """
    return run_ingest(spark, build_backlog_ingest_job(Tables(spark, data_dir))).select(
        *_EVENT_COLUMNS
    )


def unified_ingest_model_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job, scoring each event with the deployed model before writing it.

    The `current` model in `model_terms` is saved to a path that the job loads it from. Each event
    gets an abuse `probability` and a `prediction` of 0 or 1, so consumers don't need a separate
    scoring pass over the table.
    """
    tables = Tables(spark, data_dir)
    job = replace(build_backlog_ingest_job(tables), model=deploy_model(tables, CURRENT))
    return run_ingest(spark, job).select(*_EVENT_COLUMNS, "probability", "prediction")


def unified_ingest_endpoint_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job, storing a scoring endpoint's response with each event.

    The payload is the request body. `digest_scorer` stands in for the endpoint and rejects bodies
    over 1 KB. If a request fails, the event is still written, with a null `prediction_raw`.
    """
    job = replace(
        build_backlog_ingest_job(Tables(spark, data_dir)), endpoint=digest_scorer
    )
    return run_ingest(spark, job).select(*_EVENT_COLUMNS, "prediction_raw")


def unified_ingest_restart(
    spark: SparkSession, data_dir: str, stop: datetime = STOP_TIME
) -> DataFrame:
    """Restart the ingest job and report which run first wrote each key, plus any duplicates.

    Simulates a redeployment. Run 1 reads the messages that reached the broker before `stop`. Run 2
    resumes from the checkpoints and reads the rest, dropping events behind the restored watermark.
    `repeats` counts a key's duplicate rows with the same event time, and is 0 if nothing was
    written twice.
    """
    tables = Tables(spark, data_dir)
    first_run_events, events = _run_with_restart(
        tables, build_backlog_ingest_job(tables), stop
    )
    first_run_end_micros = first_run_events.agg(
        F.max(unix_micros("ingest_ts"))
    ).first()[0]
    run_number = when(
        unix_micros("ingest_ts") <= lit(first_run_end_micros), 1
    ).otherwise(2)
    return events.groupBy("source", "record_key").agg(
        F.min(run_number).alias("first_run"),
        (count("*") - count_distinct("timestamp")).alias("repeats"),
    )


def late_events_backfill(
    spark: SparkSession, data_dir: str, stop: datetime = STOP_TIME
) -> DataFrame:
    """Backfill events that the ingest job dropped as late, using the archived raw topics.

    The job is stopped at `stop` and restarted, and its second run drops events behind the
    watermark. For each key missing from the unified table, the latest valid message is written to a
    separate table, regardless of age. Returns the added events with their partitions and offsets.
    """
    tables = Tables(spark, data_dir)
    _, unified = _run_with_restart(tables, build_backlog_ingest_job(tables), stop)
    backfilled = top_up_from_topics(
        tables.all_topics(), unified, new_temp_path(spark, "top-up")
    )
    return backfilled.select(
        *_EVENT_COLUMNS[:2], "partition_id", "msg_offset", *_EVENT_COLUMNS[2:]
    )


def live_job_health(
    spark: SparkSession, data_dir: str, stop: datetime = STOP_TIME
) -> DataFrame:
    """Record the ingest job's progress across a restart and build health reports from it.

    Publishes the hourly, stall and restart reports. Returns one row per run that read messages,
    with its start type, batch range, and counts of batches, input rows and metric points.
    """
    tables = Tables(spark, data_dir)
    job = replace(
        build_backlog_ingest_job(tables), metrics=new_temp_path(spark, "metrics")
    )
    job = replace(job, app_name="ingest-main")
    first_run_polls, polls = (
        read_polls(spark, job.metrics) for _ in _run_with_restart(tables, job, stop)
    )
    first_run_id = first_run_polls.agg(F.max("run_id")).first()[0]
    runs = publish_health_reports(
        polls, read_metric_points(spark, job.metrics), job.metrics
    )
    return runs.filter(col("input_rows") > 0).select(
        "app_name",
        when(col("run_id") == first_run_id, 1).otherwise(2).alias("run_number"),
        "run_id",
        "start_kind",
        "first_batch",
        "last_batch",
        "batches",
        "input_rows",
        "metric_points",
    )


def dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream malformed messages to per-source directories with their raw text and failure reason.

    Three streams run concurrently, each with its own checkpoint. Each dead letter keeps its
    partition and offset, so it can be traced to its producer and replayed.
    """
    job = build_backlog_ingest_job(Tables(spark, data_dir))
    return run_dead_letters(spark, job.topics, job.dead_letters, job.options).drop(
        "broker_ts"
    )


def dead_letter_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job, repair its dead letters, and publish the events missing from its output.

    Returns the added events in the common envelope schema. A repaired record is skipped if its key
    was already ingested from a well-formed message.
    """
    job = build_backlog_ingest_job(Tables(spark, data_dir))
    unified = run_ingest(spark, job)
    dead_letters = read_dead_letters(spark, job.dead_letters)
    return recover_dead_letters(
        dead_letters, unified, new_temp_path(spark, "top-up")
    ).select(*_EVENT_COLUMNS)


def ingest_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and summarize its deduplication state per source.

    The state is read from the checkpoint. Its size, largest partition and range of expiry times
    show whether the watermark delay bounds it as expected.
    """
    job = build_backlog_ingest_job(Tables(spark, data_dir))
    run_ingest(spark, job)
    return state_summary(remembered_keys(spark, job.options.checkpoints))


def live_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topics day by day into a running ingest job and record per-batch metrics.

    Returns the metrics table: input rows per second, processed rows per second and duration in
    milliseconds for each micro-batch of events.
    """
    tables = Tables(spark, data_dir)
    job = replace(
        build_backlog_ingest_job(tables), metrics=new_temp_path(spark, "metrics")
    )
    live_options = replace(job.options, trigger="100 milliseconds")
    with (
        replay(
            union_feeds(tables.all_topics()), delivery_by_day("broker_ts"), "source"
        ) as deliveries,
        start_ingest(
            spark, replace(job, topics=deliveries.inbox.topics(), options=live_options)
        ) as running_job,
    ):
        for day in deliveries.names:
            deliveries.land(day)
            running_job.catch_up()
    return read_metric_points(spark, job.metrics)


def unified_batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the three landed tables and publish them as one table partitioned by source.

    Backfills the unified table for a period not covered by streaming, keeping the latest ingested
    record per key. Returns the stored events, each with its original `record_id`.
    """
    landed = Tables(spark, data_dir).all_landed()
    events = backfill(landed, new_temp_path(spark, "backfill"), keep=["record_id"])
    return events.select("source", "record_id", "timestamp", "payload_json")


def custom_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a custom feed using only its `Feed` definition, and read it back as typed rows.

    The `events` table has no arrival time, so deduplication keeps the row with the latest event
    time per `event_id`, using the other fields as tiebreakers.
    """
    records = Tables(spark, data_dir).read("events", APP_FEED.schema)
    events = backfill({APP_FEED: records}, new_temp_path(spark, "app"))
    payload_schema = StructType(
        [field for field in APP_FEED.schema if field.name != APP_FEED.event_time]
    )
    return unwrap_envelope(
        events, APP_FEED.source, payload_schema, keep=["source", "timestamp"]
    ).select(
        "source", "event_id", "timestamp", "user_id", "event_type", "value", "props"
    )


def _run_with_restart(
    tables: Tables, job: IngestJob, stop: datetime
) -> Iterator[DataFrame]:
    """Run the job on messages before `stop`, then the rest, yielding its output after each run."""
    with replay(
        union_feeds(tables.all_topics()),
        delivery_by_cutoff("broker_ts", stop),
        "source",
    ) as deliveries:
        for delivery in (BEFORE_STOP, AFTER_STOP):
            deliveries.land(delivery)
            yield run_ingest(
                tables.spark, replace(job, topics=deliveries.inbox.topics())
            )

"""Tests for the streaming ingest job: restarts, late data, failures, scoring and metrics."""

import os
import time
from dataclasses import replace
from datetime import timedelta
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error

from feedloom import FEEDS, SALES, SOCIAL, WEB
from feedloom.reports.progress import stalls
from feedloom.scoring.endpoint import Endpoint
from feedloom.scoring.terms import TermModel
from feedloom.sources.topics import MESSAGE_SCHEMA, KafkaTopicSource, FileTopicSource
from feedloom.streaming.counters import counter_totals, run_quality_counters
from feedloom.streaming.dead_letters import read_dead_letters
from feedloom.streaming.ingest import IngestJob, run_ingest, start_ingest
from feedloom.streaming.progress import (
    BatchProgressTracker,
    ProgressRecorder,
    read_metric_points,
    read_polls,
)
from feedloom.streaming.queries import DRAIN, StreamGroup, StreamOptions
from feedloom.streaming.state import remembered_keys, state_summary
from tests.support import (
    EPOCH,
    timestamp_at,
    encode,
    make_message_rows,
    make_post,
    make_request,
    sale,
    values,
    write_parquet_file,
)

# Columns returned by Spark's Kafka connector.
RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


@pytest.fixture
def job(tmp_path):
    for feed in FEEDS:
        (tmp_path / feed.source).mkdir()
    return IngestJob(
        topics=FileTopicSource(
            {feed.source: str(tmp_path / feed.source) for feed in FEEDS}
        ),
        output=str(tmp_path / "events"),
        dead_letters=f"{tmp_path}/dead/",
        options=StreamOptions(f"{tmp_path}/checkpoints/", DRAIN, state_partitions=2),
    )


@pytest.fixture
def send(spark, tmp_path):
    offsets = iter(range(0, 10**9, 10**6))

    def write_messages(source, *payloads):
        write_parquet_file(
            tmp_path / source,
            make_message_rows(payloads, next(offsets)),
            MESSAGE_SCHEMA,
        )

    return write_messages


def collect_sales_keys(events_df):
    return values(events_df.filter(col("source") == "sales"), "record_key")


def test_rerun_is_idempotent(spark, job, send, tmp_path):
    send("web", make_request(), make_request(), "oops", {})
    send("sales", sale("a"), None)
    for _ in range(2):
        events_df = run_ingest(spark, job)
        assert values(events_df, "source") == ["sales", "web"]
        assert values(
            read_dead_letters(spark, job.dead_letters), "source", "reason"
        ) == [
            ("sales", "null_payload"),
            ("web", "malformed_json"),
        ]
    assert events_df.columns == [
        "timestamp",
        "ingest_ts",
        "source",
        "record_key",
        "payload_json",
    ]
    assert list((tmp_path / "events" / "source=web").glob("*.parquet"))
    assert list((tmp_path / "dead" / "web").glob("*.parquet"))
    assert len(list((tmp_path / "checkpoints").iterdir())) == 4


def test_dedup_state_and_min_watermark_persist_across_restarts(spark, job, send):
    send("web", make_request(120))
    send("sales", sale("expired", 0), sale("remembered", 55), sale("newest", 120))
    send("social", make_post(minutes=60))
    first_run_files = set(run_ingest(spark, job).inputFiles())

    send("sales", sale("expired", 70), sale("remembered", 70))
    send("sales", sale("late", 50), sale("just", 50.001))
    send(
        "sales",
        sale("partly late", 10),
        sale("partly late", 70),
        sale("partly late", 20),
    )
    events_df = run_ingest(spark, job)
    assert collect_sales_keys(events_df) == [
        "expired",
        "expired",
        "just",
        "newest",
        "partly late",
        "remembered",
    ]
    assert first_run_files < set(events_df.inputFiles())


def test_no_events_are_dropped_as_late_while_any_feed_is_empty(spark, job, send):
    send("web", make_request(600))
    send("sales", sale("new", 600))
    run_ingest(spark, job)
    send("sales", sale("old", 0), sale("zeroed", timestamp=EPOCH))
    send("sales", sale("ancient", timestamp=EPOCH - timedelta(days=1)))
    assert collect_sales_keys(run_ingest(spark, job)) == [
        "ancient",
        "new",
        "old",
        "zeroed",
    ]


@pytest.mark.parametrize(
    ("lead", "written", "late"),
    [(None, ["future"], 2), (timedelta(minutes=5), ["future", "present"], 1)],
    ids=["unlimited", "limited"],
)
def test_future_timestamp_advances_watermark_up_to_max_clock_lead(
    spark, job, send, lead, written, late
):
    job = replace(job, feeds=[SALES], max_clock_lead=lead)
    send("sales", sale("future", 10**6))
    run_ingest(spark, job)
    send("sales", sale("present", -4), sale("late", -5))
    with start_ingest(spark, job) as running_job:
        running_job.wait()
        assert (collect_sales_keys(running_job.events()), running_job.late_events) == (
            written,
            late,
        )
        assert max(values(running_job.events(), "timestamp")) == timestamp_at(10**6)


def test_hot_key_is_deduplicated_before_shuffle(spark, job, send):
    send("sales", *[sale("hot")] * 30_000)
    with start_ingest(spark, job) as running_job:
        running_job.wait()
        (state_operator,) = (
            running_job.streams.queries[-1].recentProgress[0].stateOperators
        )
        assert state_operator.customMetrics["numDroppedDuplicateRows"] < 5
        assert collect_sales_keys(running_job.events()) == ["hot"]


def test_failed_batch_is_not_committed_and_is_written_once_after_restart(
    spark, job, send
):
    send("sales", sale("a"), sale("b"), "oops")
    with pytest.raises(StreamingQueryException, match="exited unexpectedly"):
        run_ingest(spark, replace(job, endpoint=lambda _: os._exit(1)))
    assert not spark.streams.active
    assert spark.read.schema("record_key string").parquet(job.output).isEmpty()

    assert collect_sales_keys(run_ingest(spark, replace(job, endpoint=str.upper))) == [
        "a",
        "b",
    ]
    assert read_dead_letters(spark, job.dead_letters).count() == 1


def test_unreachable_scorer_does_not_stop_stream(spark, job, send):
    def fail_to_connect():
        raise ConnectionError("no route to the scorer")

    send("sales", sale("a"))
    events_df = run_ingest(
        spark, replace(job, feeds=[SALES], endpoint=Endpoint(fail_to_connect))
    )
    assert values(events_df, "record_key", "prediction_raw") == [("a", None)]


def test_reads_file_with_old_modification_time(spark, job, send, tmp_path):
    job = replace(job, feeds=[SALES])
    send("sales", sale("new"), "oops")
    run_ingest(spark, job)
    restored_file = write_parquet_file(
        tmp_path / "sales", make_message_rows([sale("old"), "oops"], 9), MESSAGE_SCHEMA
    )
    os.utime(restored_file, (0, time.time() - 30 * 86_400))
    assert collect_sales_keys(run_ingest(spark, job)) == ["new", "old"]
    assert read_dead_letters(spark, job.dead_letters).count() == 2


def test_events_are_written_exactly_once_after_worker_crash(spark, job, send):
    def connect():
        attempt = TaskContext.get().attemptNumber()
        request_counter = iter(range(10**6))

        def score(_):
            if attempt == 0 and next(request_counter) > 11_000:
                os._exit(1)
            return str(attempt)

        return score

    ids = sorted(map(str, range(30_000)))
    send("sales", *map(sale, ids * 2))
    events_df = run_ingest(spark, replace(job, endpoint=Endpoint(connect)))
    assert values(events_df, "record_key", "prediction_raw") == [
        (key, "1") for key in ids
    ]


def test_query_failure_stops_stream_group(spark, job, send, tmp_path):
    send("sales", sale())
    failing_df = job.topics.stream(spark, SALES).select(
        raise_error("broken").cast("int")
    )
    with pytest.raises(StreamingQueryException, match="broken"):
        with StreamGroup(spark, replace(job.options, trigger="1 second")) as streams:
            streams.append(
                "healthy", job.topics.stream(spark, WEB), str(tmp_path / "healthy")
            )
            streams.append(
                "failing", failing_df.toDF("never"), str(tmp_path / "failing")
            )
            streams.wait()
    assert not spark.streams.active


def test_model_takes_precedence_over_endpoint(spark, job, send, tmp_path):
    model_path = str(tmp_path / "model")
    TermModel({"fraud": 1.0}).save(spark, model_path)
    send("sales", sale("fraud"), sale("fine"))
    events_df = run_ingest(spark, replace(job, model=model_path, endpoint=str.upper))
    assert "prediction_raw" not in events_df.columns
    assert values(events_df, "record_key", "prediction") == [
        ("fine", 0.0),
        ("fraud", 1.0),
    ]


def test_default_trigger_interval_is_one_minute(spark, job, send):
    options = StreamOptions(job.options.checkpoints, name="nightly", state_partitions=1)
    assert options.trigger == "1 minute"
    send("sales", sale())
    with start_ingest(spark, replace(job, options=options)) as running_job:
        running_job.streams.wait_until_reading()
        assert collect_sales_keys(running_job.events()) == ["t"]
        assert {query.name for query in spark.streams.active} == {
            "nightly.events",
            *(f"nightly.dead_letters_{feed.source}" for feed in FEEDS),
        }
        events_query = running_job.streams.queries[-1]
        assert (
            "rocksdbSstFileSize"
            in events_query.lastProgress.stateOperators[0].customMetrics
        )
        stream_conf = events_query._jsq.streamingQuery().sparkSessionForStream().conf()
        assert (
            stream_conf.get("spark.sql.streaming.stateStore.maintenanceInterval")
            == "60s"
        )
    assert not spark.streams.active


def make_progress_report(batch_id):
    """Build a StreamingQueryProgress stub for a completed micro-batch."""
    return SimpleNamespace(
        name="job.events",
        runId="run",
        batchId=batch_id,
        timestamp=str(batch_id),
        numInputRows=30,
        inputRowsPerSecond=5.0,
        processedRowsPerSecond=60.0,
        durationMs={"addBatch": 400, "triggerExecution": 500},
    )


def test_each_batch_is_recorded_once_with_limited_progress_retention(
    spark, job, send, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "5")
    job = replace(
        job,
        topics=replace(job.topics, options={"maxFilesPerTrigger": "1"}),
        feeds=[SOCIAL],
        options=replace(job.options, trigger="100 milliseconds", state_partitions=1),
        metrics=str(tmp_path / "metrics"),
    )
    for minutes in range(8):
        send("social", make_post(minutes=minutes))
    with start_ingest(session, job) as running_job:
        running_job.catch_up()
    batch_count = len(
        list((tmp_path / "checkpoints" / "events" / "commits").glob("[0-9]*"))
    )
    assert batch_count >= 8
    points = values(read_metric_points(spark, job.metrics), "app_name", "batch_id")
    assert points == [
        ("feedloom", batch_id) for batch_id in range(batch_count) for _ in range(3)
    ]
    assert sum(values(read_polls(spark, job.metrics), "num_input_rows")) == 8


def test_missed_progress_reports_are_counted_and_logged(caplog):
    query = SimpleNamespace(lastProgress=make_progress_report(0))
    tracker = BatchProgressTracker(query)
    assert (len(tracker.finished()), tracker.finished()) == (1, [])
    query.recentProgress = [make_progress_report(4), make_progress_report(5)]
    query.lastProgress = query.recentProgress[-1]
    assert (tracker.finished(), tracker.missed) == (query.recentProgress, 3)
    assert "no report of the 3 batches after 0" in caplog.text


def test_idle_stream_records_polls_without_duplicating_metric_points(spark, tmp_path):
    recorder = ProgressRecorder(spark, str(tmp_path), "app", interval=timedelta(0))
    recorder.record([make_progress_report(7)])
    recorder.record([])
    assert values(read_metric_points(spark, str(tmp_path)), "metric_name", "value") == [
        ("BatchDurationMs", 400),
        ("InputRowsPerSecond", 5),
        ("ProcessedRowsPerSecond", 60),
    ]
    stalls_df = stalls(
        read_polls(spark, str(tmp_path)), at_least=timedelta(milliseconds=1)
    )
    assert values(stalls_df, "app_name", "batch_id", "polls") == [("app", 7, 2)]


def test_failed_metrics_write_is_retried_at_next_interval(spark, tmp_path):
    metrics_path = tmp_path / "metrics"
    recorder = ProgressRecorder(spark, str(metrics_path), "app", interval=timedelta(0))
    metrics_path.touch()
    recorder.record([make_progress_report(0)])
    metrics_path.unlink()
    recorder.record([make_progress_report(1)])
    assert values(read_metric_points(spark, str(metrics_path)), "batch_id") == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert values(read_polls(spark, str(metrics_path)), "batch_id") == [0, 1]


def test_ingest_leaves_session_config_unchanged(spark, job, send):
    original_conf = spark.conf.getAll
    send("sales", sale())
    run_ingest(spark, job)
    assert spark.conf.getAll == original_conf


def test_counter_totals_are_independent_of_batching_and_restarts(
    spark, job, send, tmp_path
):
    topics = replace(job.topics, options={"maxFilesPerTrigger": "1"})
    for _ in range(2):
        send("sales", sale(), {}, None)
        send("sales", sale(), "oops")
        counters_df = run_quality_counters(
            spark, topics, str(tmp_path / "counters"), job.options
        )
    assert counters_df.select("batch_ts").distinct().count() == 4
    assert values(
        counter_totals(counters_df), "source", "messages", "dead_letters", "usable"
    ) == [
        ("sales", 10, 4, 4),
        ("social", 0, 0, 0),
        ("web", 0, 0, 0),
    ]


def test_dedup_state_evicts_keys_expired_by_watermark(spark, job, send):
    assert remembered_keys(spark, job.options.checkpoints).isEmpty()
    send("web", make_request(100))
    send("sales", sale("gone", 80), sale("kept", 81), sale("fast clock", 900))
    send("social", make_post(minutes=200))
    run_ingest(spark, job)
    state_df = remembered_keys(spark, job.options.checkpoints)
    assert collect_sales_keys(state_df) == ["fast clock", "kept"]
    assert values(
        state_summary(state_df), "source", "remembered_keys", "key_bytes", "last_expiry"
    ) == [
        ("sales", 2, 14, timestamp_at(910)),
        ("social", 1, 1, timestamp_at(210)),
        ("web", 1, 18, timestamp_at(110)),
    ]


def test_kafka_records_are_ingested_after_dead_letter_query_subscribes(
    spark, job, tmp_path
):
    class FakeKafkaSource(KafkaTopicSource):
        def subscribe(self, spark, options):
            assert int(options["maxRecordsPerPartition"]) > 0
            return spark.readStream.schema(RECORD_SCHEMA).parquet(
                str(tmp_path / "sales")
            )

    job = replace(job, topics=FakeKafkaSource("broker.example:9092"), feeds=[SALES])
    options = replace(job.options, trigger="100 milliseconds")
    with start_ingest(spark, replace(job, options=options)) as running_job:
        assert running_job.streams.queries[0].lastProgress is not None
        records = [
            {
                "key": b"k",
                "value": encode(value),
                "partition": 3,
                "offset": n,
                "timestamp": timestamp_at(n),
            }
            for n, value in enumerate([sale(), "oops"])
        ]
        write_parquet_file(tmp_path / "sales", records, RECORD_SCHEMA)
        running_job.catch_up()
        assert collect_sales_keys(running_job.events()) == ["t"]
    dead_letters_df = read_dead_letters(spark, job.dead_letters)
    assert values(dead_letters_df, "partition_id", "msg_offset", "broker_ts") == [
        (3, 1, timestamp_at(1))
    ]


def test_subscribe_passes_all_options_to_kafka_source():
    session = mock.Mock()
    topics = KafkaTopicSource("broker.example:9092")
    options = topics.reader_options(WEB)
    topics.subscribe(session, options)
    expected = mock.call.readStream.format("kafka").options(**options).load()
    assert session.mock_calls == expected.call_list()


def test_kafka_reader_options_have_overridable_defaults():
    assert KafkaTopicSource("broker.example:9092").reader_options(SOCIAL) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "social_feeds",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    overrides = {"startingOffsets": "earliest", "kafka.security.protocol": "SSL"}
    topics = KafkaTopicSource("broker.example:9092", overrides, {"web": "clicks"})
    assert (overrides | {"subscribe": "clicks"}).items() <= topics.reader_options(
        WEB
    ).items()
    assert not topics.skips_backlog
    assert "SSL" not in repr(topics)

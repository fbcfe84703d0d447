"""Tests for the command-line interface."""

import logging
from datetime import timedelta

import pytest

from feedloom import SALES, WEB, cli
from feedloom.batch.backfill import read_with_top_up
from feedloom.plans.catalog import PLANS
from feedloom.scoring.endpoint import digest_scorer
from feedloom.sources.topics import MESSAGE_SCHEMA
from feedloom.storage.parquet import read_published
from tests.support import (
    timestamp_at,
    make_message_rows,
    sale,
    values,
    write_parquet_file,
)


@pytest.fixture
def locations(tmp_path):
    return [
        f"--{name}={tmp_path / name}"
        for name in ("output", "checkpoints", "dead-letters")
    ]


def test_ingest_drains_and_scores_file_topics(spark, tmp_path, locations):
    write_parquet_file(
        tmp_path / "topics" / "orders",
        make_message_rows([sale(), "oops"]),
        MESSAGE_SCHEMA,
    )
    cli.main(
        [
            "ingest",
            *locations,
            f"--topic-folder={tmp_path / 'topics'}",
            "--feed=feedloom:SALES",
            "--topic=sales=orders",
            "--trigger=drain",
            "--state-partitions=1",
            "--scorer=feedloom.scoring.endpoint:digest_scorer",
        ]
    )
    (event,) = spark.read.parquet(str(tmp_path / "output")).collect()
    assert event.prediction_raw == digest_scorer(event.payload_json)
    dead_letters_df = spark.read.parquet(str(tmp_path / "dead-letters" / "sales"))
    assert values(dead_letters_df, "raw_payload") == ["oops"]


def test_recover_deduplicate_and_compact_process_ingest_output(
    spark, tmp_path, locations
):
    def run_command(command, *inputs):
        input_paths = [str(tmp_path / name) for name in inputs]
        cli.main([command, *input_paths, f"--output={tmp_path / command}"])
        return read_published(spark, str(tmp_path / command))

    ingest_args = [
        "ingest",
        *locations,
        f"--topic-folder={tmp_path}",
        "--feed=feedloom:SALES",
    ]
    quoted_quantity_sales = [sale(key, quantity="2") for key in ("b", "c")]
    for payloads in (
        [sale("a"), sale("b", 60), *quoted_quantity_sales],
        [sale("a", 61)],
    ):
        write_parquet_file(
            tmp_path / SALES.topic, make_message_rows(payloads), MESSAGE_SCHEMA
        )
        cli.main([*ingest_args, "--trigger=drain", "--state-partitions=1"])

    assert values(run_command("recover", "output", "dead-letters"), "record_key") == [
        "c"
    ]
    expected = [("a", timestamp_at(61), 2), ("b", timestamp_at(60), 1)]
    assert (
        values(
            run_command("deduplicate", "output"), "record_key", "timestamp", "copies"
        )
        == expected
    )
    assert (
        values(
            run_command("compact", "deduplicate"), "record_key", "timestamp", "copies"
        )
        == expected
    )


def test_backfill_publishes_stored_records(spark, tmp_path):
    write_parquet_file(
        tmp_path / "sales", [sale("a"), sale("a", 1), sale(user_id=None)], SALES.schema
    )
    backfill_args = ["backfill", f"sales={tmp_path / 'sales'}"]
    output_path = str(tmp_path / "events")
    cli.main([*backfill_args, f"--output={output_path}"])
    assert values(read_published(spark, output_path), "record_key", "timestamp") == [
        ("a", timestamp_at(1))
    ]

    write_parquet_file(tmp_path / "sales", [sale("b")], SALES.schema)
    incremental_path = str(tmp_path / "added")
    cli.main(
        [
            *backfill_args,
            f"--missing-from={output_path}",
            f"--output={incremental_path}",
        ]
    )
    assert values(read_published(spark, incremental_path), "record_key") == ["b"]
    with pytest.raises(SystemExit, match="orders"):
        cli.main(
            ["backfill", f"orders={tmp_path / 'sales'}", f"--output={output_path}"]
        )


def test_backfill_recovers_late_events_from_archived_topic_without_duplicates(
    spark, tmp_path, locations
):
    def ingest(*payloads):
        write_parquet_file(
            tmp_path / SALES.topic, make_message_rows(payloads), MESSAGE_SCHEMA
        )
        source_args = [f"--topic-folder={tmp_path}", "--feed=feedloom:SALES"]
        cli.main(
            [
                "ingest",
                *locations,
                *source_args,
                "--trigger=drain",
                "--state-partitions=1",
            ]
        )

    unified_path = str(tmp_path / "output")
    backfill_path = str(tmp_path / "added")
    backfill_args = [
        "backfill",
        "--raw",
        f"sales={tmp_path / SALES.topic}",
        f"--missing-from={unified_path}",
    ]
    ingest(sale("early", 60))
    ingest(sale("late", 0), sale("resent", 0), "oops")
    for _ in range(2):
        cli.main([*backfill_args, f"--output={backfill_path}"])
        assert values(read_published(spark, backfill_path), "record_key") == [
            "late",
            "resent",
        ]
    ingest(sale("resent", 61))
    assert values(
        read_with_top_up(spark, unified_path, backfill_path), "record_key"
    ) == ["early", "late", "resent"]


def test_log_level_defaults_to_info_unless_overridden(capsys):
    for args, level in ((["--log-level=error"], logging.ERROR), ([], logging.INFO)):
        cli.main([*args, "list"])
        assert logging.getLogger("feedloom").level == level


def test_config_precedence_is_cli_then_environment_then_defaults(
    monkeypatch, locations
):
    monkeypatch.setenv("FEEDLOOM_SERVERS", "broker.example:9092")
    monkeypatch.setenv("FEEDLOOM_LATENESS_MINUTES", "30")
    monkeypatch.setenv("FEEDLOOM_NAME", "from the environment")
    args = ["ingest", *locations, "--name=nightly", "--reader-option=minPartitions=a=b"]
    job = cli.ingest_job(cli.parse_arguments(args))
    assert (job.options.name, job.options.trigger) == ("nightly", "1 minute")
    assert job.lateness == timedelta(minutes=30)
    assert job.max_clock_lead is None
    assert job.poll_interval == timedelta(seconds=60)
    assert job.topics.reader_options(WEB)["minPartitions"] == "a=b"
    assert (
        job.topics.reader_options(SALES)["kafka.bootstrap.servers"]
        == "broker.example:9092"
    )


@pytest.mark.parametrize(
    "mistake", [[], ["--servers=a", "--topic-folder=b"], ["--servers=a", "--topic=web"]]
)
def test_ingest_rejects_invalid_arguments(locations, mistake):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["ingest", *locations, *mistake])


def test_run_writes_job_result(spark, odd_dir, tmp_path):
    cli.main(["run", "sales_clean", odd_dir, f"--output={tmp_path / 'sales'}"])
    output_df = spark.read.parquet(str(tmp_path / "sales"))
    assert values(output_df, "record_id") == values(
        PLANS["sales_clean"](spark, odd_dir), "record_id"
    )


def test_list_prints_one_line_summary_per_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)


def test_describe_prints_detailed_description_for_every_job(capsys):
    for name in PLANS:
        cli.main(["describe", name])
        assert "\n\n" in capsys.readouterr().out, name

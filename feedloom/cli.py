"""Command-line interface for streaming ingestion, table maintenance and built-in jobs.

The log level and every single-value `ingest` option can also be set with a `FEEDLOOM_<OPTION>`
environment variable. The master and other Spark settings come from `spark-submit`.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession

from feedloom.batch.backfill import (
    backfill,
    recover_dead_letters,
    top_up,
    top_up_from_topics,
)
from feedloom.batch.upkeep import TARGET_FILE_BYTES, compact, deduplicate_stored
from feedloom.feeds import FEEDS, WATERMARK_DELAY
from feedloom.operators.parsing import parse_well_formed
from feedloom.plans.catalog import PLANS
from feedloom.sources.topics import KafkaTopicSource, FileTopicSource
from feedloom.storage.files import Location, join
from feedloom.storage.parquet import resolve_table_folder, read_table
from feedloom.streaming.dead_letters import read_dead_letters
from feedloom.streaming.ingest import IngestJob, run_ingest
from feedloom.streaming.progress import POLL_INTERVAL
from feedloom.streaming.queries import DRAIN, EVERY_MINUTE, StreamOptions

_MEGABYTE = 1 << 20
_NAMED_OBJECT = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the process arguments."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedloom").setLevel(options.log_level)
    options.command(options)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse `argv` and return the options, with the subcommand handler in `command`."""
    parser = argparse.ArgumentParser(prog="feedloom", description=__doc__)
    parser.add_argument(
        "--log-level",
        type=str.upper,
        choices=("DEBUG", "INFO", "WARNING", "ERROR"),
        default=os.environ.get("FEEDLOOM_LOG_LEVEL", "INFO"),
    )
    subparsers = parser.add_subparsers(required=True)
    _add_ingest_options(
        subparsers.add_parser("ingest", help="stream the feeds into one table")
    )
    _add_table_commands(subparsers.add_parser)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job over a data folder"
    )
    run_parser.add_argument(
        "job", choices=PLANS, metavar="job", help="a name that `list` shows"
    )
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="a new Parquet folder for the result, instead of a preview"
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list
    )

    describe_parser = subparsers.add_parser(
        "describe", help="tell what a ready-made job does and why"
    )
    describe_parser.add_argument(
        "job", choices=PLANS, metavar="job", help="a name that `list` shows"
    )
    describe_parser.set_defaults(command=_describe)

    options = parser.parse_args(argv)
    if options.command is _ingest and bool(options.servers) == bool(
        options.topic_folder
    ):
        parser.error("ingest needs either --servers or --topic-folder")
    return options


def ingest_job(options: argparse.Namespace) -> IngestJob:
    """Build an `IngestJob` from the parsed `ingest` options."""
    reader_options = dict(options.reader_option)
    topic_names = dict(options.topic)
    feeds = options.feed or FEEDS
    if options.servers:
        topic_source = KafkaTopicSource(options.servers, reader_options, topic_names)
    else:
        topic_paths = {
            feed.source: join(
                options.topic_folder, topic_names.get(feed.source, feed.topic)
            )
            for feed in feeds
        }
        topic_source = FileTopicSource(topic_paths, reader_options)
    return IngestJob(
        topics=topic_source,
        output=options.output,
        dead_letters=options.dead_letters,
        options=StreamOptions(
            options.checkpoints, options.trigger, options.name, options.state_partitions
        ),
        feeds=feeds,
        lateness=options.lateness_minutes,
        max_clock_lead=options.clock_lead_minutes,
        model=options.model,
        endpoint=options.scorer,
        metrics=options.metrics,
        poll_interval=options.poll_seconds,
    )


def _add_ingest_options(parser: argparse.ArgumentParser) -> None:
    def add_option(
        flag: str, help_text: str, required: bool = False, **kwargs: Any
    ) -> None:
        env_var = "FEEDLOOM_" + flag.removeprefix("--").replace("-", "_").upper()
        if env_value := os.environ.get(env_var):
            kwargs["default"], required = env_value, False
        parser.add_argument(flag, help=help_text, required=required, **kwargs)

    def add_repeatable_option(flag: str, help_text: str, **kwargs: Any) -> None:
        parser.add_argument(flag, help=help_text, action="append", default=[], **kwargs)

    add_option("--servers", "Kafka bootstrap servers")
    add_option(
        "--topic-folder",
        "instead of a broker: a folder with one Parquet folder per topic",
    )
    add_option("--output", "the unified table", required=True)
    add_option(
        "--checkpoints", "the folder for the streams' checkpoints", required=True
    )
    add_option("--dead-letters", "the folder for unreadable messages", required=True)
    add_option(
        "--trigger", f"the time between batches, or `{DRAIN}`", default=EVERY_MINUTE
    )
    add_option(
        "--lateness-minutes",
        "the lateness limit",
        type=_parse_minutes,
        default=WATERMARK_DELAY,
    )
    add_option(
        "--clock-lead-minutes",
        "how far a fast clock may move the watermark",
        type=_parse_minutes,
    )
    add_option(
        "--state-partitions",
        "the tasks that share the state, fixed at first start",
        type=int,
    )
    add_option("--model", "the location of a saved model")
    add_option(
        "--scorer", "an external scorer, used unless there is a model", **_NAMED_OBJECT
    )
    add_option("--metrics", "the folder for the progress of every batch")
    add_option(
        "--poll-seconds",
        "how often progress is written",
        type=_parse_seconds,
        default=POLL_INTERVAL,
    )
    add_option(
        "--name", "the name of the application and its streams", default="feedloom"
    )
    add_repeatable_option(
        "--reader-option",
        "an option for the reader",
        type=_parse_key_value,
        metavar="KEY=VALUE",
    )
    add_repeatable_option(
        "--topic",
        "another topic name for a source",
        type=_parse_key_value,
        metavar="SOURCE=TOPIC",
    )
    _add_feed_option(parser)
    parser.set_defaults(command=_ingest)


def _add_table_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    def add_command(
        name: str, help_text: str, handler: Callable[..., None]
    ) -> argparse.ArgumentParser:
        parser = add_parser(name, help=help_text)
        parser.add_argument("--output", required=True, help="the table to publish")
        parser.set_defaults(command=handler)
        return parser

    backfill_parser = add_command(
        "backfill", "build the unified table from stored records", _backfill
    )
    recover_parser = add_command(
        "recover", "repair dead letters into the events still missing", _recover
    )
    dedup_parser = add_command(
        "deduplicate", "keep the latest stored event of each key", _deduplicate
    )
    compact_parser = add_command(
        "compact", "rewrite stored events into large files", _compact
    )

    for parser in (recover_parser, dedup_parser, compact_parser):
        parser.add_argument("events", help="the unified table")
    for parser in (backfill_parser, recover_parser, dedup_parser):
        _add_feed_option(parser)
    backfill_parser.add_argument(
        "records", nargs="+", type=_parse_key_value, metavar="SOURCE=FOLDER"
    )
    backfill_parser.add_argument(
        "--raw", action="store_true", help="the folders are archived topics"
    )
    backfill_parser.add_argument(
        "--missing-from", metavar="EVENTS", help="only what this table lacks"
    )
    recover_parser.add_argument(
        "dead_letters", help="the folder of unreadable messages"
    )
    compact_parser.add_argument(
        "--file-megabytes", type=int, default=TARGET_FILE_BYTES // _MEGABYTE
    )


def _add_feed_option(parser: argparse.ArgumentParser) -> None:
    help_text = "a feed to work on, instead of web, sales and social"
    parser.add_argument(
        "--feed", help=help_text, action="append", default=[], **_NAMED_OBJECT
    )


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no `=`")
    return key, value


def _ingest(options: argparse.Namespace) -> None:
    run_ingest(_get_spark_session(options.name), ingest_job(options))


def _backfill(options: argparse.Namespace) -> None:
    feeds = {feed.source: feed for feed in options.feed or FEEDS}
    if unknown_sources := dict(options.records).keys() - feeds.keys():
        raise SystemExit(f"there is no feed for the sources {sorted(unknown_sources)}")
    spark = _get_spark_session("backfill")
    records = {
        feeds[source]: read_table(spark, path) for source, path in options.records
    }
    if options.missing_from:
        add_missing = top_up_from_topics if options.raw else top_up
        add_missing(records, read_table(spark, options.missing_from), options.output)
    elif options.raw:
        parsed = {
            feed: parse_well_formed(topic_df, feed)
            for feed, topic_df in records.items()
        }
        backfill(parsed, options.output)
    else:
        backfill(records, options.output)


def _recover(options: argparse.Namespace) -> None:
    spark = _get_spark_session("recover")
    feeds = options.feed or FEEDS
    dead_letters = read_dead_letters(spark, options.dead_letters, feeds)
    recover_dead_letters(
        dead_letters, read_table(spark, options.events), options.output, feeds
    )


def _deduplicate(options: argparse.Namespace) -> None:
    events = read_table(_get_spark_session("deduplicate"), options.events)
    deduplicate_stored(events, options.output, options.feed or FEEDS)


def _compact(options: argparse.Namespace) -> None:
    spark = _get_spark_session("compact")
    stored_bytes = Location(spark, resolve_table_folder(spark, options.events)).size()
    file_bytes = options.file_megabytes * _MEGABYTE
    compact(read_table(spark, options.events), options.output, stored_bytes, file_bytes)


def _run(options: argparse.Namespace) -> None:
    result = PLANS[options.job](_get_spark_session(options.job), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    width = max(map(len, PLANS))
    for name, plan in PLANS.items():
        print(f"{name:{width}}  {inspect.getdoc(plan).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    print(inspect.getdoc(PLANS[options.job]))


def _get_spark_session(app_name: str) -> SparkSession:
    return SparkSession.builder.appName(app_name).getOrCreate()

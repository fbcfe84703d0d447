"""Jobs that parse raw messages into typed records and dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.batch.quarantine import replay_dead_letters
from feedloom.feeds import SALES, SOCIAL, WEB, Feed
from feedloom.operators.parsing import dead_letters, split_leniently, parse_well_formed
from feedloom.reports.messages import (
    dead_letter_rates,
    reconcile,
    schema_drift,
    trace_message_outcomes,
)
from feedloom.sources.tables import Tables
from feedloom.storage.workspace import new_temp_path


def web_topic_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed web messages into typed rows with their partitions and offsets.

    Rows are not cleaned or deduplicated, so they show what producers actually sent.
    """
    return _typed(Tables(spark, data_dir), WEB)


def sales_topic_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed sales messages into typed rows with their partitions and offsets.

    A message with a quoted price or quantity is malformed. Rows are not cleaned or deduplicated.
    """
    return _typed(Tables(spark, data_dir), SALES)


def social_topic_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed social messages into typed rows with their partitions and offsets.

    Escape sequences are decoded; text is otherwise unchanged. `source` is the post's social network.
    """
    return _typed(Tables(spark, data_dir), SOCIAL)


def sales_lenient_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sales messages permissively, treating only empty messages as dead letters.

    Intended for consumers that accept partial records. `route` distinguishes parsed records from
    dead letters. Text that is not a JSON object passes through as a row of nulls.
    """
    return split_leniently(Tables(spark, data_dir).topic(SALES), SALES).drop(
        "broker_ts"
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sales dead letters after unwrapping payloads and unquoting numbers.

    Recovered records and messages that still fail to parse are published to separate directories.
    Returns one row per dead letter, with a `recovered` flag and its fields if it was recovered.
    """
    malformed = dead_letters(Tables(spark, data_dir).topic(SALES), SALES)
    replayed = replay_dead_letters(malformed, SALES, new_temp_path(spark, "replayed"))
    return replayed.select("partition_id", "msg_offset", "recovered", *SALES.fields)


def dead_letter_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters per source, hour and reason, to detect broken producer releases.

    Hours are based on broker arrival time, in UTC. `dead_share` is the fraction of the hour's
    messages that failed to parse.
    """
    return dead_letter_rates(Tables(spark, data_dir).all_topics())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and value types that producers send with the declared schemas.

    The parser silently ignores unknown fields. This lists each top-level field and JSON type per
    source with its count and first and last arrival times; `in_schema` is false for unknown fields.
    """
    return schema_drift(Tables(spark, data_dir).all_topics())


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message counts per source and day: dead-lettered, incomplete, duplicate or kept.

    For each key, the last complete message to reach the broker across all days counts as kept. The
    job fails if the four categories don't sum to a day's message count.
    """
    return reconcile(Tables(spark, data_dir).all_topics())


def sales_message_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each sales message's cleaning outcome, including which message supersedes a duplicate.

    Explains why a sale is missing or differs from what its producer sent. Returns one row per
    message, with the partition and offset of the message kept for its transaction.
    """
    return trace_message_outcomes(Tables(spark, data_dir).topic(SALES), SALES)


def _typed(tables: Tables, feed: Feed) -> DataFrame:
    return parse_well_formed(tables.topic(feed), feed).drop("broker_ts")

"""Build the unified table from stored feeds, or backfill records that the stream missed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.feeds import BROKER_ORDER, FEEDS, Feed
from feedloom.operators.cleaning import clean
from feedloom.operators.envelope import FramesByFeed, union_all, wrap_in_envelope
from feedloom.operators.parsing import parse_well_formed
from feedloom.operators.repair import recovered_records
from feedloom.storage.parquet import publish, read_table

_RECORD_KEY_COLUMNS = ["source", "record_key"]


def backfill(records: FramesByFeed, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Clean each feed's records, wrap them in the envelope and publish them partitioned by source.

    `keep` lists extra columns to store alongside the envelope. Returns the published table.
    """
    return publish(_build_events(records, keep), table, ["source"])


def top_up(
    records: FramesByFeed, unified: DataFrame, table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Backfill only the records whose key is missing from the `unified` table.

    This adds late records and recovered dead letters. The stream must be the unified table's only
    writer, so they go to a separate table that `read_with_top_up` unions with it. The job is
    idempotent: a rerun replaces the previous output with the same events.
    """
    events = _build_events(records, keep)
    missing_df = events.join(
        unified.select(_RECORD_KEY_COLUMNS), _RECORD_KEY_COLUMNS, "left_anti"
    ).select(events.columns)
    return publish(missing_df, table, ["source"])


def top_up_from_topics(
    messages: FramesByFeed, unified: DataFrame, table: str
) -> DataFrame:
    """Run `top_up` on archived raw messages, e.g. to restore records dropped as late.

    Keeps the latest valid message per key, along with its broker timestamp, partition and offset.
    """
    records = {
        feed: parse_well_formed(topic_df, feed) for feed, topic_df in messages.items()
    }
    return top_up(records, unified, table, keep=BROKER_ORDER)


def read_with_top_up(spark: SparkSession, unified: str, top_up_table: str) -> DataFrame:
    """Union the unified table with its top-up table, skipping top-up keys it already contains."""
    unified_df = read_table(spark, unified)
    top_up_df = read_table(spark, top_up_table).join(
        unified_df.select(_RECORD_KEY_COLUMNS), _RECORD_KEY_COLUMNS, "left_anti"
    )
    return union_all([unified_df, top_up_df]).select(unified_df.columns)


def recover_dead_letters(
    dead_letters: DataFrame,
    unified: DataFrame,
    table: str,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Repair dead letters and run `top_up` on the recovered records."""
    return top_up(
        {feed: recovered_records(dead_letters, feed) for feed in feeds}, unified, table
    )


def _build_events(records: FramesByFeed, keep: Sequence[str] = ()) -> DataFrame:
    return union_all(
        wrap_in_envelope(clean(df, feed), feed, keep) for feed, df in records.items()
    )

"""Jobs that clean the landed tables and report on dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.batch.merge import merge_records
from feedloom.batch.quarantine import quarantine_incomplete
from feedloom.feeds import SALES, SOCIAL, WEB, Feed
from feedloom.operators.cleaning import clean
from feedloom.operators.parsing import parse_well_formed
from feedloom.reports.quality import (
    duplicate_conflicts,
    field_profile,
    sessionless_collisions,
)
from feedloom.sources.tables import Tables
from feedloom.storage.workspace import new_temp_path


def web_logs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the web logs, keeping the latest complete request per session and timestamp.

    Timestamp, IP address and URL are required. Requests without a session share one session key, so
    those with the same timestamp are deduplicated to one row. The method is uppercased and defaults
    to GET; a null status defaults to 0.
    """
    return _clean_landed(Tables(spark, data_dir), WEB)


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales, keeping the latest complete row per transaction and computing its amount.

    Timestamp and the transaction, user and product IDs are required. Deduplication orders by
    arrival time, so a correction is kept even if it has an earlier event time. A null price
    defaults to 0 and a null quantity to 1.
    """
    return _clean_landed(Tables(spark, data_dir), SALES)


def social_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean social posts, keeping the latest complete row per post.

    Timestamp, post ID, user and text are required. Leading and trailing spaces are trimmed from the
    text, but tabs and line breaks are not. The language is lowercased and defaults to English.
    """
    return _clean_landed(Tables(spark, data_dir), SOCIAL)


def sales_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned sales history, then upsert the sales topic into it.

    A message replaces the entire stored row unless that row arrived later. Nothing is deleted.
    Returns the merged table, with the `action` taken on each transaction.
    """
    tables = Tables(spark, data_dir)
    target_path = new_temp_path(spark, "sales")
    merge_records(tables.landed(SALES), SALES, target_path)
    return merge_records(
        parse_well_formed(tables.topic(SALES), SALES), SALES, target_path
    )


def incomplete_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete rows, reporting missing fields and whether a complete copy exists.

    Cleaning silently drops these rows; this job stores them in full, per source. If
    `has_complete_copy` is false, the record is lost unless its producer resends it.
    """
    landed = Tables(spark, data_dir).all_landed()
    return quarantine_incomplete(landed, new_temp_path(spark, "incomplete")).select(
        "source", "record_id", "arrived_at", "missing_fields", "has_complete_copy"
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and distinct values for every field of the raw feeds.

    Shows how much data cleaning will drop or fill with defaults. Counts are exact, and
    `first_null_record_id` identifies the earliest record with a null, for debugging.
    """
    return field_profile(Tables(spark, data_dir).all_landed())


def sales_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transactions, distinguishing identical retries from conflicting records.

    Returns each transaction that has multiple complete rows, with the number of distinct `versions`
    and the fields that differ between them.
    """
    return duplicate_conflicts(Tables(spark, data_dir).landed(SALES), SALES)


def null_session_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct sessionless requests that are deduplicated because they share a timestamp.

    Returns each affected timestamp with its counts of rows, distinct requests and IP addresses, and
    the row that cleaning keeps. Frequent collisions mean the web feed needs a more specific
    deduplication key.
    """
    return sessionless_collisions(Tables(spark, data_dir).landed(WEB))


def _clean_landed(tables: Tables, feed: Feed) -> DataFrame:
    return clean(tables.landed(feed), feed).select(
        "record_id", *feed.cleaned_fields, "arrived_at"
    )

"""Upsert a feed's cleaned records into a table, keeping the latest ingested version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from feedloom.feeds import Feed
from feedloom.operators.cleaning import ingest_order, get_latest_records, normalise
from feedloom.operators.dedup import keep_latest
from feedloom.storage.keyed import KeyedTable


def merge_records(
    records: DataFrame, feed: Feed, table: str, compact: bool = False
) -> DataFrame:
    """Clean landed rows or parsed messages and upsert them into the `KeyedTable` at `table`.

    An incoming record replaces the entire stored row unless that row arrived later, so merging the
    same records again leaves the values unchanged. Returns the table with an `action` column
    showing this merge's effect on each row: `inserted`, `updated` or `unchanged`.

    Each merge writes only the incoming records. Set `compact` periodically to rewrite the table
    and remove the merge-on-read overhead.
    """
    arrived_at = col(ingest_order(records, feed)[0]).alias("arrived_at")
    cleaned_df = normalise(get_latest_records(records, feed), feed).select(
        *feed.cleaned_fields, arrived_at
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        order_columns = ["arrived_at", "last_merge"]
        return keep_latest(
            df, feed.key, order_columns, first_merge=F.min("first_merge")
        )

    target = KeyedTable(
        records.sparkSession,
        table,
        _with_merge_versions(cleaned_df, 0).schema,
        deduplicate,
    )
    merge_version = target.version() + 1
    target.upsert(_with_merge_versions(cleaned_df, merge_version))
    if compact:
        target.compact()
    action = (
        when(col("first_merge") == merge_version, "inserted")
        .when(col("last_merge") == merge_version, "updated")
        .otherwise("unchanged")
    )
    return target.read().select(*cleaned_df.columns, action.alias("action"))


def _with_merge_versions(df: DataFrame, version: int) -> DataFrame:
    """Tag rows with their first and last merge versions, to avoid rewriting untouched files."""
    return df.withColumns({"first_merge": lit(version), "last_merge": lit(version)})

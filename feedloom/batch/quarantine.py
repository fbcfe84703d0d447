"""Quarantine records rejected during cleaning, and replay dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from feedloom.feeds import Feed
from feedloom.functions.records import (
    all_not_null,
    is_complete,
    missing_fields,
    record_key,
)
from feedloom.operators.envelope import FramesByFeed, union_feeds
from feedloom.operators.joins import join_group_aggregates
from feedloom.operators.repair import repair
from feedloom.storage.parquet import publish
from feedloom.storage.workspace import materialise

_RECORD_KEY_COLUMNS = ["record_key", "source"]


def quarantine_incomplete(landed_records: FramesByFeed, table: str) -> DataFrame:
    """Publish rows missing a required field, with all their columns, partitioned by source.

    `missing_fields` lists the null required fields, and `has_complete_copy` indicates whether a
    complete row exists with the same key. Returns the published table.
    """
    complete_keys = union_feeds(landed_records, _complete_keys).distinct()

    def match_complete_keys(keys: DataFrame) -> DataFrame:
        return keys.join(complete_keys, _RECORD_KEY_COLUMNS).withColumn(
            "has_complete_copy", lit(True)
        )

    rejected_df = materialise(
        union_feeds(landed_records, _incomplete_rows).distinct(), "rejected"
    )
    flagged_df = join_group_aggregates(
        rejected_df, _RECORD_KEY_COLUMNS, ["record_id"], refine=match_complete_keys
    )
    return publish(flagged_df.fillna({"has_complete_copy": False}), table, ["source"])


def replay_dead_letters(dead_letters: DataFrame, feed: Feed, table: str) -> DataFrame:
    """Repair dead letters and publish them partitioned by `route`.

    The `recovered` partition holds typed records ready for cleaning; `quarantined` holds messages
    that still fail to parse. Both retain the raw payload. Returns the published table.
    """
    route = when(col("recovered"), "recovered").otherwise("quarantined")
    return publish(
        repair(dead_letters, feed).withColumn("route", route), table, ["route"]
    )


def _complete_keys(rows: DataFrame, feed: Feed) -> DataFrame:
    return rows.filter(is_complete(feed)).select(record_key(feed).alias("record_key"))


def _incomplete_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    has_key = all_not_null(name for name in feed.key if name in feed.required)
    return rows.filter(~is_complete(feed)).withColumns(
        {
            "missing_fields": missing_fields(feed),
            "record_key": when(has_key, record_key(feed)),
        }
    )

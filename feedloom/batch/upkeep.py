"""Maintenance jobs for the unified table: deduplication and small-file compaction.

Both jobs accept either the ingest job's output, which has a `record_key`, or an archive of it,
which has an `event_id` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from feedloom.feeds import FEEDS, Feed
from feedloom.functions.clock import utc_date
from feedloom.functions.measures import total_bytes
from feedloom.functions.records import record_key
from feedloom.operators.dedup import keep_latest
from feedloom.operators.joins import broadcast_if_small
from feedloom.operators.parsing import read_json
from feedloom.operators.running import Series, running_sum
from feedloom.storage.parquet import publish
from feedloom.storage.workspace import materialise

TARGET_FILE_BYTES = 256 << 20

_PARTITION_COLUMNS = ("source", "ingest_date")

# Size of an event excluding its payload: one ID and two timestamps.
_ENVELOPE_BYTES = 24


class RewriteMismatchError(RuntimeError):
    """Raised when a rewritten table does not contain the same events as its input."""


def deduplicate_stored(
    events: DataFrame, table: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Publish the latest ingested event per record key, with its occurrence count in `copies`.

    The stream evicts keys from state after the watermark delay, so later duplicates are written.
    For archives, keys are parsed from the payload; events with an unparseable key are always kept.
    """
    if "record_key" in events.columns:
        deduped_df = keep_latest(
            events, ["record_key", "source"], ["ingest_ts"], copies=count("*")
        )
        return publish(deduped_df, table, ["source"])

    keyed_df = _with_payload_key(events, feeds)
    # Put each null-key event in its own group, which also avoids skew on the null key.
    salted_df = keyed_df.withColumn(
        "_alone", when(col("_key").isNull(), col("event_id"))
    )
    dedup_columns = ["_key", "_alone", "source"]
    deduped_df = keep_latest(
        salted_df, dedup_columns, ["ingest_ts", "event_id"], copies=count("*")
    )
    return publish(deduped_df.drop("_key", "_alone"), table, ["source"])


def compact(
    events: DataFrame,
    table: str,
    stored_bytes: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact `events` into large files partitioned by source and ingest date.

    A partition's file count is proportional to its share of `stored_bytes`, the input size on disk.
    Each file is written by its own task and sorted by event time. The table is published only if
    every partition's manifest and checksum match the input. Returns the new table's manifest.
    """
    dated_df = events.withColumn("ingest_date", utc_date("ingest_ts"))
    expected_manifest = materialise(manifest(dated_df), "manifest")

    def validate_rewrite(rewritten_df: DataFrame) -> None:
        manifests = expected_manifest.unionByName(manifest(rewritten_df))
        mismatch = (
            manifests.groupBy(*manifests.columns)
            .count()
            .filter(col("count") != 2)
            .first()
        )
        if mismatch:
            raise RewriteMismatchError(
                f"{mismatch.source} differs on {mismatch.ingest_date}"
            )

    repartitioned_df = _one_task_per_file(
        dated_df, expected_manifest, stored_bytes / file_bytes
    )
    publish(
        repartitioned_df.sortWithinPartitions(*_PARTITION_COLUMNS, "timestamp"),
        table,
        _PARTITION_COLUMNS,
        validate_rewrite,
    )
    return expected_manifest


def manifest(events: DataFrame) -> DataFrame:
    """Compute sizes, min/max values and an order-independent checksum per source and `ingest_date`."""
    id_column = _get_id_column(events)
    return events.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("events"),
        total_bytes("payload_json").alias("payload_bytes"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.min(id_column).alias(f"min_{id_column}"),
        F.max(id_column).alias(f"max_{id_column}"),
        bit_xor(xxhash64(*events.columns)).alias("checksum"),
    )


def _get_id_column(events: DataFrame) -> str:
    return "event_id" if "event_id" in events.columns else "record_key"


def _one_task_per_file(
    events: DataFrame, partition_stats: DataFrame, target_file_count: float
) -> DataFrame:
    partition_bytes = col("payload_bytes") + col("events") * _ENVELOPE_BYTES
    table_bytes, partition_count = partition_stats.agg(
        F.sum(partition_bytes), count("*")
    ).first()
    if partition_count == 0:
        return events
    file_count = greatest(
        F.round(partition_bytes * (target_file_count / table_bytes)).cast("int"), lit(1)
    )
    file_counts_df = partition_stats.select(
        *_PARTITION_COLUMNS,
        struct(*_PARTITION_COLUMNS).alias("_place"),
        file_count.alias("_files"),
    )
    file_offsets_df = running_sum(
        file_counts_df,
        Series("_place", col("source")),
        include_own=False,
        _first_file="_files",
    )
    row_hash = xxhash64(_get_id_column(events), "ingest_ts")
    file_index = col("_first_file") + pmod(row_hash, col("_files"))
    return (
        events.join(
            broadcast_if_small(file_offsets_df.drop("_place")), list(_PARTITION_COLUMNS)
        )
        .repartitionById(
            file_counts_df.agg(F.sum("_files")).first()[0], file_index.cast("int")
        )
        .select(*events.columns)
    )


def _with_payload_key(events: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    key_fields = sorted(
        {name for feed in feeds for name in feed.key if name != feed.event_time}
    )
    key_schema = StructType([StructField(name, StringType()) for name in key_fields])

    def build_key(feed: Feed) -> Column:
        parts = {name: col("record.fields")[name] for name in key_fields}
        # The payload timestamp is truncated to milliseconds; the envelope's has full precision.
        parts[feed.event_time] = col("timestamp")
        return when(col("source") == feed.source, record_key(feed, parts))

    key = when(col("record.reason").isNull(), coalesce(*map(build_key, feeds)))
    return read_json(events, "payload_json", key_schema).select(
        *events.columns, key.alias("_key")
    )

"""Read and maintain the unified table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from feedloom.batch.upkeep import TARGET_FILE_BYTES, compact, deduplicate_stored
from feedloom.feeds import SALES
from feedloom.operators.envelope import unwrap_envelope
from feedloom.sources.tables import Tables
from feedloom.storage.workspace import new_temp_path


def stored_sales_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales in the unified table, with their payloads parsed into typed columns.

    Every stored sale produces a row. If its payload is corrupt, `readable` is false and the fields
    are null.
    """
    fields = [field for field in SALES.schema if field.name != SALES.event_time]
    return unwrap_envelope(
        Tables(spark, data_dir).read("stored_events"),
        SALES.source,
        StructType(fields).add("amount", DoubleType()),
        keep=["event_id", "timestamp", "ingest_ts"],
    )


def stored_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the unified table without duplicates that arrived after streaming state expired.

    The latest ingested event per key is kept, with the key's row count in `copies`. Events with no
    key in their payload are never dropped.
    """
    events = Tables(spark, data_dir).read("stored_events")
    return deduplicate_stored(events, new_temp_path(spark, "deduplicated"))


def stored_events_compaction(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the unified table into large files per source and day, and return its manifest.

    Streaming writes small files every minute. The output is validated against the input before it
    is published. The manifest lists each partition's event count, bytes, and time and id ranges.
    """
    tables = Tables(spark, data_dir)
    events = tables.read("stored_events")
    stored_bytes = tables.size("stored_events")
    manifest = compact(
        events, new_temp_path(spark, "compacted"), stored_bytes, file_bytes
    )
    return manifest.drop("checksum")

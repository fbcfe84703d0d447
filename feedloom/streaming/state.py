"""Inspect the ingest job's deduplication state to measure its size and diagnose growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, timestamp_micros

from feedloom.storage.files import Location, join
from feedloom.streaming.ingest import EVENTS_STREAM

_KEY_SCHEMA = (
    "source string, record_key string, expires_at timestamp, state_partition int"
)


def remembered_keys(spark: SparkSession, checkpoint_root: str) -> DataFrame:
    """Return the state store's keys and their `expires_at` as of the last committed batch.

    A key is evicted once the watermark reaches its expiry. Safe to call while the job is running.
    """
    checkpoint_path = join(checkpoint_root, EVENTS_STREAM)
    commits_dir = Location(spark, join(checkpoint_path, "commits"))
    if not (commits_dir.exists() and commits_dir.children()):
        return spark.createDataFrame([], _KEY_SCHEMA)
    state_df = spark.read.format("statestore").load(checkpoint_path)
    return state_df.select(
        "key.source",
        "key.record_key",
        timestamp_micros("value.expiresAtMicros").alias("expires_at"),
        col("partition_id").alias("state_partition"),
    )


def state_summary(state_df: DataFrame) -> DataFrame:
    """Summarise `read_dedup_state` per source: key count and size, partition skew and expiry range.

    A wide expiry range means the source is ahead of the others or its clocks run fast.
    """
    partition_stats = state_df.groupBy("source", "state_partition").agg(
        count("*").alias("keys"),
        F.sum(octet_length("record_key")).alias("key_bytes"),
        F.min("expires_at").alias("first_expiry"),
        F.max("expires_at").alias("last_expiry"),
    )
    return partition_stats.groupBy("source").agg(
        F.sum("keys").alias("remembered_keys"),
        F.sum("key_bytes").alias("key_bytes"),
        F.max("keys").alias("fullest_partition_keys"),
        F.min("first_expiry").alias("first_expiry"),
        F.max("last_expiry").alias("last_expiry"),
    )

"""Shared helpers for streaming plans: drain stored tables and split them into delivery batches."""

from __future__ import annotations

import math
from datetime import datetime
from posixpath import basename

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from feedloom.functions.clock import utc_date
from feedloom.sources.tables import TOPIC_TABLES, Tables
from feedloom.storage.files import join
from feedloom.storage.workspace import new_temp_path
from feedloom.streaming.ingest import IngestJob
from feedloom.streaming.queries import DRAIN, StreamOptions

BEFORE_STOP, AFTER_STOP = "1", "2"

# Input size limits per state partition. Below the minimum, the overhead of writing state files in
# every batch isn't worthwhile. Above the maximum, the partition's single task would take too long.
_MIN_BYTES_PER_PARTITION = 1 << 20
_MAX_BYTES_PER_PARTITION = 1 << 30


def build_drain_options(
    tables: Tables, job_dir: str, *table_names: str
) -> StreamOptions:
    """Build stream options for a job in `job_dir` that drains the given tables and stops."""
    input_bytes = tables.size(*table_names)
    shuffle_partitions = int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = math.ceil(input_bytes / _MIN_BYTES_PER_PARTITION)
    min_partitions = math.ceil(input_bytes / _MAX_BYTES_PER_PARTITION)
    return StreamOptions(
        checkpoints=join(job_dir, "checkpoints"),
        trigger=DRAIN,
        name=basename(job_dir),
        state_partitions=max(
            1, min_partitions, min(shuffle_partitions, max_partitions)
        ),
    )


def build_backlog_ingest_job(tables: Tables) -> IngestJob:
    """Build the main ingest job, configured to drain the stored topics into a new directory."""
    job_dir = new_temp_path(tables.spark, "ingest")
    return IngestJob(
        topics=tables.topic_streams(),
        output=join(job_dir, "events"),
        dead_letters=join(job_dir, "dead_letters"),
        options=build_drain_options(tables, job_dir, *TOPIC_TABLES.values()),
    )


def delivery_by_day(arrival_column: str) -> Column:
    """Return the UTC date of `arrival_column` as the delivery label."""
    return utc_date(arrival_column).cast("string")


def delivery_by_cutoff(arrival_column: str, cutoff: datetime) -> Column:
    """Return the delivery label: `BEFORE_STOP` for arrivals before `cutoff`, else `AFTER_STOP`."""
    return when(col(arrival_column) < cutoff, BEFORE_STOP).otherwise(AFTER_STOP)

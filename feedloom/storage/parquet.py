"""Readers and idempotent writers for plain Parquet folders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from feedloom.storage.files import Location, join
from feedloom.storage.journal import Journal


def read_output(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a job's output with its write schema. The result is empty before the first write."""
    folders = [folder] if Location(spark, folder).exists() else []
    df = spark.read.schema(schema).parquet(*folders).select(*schema.fieldNames())
    # Partition paths don't distinguish an empty string from null, and `source` is never null.
    return df.fillna({"source": ""}) if "source" in partition_by else df


def append_new(
    df: DataFrame,
    folder: str,
    key: Sequence[str],
    cluster_by: Sequence[str],
    num_buckets: int = 8,
) -> DataFrame:
    """Append the rows whose `key` (unique and non-null) isn't stored yet, and return the table.

    The table is partitioned and sorted by a hash of `cluster_by`, a subset of the key. Only
    partitions and row groups matching `df` are scanned. A table's `num_buckets` must not change.
    """
    spark, new_df = df.sparkSession, df.withColumn("cluster", xxhash64(*cluster_by))
    new_df = new_df.withColumn("bucket", pmod("cluster", num_buckets))
    if Location(spark, folder).exists():
        clusters = [
            cluster for (cluster,) in new_df.select("cluster").distinct().collect()
        ]
        partition_filter = col("bucket").isin(
            {cluster % num_buckets for cluster in clusters}
        )
        existing_df = read_output(spark, folder, new_df.schema).filter(partition_filter)
        existing_keys = existing_df.filter(col("cluster").isin(clusters)).select(*key)
        new_df = new_df.join(existing_keys, list(key), "left_anti").select(
            *new_df.columns
        )
    clustered_df = new_df.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "cluster"
    )
    clustered_df.write.mode("append").partitionBy("bucket").parquet(folder)
    return read_output(spark, folder, df.schema)


def publish(
    df: DataFrame,
    table_path: str,
    partition_by: Sequence[str] = (),
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Atomically replace a table's contents with `df`, and return the stored table.

    The data is written to a new Parquet folder under `table_path`, and committed once `check` has
    run on the stored rows without raising. Readers see the previous version until then.
    Earlier versions are not deleted.
    """
    spark = df.sparkSession
    journal = Journal(spark, join(table_path, "_versions"))
    version = journal.latest()[0] + 1
    folder = f"v{version}-{uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(join(table_path, folder))
    stored_df = read_output(spark, join(table_path, folder), df.schema, partition_by)
    if check:
        check(stored_df)
    journal.add(
        version,
        {
            "folder": folder,
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
        },
    )
    return stored_df


def read_published(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current version of a table written by `publish`."""
    version, entry = Journal(spark, join(table_path, "_versions")).latest()
    if version == 0:
        raise FileNotFoundError(f"nothing has been published to {table_path}")
    schema = StructType.fromJson(entry["schema"])
    return read_output(
        spark, join(table_path, entry["folder"]), schema, entry["partition_by"]
    )


def resolve_table_folder(spark: SparkSession, table_path: str) -> str:
    """Return the current version's Parquet folder for a published table, else `table_path`."""
    version, entry = Journal(spark, join(table_path, "_versions")).latest()
    return join(table_path, entry["folder"]) if version else table_path


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a published table, the output of a stream, or a plain Parquet folder."""
    try:
        return read_published(spark, table_path)
    except FileNotFoundError:
        return spark.read.parquet(table_path)

"""Transformations shared by several operators, using only DataFrame functions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from feedloom.operators.joins import join_group_aggregates
from feedloom.operators.running import Series, running_sum
from feedloom.storage.files import join
from feedloom.storage.workspace import scratch_folder

Materialiser = Callable[[DataFrame], DataFrame]


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function that truncates lineage by writing to the shared scratch folder.

    The DataFrames it returns are valid only until the context exits.
    """
    with scratch_folder(spark) as folder:
        table_ids = count()

        def checkpoint(df: DataFrame) -> DataFrame:
            path = join(folder, str(next(table_ids)))
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal, passing it to the JVM in a single call regardless of its size."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names.

    Unpacking with a generator stops the optimizer from duplicating the expression at each use.
    """
    unpacked = inline(array(struct))
    return df.drop(*df.select(unpacked).columns).select("*", unpacked)


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Left-join `lookup`, which has one row per `join_key`. Hot keys are salted by `salt_col`."""
    return join_group_aggregates(
        df, [join_key], [salt_col], refine=lambda keys: keys.join(lookup, join_key)
    )


def with_position(
    df: DataFrame,
    key_cols: Sequence[str],
    by: Sequence[str] = (),
    first: Sequence[Column] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Add `position`: the count, or total `weight`, of the preceding rows in each `by` group.

    Rows are ordered by `first`, then by a hash of `key_cols[0]`, then by the unique key `key_cols`.
    The hash splits each group into evenly sized blocks, so no task sorts a whole group.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(key_cols[0])
    block = F.struct(
        *first, shiftright(key_hash, 64 - (4 * num_partitions).bit_length())
    )
    temp_cols = {
        "_order": F.struct(*first, key_hash, *key_cols),
        "_weight": lit(1) if weight is None else weight,
    }
    series = Series("_order", block, by)
    summed = running_sum(
        df.withColumns(temp_cols), series, include_own=False, position="_weight"
    )
    return summed.drop(*temp_cols)


def sample_per_label(
    df: DataFrame, label_counts: Mapping[str, int], max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` rows per `label`, selected by a hash of `doc_id`.

    `label_counts` maps each requested label to its row count. It lets the scan downsample each
    label to about twice the sample size before the shuffle.
    """
    fractions = {
        label: 2 * max_rows / row_count for label, row_count in label_counts.items()
    }
    fraction = try_element_at(
        nested_literal(fractions, "map<string, double>"), col("label").cast("string")
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id", lit("sample")), 11) / 2**53
    rank = row_number().over(
        Window.partitionBy("label").orderBy(sample_key, *df.columns)
    )
    ranked = df.filter(sample_key < fraction).withColumn("_rank", rank)
    return ranked.filter(col("_rank") <= max_rows).drop("_rank")

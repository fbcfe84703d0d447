"""Compute running sums and maxima without sorting a whole series in one task.

The series is partitioned into blocks. A window aggregate within each block is combined with the
aggregate of all preceding blocks, which a second window computes from one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, zeroifnull

_BLOCK_COLUMN = "_block"
_BLOCK_KEY_COLUMN = "_block_key"


@dataclass(frozen=True)
class Series:
    """The ordering and partitioning of a series.

    Attributes:
        order: The ordering column. It must be non-null and unique within the series.
        block: An expression that is non-decreasing in `order`, such as the date of a timestamp.
        by: Non-null grouping columns that identify a series.
    """

    order: str
    block: Column
    by: Sequence[str] = ()


def running_sum(
    df: DataFrame, series: Series, *, include_own: bool = True, **columns: str
) -> DataFrame:
    """Add a running sum for each `name=column`, or 0 where there are no values yet."""
    return _running_aggregate(
        df,
        series,
        include_own,
        columns,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def running_max(
    df: DataFrame, series: Series, *, include_own: bool = True, **columns: str
) -> DataFrame:
    """Add a running maximum for each `name=column`, or null where there are no values yet."""
    return _running_aggregate(df, series, include_own, columns, F.max, greatest)


def _running_aggregate(
    df: DataFrame,
    series: Series,
    include_own: bool,
    columns: dict[str, str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block_key = [*series.by, _BLOCK_COLUMN]
    start = Window.unboundedPreceding
    preceding_blocks_window = (
        Window.partitionBy(*series.by).orderBy(_BLOCK_COLUMN).rowsBetween(start, -1)
    )
    current_block_window = (
        Window.partitionBy(*block_key)
        .orderBy(series.order)
        .rowsBetween(start, 0 if include_own else -1)
    )
    with_block = df.withColumn(_BLOCK_COLUMN, series.block)
    prefix_aggregates = (
        with_block.groupBy(*block_key)
        .agg(*(aggregate(column).alias(name) for name, column in columns.items()))
        .withColumns(
            {name: aggregate(name).over(preceding_blocks_window) for name in columns}
        )
    )
    running_columns = {
        name: combine(col(name), aggregate(column).over(current_block_window))
        for name, column in columns.items()
    }
    # Joining on a struct keeps the optimizer from adding a null filter to one side only, which
    # would make it compute `df` twice instead of reusing its shuffle.
    join_key = struct(*block_key).alias(_BLOCK_KEY_COLUMN)
    joined = with_block.select("*", join_key).join(
        prefix_aggregates.select(join_key, *columns), _BLOCK_KEY_COLUMN
    )
    return joined.withColumns(running_columns).select(*df.columns, *columns)

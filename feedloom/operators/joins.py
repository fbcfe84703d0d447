"""Join helpers that handle skewed keys and lookup tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from feedloom.storage.workspace import materialise

# Lookups are a few fixed-width columns, so this many rows make a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_SALT_COLUMN = "_salt"


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialise `lookup` and apply the join hint chosen by `hint_by_size`."""
    return hint_by_size(materialise(lookup, "lookup"), max_rows)


def hint_by_size(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a materialised lookup and hint a broadcast join up to `max_rows`, else sort-merge."""
    return lookup.hint("broadcast" if lookup.count() <= max_rows else "merge")


def join_group_aggregates(
    df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    aggregates: Sequence[Column] = (),
    refine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each group's `aggregates` back to its rows, salting the join key to avoid skew.

    Rows are salted by a hash of the `spread_by` columns. Each group's summary is replicated only
    for the salts present in that group, so a hot key is spread over all tasks and a rare key is
    not replicated. `refine` may filter the summaries or add columns to them; unmatched rows,
    including those with a null key, get nulls.
    """
    # Use several salts per task, because hash partitioning would distribute fewer unevenly.
    num_salts = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(_SALT_COLUMN, pmod(xxhash64(*spread_by), lit(num_salts)))
    summaries = salted.groupBy(*key).agg(
        collect_set(_SALT_COLUMN).alias(_SALT_COLUMN), *aggregates
    )
    if refine:
        summaries = refine(summaries)
    salted_summaries = summaries.withColumn(_SALT_COLUMN, explode(_SALT_COLUMN))
    return salted.join(salted_summaries, [*key, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )

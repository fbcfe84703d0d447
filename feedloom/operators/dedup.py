"""Deduplicate batch and streaming DataFrames by key.

Both modes deduplicate map-side first, so only a few rows of a heavily skewed key reach the
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import BooleanType

from feedloom.feeds import WATERMARK_DELAY
from feedloom.functions.clock import to_interval_string

# The event-time column that a stream's watermark is defined on.
WATERMARK_COLUMN = "_event_clock"


def keep_latest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, with `aggregates` over all rows of that key.

    Nulls sort first. Ties are broken by the other columns from left to right, so the result never
    depends on input order or partitioning. Select the columns you need first: the row is shuffled
    as one struct, which Spark doesn't prune.
    """
    return _keep_one_per_key(F.max, df, key, order_by, aggregates)


def keep_earliest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `keep_latest`, but return the first row per key by `order_by`."""
    return _keep_one_per_key(F.min, df, key, order_by, aggregates)


def _keep_one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = [name for name in df.columns if name not in aggregates]
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *columns]) if name not in key
    ]
    aggregated = df.groupBy(*key).agg(
        agg_func(struct(*sort_columns)).alias("_kept"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(*key, "_kept.*", *aggregates).select(*columns, *aggregates)


def with_watermark(
    stream: DataFrame,
    event_time: Column | str = "timestamp",
    lateness: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Add `WATERMARK_COLUMN` and define an event-time watermark on it.

    A new stream's watermark is the epoch, so Spark would drop timestamps at or before the epoch as
    late before seeing any event. The added column clamps them to just after the epoch.
    """
    clamped_time = greatest(event_time, timestamp_micros(lit(1)))
    return stream.withColumn(WATERMARK_COLUMN, clamped_time).withWatermark(
        WATERMARK_COLUMN, to_interval_string(lateness)
    )


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop late rows and duplicate keys from a stream returned by `with_watermark`.

    A key stays in state until the watermark passes the emitted row's event time plus the watermark
    delay. Which duplicate within a micro-batch is emitted is unspecified.
    """
    # Map-side deduplication keeps the latest row: if that one is late, all its duplicates are too.
    pre_deduplicated = deduplicate_within_batches(
        stream, key, [-unix_micros(WATERMARK_COLUMN)]
    )
    return pre_deduplicated.dropDuplicatesWithinWatermark(list(key)).drop(
        WATERMARK_COLUMN
    )


def deduplicate_within_batches(
    stream: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by `order_by` within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step and would send every duplicate of a hot key to
    one task. Only the key and ordering columns are serialised to Python.
    """

    @arrow_udf(BooleanType())
    def is_first_per_key(keys: pa.Array, sort_values: pa.Array) -> pa.Array:
        sort_keys = [(field.name, "ascending") for field in sort_values.type]
        sorted_indices = pc.sort_indices(
            pa.RecordBatch.from_struct_array(sort_values), sort_keys
        )
        sorted_rows = pa.Table.from_struct_array(
            keys.take(sorted_indices)
        ).append_column("_row", sorted_indices)
        first_rows = sorted_rows.group_by(list(key), use_threads=False).aggregate(
            [("_row", "first")]
        )
        keep_mask = np.zeros(len(keys), dtype=bool)
        keep_mask[first_rows["_row_first"].to_numpy()] = True
        return pa.array(keep_mask)

    is_first_udf = is_first_per_key.asNondeterministic()
    return stream.filter(is_first_udf(struct(*key), struct(*order_by)))

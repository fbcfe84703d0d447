"""Partial aggregation within each partition, without a shuffle or streaming state."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def aggregate_within_partitions(
    df: DataFrame, key: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate each partition by `key`. Each `column=function` names "sum", "min" or "max"."""
    columns = [*key, *aggregates]
    arrow_columns = [
        *key,
        *(f"{column}_{function}" for column, function in aggregates.items()),
    ]

    def aggregate_table(table: pa.Table) -> pa.Table:
        aggregated = table.group_by(list(key), use_threads=False).aggregate(
            list(aggregates.items())
        )
        return aggregated.select(arrow_columns).rename_columns(columns)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        subtotals: list[pa.Table] = []
        for batch in batches:
            subtotals = [
                aggregate_table(
                    pa.concat_tables([*subtotals, aggregate_table(pa.table(batch))])
                )
            ]
        for subtotal in subtotals:
            yield from subtotal.to_batches()

    projected = df.select(*columns)
    return projected.mapInArrow(aggregate_partition, projected.schema.toNullable())

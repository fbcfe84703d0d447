"""Apply Python functions to a DataFrame's `text` column in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedloom.llm.relational import with_struct_fields

# One sequence per result column, with a value for each text.
Columns = Sequence[Any]
BatchProcessor = Callable[[list[bytes]], Columns]

_SLICE_BYTES = 2 << 20


def map_text_batches(
    docs: DataFrame, make_processor: Callable[[], BatchProcessor], schema: str
) -> DataFrame:
    """Add the columns of `schema` to each row. `make_processor` is called once per task."""

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        process_batch = make_processor()
        return (
            process_batch(as_list(texts))
            for batch in batches
            for texts in slice_by_bytes(batch)
        )

    return map_text_partitions(docs, process_partition, schema)


def map_text_partitions(
    docs: DataFrame,
    process_partition: Callable[[Iterator[pa.Array]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `process_partition` to each partition's texts and add the resulting columns.

    Only the text is sent to Python, as bytes, with nulls passed as empty. No shuffle is needed.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def compute_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in process_partition(batch.cast(pa.binary()) for batch in batches):
            arrays = [
                pa.array(values, field.type) for values, field in zip(columns, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    text = coalesce(col("text").cast("binary"), lit(b""))
    return with_struct_fields(docs, arrow_udf(compute_results, struct)(text))


def release_memory() -> None:
    """Return unused memory to the OS, so workers that Spark reuses do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def decode(text: bytes) -> str:
    """Decode UTF-8, substituting replacement characters for invalid bytes."""
    return text.decode(errors="replace")


def as_list(texts: pa.Array) -> list[bytes]:
    """Convert to a list like `to_pylist`, without creating an Arrow scalar for each value."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def slice_by_bytes(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> list[pa.Array]:
    """Split the array into slices of about `target_bytes` each, keeping every text intact."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return [texts[start:end] for start, end in zip(starts, [*starts[1:], len(texts)])]

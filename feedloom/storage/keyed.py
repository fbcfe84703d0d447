"""Upserts into Parquet, for clusters without a table format."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.storage.files import Location, escape_glob, join
from feedloom.storage.journal import Journal

# Reduces rows to one per key, preserving their columns. Must be associative: reducing
# incrementally must give the same result as reducing all rows at once.
Reducer = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table with one row per key. Supports one writer at a time.

    An upsert writes its changes as a new layer (a Parquet folder) without reading existing data.
    It then commits the new list of layers; if it fails before that, the previous version stays
    current. Files are never modified or deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, reducer: Reducer
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._reduce = reducer
        self._versions = Journal(spark, join(path, "_versions"))

    def version(self) -> int:
        """Return the current version: the number of committed upserts and compactions."""
        return self._versions.latest()[0]

    def notes(self) -> dict[str, Any]:
        """Return the metadata committed with the latest upsert."""
        return self._versions.latest()[1].get("notes", {})

    def layers(self) -> list[str]:
        """List the folders that make up the table, oldest first."""
        return self._versions.latest()[1].get("layers", [])

    def read(self) -> DataFrame:
        """Read the current snapshot. Later upserts don't affect the returned DataFrame."""
        return self._read(self.layers())

    def upsert(
        self, changes: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Upsert `changes` (one row per key) and record the `notes` metadata in the same commit."""
        version, manifest = self._versions.latest()
        self._publish(version + 1, manifest.get("layers", []), changes, notes or {})

    def compact(self, whole: bool = True) -> None:
        """Compact the layers into one to avoid merging at read time.

        If `whole` is False, skip the oldest layers as long as each is larger than all newer ones
        combined. However often this runs, a row is only rewritten when its layer doubles in size.
        """
        version, manifest = self._versions.latest()
        layers, start = manifest.get("layers", []), 0
        sizes = [
            Location(self._spark, join(self._path, layer)).size() for layer in layers
        ]
        while (
            not whole and start < len(sizes) and sizes[start] > sum(sizes[start + 1 :])
        ):
            start += 1
        if len(layers) - start > 1:
            merged = self._read(layers[start:])
            self._publish(version + 1, layers[:start], merged, manifest["notes"])

    def _publish(
        self,
        version: int,
        retained_layers: Sequence[str],
        df: DataFrame,
        notes: Mapping[str, Any],
    ) -> None:
        layer = f"v{version}-{uuid4().hex}"
        df.select(*self._schema.fieldNames()).write.parquet(join(self._path, layer))
        self._versions.add(
            version, {"layers": [*retained_layers, layer], "notes": dict(notes)}
        )

    def _read(self, layers: Sequence[str]) -> DataFrame:
        folders = [escape_glob(join(self._path, layer)) for layer in layers]
        df = self._spark.read.schema(self._schema).parquet(*folders)
        return self._reduce(df).select(*df.columns) if len(layers) > 1 else df

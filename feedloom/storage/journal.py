"""An append-only log of small JSON entries, where the latest entry holds the current state."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from feedloom.storage.files import Location, join


class Journal:
    """A commit log of immutable, atomically written entries. Versions start at 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and entry, or `(0, {})` if empty. Avoids a folder listing."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=self._lacks)
            - 1
        )
        if version == 0:
            return 0, {}
        return version, json.loads(
            Location(self._spark, self._path(version)).read_text()
        )

    def add(self, version: int, entry: dict[str, Any]) -> None:
        """Commit `entry` as `version`. Raises `FileExistsError` if that version already exists."""
        temp_file = Location(self._spark, join(self._folder, f"_draft-{uuid4().hex}"))
        temp_file.create(json.dumps(entry))
        temp_file.move_to(self._path(version))

    def _has(self, version: int) -> bool:
        return Location(self._spark, self._path(version)).exists()

    def _lacks(self, version: int) -> bool:
        return not self._has(version)

    def _path(self, version: int) -> str:
        return join(self._folder, f"{version:010d}.json")

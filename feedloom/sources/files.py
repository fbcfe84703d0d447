"""Read files as a streaming source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom.storage.files import Location, escape_glob

# By default a stream silently skips files that are a week older than the newest it has read.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Parquet file, a folder, a glob pattern or the output of another stream.

    Every file is read once, regardless of its modification time.
    """
    if Location(spark, path).is_file():
        # The file source rejects a single file path, but accepts a glob that matches it.
        folder, separator, filename = escape_glob(path).rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schema).options(**_NO_FILE_AGE_LIMIT_OPTIONS)
    return reader.options(**(options or {})).parquet(path)

"""Read Parquet tables from a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources.tables import Tables


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`. Each table has at least these columns:

    - `documents`: `doc_id`, `text`, and `lang` where the language is known
    - `labels`: `doc_id`, and `toxic` as 0 or 1
    - `benchmark`: `item_id`, `text`
    - `embeddings`: `vec_id`, `embedding`, `label`
    """
    return spark.read.parquet(Tables(spark, folder).path(name))

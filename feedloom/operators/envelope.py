"""Wrap feeds with different schemas in a common envelope, and unwrap them into typed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from feedloom.feeds import Feed
from feedloom.functions.json_text import to_payload
from feedloom.functions.records import record_key
from feedloom.operators.parsing import read_json

# One batch or streaming DataFrame per feed.
FramesByFeed = Mapping[Feed, DataFrame]


def tag_source(df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's `source` column, renaming any existing `source` to `origin_source`."""
    return df.withColumnRenamed("source", "origin_source").withColumn(
        "source", lit(feed.source)
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_feeds(
    frames: FramesByFeed,
    transform: Callable[[DataFrame, Feed], DataFrame] | None = None,
) -> DataFrame:
    """Apply the optional `transform` to each feed, tag it with its `source` and union them all."""
    return union_all(
        tag_source(transform(df, feed) if transform else df, feed)
        for feed, df in frames.items()
    )


def wrap_in_envelope(
    cleaned: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Wrap cleaned records in the common envelope, followed by the columns in `keep`.

    The envelope is `timestamp`, `ingest_ts`, `source`, `record_key` and `payload_json`. The
    payload contains the record's fields and its source. It excludes the processing time, so a
    replayed record has the same payload and gets the same score.
    """
    fields = [
        "origin_source" if name == "source" else name for name in feed.cleaned_fields
    ]
    return tag_source(cleaned.withColumn("record_key", record_key(feed)), feed).select(
        col(feed.event_time).alias("timestamp"),
        "ingest_ts",
        "source",
        "record_key",
        to_payload(*fields, "source").alias("payload_json"),
        *keep,
    )


def unwrap_envelope(
    events: DataFrame, source: str, schema: StructType, keep: Sequence[Column | str]
) -> DataFrame:
    """Parse one source's events into typed rows: the `keep` columns, `readable`, then `schema`.

    Events whose payload doesn't match the schema are kept, with `readable` false and null fields.
    """
    is_readable = col("record.reason").isNull()
    fields = col("record.fields")
    return read_json(
        events.filter(col("source") == source), "payload_json", schema
    ).select(
        *keep,
        is_readable.alias("readable"),
        *(when(is_readable, fields[name]).alias(name) for name in schema.fieldNames()),
    )

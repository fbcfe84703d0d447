"""Clean the records of any declared feed, in batch or streaming mode."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, current_timestamp, expr, lit

from feedloom.feeds import BROKER_ORDER, LANDING_ORDER, WATERMARK_DELAY, Feed
from feedloom.functions.records import is_complete
from feedloom.operators.dedup import deduplicate_stream, keep_latest, with_watermark


def clean(
    records: DataFrame, feed: Feed, lateness: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Drop incomplete records, deduplicate by key, normalise and add `ingest_ts`.

    Batch mode keeps the latest ingested record per key. A stream cannot retract its output, so it
    keeps a record from the first micro-batch containing the key, and drops rows that are more
    than `lateness` behind.
    """
    if records.isStreaming:
        complete = records.filter(is_complete(feed))
        deduplicated = deduplicate_stream(
            with_watermark(complete, feed.event_time, lateness), feed.key
        )
    else:
        deduplicated = get_latest_records(records, feed)
    return with_ingest_ts(normalise(deduplicated, feed))


def get_latest_records(
    records: DataFrame, feed: Feed, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest ingested complete record for each key, with its raw values.

    Pass the non-key `columns` you need to prune the others from the scan and shuffle.
    """
    order_by = ingest_order(records, feed)
    complete = records.filter(is_complete(feed))
    if columns is not None:
        complete = complete.select(*dict.fromkeys([*feed.key, *order_by, *columns]))
    return keep_latest(complete, feed.key, order_by)


def ingest_order(records: DataFrame, feed: Feed) -> tuple[str, ...]:
    """Return the first available ordering columns: landing time, broker position or event time."""
    for order_by in (LANDING_ORDER, BROKER_ORDER):
        if set(order_by) <= set(records.columns):
            return order_by
    return (feed.event_time,)


def normalise(records: DataFrame, feed: Feed) -> DataFrame:
    """Fill nulls with the feed's defaults, then evaluate its computed columns."""
    defaults = {
        name: coalesce(name, lit(value).cast(feed.schema[name].dataType))
        for name, value in feed.defaults.items()
    }
    computed = {name: expr(expression) for name, expression in feed.computed.items()}
    return records.withColumns(defaults).withColumns(computed)


def with_ingest_ts(df: DataFrame) -> DataFrame:
    """Add the processing time `ingest_ts`, which is constant within a query or micro-batch."""
    return df.withColumn("ingest_ts", current_timestamp())

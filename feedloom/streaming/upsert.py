"""Upsert a stream into a keyed table.

The Parquet sink is append-only, so the stream commits each micro-batch to a change log. The job
then upserts every committed batch into the table, which records the batch ID atomically with the
data. Each batch is applied exactly once, no matter when the job is interrupted.
"""

from __future__ import annotations

import json
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedloom.feeds import BROKER_ORDER, Feed
from feedloom.functions.records import is_complete
from feedloom.operators.cleaning import normalise
from feedloom.operators.dedup import keep_latest
from feedloom.operators.parsing import parse_well_formed
from feedloom.storage.files import Location, escape_glob, join
from feedloom.storage.keyed import KeyedTable, Reducer
from feedloom.streaming.progress import BatchProgressTracker
from feedloom.streaming.queries import StreamGroup, StreamOptions

# Keep one file manifest per batch instead of compacting the sink's metadata log every ten batches.
_DISABLE_LOG_COMPACTION = {
    "spark.sql.streaming.fileSink.log.compactInterval": str(2**31 - 1)
}


def upsert_stream(
    changes: DataFrame,
    table_path: str,
    reducer: Reducer,
    options: StreamOptions,
    max_layers: int = 64,
) -> DataFrame:
    """Reduce each micro-batch, upsert it into the `KeyedTable` at `table_path` and return the table.

    Recent layers are compacted whenever the table has more than `max_layers`.
    """
    spark = changes.sparkSession
    log_path = join(table_path, "changes")
    target = KeyedTable(spark, table_path, changes.schema, reducer)

    def apply_change_log() -> None:
        files, next_batch_id = _list_committed_files(
            spark, log_path, target.notes().get("next_batch", 0)
        )
        if files:
            pending_df = spark.read.schema(changes.schema).parquet(*files)
            target.upsert(reducer(pending_df), {"next_batch": next_batch_id})
        if len(target.layers()) > max_layers:
            target.compact(whole=False)

    with StreamGroup(spark, options) as streams:
        apply_change_log()
        query = streams.append(
            "changes", changes, log_path, settings=_DISABLE_LOG_COMPACTION
        )
        tracker = BatchProgressTracker(query)

        def apply_new_batches() -> None:
            if tracker.finished():
                apply_change_log()

        streams.wait(apply_new_batches)
    return target.read()


def upsert_latest(
    messages: DataFrame, feed: Feed, table_path: str, options: StreamOptions
) -> DataFrame:
    """Upsert the latest valid message per key, normalised, with the key's message count in `copies`.

    Recency follows broker order, not processing order. All state lives in the table, so late
    messages are never dropped.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return keep_latest(df, feed.key, BROKER_ORDER, copies=F.sum("copies"))

    records = normalise(
        parse_well_formed(messages, feed).filter(is_complete(feed)), feed
    )
    changes = records.withColumn("copies", lit(1).cast("bigint"))
    return upsert_stream(changes, table_path, get_latest_records, options)


def _list_committed_files(
    spark: SparkSession, log_path: str, first_batch_id: int
) -> tuple[list[str], int]:
    """Return the files of committed batches from `first_batch_id` onwards, and the next batch ID."""
    files: list[str] = []
    for batch_id in count(first_batch_id):
        manifest = Location(spark, join(log_path, "_spark_metadata", str(batch_id)))
        if not manifest.exists():
            return files, batch_id
        _version, *entries = manifest.read_text().split("\n")
        files += [escape_glob(unquote(json.loads(entry)["path"])) for entry in entries]

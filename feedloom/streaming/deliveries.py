"""Stream an inbox, checking each delivery against the watermark set by earlier deliveries.

Spark's built-in watermark advances per micro-batch, so which rows it drops depends on how a backlog
is batched. These jobs apply a per-delivery watermark to each row instead. A single batch can then
process all pending deliveries with the same result as one run per delivery.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Any
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    element_at,
    from_json,
    get,
    inline,
    lit,
    raise_error,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from feedloom.feeds import LANDING_ORDER, WATERMARK_DELAY, Feed
from feedloom.functions.clock import add_duration, compute_watermark
from feedloom.functions.records import is_complete, record_key
from feedloom.operators.cleaning import normalise, with_ingest_ts
from feedloom.operators.dedup import keep_earliest
from feedloom.operators.envelope import union_all
from feedloom.operators.joins import hint_by_size
from feedloom.sources.deliveries import Inbox, delivery_name
from feedloom.storage.files import join
from feedloom.storage.journal import Journal
from feedloom.storage.parquet import read_output
from feedloom.storage.workspace import scratch_folder
from feedloom.streaming.queries import DRAIN, StreamGroup, StreamOptions, run_stream

_DEDUP_STATE_SCHEMA = "record_key string, expires_at timestamp"

# A row's source file and row index. Unique even for rows that were loaded twice.
_ROW_POSITION_COLUMNS = ("_file", "_row")


def clean_deliveries(
    inbox: Inbox,
    feed: Feed,
    output: str,
    options: StreamOptions,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Clean pending deliveries, write each key's first on-time arrival, and return the output.

    A key stays in state until the watermark is `watermark_delay` past its written record's event
    time, and may then be written again. Spark's deduplication keeps whichever duplicate it
    processes first, and a stream cannot be sorted. Rows are therefore selected in a batch pass over
    the key columns, and the stream writes only those rows.
    """
    options = replace(options, trigger=DRAIN)

    def process_backlog(backlog: _Backlog) -> dict[str, Any]:
        state_path = join("_remembered", uuid4().hex)
        with scratch_folder(inbox.spark) as scratch_dir:
            selected_df = _select_first_arrivals(
                backlog, feed, remembered_keys(inbox, options)
            )
            selected_df.write.parquet(join(scratch_dir, "chosen"))
            selected_df = read_output(
                inbox.spark, join(scratch_dir, "chosen"), selected_df.schema
            )

            on_time_df = backlog.on_time(inbox.stream(), feed)
            deduped_df = on_time_df.join(
                hint_by_size(selected_df.select(*_ROW_POSITION_COLUMNS)),
                list(_ROW_POSITION_COLUMNS),
                "left_semi",
            )
            records_df = deduped_df.select(*inbox.schema.fieldNames())
            run_stream(
                feed.source,
                with_ingest_ts(normalise(records_df, feed)),
                output,
                options,
            )

            unexpired_df = selected_df.filter(
                ~_is_late("expires_at", backlog.final_watermark())
            )
            unexpired_df.drop(*_ROW_POSITION_COLUMNS).write.parquet(
                join(options.checkpoints, state_path)
            )
        return {"memory": state_path}

    _process_pending_deliveries(
        inbox,
        options,
        [when(is_complete(feed), col(feed.event_time))],
        watermark_delay,
        process_backlog,
    )
    return read_output(
        inbox.spark, output, with_ingest_ts(normalise(inbox.read(), feed)).schema
    )


def remembered_keys(inbox: Inbox, options: StreamOptions) -> DataFrame:
    """Read the `clean_deliveries` state: each `record_key` and its `expires_at` watermark."""
    state_path = _open_journal(inbox, options).latest()[1].get("memory")
    paths = [join(options.checkpoints, state_path)] if state_path else []
    return inbox.spark.read.schema(_DEDUP_STATE_SCHEMA).parquet(*paths)


def quarantine_late_rows(
    inbox: Inbox,
    sources: Sequence[str],
    output: str,
    quarantine: str,
    options: StreamOptions,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Append late rows to `quarantine` and on-time rows to `output`. Return the quarantined rows.

    Rows have `source` and `timestamp` columns; those with a null timestamp are ignored. All sources
    share the slowest source's watermark, which is recorded on each quarantined row.
    """

    def process_backlog(backlog: _Backlog) -> dict[str, Any]:
        timestamped_df = inbox.stream().filter(col("timestamp").isNotNull())
        watermark = backlog.watermark(backlog.turn())
        is_late = _is_late("timestamp", watermark)
        late_df = timestamped_df.filter(is_late).withColumn("watermark", watermark)
        with StreamGroup(inbox.spark, replace(options, trigger=DRAIN)) as streams:
            streams.append(
                "on_time", timestamped_df.filter(~is_late), output, ["source"]
            )
            streams.append("late", late_df, quarantine, ["source"])
            streams.wait()
        return {}

    event_time_cols = [
        when(col("source") == source, col("timestamp")) for source in sources
    ]
    _process_pending_deliveries(
        inbox, options, event_time_cols, watermark_delay, process_backlog
    )
    schema = inbox.read().withColumn("watermark", col("timestamp")).schema
    return read_output(inbox.spark, quarantine, schema, ["source"])


@dataclass(frozen=True)
class _Backlog:
    """Pending deliveries in processing order.

    `newest` holds the maximum event time per source before each delivery and after the last one.
    """

    inbox: Inbox
    names: list[str]
    newest: list[list[int | None]]
    lateness: timedelta

    def turn(self) -> Column:
        """Return the delivery index of rows read directly from the inbox, failing if unknown."""
        indices_json = json.dumps(
            {name: index for index, name in enumerate(self.names)}
        )
        index = from_json(lit(indices_json), "map<string, int>")[delivery_name()]
        return coalesce(
            index, raise_error("a delivery landed while the job was starting")
        )

    def watermark(self, delivery_index: Column) -> Column:
        """Return the watermark for the delivery at the given index, or null if not yet set."""
        slowest_source_times = [
            None if None in max_times else min(max_times) for max_times in self.newest
        ]
        event_times_us = from_json(
            lit(json.dumps(slowest_source_times)), "array<bigint>"
        )
        return compute_watermark(
            timestamp_micros(event_times_us[delivery_index]), self.lateness
        )

    def final_watermark(self) -> Column:
        """Return the watermark that applies to the next delivery after this backlog."""
        return self.watermark(lit(len(self.names)))

    def on_time(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Filter a direct inbox read to complete, on-time rows, adding `_turn` and row position."""
        is_late = _is_late(feed.event_time, self.watermark(self.turn()))
        row_position = xxhash64(self.turn(), "_metadata.file_name"), col(
            "_metadata.row_index"
        )
        metadata_cols = {
            "_turn": self.turn(),
            **dict(zip(_ROW_POSITION_COLUMNS, row_position)),
        }
        return df.filter(is_complete(feed) & ~is_late).withColumns(metadata_cols)


def _process_pending_deliveries(
    inbox: Inbox,
    options: StreamOptions,
    event_time_cols: Sequence[Column],
    watermark_delay: timedelta,
    process_backlog: Callable[[_Backlog], dict[str, Any]],
) -> None:
    """Call `process_backlog` on unfinished deliveries, and journal its result alongside them.

    The processing order is journaled first, so a run after a crash applies the same watermarks. A
    delivery that arrives out of order gets the next index. One that arrives during stream startup
    fails the batch, which is retried once that delivery also has an index.
    """
    journal = _open_journal(inbox, options)
    version, state = journal.latest()
    state = {
        "finished": [],
        "begun": [],
        "newest": [None] * len(event_time_cols),
    } | state

    def list_new_deliveries() -> list[str]:
        return sorted(set(inbox.deliveries()) - {*state["finished"], *state["begun"]})

    while names := [*state["begun"], *list_new_deliveries()]:
        version, state = version + 1, state | {"begun": names}
        journal.add(version, state)
        running_max_times = _running_max_event_times(
            inbox, names, event_time_cols, state["newest"]
        )
        try:
            run_metadata = process_backlog(
                _Backlog(inbox, names, running_max_times, watermark_delay)
            )
        except StreamingQueryException:
            if not list_new_deliveries():
                raise
        else:
            completed_state = {
                "finished": state["finished"] + names,
                "begun": [],
                "newest": running_max_times[-1],
            }
            version, state = version + 1, completed_state | run_metadata
            journal.add(version, state)


def _open_journal(inbox: Inbox, options: StreamOptions) -> Journal:
    return Journal(inbox.spark, join(options.checkpoints, "_deliveries"))


def _running_max_event_times(
    inbox: Inbox,
    names: Sequence[str],
    event_time_cols: Sequence[Column],
    initial_max_times: list[int | None],
) -> list[list[int | None]]:
    max_exprs = [F.max(unix_micros(event_time)) for event_time in event_time_cols]
    max_times_df = inbox.read(*names).groupBy(delivery_name()).agg(*max_exprs)
    max_by_delivery = {name: max_times for name, *max_times in max_times_df.collect()}
    running_max_times = [initial_max_times]
    for name in names:
        running_max_times.append(
            list(
                map(
                    _max_timestamp,
                    running_max_times[-1],
                    max_by_delivery.get(name, running_max_times[-1]),
                )
            )
        )
    return running_max_times


def _max_timestamp(*instants: int | None) -> int | None:
    return max((instant for instant in instants if instant is not None), default=None)


def _select_first_arrivals(
    backlog: _Backlog, feed: Feed, state_df: DataFrame
) -> DataFrame:
    """Return the key, expiry and position of each row to write.

    Existing keys from `state_df` are included with a null position.
    """
    on_time_df = backlog.on_time(backlog.inbox.read(*backlog.names), feed).select(
        record_key(feed).alias("record_key"),
        add_duration(feed.event_time, backlog.lateness).alias("expires_at"),
        "_turn",
        *LANDING_ORDER,
        *_ROW_POSITION_COLUMNS,
    )
    first_arrivals_df = keep_earliest(
        on_time_df, ["record_key", "_turn"], LANDING_ORDER
    )

    def append_if_key_expired(acc: Column, candidate: Column) -> Column:
        expiry = element_at(acc, -1)["expires_at"]
        has_expired = expiry <= backlog.watermark(candidate["_turn"])
        return when(has_expired, array_append(acc, candidate)).otherwise(acc)

    # Each key has at most one row per delivery here. A state row has null `_turn` and sorts first.
    sorted_candidates = sort_array(
        collect_list(struct("_turn", "expires_at", *_ROW_POSITION_COLUMNS))
    )
    candidates_df = (
        union_all([first_arrivals_df, state_df])
        .groupBy("record_key")
        .agg(sorted_candidates.alias("copies"))
    )
    first = array(get("copies", 0))
    rest = F.slice("copies", 2, size("copies"))
    return candidates_df.select(
        "record_key", inline(aggregate(rest, first, append_if_key_expired))
    ).drop("_turn")


def _is_late(event_time: str, watermark: Column) -> Column:
    return coalesce(col(event_time) <= watermark, lit(False))

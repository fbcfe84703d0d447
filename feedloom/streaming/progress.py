"""Record streaming query progress in tables used by the health reports."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from feedloom.functions.clock import MINUTE
from feedloom.reports.progress import METRIC_POINT_SCHEMA, points_of_batches
from feedloom.sources.tables import POLL_SCHEMA
from feedloom.storage.files import join
from feedloom.storage.parquet import read_output

_log = logging.getLogger(__name__)

POLL_INTERVAL = MINUTE


class BatchProgressTracker:
    """Tracks which micro-batches of a query have completed since the last poll.

    Attributes:
        missed: The number of batches whose reports Spark discarded before they were polled.
    """

    def __init__(self, query: StreamingQuery) -> None:
        self.missed = 0
        self._query = query
        self._last_report: str | None = None
        self._last_batch: int | None = None

    def finished(self) -> list[StreamingQueryProgress]:
        """Return the progress reports of newly completed batches, excluding idle reports."""
        latest = self._query.lastProgress
        last_batch_id = self._last_batch
        if latest is None or latest.timestamp == self._last_report:
            return []
        self._last_report = latest.timestamp
        next_batch_id = 0 if last_batch_id is None else last_batch_id + 1
        is_next = latest.batchId == next_batch_id and "addBatch" in latest.durationMs
        reports = [
            report
            for report in ([latest] if is_next else self._query.recentProgress)
            if (last_batch_id is None or report.batchId > last_batch_id)
            and "addBatch" in report.durationMs
        ]
        if reports:
            if last_batch_id is not None and (
                gap := reports[0].batchId - last_batch_id - 1
            ):
                self.missed += gap
                _log.warning(
                    "%s: no report of the %d batches after %d",
                    latest.name,
                    gap,
                    last_batch_id,
                )
            self._last_batch = reports[-1].batchId
        return reports


class ProgressRecorder:
    """Appends query progress to the `polls` and `points` tables under `folder` every `interval`.

    Each completed batch produces one poll row and its metric points. An interval with no completed
    batches repeats the last poll, which makes stalls detectable. Metrics must not fail the job, so
    rows that cannot be written stay buffered and are retried at the next interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        app_name: str,
        interval: timedelta = POLL_INTERVAL,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._app_name = app_name
        self._interval = interval.total_seconds()
        self._due = time.monotonic() + self._interval
        self._last_poll: dict[str, Any] | None = None
        self._has_news = False
        self._polls: list[dict[str, Any]] = []
        self._batches: list[dict[str, Any]] = []

    def record(self, batches: Sequence[StreamingQueryProgress]) -> None:
        """Buffer the progress of newly completed batches, and flush if the interval has elapsed."""
        for batch in batches:
            self._batches.append(self._poll(_progress_to_row(batch)))
        if time.monotonic() >= self._due:
            if self._last_poll and not self._has_news:
                self._poll(self._last_poll)
            self.flush()

    def flush(self) -> None:
        """Write the buffered polls and metric points."""
        self._append("polls", self._polls, lambda polls: polls)
        self._append("points", self._batches, points_of_batches)
        self._due, self._has_news = time.monotonic() + self._interval, False

    def _poll(self, report: dict[str, Any]) -> dict[str, Any]:
        now_us = time.time_ns() // 1000
        poll_id = (
            max(now_us, self._last_poll["poll_id"] + 1) if self._last_poll else now_us
        )
        self._last_poll = dict(
            report, poll_id=poll_id, app_name=self._app_name, polled_at=now_us
        )
        self._polls.append(self._last_poll)
        self._has_news = True
        return self._last_poll

    def _append(
        self,
        table: str,
        buffer: list[dict[str, Any]],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        if not buffer:
            return
        try:
            rows = pa.Table.from_pylist(
                buffer, to_arrow_schema(StructType.fromDDL(POLL_SCHEMA))
            )
            output_df = transform(self._spark.createDataFrame(rows)).coalesce(1)
            output_df.write.mode("append").parquet(join(self._folder, table))
        except Exception:
            _log.exception("%d reports are not in the %s table yet", len(buffer), table)
        else:
            buffer.clear()


def read_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the polls recorded so far, in the schema expected by `feedloom.reports.progress`."""
    return read_output(spark, join(folder, "polls"), StructType.fromDDL(POLL_SCHEMA))


def read_metric_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metric points recorded so far."""
    return read_output(
        spark, join(folder, "points"), StructType.fromDDL(METRIC_POINT_SCHEMA)
    )


def _progress_to_row(progress: StreamingQueryProgress) -> dict[str, Any]:
    return {
        "run_id": str(progress.runId),
        "batch_id": progress.batchId,
        "num_input_rows": progress.numInputRows,
        "input_rows_per_second": progress.inputRowsPerSecond,
        "processed_rows_per_second": progress.processedRowsPerSecond,
        "duration_ms": {
            "add_batch": progress.durationMs["addBatch"],
            "trigger_execution": progress.durationMs["triggerExecution"],
        },
    }

"""Main job: ingest raw topics into a single cleaned and optionally scored event table."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least
from pyspark.sql.types import StructType

from feedloom.feeds import FEEDS, WATERMARK_DELAY, Feed
from feedloom.functions.clock import add_duration
from feedloom.functions.records import is_complete
from feedloom.operators.cleaning import normalise, with_ingest_ts
from feedloom.operators.dedup import deduplicate_stream, with_watermark
from feedloom.operators.envelope import FramesByFeed, union_all, wrap_in_envelope
from feedloom.operators.parsing import parse_well_formed
from feedloom.scoring.choice import score_events
from feedloom.scoring.endpoint import Endpoint, Scorer
from feedloom.sources.topics import TopicSource
from feedloom.storage.parquet import read_output
from feedloom.streaming.dead_letters import start_dead_letters
from feedloom.streaming.progress import (
    POLL_INTERVAL,
    BatchProgressTracker,
    ProgressRecorder,
)
from feedloom.streaming.queries import StreamGroup, StreamOptions

_log = logging.getLogger(__name__)

# Query and checkpoint name for the stream that writes the unified table.
EVENTS_STREAM = "events"

_PARTITION_BY = ("source",)


@dataclass(frozen=True)
class IngestJob:
    """Configuration for the ingest job.

    Attributes:
        topics: The message source and its reader options.
        output: Path of the unified table, stored as Parquet partitioned by `source`.
        dead_letters: The folder for unparseable messages, with one subfolder per source.
        options: Checkpoint folder, trigger and job name.
        feeds: The feeds to ingest. The list is fixed for the lifetime of the checkpoint.
        lateness: The watermark delay, which limits how late a message may be and how long
            deduplication keys are retained.
        model: Path of a saved model to score events with. Takes precedence over `endpoint`.
        endpoint: An external scorer that receives each payload.
        metrics: The folder for per-batch progress metrics of the events stream.
        app_name: The name under which progress is recorded. Defaults to `options.name`.
        poll_interval: How often buffered progress metrics are flushed.
        max_clock_lead: How far past its broker timestamp a message may advance the watermark.
            Without a limit, one far-future timestamp in each feed makes all further messages late.
    """

    topics: TopicSource
    output: str
    dead_letters: str
    options: StreamOptions
    feeds: Sequence[Feed] = FEEDS
    lateness: timedelta = WATERMARK_DELAY
    model: str | None = None
    endpoint: Endpoint | Scorer | None = None
    metrics: str | None = None
    app_name: str | None = None
    poll_interval: timedelta = POLL_INTERVAL
    max_clock_lead: timedelta | None = None


class RunningIngest:
    """Handle to a running job: the events stream and one dead-letter stream per feed.

    Attributes:
        streams: The job's streams, with the events stream last.
        late_events: The number of events reported as dropped by the watermark in this run.
            Duplicates of a key that were read together count once.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: IngestJob,
        streams: StreamGroup,
        schema: StructType,
    ) -> None:
        self.streams = streams
        self.late_events = 0
        self._watcher = BatchProgressTracker(streams.queries[-1])
        self._spark = spark
        self._output = job.output
        self._schema = schema
        self._recorder = None
        if job.metrics:
            app_name = job.app_name or job.options.name
            self._recorder = ProgressRecorder(
                spark, job.metrics, app_name, job.poll_interval
            )

    def wait(self) -> None:
        """Block until all streams terminate, and raise as soon as one fails."""
        self.streams.wait(self._record_progress)

    def catch_up(self) -> None:
        """Block until all available messages are processed, leaving the streams running."""
        self.streams.catch_up(self._record_progress)

    def events(self) -> DataFrame:
        """Read the events written so far by this run and earlier runs."""
        return read_output(self._spark, self._output, self._schema, _PARTITION_BY)

    def stop(self) -> None:
        """Stop all streams and flush any buffered progress metrics."""
        self.streams.stop()
        self._record_progress()
        if self._recorder:
            self._recorder.flush()

    def _record_progress(self) -> None:
        batches = self._watcher.finished()
        for batch in batches:
            if late_count := sum(
                op.numRowsDroppedByWatermark for op in batch.stateOperators
            ):
                self.late_events += late_count
                _log.warning(
                    "%s batch %d: %d late events", batch.name, batch.batchId, late_count
                )
        if self._recorder:
            self._recorder.record(batches)


def run_ingest(spark: SparkSession, job: IngestJob) -> DataFrame:
    """Run the job until its backlog is drained or a stream fails. Return the unified table."""
    with start_ingest(spark, job) as running_job:
        running_job.wait()
        return running_job.events()


@contextmanager
def start_ingest(spark: SparkSession, job: IngestJob) -> Iterator[RunningIngest]:
    """Start the job or resume it from its checkpoints, and stop it when the context exits."""
    messages = {feed: job.topics.stream(spark, feed) for feed in job.feeds}
    with StreamGroup(spark, job.options) as streams:
        start_dead_letters(streams, messages, job.dead_letters)
        unified = build_unified_events(messages, job.lateness, job.max_clock_lead)
        events = score_events(unified, job.model, job.endpoint)
        if job.topics.skips_backlog:
            # Each stream resolves the latest offsets independently. Start the dead-letter streams
            # first so that they capture every unparseable message the events stream skips.
            streams.wait_until_reading()
        streams.append(EVENTS_STREAM, events, job.output, _PARTITION_BY)
        running_job = RunningIngest(spark, job, streams, events.schema)
        try:
            yield running_job
        finally:
            running_job.stop()


def build_unified_events(
    messages: FramesByFeed,
    watermark_delay: timedelta = WATERMARK_DELAY,
    max_clock_lead: timedelta | None = None,
) -> DataFrame:
    """Parse and clean message streams into a common envelope, dropping duplicate and late events.

    Each feed has its own watermark and the minimum applies, so faster feeds cannot make a lagging
    feed's events late. All feeds share one shuffle and state store, keyed by source and record key.
    """
    event_time = col("timestamp")
    if max_clock_lead is not None:
        event_time = least(event_time, add_duration("broker_ts", max_clock_lead))
    envelopes = []
    for feed, stream in messages.items():
        valid_df = parse_well_formed(stream, feed).filter(is_complete(feed))
        events = wrap_in_envelope(
            with_ingest_ts(normalise(valid_df, feed)), feed, keep=["broker_ts"]
        )
        envelopes.append(
            with_watermark(events, event_time, watermark_delay).drop("broker_ts")
        )
    return deduplicate_stream(union_all(envelopes), ["source", "record_key"])

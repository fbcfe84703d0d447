"""Start checkpointed streaming queries with Parquet sinks and monitor them as a group."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent import futures
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.storage.files import Location, join
from feedloom.storage.parquet import read_output

_log = logging.getLogger(__name__)

# Predefined triggers. Any processing-time interval, such as "30 seconds", is also valid.
EVERY_MINUTE = "1 minute"
DRAIN = "drain"

_POLL_SECONDS = 0.25

# Starting a stream temporarily overrides session settings, so only one thread may do so at a time.
_START_LOCK = threading.Lock()

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Late-data handling depends on these: the slowest input sets the watermark, and a no-data batch
# applies the new watermark before a draining stream stops.
_REQUIRED_SETTINGS = {
    f"{_STREAMING_CONF_PREFIX}.multipleWatermarkPolicy": "min",
    f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": "true",
}
# The defaults below apply unless they are already set on the session.
_DEFAULT_SETTINGS = {
    # Each task keeps one file open per source instead of sorting its rows by source.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    # Tracking the state row count would cost RocksDB a read before every write.
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Pre-aggregate a hot key's events into a few sessions before the shuffle.
    f"{_STREAMING_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true",
}
# A long-running stream uploads only changelogs and snapshots its state in the background. A draining
# stream may stop before a snapshot is taken, and would then replay all changelogs at every start.
_LONG_RUNNING_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING_CONF_PREFIX}.stateStore.maintenanceInterval": "60s",
}
# On a mounted file system, the default checkpoint manager spawns several processes per file rename.
_MOUNTED_FS_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options shared by a job's streams.

    Attributes:
        checkpoints: The job's dedicated checkpoint root, with one checkpoint per stream.
        trigger: The micro-batch interval, or `DRAIN` to process the backlog and stop.
        name: The job name, used as the prefix of each query name.
        state_partitions: The number of state store partitions. Defaults to the session's shuffle
            partitions. The first run fixes this for the lifetime of the checkpoint.
    """

    checkpoints: str
    trigger: str = EVERY_MINUTE
    name: str = "feedloom"
    state_partitions: int | None = None


class StreamGroup:
    """Streaming queries with a shared lifecycle. Exiting the context stops any still running."""

    def __init__(self, spark: SparkSession, options: StreamOptions) -> None:
        self._spark = spark
        self._options = options
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamGroup:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def append(
        self,
        name: str,
        df: DataFrame,
        folder: str,
        partition_by: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that appends `df` to a Parquet folder with exactly-once semantics.

        Spark logs committed files in the folder's `_spark_metadata` and reads only those, so
        output from failed or in-progress batches is never visible. `settings` apply to this
        query only.
        """
        options = self._options
        writer = df.writeStream.queryName(f"{options.name}.{name}").outputMode("append")
        writer = writer.option("checkpointLocation", join(options.checkpoints, name))
        if options.trigger == DRAIN:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=options.trigger)
        settings = {**_build_stream_settings(self._spark, options), **(settings or {})}
        with _START_LOCK, _override_session_settings(self._spark, settings):
            query = writer.start(
                folder, format="parquet", partitionBy=list(partition_by)
            )
        self.queries.append(query)
        _log.info("stream %s (run %s) appends to %s", query.name, query.runId, folder)
        return query

    def wait(self, on_poll: Callable[[], None] | None = None) -> None:
        """Block until all streams terminate, and raise as soon as one fails.

        `on_poll` is called several times a second, and once more after termination.
        """
        self._poll(lambda query: query.isActive, on_poll)

    def catch_up(self, on_poll: Callable[[], None]) -> None:
        """Block until every stream has processed all available data, polling as `wait` does."""
        executor = futures.ThreadPoolExecutor(1)
        try:
            for query in self.queries:
                future = executor.submit(query.processAllAvailable)
                while futures.wait([future], _POLL_SECONDS).not_done:
                    on_poll()
                future.result()
        finally:
            executor.shutdown(wait=False)
        on_poll()

    def wait_until_reading(self) -> None:
        """Block until every stream has resolved its starting offsets."""
        self._poll(lambda query: query.isActive and query.lastProgress is None, None)

    def stop(self) -> None:
        """Stop all streams. Any in-progress batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()

    def _poll(
        self,
        is_pending: Callable[[StreamingQuery], bool],
        on_poll: Callable[[], None] | None,
    ) -> None:
        while True:
            pending = [query for query in self.queries if is_pending(query)]
            if on_poll:
                on_poll()
            for query in self.queries:
                if error := query.exception():
                    raise error
            if not pending:
                return
            pending[0].awaitTermination(_POLL_SECONDS)


def run_stream(
    name: str,
    df: DataFrame,
    folder: str,
    options: StreamOptions,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append one stream to a Parquet folder until it terminates, and return the output table."""
    with StreamGroup(df.sparkSession, options) as streams:
        streams.append(name, df, folder, partition_by)
        streams.wait()
    return read_output(df.sparkSession, folder, df.schema, partition_by)


def _build_stream_settings(
    spark: SparkSession, options: StreamOptions
) -> dict[str, str]:
    defaults = dict(_DEFAULT_SETTINGS)
    if options.trigger != DRAIN:
        defaults |= _LONG_RUNNING_DEFAULTS
    if Location(spark, options.checkpoints).is_local():
        defaults |= _MOUNTED_FS_DEFAULTS
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    return settings | _REQUIRED_SETTINGS


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings.

    A query copies the session settings at startup, so they can be restored right after it starts.
    """
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Reports on late-arriving data and its effect on watermarks, for tuning the watermark delay.

Unless noted otherwise, each report takes the landed rows of all feeds with a `source` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sort_array,
    struct,
    unix_millis,
    when,
)

from feedloom.feeds import WATERMARK_DELAY, Feed
from feedloom.functions.clock import (
    MINUTE,
    floor_time,
    add_duration,
    utc_date,
    compute_watermark,
)
from feedloom.functions.records import is_complete, record_key
from feedloom.operators.envelope import FramesByFeed, union_feeds
from feedloom.operators.joins import broadcast_if_small
from feedloom.operators.running import Series, running_max
from feedloom.storage.workspace import materialise

DELAY_MINUTES = (1, 5, 10, 30, 60, 360, 1440)
PERCENTILES = (50, 90, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def delay_quantiles(
    rows: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return percentiles of the event-to-arrival delay in ms, per source and arrival date.

    Each task builds a small quantile sketch, which avoids sorting a full day of rows.
    """
    delay_ms = unix_millis("arrived_at") - unix_millis("timestamp")
    quantiles = [percentile / 100 for percentile in percentiles]
    daily_delays = (
        _with_arrival_minute(rows)
        .groupBy("source", utc_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("row_count"),
            percentile_approx(delay_ms, quantiles, _PERCENTILE_ACCURACY).alias(
                "delays"
            ),
        )
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "delays"))
    return daily_delays.select(
        "*", by_percentile.alias("percentile", "delay_ms")
    ).select("source", "arrival_date", "percentile", "row_count", "delay_ms")


def simulate_watermark_delays(
    rows: DataFrame, delay_minutes: Sequence[int] = DELAY_MINUTES
) -> DataFrame:
    """Count the rows each source would drop as late under each watermark delay.

    Assumes one-minute micro-batches. All delays are evaluated in a single pass, against the
    maximum event time seen before each row's batch.
    """
    arrivals = _with_arrival_minute(rows).select(
        "record_id", "source", "timestamp", "minute_start"
    )
    late_counts = [
        count_if(col("timestamp") <= compute_watermark("newest_before", delay * MINUTE))
        for delay in delay_minutes
    ]
    source_counts = (
        arrivals.distinct()
        .join(_prior_max_event_times(arrivals), ["source", "minute_start"])
        .groupBy("source")
        .agg(count("*").alias("row_count"), array(*late_counts).alias("late"))
    )
    by_delay = explode(map_from_arrays(lit(list(delay_minutes)), "late"))
    return source_counts.select(
        "*", by_delay.alias("delay_minutes", "late_rows")
    ).select(
        "source",
        "delay_minutes",
        "row_count",
        "late_rows",
        (col("late_rows") / col("row_count")).alias("late_share"),
    )


def simulate_deduplication(
    landed: FramesByFeed, delay_minutes: Sequence[int] = DELAY_MINUTES
) -> DataFrame:
    """Simulate streaming deduplication per feed and watermark delay, with one-minute batches.

    A duplicate is a complete row whose key has already arrived; a row loaded twice counts once.
    Each duplicate is counted in one of:

    - `late_repeats`: dropped as late.
    - `suppressed_repeats`: dropped because its key is still in the deduplication state.
    - `first_written_repeats`: emitted for the first time because all earlier copies were late.
    - `escaped_repeats`: emitted again because the watermark has passed its key's expiry.

    `simulate_watermark_delays` shows the rows a short delay drops; this report shows the
    duplicates it fails to remove.
    """
    key_columns = ["source", "record_key"]
    arrivals = materialise(
        _with_arrival_minute(union_feeds(landed, _select_keyed_arrivals)).distinct(),
        "arrivals",
    )
    duplicate_keys = arrivals.groupBy(*key_columns).count().filter(col("count") > 1)
    delay_scenarios = [
        struct(
            lit(delay).alias("delay_minutes"),
            compute_watermark("newest_before", delay * MINUTE).alias("watermark"),
            add_duration("timestamp", delay * MINUTE).alias("expires_at"),
        )
        for delay in delay_minutes
    ]
    copies = (
        arrivals.join(
            materialise(duplicate_keys.select(*key_columns), "repeated"),
            key_columns,
            "left_semi",
        )
        .join(_prior_max_event_times(arrivals), ["source", "minute_start"])
        .select("*", inline(array(*delay_scenarios)))
        .withColumn(
            "is_late", coalesce(col("timestamp") <= col("watermark"), lit(False))
        )
    )

    # Only a batch's first on-time copy can be emitted, so a hot key reduces to one row per minute.
    copy_struct = struct(
        "arrived_at", "record_id", "is_late", "watermark", "expires_at"
    )
    batch_stats = copies.groupBy(*key_columns, "delay_minutes", "minute_start").agg(
        count("*").alias("copies"),
        count_if("is_late").alias("late"),
        F.min(copy_struct).alias("first"),
        F.min(when(~col("is_late"), copy_struct)).alias("candidate"),
    )
    key_stats = batch_stats.groupBy(*key_columns, "delay_minutes").agg(
        F.sum("copies").alias("copies"),
        F.sum("late").alias("late"),
        F.min("first")["is_late"].alias("began_late"),
        _count_emitted_copies(sort_array(collect_list("candidate"))).alias("written"),
    )
    late_count = col("late")
    first_is_late = col("began_late")
    emitted_count = col("written")
    return key_stats.groupBy("source", "delay_minutes").agg(
        F.sum(col("copies") - 1).alias("repeats"),
        F.sum(late_count - first_is_late.cast("int")).alias("late_repeats"),
        F.sum(col("copies") - late_count - emitted_count).alias("suppressed_repeats"),
        count_if(first_is_late & (emitted_count > 0)).alias("first_written_repeats"),
        F.sum(greatest(emitted_count - 1, lit(0))).alias("escaped_repeats"),
    )


def watermark_timeline(
    rows: DataFrame,
    sources: Sequence[str],
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return each source's watermark, the global watermark and the slowest source, per minute."""
    max_event_times = {
        f"{source}_own": F.max(when(col("source") == source, col("timestamp")))
        for source in sources
    }
    minute_watermarks = (
        _with_arrival_minute(rows)
        .groupBy("minute_start")
        .agg(
            *(
                compute_watermark(time, watermark_delay).alias(name)
                for name, time in max_event_times.items()
            )
        )
    )
    watermark_columns = {f"{source}_watermark": f"{source}_own" for source in sources}
    timeline = running_max(
        minute_watermarks,
        Series("minute_start", utc_date("minute_start")),
        **watermark_columns,
    )
    # Structs compare field by field: by watermark (nulls first), then by source name.
    candidates = [
        struct(col(name).alias("shared_watermark"), lit(source).alias("held_by"))
        for source, name in zip(sources, watermark_columns, strict=True)
    ]
    with_slowest = timeline.withColumn("slowest", array_min(array(*candidates)))
    return with_slowest.select("minute_start", *watermark_columns, "slowest.*")


def _prior_max_event_times(arrivals: DataFrame) -> DataFrame:
    """Return `newest_before`, the max event time of all earlier minutes, per source and minute."""
    minute_maxima = arrivals.groupBy("source", "minute_start").agg(
        F.max("timestamp").alias("newest")
    )
    series = Series("minute_start", utc_date("minute_start"), ["source"])
    prior_maxima = running_max(
        minute_maxima, series, include_own=False, newest_before="newest"
    )
    return broadcast_if_small(prior_maxima.drop("newest"))


def _count_emitted_copies(candidates: Column) -> Column:
    """Replay a key's copies in order and count those that arrive with no unexpired state."""

    def make_state(emitted_count: Column, expires_at: Column) -> Column:
        return struct(emitted_count.alias("times"), expires_at.alias("expires_at"))

    def update_state(state: Column, candidate: Column) -> Column:
        should_emit = (state["times"] == 0) | (
            state["expires_at"] <= candidate["watermark"]
        )
        return when(
            should_emit, make_state(state["times"] + 1, candidate["expires_at"])
        ).otherwise(state)

    return aggregate(
        candidates, make_state(lit(0), lit(None).cast("timestamp")), update_state
    )["times"]


def _select_keyed_arrivals(rows: DataFrame, feed: Feed) -> DataFrame:
    key = record_key(feed).alias("record_key")
    event_time = col(feed.event_time).alias("timestamp")
    return rows.filter(is_complete(feed)).select(
        "record_id", "arrived_at", event_time, key
    )


def _with_arrival_minute(rows: DataFrame) -> DataFrame:
    with_event_time = rows.filter(col("timestamp").isNotNull())
    return with_event_time.withColumn("minute_start", floor_time("arrived_at", MINUTE))

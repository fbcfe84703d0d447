"""Timestamp arithmetic on epoch microseconds, so days and hours are UTC in any session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for watermarks and time windows."""
    return f"{duration // MILLISECOND} milliseconds"


def floor_time(timestamp: Column | str, unit: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `unit` since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(unit))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact `duration` to `timestamp`, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def exceeds_duration(
    start: Column | str, end: Column | str, duration: timedelta
) -> Column:
    """Check whether the elapsed time from `start` to `end` exceeds `duration`."""
    return unix_micros(end) - unix_micros(start) > to_micros(duration)


def compute_watermark(max_event_time: Column | str, delay: timedelta) -> Column:
    """Compute the watermark for `max_event_time`, at the millisecond precision Spark uses."""
    return add_duration(floor_time(max_event_time, MILLISECOND), -delay)

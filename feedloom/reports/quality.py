"""Data quality reports on landed rows before cleaning, including data lost to deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from feedloom.feeds import LANDING_ORDER, WEB, Feed
from feedloom.functions.records import is_complete
from feedloom.operators.cleaning import normalise
from feedloom.operators.envelope import FramesByFeed, union_feeds


def field_profile(landed: FramesByFeed) -> DataFrame:
    """Return row, null, empty and distinct counts and the first null record per source and field.

    A row loaded twice counts once. Every field gets an output row, even if the table is empty.
    """
    return union_feeds(landed, _profile_fields).select(
        "source",
        "field",
        "row_count",
        "null_count",
        "empty_count",
        "distinct_count",
        "first_null_record_id",
    )


def duplicate_conflicts(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return duplicate keys among complete rows, with their version count and conflicting fields.

    A single version indicates plain retries. With more, the result depends on which row
    deduplication keeps.
    """
    non_key_fields = [name for name in feed.fields if name not in feed.key]
    versions = (
        normalise(rows.filter(is_complete(feed)), feed)
        .groupBy(*feed.key, *non_key_fields)
        .agg(
            count_distinct("record_id").alias("copies"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    differing_fields = concat_ws(
        ",", *(when(_has_conflicting_values(name), name) for name in non_key_fields)
    )
    key_stats = versions.groupBy(*feed.key).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        differing_fields.alias("differing_fields"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
    return key_stats.filter(col("copies") > 1)


def sessionless_collisions(web_rows: DataFrame) -> DataFrame:
    """Find timestamps where distinct requests without a session id collide on the same key.

    Deduplication keeps only one of these requests.
    """
    sessionless = web_rows.filter(col("session_id").isNull() & is_complete(WEB))
    requests = (
        normalise(sessionless, WEB)
        .groupBy("timestamp", "ip", "url", "method")
        .agg(
            count_distinct("record_id").alias("rows"),
            F.max(struct(*LANDING_ORDER)).alias("latest"),
        )
    )
    timestamp_stats = requests.groupBy("timestamp").agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("requests"),
        count_distinct("ip").alias("ips"),
        F.max("latest")["record_id"].alias("kept_record_id"),
    )
    return timestamp_stats.filter(col("requests") > 1)


def _has_conflicting_values(name: str) -> Column:
    is_partly_null = (count(name) > 0) & (count(name) < count("*"))
    return is_partly_null | (F.min(name) != F.max(name))


def _profile_fields(rows: DataFrame, feed: Feed) -> DataFrame:
    # A single shuffle deduplicates both the records and each field's values. Records are shuffled
    # with their values reduced to flags: null, empty (true) or populated (false).
    flagged = rows.withColumn("flags", struct(*map(_is_empty, feed.schema)))
    record_columns = [*LANDING_ORDER, "flags"]
    grouping_sets = [record_columns, *([name] for name in feed.fields)]
    groups = flagged.groupingSets(grouping_sets, *record_columns, *feed.fields).count()
    is_record = col("flags").isNotNull()

    def build_profile(name: str) -> Column:
        is_empty = col("flags")[name]
        is_null = is_record & is_empty.isNull()
        first_null = F.min(when(is_null, struct(*LANDING_ORDER)))
        return struct(
            lit(name).alias("field"),
            count_if(is_record).alias("row_count"),
            count_if(is_null).alias("null_count"),
            count_if(is_empty).alias("empty_count"),
            count(name).alias("distinct_count"),
            first_null["record_id"].alias("first_null_record_id"),
        )

    profiles = array(*map(build_profile, feed.fields)).alias("profiles")
    return groups.agg(profiles).select(inline("profiles"))


def _is_empty(field: StructField) -> Column:
    value = col(field.name)
    is_string = isinstance(field.dataType, StringType)
    return (value == "" if is_string else when(value.isNotNull(), False)).alias(
        field.name
    )

"""Reports on raw producer messages and their parsing and cleaning outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    try_parse_json,
    when,
)

from feedloom.feeds import BROKER_ORDER, Feed
from feedloom.functions.clock import HOUR, floor_time, utc_date
from feedloom.functions.json_text import json_kind
from feedloom.functions.measures import total
from feedloom.functions.records import record_key
from feedloom.operators.envelope import FramesByFeed, union_feeds
from feedloom.operators.joins import join_group_aggregates
from feedloom.operators.parsing import (
    DEAD_LETTER,
    INCOMPLETE,
    REASONS,
    USABLE,
    classify,
    parse,
)
from feedloom.storage.workspace import materialise

_SOURCE_DAY_KEYS = ["source", "arrival_date"]


def dead_letter_rates(topics: FramesByFeed) -> DataFrame:
    """Return dead-letter counts by reason and the overall rate, per source and arrival hour."""
    hour = floor_time("broker_ts", HOUR).alias("hour_start")
    reasons = union_feeds(
        topics, lambda rows, feed: parse(rows, feed, ()).select(hour, "reason")
    )
    return reasons.groupBy("source", "hour_start").agg(
        count("*").alias("messages"),
        *(count_if(col("reason") == reason).alias(reason) for reason in REASONS),
        (count("reason") / count("*")).alias("dead_share"),
    )


def schema_drift(topics: FramesByFeed) -> DataFrame:
    """Return counts and first and last seen times per source, top-level field and JSON type."""
    return (
        union_feeds(topics, _extract_payload_fields)
        .groupBy("source", "field", "json_kind", "in_schema")
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )


def reconcile(topics: FramesByFeed) -> DataFrame:
    """Count dead-letter, incomplete, duplicate and kept messages per source and arrival date.

    The query fails if these don't sum to an independent count of the raw messages.
    """
    input_counts = (
        union_feeds(topics)
        .groupBy("source", utc_date("broker_ts").alias("arrival_date"))
        .agg(count("*").alias("messages"))
    )
    return reconcile_daily_counts(input_counts, _count_daily_outcomes(topics))


def reconcile_daily_counts(
    input_counts: DataFrame, outcome_counts: DataFrame
) -> DataFrame:
    """Join daily `messages` counts to outcome counts, failing if any day's totals differ."""
    outcome_columns = [
        name for name in outcome_counts.columns if name not in _SOURCE_DAY_KEYS
    ]
    counts_match = col("messages").eqNullSafe(
        sum(col(name) for name in outcome_columns)
    )
    error_message = concat_ws(
        " ", lit("messages are unaccounted for:"), *_SOURCE_DAY_KEYS
    )
    return input_counts.join(outcome_counts, _SOURCE_DAY_KEYS, "full").filter(
        assert_true(counts_match, error_message).isNull()
    )


def trace_message_outcomes(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return each message's `outcome` and key, with the partition and offset kept for that key.

    The outcome is `dead_letter`, `incomplete`, `kept` or `superseded`. Messages are parsed once,
    and only duplicate keys are joined back to them.
    """
    outcome = col("outcome")
    position = struct(*BROKER_ORDER)
    key_fields = [
        when(outcome != DEAD_LETTER, col(name)).alias(name) for name in feed.key
    ]
    classified = classify(messages, feed).select(*BROKER_ORDER, outcome, *key_fields)
    materialised = materialise(classified, "outcomes")
    with_latest = join_group_aggregates(
        materialised.withColumn(
            "record_key", when(outcome == USABLE, record_key(feed))
        ),
        key=["record_key"],
        spread_by=["partition_id", "msg_offset"],
        aggregates=[F.max(position).alias("latest"), count("*").alias("copies")],
        refine=lambda key_stats: key_stats.filter(col("copies") > 1),
    )
    latest_position = when(outcome == USABLE, coalesce("latest", position))
    final_outcome = (
        when(outcome != USABLE, outcome)
        .when(latest_position == position, "kept")
        .otherwise("superseded")
    )
    return with_latest.select(
        "partition_id",
        "msg_offset",
        final_outcome.alias("outcome"),
        *feed.key,
        latest_position["partition_id"].alias("kept_partition_id"),
        latest_position["msg_offset"].alias("kept_offset"),
    )


def _extract_payload_fields(messages: DataFrame, feed: Feed) -> DataFrame:
    payloads = messages.select(
        "broker_ts", try_parse_json(col("msg_value").cast("string")).alias("json")
    )
    exploded = payloads.lateralJoin(
        messages.sparkSession.tvf.variant_explode(col("json").outer())
    )
    # Skip array elements, which have a null key.
    return exploded.filter(col("key").isNotNull()).select(
        "broker_ts",
        col("key").alias("field"),
        json_kind(col("value")).alias("json_kind"),
        col("key").isin(feed.fields).alias("in_schema"),
    )


def _count_daily_outcomes(topics: FramesByFeed) -> DataFrame:
    """Count messages by outcome per source and arrival date.

    The message kept for a key always falls on that key's last arrival date, so no ranking is
    needed. Two grouping sets compute the daily counts and each key's last date from a single parse.
    """
    outcome = col("outcome")
    is_key_group = col("is_key")
    groups = (
        union_feeds(topics, _classify_with_keys)
        .groupingSets(
            [["source", "outcome", "day"], ["source", "outcome", "record_key"]],
            *["source", "outcome", "day", "record_key"],
        )
        .agg(count("*").alias("size"), F.max("arrival_date").alias("arrival_date"))
        .withColumn("is_key", col("day").isNull())
    )
    dead_letter_count, incomplete_count, usable_count = (
        total(when(~is_key_group & (outcome == outcome_name), col("size")))
        for outcome_name in (DEAD_LETTER, INCOMPLETE, USABLE)
    )
    distinct_key_count = count_if(is_key_group & (outcome == USABLE))
    return groups.groupBy(*_SOURCE_DAY_KEYS).agg(
        dead_letter_count.alias("dead_letters"),
        incomplete_count.alias("incomplete"),
        (usable_count - distinct_key_count).alias("duplicates"),
        distinct_key_count.alias("kept"),
    )


def _classify_with_keys(messages: DataFrame, feed: Feed) -> DataFrame:
    return classify(messages, feed).select(
        utc_date("broker_ts").alias("day"),
        utc_date("broker_ts").alias("arrival_date"),
        "outcome",
        record_key(feed).alias("record_key"),
    )

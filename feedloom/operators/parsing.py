"""Parse raw messages against a fixed schema and separate valid records from dead letters.

All functions are stateless and shuffle-free, so they accept both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, when
from pyspark.sql.types import StringType, StructType, TimestampType

from feedloom.feeds import BROKER_ORDER, Feed
from feedloom.functions.json_text import (
    is_json_sql,
    is_quoted_sql,
    strip_whitespace_sql,
    parse_timestamp_sql,
)
from feedloom.functions.records import is_complete, quote_identifier

NULL_PAYLOAD = "null_payload"
BLANK_PAYLOAD = "blank_payload"
MALFORMED_JSON = "malformed_json"
SCHEMA_MISMATCH = "schema_mismatch"
REASONS = (NULL_PAYLOAD, BLANK_PAYLOAD, MALFORMED_JSON, SCHEMA_MISMATCH)

DEAD_LETTER = "dead_letter"
INCOMPLETE = "incomplete"
USABLE = "usable"

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "timeZone": "UTC",
}


def read_json(
    df: DataFrame, json_column: str, schema: StructType, into: str = "record"
) -> DataFrame:
    """Parse `json_column` and add a struct column `into` with its `fields` and an error `reason`.

    `reason` is null if the text is a single JSON object whose fields are each absent, null or of
    the expected type; otherwise it is one of `REASONS`. A mismatched field becomes null without
    affecting the others.
    """
    raw = quote_identifier(json_column)
    parsed = quote_identifier(into)
    read_schema = StructType()
    timestamp_columns = {}
    fields = []
    checks = [f"{parsed} IS NOT NULL", f"{parsed}.{_CORRUPT_RECORD_COLUMN} IS NULL"]
    for field in schema:
        value = f"{parsed}.{quote_identifier(field.name)}"
        if isinstance(field.dataType, TimestampType):
            read_schema.add(field.name, StringType())
            raw_value = value
            value = f"_time_{len(timestamp_columns)}"
            timestamp_columns[value] = expr(
                parse_timestamp_sql(
                    raw_value, is_quoted_sql(raw, quote_identifier(field.name))
                )
            )
            checks.append(f"({value} IS NOT NULL OR {raw_value} IS NULL)")
        else:
            read_schema.add(field)
        fields.append(f"{value} AS {quote_identifier(field.name)}")

    reason = f"""CASE
        WHEN {" AND ".join(checks)} THEN NULL
        WHEN {raw} IS NULL THEN '{NULL_PAYLOAD}'
        WHEN {strip_whitespace_sql(raw)} = '' THEN '{BLANK_PAYLOAD}'
        WHEN {is_json_sql(raw)} THEN '{SCHEMA_MISMATCH}'
        ELSE '{MALFORMED_JSON}'
    END"""
    record = f"struct(struct({', '.join(fields)}) AS fields, {reason} AS reason)"
    # The optimizer inlines a plain expression into every filter that uses it. It cannot inline
    # through a generator, so exploding a one-element array parses each payload exactly once.
    return (
        df.withColumn(
            into,
            from_json(
                json_column,
                read_schema.add(_CORRUPT_RECORD_COLUMN, "string"),
                _READ_OPTIONS,
            ),
        )
        .withColumns(timestamp_columns)
        .withColumn(into, expr(f"explode(array({record}))"))
        .drop(*timestamp_columns)
    )


def parse(
    messages: DataFrame, feed: Feed, needed: Collection[str] | None = None
) -> DataFrame:
    """Add the `raw_payload` string, dead-letter `reason` and parsed feed fields to each message.

    String fields accept any value, so they never affect the reason. If `needed` is given, string
    fields not listed in it are skipped instead of decoded.
    """
    fields = [
        field
        for field in feed.schema
        if needed is None
        or field.name in needed
        or not isinstance(field.dataType, StringType)
    ]
    decoded = messages.selectExpr("*", "CAST(msg_value AS STRING) AS raw_payload")
    records = read_json(decoded, "raw_payload", StructType(fields))
    return records.select("*", "record.reason", "record.fields.*").drop(
        records["record"]
    )


def parse_well_formed(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the well-formed messages as typed records, each with its broker position."""
    return (
        parse(messages, feed)
        .filter("reason IS NULL")
        .select(*BROKER_ORDER, *feed.fields)
    )


def dead_letters(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the messages that `parse_well_formed` rejects, with their raw payload and reason."""
    rejected = parse(messages, feed, needed=()).filter("reason IS NOT NULL")
    return rejected.select(
        lit(feed.source).alias("source"), *BROKER_ORDER, "raw_payload", "reason"
    )


def classify(messages: DataFrame, feed: Feed) -> DataFrame:
    """Parse each message's key and required fields, and add an `outcome` column.

    The outcome is `DEAD_LETTER`, `INCOMPLETE` or `USABLE`.
    """
    outcome = (
        when(col("reason").isNotNull(), DEAD_LETTER)
        .when(is_complete(feed), USABLE)
        .otherwise(INCOMPLETE)
    )
    return parse(messages, feed, {*feed.required, *feed.key}).withColumn(
        "outcome", outcome
    )


def split_leniently(messages: DataFrame, feed: Feed) -> DataFrame:
    """Route only null and blank messages to `dead_letter`, and parse the rest permissively.

    This preserves the valid fields of a partially invalid object, at the cost of passing malformed
    JSON downstream as a row of nulls.
    """
    reason = col("reason")
    is_empty = reason.isin(NULL_PAYLOAD, BLANK_PAYLOAD)
    is_not_malformed = ~reason.eqNullSafe(MALFORMED_JSON)
    return parse(messages, feed).select(
        *BROKER_ORDER,
        when(is_empty, DEAD_LETTER).otherwise("parsed").alias("route"),
        when(is_empty, col("raw_payload")).alias("raw_payload"),
        *(when(is_not_malformed, col(name)).alias(name) for name in feed.fields),
    )

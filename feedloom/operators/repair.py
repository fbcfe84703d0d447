"""Recover dead letters caused by common producer serialisation errors."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from feedloom.feeds import BROKER_ORDER, Feed
from feedloom.functions.json_text import is_json_sql, strip_whitespace_sql
from feedloom.operators.parsing import read_json

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Unwraps a one-element array or a JSON string. Any other valid JSON is returned unchanged.
_UNWRAP_SQL = f"""CASE
    WHEN NOT {is_json_sql("_text")} THEN NULL
    WHEN _text LIKE '[%' AND json_array_length(_text) = 1 THEN substr(_text, 2, length(_text) - 2)
    WHEN _text LIKE '"%' THEN CAST(try_parse_json(_text) AS STRING)
    ELSE _text
END"""


def repair(dead_letters: DataFrame, feed: Feed) -> DataFrame:
    """Add a `recovered` flag and the feed's fields, which are null unless recovery succeeded.

    Two errors are fixed: a record wrapped once in an array or a JSON string, and plain numbers
    sent in quotes. The payload is parsed twice: with numeric fields as strings to validate
    everything else, and with the feed's schema to keep the correctly typed numbers.
    """
    numeric_fields = {
        f.name for f in feed.schema if isinstance(f.dataType, NumericType)
    }
    lenient_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in numeric_fields else f
            for f in feed.schema
        ]
    )
    df = dead_letters.withColumn("_text", expr(strip_whitespace_sql("raw_payload")))
    df = df.withColumn("_text", expr(_UNWRAP_SQL))
    df = read_json(df, "_text", feed.schema, into="_typed")
    df = read_json(df, "_text", lenient_schema, into="_loose")

    values = {name: col("_typed.fields")[name] for name in feed.fields}
    checks = [col("_loose.reason").isNull()]
    for field in (f for f in feed.schema if f.name in numeric_fields):
        raw_value = col("_loose.fields")[field.name]
        values[field.name] = coalesce(
            values[field.name], _cast_quoted_number(raw_value, field)
        )
        checks.append(raw_value.isNull() | values[field.name].isNotNull())

    return df.withColumn("recovered", reduce(and_, checks)).select(
        *(name for name in dead_letters.columns if name not in feed.fields),
        "recovered",
        *(when(col("recovered"), value).alias(name) for name, value in values.items()),
    )


def recovered_records(dead_letters: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's dead letters recovered by `repair` as typed records, ready for cleaning."""
    repaired = repair(dead_letters.filter(col("source") == feed.source), feed)
    return repaired.filter("recovered").select(*BROKER_ORDER, *feed.fields)


def _cast_quoted_number(raw_value: Column, field: StructField) -> Column:
    pattern = (
        _INTEGER_PATTERN
        if isinstance(field.dataType, IntegralType)
        else _DECIMAL_PATTERN
    )
    return when(raw_value.rlike(pattern), raw_value.try_cast(field.dataType))

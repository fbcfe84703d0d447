"""JSON validation, timestamp parsing and the standard JSON serialisation for records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    when,
)

_PAYLOAD_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}

# Regex components of an ISO 8601 timestamp.
_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d{1,9})?"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"

# Epoch seconds for years 1 to 9999. Epoch milliseconds sent by mistake fall outside this range.
_VALID_EPOCH_RANGE_SQL = "BETWEEN -62135596800 AND 253402300799"


def strip_whitespace_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing JSON whitespace from `expr`."""
    return rf"btrim({expr}, ' \t\r\n')"


def is_json_sql(expr: str) -> str:
    """Build SQL that checks whether `expr` is a single valid JSON value.

    Spark stops parsing after the first value, so it would accept `404 not found` as a number.
    Wrapping the input in an object forces it to parse the whole string.
    """
    return f"""(try_parse_json('{{"value":' || {expr} || '}}') IS NOT NULL)"""


def is_quoted_sql(expr: str, quoted_field: str) -> str:
    """Build SQL that checks whether `quoted_field` is a string in the JSON object `expr`."""
    value_sql = f"try_cast(try_parse_json({expr}) AS STRUCT<{quoted_field}: VARIANT>).{quoted_field}"
    return f"(schema_of_variant({value_sql}) <=> 'STRING')"


def parse_timestamp_sql(expr: str, is_quoted: str) -> str:
    """Build SQL that parses `expr` as an ISO 8601 timestamp or, unless `is_quoted`, epoch seconds.

    Other input yields null. A plain cast would parse "10:00" as today and "12345" as a year, and
    one such message would advance the watermark past all real events. The time zone defaults to UTC.
    """
    seconds_sql = f"try_cast({expr} AS BIGINT)"
    full_pattern = (
        rf"r'\A{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:{_TIMEZONE_PATTERN})\z'"
    )
    partial_pattern = rf"r'\A({_DATE_HOUR_MINUTE_PATTERN})({_SECONDS_PATTERN})?({_TIMEZONE_PATTERN})?\z'"
    normalised_sql = " || ".join(
        f"coalesce(nullif(regexp_extract({expr}, {partial_pattern}, {group}), ''), '{default}')"
        for group, default in enumerate(["", ":00", "Z"], start=1)
    )
    return f"""CASE
        WHEN {expr} RLIKE {full_pattern} THEN try_cast({expr} AS TIMESTAMP_LTZ)
        WHEN {expr} RLIKE {partial_pattern} THEN try_cast({normalised_sql} AS TIMESTAMP_LTZ)
        WHEN {seconds_sql} {_VALID_EPOCH_RANGE_SQL} THEN if({is_quoted}, NULL, timestamp_seconds({seconds_sql}))
    END"""


def json_kind(value: Column) -> Column:
    """Return the JSON type of a variant: string, boolean, array, object, null or number."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(spark_type.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(spark_type))
        .when(spark_type == "VOID", "null")
        .otherwise("number")
    )


def to_payload(*fields: Column | str) -> Column:
    """Serialise `fields` as a JSON object, omitting nulls and using millisecond UTC timestamps."""
    return to_json(struct(*fields), _PAYLOAD_OPTIONS)

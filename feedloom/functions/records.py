"""Row-level expressions for feed records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import starmap

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    unix_micros,
    url_encode,
    when,
)
from pyspark.sql.types import DataType, StringType, TimestampType

from feedloom.feeds import Feed


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this is pushed down to Parquet scans."""
    return expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "true"
    )


def is_complete(feed: Feed) -> Column:
    """Check whether the record has every required field."""
    return all_not_null(feed.required)


def missing_fields(feed: Feed) -> Column:
    """Return the comma-separated names of the record's missing required fields."""
    return concat_ws(",", *(when(col(name).isNull(), name) for name in feed.required))


def record_key(feed: Feed, fields: Mapping[str, Column] | None = None) -> Column:
    """Build the record key as a `|`-delimited string, with timestamps as epoch microseconds.

    Key parts come from `fields` if given, otherwise from columns of the same name. Distinct keys
    never collide: all parts except the last are escaped, with nulls encoded as `%`, and a null
    last part is omitted along with its delimiter.
    """
    *leading_parts, last_part = (
        (fields[name] if fields else col(name), feed.schema[name].dataType)
        for name in feed.key
    )
    if not leading_parts:
        return _cast_to_string(*last_part)
    return concat_ws(
        "|", *starmap(_escape_key_part, leading_parts), _cast_to_string(*last_part)
    )


def _cast_to_string(part: Column, kind: DataType) -> Column:
    return (unix_micros(part) if isinstance(kind, TimestampType) else part).cast(
        "string"
    )


def _escape_key_part(part: Column, kind: DataType) -> Column:
    encoded = (
        url_encode(part)
        if isinstance(kind, StringType)
        else _cast_to_string(part, kind)
    )
    return coalesce(encoded, lit("%"))

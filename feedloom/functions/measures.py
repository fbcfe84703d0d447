"""Numeric helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length


def is_finite(column: Column | str) -> Column:
    """Check that `column` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(column) < float("inf")


def total(column: Column | str) -> Column:
    """Sum `column`, returning 0 if all values are null."""
    return coalesce(F.sum(column), lit(0))


def total_bytes(column: Column | str) -> Column:
    """Sum the byte lengths of a string or binary column, counting nulls as 0."""
    return total(octet_length(column))

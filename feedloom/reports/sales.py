"""Revenue and top-product reports over deduplicated transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    when,
)

from feedloom.feeds import SALES
from feedloom.functions.clock import utc_date
from feedloom.functions.measures import is_finite, total
from feedloom.operators.cleaning import get_latest_records, normalise


def daily_revenue(records: DataFrame) -> DataFrame:
    """Return gross revenue and refunds per sale date and currency, from uncleaned sales.

    Non-finite amounts are counted separately so they don't propagate into the daily totals.
    """
    amount = col("amount")
    return (
        _prepare_daily_sales(records, "currency")
        .groupBy("sale_date", "currency")
        .agg(
            count("*").alias("transactions"),
            F.sum("quantity").alias("units"),
            total(when(is_finite(amount) & (amount > 0), amount)).alias("gross"),
            total(when(is_finite(amount) & (amount < 0), -amount)).alias("refunds"),
            count_if(~is_finite(amount)).alias("bad_amounts"),
        )
    )


def top_products(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` products by units sold, from uncleaned sales.

    Each task keeps only its local `top_n` per day before the final ranking.
    """
    product_totals = (
        _prepare_daily_sales(records, "product_id", "user_id")
        .groupBy("sale_date", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            count("*").alias("transactions"),
            count_distinct("user_id").alias("buyers"),
        )
    )
    rank_window = Window.partitionBy("sale_date").orderBy(desc("units"), "product_id")
    ranked = product_totals.withColumn("position", row_number().over(rank_window))
    return ranked.filter(col("position") <= top_n).select(
        "sale_date", "position", "product_id", "units", "transactions", "buyers"
    )


def _prepare_daily_sales(records: DataFrame, *columns: str) -> DataFrame:
    sales = get_latest_records(
        records, SALES, ["timestamp", "price", "quantity", *columns]
    )
    return normalise(sales, SALES).withColumn("sale_date", utc_date("timestamp"))

"""Estimate the unit price of a sale from its product and currency.

A price is a product's list price times an exchange rate, so the log price is a sum of two
effects. The effects are stored in tables, so the model scales with the catalogue.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    log,
    percentile_approx,
    zeroifnull,
)

from feedloom.functions.measures import is_finite
from feedloom.operators.joins import hint_by_size
from feedloom.storage.files import Location, join
from feedloom.storage.workspace import materialise

# SQL expressions for each factor's level. Hashing keeps rows in the effect tables fixed-width.
_FACTOR_EXPRESSIONS = {
    "currency_level": "xxhash64(upper(trim(currency)))",
    "product_level": "xxhash64(product_id)",
}
_EFFECTS_SCHEMA = "level bigint, effect double"
_SETTINGS_FILE = "model.json"


@dataclass(frozen=True)
class PriceModel:
    """An additive model of log price.

    Attributes:
        factors: The SQL expression that derives each feature from a sale.
        base: The baseline log price, or None if the training data had no valid prices.
        effects: For each factor, a stored table of each `level`'s offset from the baseline.
    """

    factors: Mapping[str, str]
    base: float | None
    effects: Mapping[str, DataFrame]

    def transform(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_price` to a table or stream. Unseen levels have an effect of zero."""
        estimated = self.with_log_estimate(
            sales.withColumns(_build_factor_columns(self.factors))
        )
        # Clamp the exponent so the result is a finite, positive double.
        price = expr(
            "nvl2(log_estimate, exp(least(greatest(log_estimate, -700), 700)), NULL)"
        )
        return estimated.select(*sales.columns, price.alias("predicted_price"))

    def with_log_estimate(self, features: DataFrame) -> DataFrame:
        """Add `log_estimate` to a DataFrame that has a column for each factor."""
        df = features.withColumn("log_estimate", lit(self.base).cast("double"))
        for factor, effects in self.effects.items():
            joined = df.join(
                hint_by_size(effects).toDF(factor, "_effect"), factor, "left"
            )
            updated_estimate = col("log_estimate") + zeroifnull("_effect")
            df = joined.withColumn("log_estimate", updated_estimate).drop("_effect")
        return df

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its feature expressions to a new folder."""
        for factor, effects in self.effects.items():
            effects.write.parquet(join(path, factor))
        settings = {"factors": dict(self.factors), "base": self.base}
        Location(spark, join(path, _SETTINGS_FILE)).create(json.dumps(settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        """Load a model written by `save`."""
        settings = json.loads(Location(spark, join(path, _SETTINGS_FILE)).read_text())
        effects = {
            factor: spark.read.schema(_EFFECTS_SCHEMA).parquet(join(path, factor))
            for factor in settings["factors"]
        }
        return cls(settings["factors"], settings["base"], effects)


def has_usable_price() -> Column:
    """Return whether a sale's price is finite and positive. The result is never null."""
    return coalesce(is_finite("price") & (col("price") > 0), lit(False))


def train_price_model(sales: DataFrame, num_iterations: int = 2) -> PriceModel:
    """Fit the effects by median polish, which is robust to price outliers.

    Sales are first aggregated to the median log price per product and currency. Each iteration
    then sets each factor's effects to the median residuals after accounting for the other factor.
    """
    priced = sales.filter(has_usable_price()).withColumns(
        _build_factor_columns(_FACTOR_EXPRESSIONS)
    )
    medians = priced.groupBy(*_FACTOR_EXPRESSIONS).agg(
        _approx_median(log("price")).alias("log_price")
    )
    cell_medians = materialise(medians, "median-prices")
    model = PriceModel(
        _FACTOR_EXPRESSIONS,
        cell_medians.agg(_approx_median("log_price")).first()[0],
        {},
    )

    median_residual = _approx_median(col("log_price") - col("log_estimate")).alias(
        "effect"
    )
    for factor in [*_FACTOR_EXPRESSIONS] * num_iterations:
        other_effects = {
            name: table for name, table in model.effects.items() if name != factor
        }
        estimated = replace(model, effects=other_effects).with_log_estimate(
            cell_medians
        )
        effects = estimated.groupBy(col(factor).alias("level")).agg(median_residual)
        model = replace(
            model, effects={**other_effects, factor: materialise(effects, "effects")}
        )
    return model


def _build_factor_columns(factors: Mapping[str, str]) -> dict[str, Column]:
    return {factor: expr(expression) for factor, expression in factors.items()}


def _approx_median(column: Column | str) -> Column:
    return percentile_approx(column, 0.5, 1000)

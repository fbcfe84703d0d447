"""Deploy a model from the `model_terms` table to a path that scoring jobs can load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedloom.sources.tables import Tables
from feedloom.storage.workspace import new_temp_path

CURRENT, CANDIDATE = "current", "candidate"


def get_model_weights(tables: Tables, model_name: str) -> DataFrame:
    """Return the terms and weights of the named model."""
    terms = tables.read("model_terms")
    return terms.filter(col("model_name") == model_name).select("term", "weight")


def deploy_model(tables: Tables, model_name: str) -> str:
    """Save the named model to a new directory and return its path."""
    model_path = new_temp_path(tables.spark, "model")
    get_model_weights(tables, model_name).write.parquet(model_path)
    return model_path

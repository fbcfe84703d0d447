"""Load saved models and apply them to tables or streams of unified events."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.scoring.terms import WEIGHTS_SCHEMA, load_term_model
from feedloom.storage.files import Location, join


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a Spark ML pipeline that includes its feature stages, or a table of term weights."""
    if Location(spark, join(path, "metadata")).exists():
        return PipelineModel.load(path)
    return load_term_model(
        spark.read.schema(WEIGHTS_SCHEMA).parquet(path)
    ).as_pipeline()


def score_with_model(
    df: DataFrame, model: PipelineModel, prediction_column: str = "prediction"
) -> DataFrame:
    """Add the model's prediction and, for a classifier, the `probability` of class 1.

    Intermediate pipeline columns are dropped.
    """
    scored = model.transform(df)
    output_columns = [col(prediction_column)]
    if "probability" in scored.columns and "probability" not in df.columns:
        probability = col("probability")
        if isinstance(scored.schema["probability"].dataType, VectorUDT):
            probability = vector_to_array(probability)[1]
        output_columns.insert(0, probability.alias("probability"))
    return scored.select(*df.columns, *output_columns)

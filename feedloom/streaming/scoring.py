"""Score a stream of unified events with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedloom.scoring.models import load_model, score_with_model
from feedloom.streaming.queries import StreamOptions, run_stream


def run_scoring(
    events: DataFrame, model: str, model_name: str, output: str, options: StreamOptions
) -> DataFrame:
    """Append events with their scores and `model_name`, partitioned by source. Return the output.

    The model is loaded from `model` on every start and is not part of the checkpoint. To deploy a
    new model, restart the job with the new path; it resumes at the next unscored event.
    """
    scored_df = score_with_model(events, load_model(events.sparkSession, model))
    output_df = scored_df.withColumn("model_name", lit(model_name))
    return run_stream("scored_events", output_df, output, options, ["source"])

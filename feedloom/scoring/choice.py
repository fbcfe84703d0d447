"""Select the scorer configured for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedloom.scoring.endpoint import Endpoint, Scorer, score_with_endpoint
from feedloom.scoring.models import load_model, score_with_model


def score_events(
    events: DataFrame,
    model_path: str | None = None,
    endpoint: Endpoint | Scorer | None = None,
) -> DataFrame:
    """Score events with the model at `model_path` if set, otherwise with `endpoint`.

    If neither is set, the events are returned unchanged.
    """
    if model_path:
        return score_with_model(events, load_model(events.sparkSession, model_path))
    return score_with_endpoint(events, endpoint) if endpoint else events

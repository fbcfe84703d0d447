"""Evaluate term models against human labels and compare them with each other.

`models` is a table of `model_name`, `term` and `weight`, of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from feedloom.functions.clock import utc_date
from feedloom.functions.measures import total
from feedloom.operators.running import Series, running_sum
from feedloom.scoring.examples import with_labels
from feedloom.scoring.terms import log_odds_by_model, sigmoid
from feedloom.storage.workspace import materialise

_MODEL_AND_SOURCE = ("model_name", "source")

# Bucket width in log-odds. Scores are bucketed so that ranking can run in parallel tasks.
_SCORE_BUCKET_WIDTH = 1 / 1024


def score_histogram(
    events: DataFrame, labels: DataFrame, models: DataFrame
) -> DataFrame:
    """Count the labelled `positives` and `negatives` per model, source and log-odds `z`.

    Only labelled events are scored, since scoring a payload costs more than shuffling it.
    """
    model_names = [name for (name,) in models.select("model_name").distinct().collect()]
    labelled = with_labels(events, labels).select(
        "event_id", "source", "label", "payload_json"
    )
    return (
        log_odds_by_model(labelled, models, model_names)
        .select("source", "label", explode("log_odds").alias("model_name", "z"))
        .groupBy(*_MODEL_AND_SOURCE, "z")
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
        )
    )


def evaluate(events: DataFrame, labels: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the confusion matrix and exact ROC AUC per model and source.

    AUC is computed without a pairwise join: each positive is credited with all lower-scoring
    negatives and half of the tied ones. It is null if either class is missing.
    """
    histogram = materialise(score_histogram(events, labels, models), "scores")
    by_score = Series("z", floor(col("z") / _SCORE_BUCKET_WIDTH), _MODEL_AND_SOURCE)
    ranked = running_sum(
        histogram, by_score, include_own=False, negatives_below="negatives"
    )

    positives = col("positives")
    negatives = col("negatives")
    is_flagged = col("z") > 0
    u_statistic = F.sum(positives * (col("negatives_below") + negatives / 2))
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return ranked.groupBy(*_MODEL_AND_SOURCE).agg(
        total(when(is_flagged, positives)).alias("true_positives"),
        total(when(is_flagged, negatives)).alias("false_positives"),
        total(when(~is_flagged, negatives)).alias("true_negatives"),
        total(when(~is_flagged, positives)).alias("false_negatives"),
        try_divide(u_statistic, pair_count).alias("auc"),
    )


def calibration(
    events: DataFrame, labels: DataFrame, models: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compare predicted and labelled abuse rates per model and probability bin (`band`).

    Band 0 holds the lowest probabilities. A model is well calibrated where `mean_probability`
    matches `abusive_share`.
    """
    probability = sigmoid("z")
    event_count = col("positives") + col("negatives")
    bin_index = least(floor(probability * num_bins), lit(num_bins - 1)).cast("int")
    return (
        score_histogram(events, labels, models)
        .groupBy("model_name", bin_index.alias("band"))
        .agg(
            F.sum(event_count).alias("events"),
            (F.sum(probability * event_count) / F.sum(event_count)).alias(
                "mean_probability"
            ),
            (F.sum("positives") / F.sum(event_count)).alias("abusive_share"),
        )
    )


def compare_daily(
    events: DataFrame, models: DataFrame, current: str, candidate: str
) -> DataFrame:
    """Report two models' flag counts, disagreements and mean scores per source and ingest date."""
    ingest_date = utc_date("ingest_ts").alias("ingest_date")
    dated_events = events.select("event_id", "source", ingest_date, "payload_json")
    scored = log_odds_by_model(dated_events, models, [current, candidate]).withColumns(
        {"current": col("log_odds")[current], "candidate": col("log_odds")[candidate]}
    )
    current_flagged = col("current") > 0
    candidate_flagged = col("candidate") > 0
    return scored.groupBy("source", "ingest_date").agg(
        count("*").alias("events"),
        count_if(current_flagged).alias("current_flagged"),
        count_if(candidate_flagged).alias("candidate_flagged"),
        count_if(current_flagged != candidate_flagged).alias("disagreements"),
        avg(sigmoid("current")).alias("current_mean"),
        avg(sigmoid("candidate")).alias("candidate_mean"),
    )

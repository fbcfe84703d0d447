"""Scoring, evaluation and training."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.feeds import SALES
from feedloom.operators.cleaning import get_latest_records
from feedloom.plans.backlog import (
    AFTER_STOP,
    BEFORE_STOP,
    delivery_by_cutoff,
    build_drain_options,
)
from feedloom.plans.deploy import CANDIDATE, CURRENT, deploy_model, get_model_weights
from feedloom.scoring.classifier import train_classifier
from feedloom.scoring.endpoint import digest_scorer, retry_failed, score_with_endpoint
from feedloom.scoring.evaluation import calibration, compare_daily, evaluate
from feedloom.scoring.models import load_model, score_with_model
from feedloom.scoring.prices import PriceModel, has_usable_price, train_price_model
from feedloom.scoring.refit import refit, refit_report
from feedloom.scoring.terms import load_term_model
from feedloom.sources.deliveries import replay
from feedloom.sources.tables import Tables
from feedloom.storage.files import join
from feedloom.storage.parquet import publish
from feedloom.storage.workspace import materialise, new_temp_path
from feedloom.streaming.scoring import run_scoring

SWAP_TIME = datetime(2025, 2, 24, tzinfo=timezone.utc)
CLASSIFIER_TRAINING_END = datetime(2025, 2, 27, tzinfo=timezone.utc)
PRICE_TRAINING_END = datetime(2025, 3, 8, tzinfo=timezone.utc)


def model_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unified table with the deployed model and publish the scored events.

    The model sums the weights of the distinct words in a payload, so malformed and null payloads
    are scored too. `prediction` is 1 when the log-odds are positive.
    """
    tables = Tables(spark, data_dir)
    model = load_model(spark, deploy_model(tables, CURRENT))
    scored = score_with_model(tables.read("stored_events"), model)
    published = publish(scored, new_temp_path(spark, "scored"), ["source"])
    return published.select(
        "event_id", "timestamp", "source", "probability", "prediction"
    )


def endpoint_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unified table through a scoring endpoint, returning null for failed requests.

    Returns every event with the raw response in `prediction_raw`. `digest_scorer` stands in for the
    endpoint; it needs no network access and rejects bodies over 1 KB.
    """
    events = Tables(spark, data_dir).read("stored_events")
    return score_with_endpoint(events, digest_scorer).drop("payload_json")


def endpoint_retry_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry only the events left without a response after a scoring endpoint outage.

    Existing responses are preserved, even empty ones. Returns every scored event with its response
    and a `retried` flag. The response stays null if the retry also fails.
    """
    retried = retry_failed(Tables(spark, data_dir).read("scored_events"), digest_scorer)
    return retried.select("event_id", "source", "prediction_raw", "retried")


def model_swap_restart(
    spark: SparkSession, data_dir: str, swap: datetime = SWAP_TIME
) -> DataFrame:
    """Stop the scoring stream and restart it with the candidate model, scoring each event once.

    Events ingested before `swap` are scored by the `current` model and the rest by `candidate`,
    using the same output and checkpoint. Each row records the model that scored it.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "rollout")
    output_path = join(work_dir, "scored")
    options = build_drain_options(tables, work_dir, "stored_events")
    with replay(
        tables.read("stored_events"), delivery_by_cutoff("ingest_ts", swap)
    ) as deliveries:
        for delivery, model_name in ((BEFORE_STOP, CURRENT), (AFTER_STOP, CANDIDATE)):
            deliveries.land(delivery)
            scored = run_scoring(
                deliveries.inbox.stream(),
                deploy_model(tables, model_name),
                model_name,
                output_path,
                options,
            )
    return scored.select(
        "event_id", "source", "model_name", "probability", "prediction"
    )


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix and ROC AUC per source.

    Only events labelled 0 or 1 are included. Run this before choosing which model to deploy. The
    AUC is exact, and null for a source that is missing either class.
    """
    tables = Tables(spark, data_dir)
    models = tables.read("model_terms")
    return evaluate(tables.read("stored_events"), tables.read("event_labels"), models)


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's predicted probabilities with the observed abuse rate in ten bins.

    Where the two differ, the model is miscalibrated and probability thresholds are misleading.
    """
    tables = Tables(spark, data_dir)
    models = tables.read("model_terms")
    return calibration(
        tables.read("stored_events"), tables.read("event_labels"), models
    )


def prediction_daily_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily flag rates and disagreement for the deployed and candidate models.

    No labels are needed, so data drift and the impact of a rollout are visible as soon as events
    are stored. Returns one row per source and ingestion date.
    """
    tables = Tables(spark, data_dir)
    models = tables.read("model_terms")
    return compare_daily(tables.read("stored_events"), models, CURRENT, CANDIDATE)


def event_classifier_train(
    spark: SparkSession, data_dir: str, training_end: datetime = CLASSIFIER_TRAINING_END
) -> DataFrame:
    """Train and save an abuse classifier on earlier events, then score later events as a stream.

    Only events ingested before `training_end` are used for training. The saved pipeline needs only
    the envelope columns, so the ingest job can also load it. Returns the scored holdout events.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_temp_path(spark, "classifier")
    is_training = col("ingest_ts") < training_end
    model_path = join(work_dir, "model")
    training_events = tables.read("stored_events").filter(is_training)
    train_classifier(training_events, tables.read("event_labels")).save(model_path)
    scored = run_scoring(
        tables.stream("stored_events").filter(~is_training),
        model=model_path,
        model_name="trained",
        output=join(work_dir, "scored"),
        options=build_drain_options(tables, work_dir, "stored_events"),
    )
    return scored.select("event_id", "source", "probability", "prediction")


def refit_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the deployed model's weights on labelled events, save them, and report odds ratios.

    Reuses the vocabulary but ignores the existing weights. Returns each term with the number of
    training events that contain it. The result is empty unless both classes are present, and the
    job fails if the fit doesn't converge.
    """
    tables = Tables(spark, data_dir)
    vocabulary = load_term_model(get_model_weights(tables, CURRENT)).vocabulary
    result = refit(
        tables.read("stored_events"), tables.read("event_labels"), vocabulary
    )
    if result:
        result.model.save(spark, new_temp_path(spark, "model"))
    return refit_report(spark, result)


def sale_price_regression(
    spark: SparkSession, data_dir: str, training_end: datetime = PRICE_TRAINING_END
) -> DataFrame:
    """Train and save a unit price model, then predict prices for sales outside the training set.

    Cleaning sets a missing price to 0, which understates revenue. The model uses product and
    currency as features, and trains on sales with a finite positive price that arrived before
    `training_end`.
    """
    columns = ["product_id", "currency", "price"]
    landed = Tables(spark, data_dir).landed(SALES)
    sales = materialise(get_latest_records(landed, SALES, columns), "sales")
    is_training = (col("arrived_at") < training_end) & has_usable_price()
    model_path = new_temp_path(spark, "model")
    train_price_model(sales.filter(is_training)).save(spark, model_path)
    sales_to_score = sales.filter(~is_training).select("transaction_id", *columns)
    return PriceModel.load(spark, model_path).transform(sales_to_score)

"""Train an abuse classifier using only the event envelope columns."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame

from feedloom.scoring.examples import (
    count_total_and_positives,
    aggregate_examples,
    with_labels,
)

# Tokens are whole words in any script, the HTTP status and the source. Letter sequences adjacent
# to digits are skipped to exclude fragments of hexadecimal ids.
_TOKENIZE_SQL = r"""
    SELECT *, concat(
        regexp_extract_all(
            lower(coalesce(payload_json, '')),
            r'status":-?\d+|(?<![\p{L}\d])\p{L}++(?!\d)',
            0),
        array(concat('source=', source))) AS words
    FROM __THIS__
"""
_CONSTANT_PREDICTION_SQL = (
    "SELECT *, {probability}D AS probability, {prediction}D AS prediction FROM __THIS__"
)


def train_classifier(
    events: DataFrame,
    labels: DataFrame,
    num_features: int = 1 << 16,
    weight_variance: float = 1.0,
    max_iterations: int = 40,
) -> PipelineModel:
    """Fit a logistic regression on the tokens of the labelled events.

    The returned pipeline includes feature extraction, so any scoring job can load it. Tokens are
    hashed into `num_features` buckets, so no vocabulary is built and the model size is fixed.
    Weights have a Gaussian prior with variance `weight_variance`, so regularisation weakens as
    labels accumulate. If either class is missing, the model predicts a constant probability.
    """
    feature_stages = [
        SQLTransformer(statement=_TOKENIZE_SQL),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
    ]
    examples = aggregate_examples(
        PipelineModel(feature_stages).transform(with_labels(events, labels))
    )
    total_count, positive_count = count_total_and_positives(examples)
    if not 0 < positive_count < total_count:
        return _constant_classifier((positive_count + 1) / (total_count + 2))

    estimator = LogisticRegression(
        weightCol="events",
        regParam=1 / (weight_variance * total_count),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    return PipelineModel([*feature_stages, estimator.fit(examples)])


def _constant_classifier(probability: float) -> PipelineModel:
    statement = _CONSTANT_PREDICTION_SQL.format(
        probability=probability, prediction=float(probability > 0.5)
    )
    return PipelineModel([SQLTransformer(statement=statement)])

"""Fit new weights for the vocabulary of a deployed term model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedloom.scoring.examples import (
    count_total_and_positives,
    aggregate_examples,
    with_labels,
)
from feedloom.scoring.terms import BIAS, TermModel, build_term_feature_pipeline

_REPORT_SCHEMA = pa.schema(
    {"term": pa.string(), "events": pa.int64(), "odds_ratio": pa.float64()}
)


class NotConvergedError(RuntimeError):
    """The fit did not converge to within the required tolerance."""


@dataclass(frozen=True)
class RefitResult:
    """A fitted model and the number of training events containing each term."""

    model: TermModel
    events: Mapping[str, int]


def refit(
    events: DataFrame,
    labels: DataFrame,
    vocabulary: Sequence[str],
    l2_penalty: float = 0.005,
    tolerance: float = 0.002,
    max_iterations: int = 2000,
) -> RefitResult | None:
    """Minimise the mean log loss plus `l2_penalty` times the sum of squared term weights.

    Returns None if either class is missing. Raises `NotConvergedError` unless the gradient shows
    the weights to be within about `tolerance` of the optimum.
    """
    examples = aggregate_examples(
        build_term_feature_pipeline(vocabulary).transform(with_labels(events, labels))
    )
    count, positives = count_total_and_positives(examples)
    if not 0 < positives < count:
        return None

    model = LogisticRegression(
        weightCol="events",
        regParam=2 * l2_penalty,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-9,
    ).fit(examples)
    term_counts, gradient = _counts_and_gradient(
        model, examples, count, positives, l2_penalty
    )
    error_bound = float(np.linalg.norm(gradient)) / (2 * l2_penalty)
    if not error_bound <= tolerance:
        raise NotConvergedError(
            f"the weights may be {error_bound:.3g} from the optimum"
        )

    weights = dict(zip(vocabulary, model.coefficients.toArray().tolist()))
    counts = dict(zip(vocabulary, np.rint(term_counts).astype(np.int64).tolist()))
    return RefitResult(
        TermModel({BIAS: model.intercept, **weights}), {BIAS: count, **counts}
    )


def refit_report(spark: SparkSession, result: RefitResult | None) -> DataFrame:
    """Report the training event count and odds ratio for each term and for the bias."""
    weights = result.model.weights if result else {}
    rows = [
        {
            "term": term,
            "events": result.events[term],
            "odds_ratio": float(np.exp(weight)),
        }
        for term, weight in weights.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _REPORT_SCHEMA))


def _counts_and_gradient(
    model: LogisticRegressionModel,
    examples: DataFrame,
    count: int,
    positives: int,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    features = col("features")
    sample_weight = col("events").cast("double")
    probability = vector_to_array(col("probability"))[1]
    term_counts, expected, observed, expected_positives = (
        model.transform(examples)
        .agg(
            Summarizer.sum(features, sample_weight),
            Summarizer.sum(features, sample_weight * probability),
            Summarizer.sum(features, sample_weight * col("label")),
            F.sum(sample_weight * probability),
        )
        .first()
    )
    term_gradient = (expected.toArray() - observed.toArray()) / count
    term_gradient += 2 * l2_penalty * model.coefficients.toArray()
    return term_counts.toArray(), np.append(
        term_gradient, (expected_positives - positives) / count
    )

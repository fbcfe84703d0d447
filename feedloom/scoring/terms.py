"""Linear bag-of-words models over payloads, stored as a table of term weights.

A payload's terms are its maximal runs of ASCII letters, lower-cased and deduplicated. The
log-odds of a payload are the bias plus the weights of its terms.

A deployed model runs as a Spark ML pipeline, which scores batch or streaming data without a
shuffle. Reports, which can cover any number of models, join terms to the weights table instead.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    collect_list,
    exp,
    explode,
    expr,
    lit,
    map_from_arrays,
    map_from_entries,
    row_number,
    sort_array,
    struct,
    unwrap_udt,
)

from feedloom.operators.joins import hint_by_size

BIAS = "(bias)"
WEIGHTS_SCHEMA = "term string, weight double"

# Replace the dotted capital I and the Kelvin sign with spaces first: they are the only non-ASCII
# characters that lower-case to ASCII letters.
_SANITISED_PAYLOAD_SQL = (
    r"replace(replace(coalesce(payload_json, ''), '\u0130', ' '), '\u212A', ' ')"
)
_TERMS_SQL = f"array_remove(split(lower({_SANITISED_PAYLOAD_SQL}), '[^a-z]+'), '')"


class TermScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that sums the sparse `weights` to derive `probability` and `prediction`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = dataset.withColumn(
            "log_odds", _deterministic_sum(unwrap_udt("weights")["values"])
        )
        prediction = (col("log_odds") > 0).cast("double")
        return scored.withColumns(
            {"probability": sigmoid("log_odds"), "prediction": prediction}
        )


@dataclass(frozen=True)
class TermModel:
    """A linear model with a weight for each term and for `BIAS`. Missing weights default to 0."""

    weights: Mapping[str, float] = field(default_factory=dict)

    @property
    def vocabulary(self) -> list[str]:
        """The model's terms in sorted order, excluding `BIAS`."""
        return sorted(self.weights.keys() - {BIAS})

    def as_pipeline(self) -> PipelineModel:
        """Convert the model to a Spark ML pipeline that scores in the JVM without a shuffle."""
        vocabulary = self.vocabulary
        vector = Vectors.dense(
            [self.weights.get(term, 0.0) for term in [*vocabulary, BIAS]]
        )
        scaler = ElementwiseProduct(
            scalingVec=vector, inputCol="features", outputCol="weights"
        )
        return PipelineModel(
            [
                *build_term_feature_pipeline(vocabulary, bias=True).stages,
                scaler,
                TermScorer(),
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new folder, from which the scoring jobs can load them."""
        weights = pa.table(
            {"term": list(self.weights), "weight": list(self.weights.values())}
        )
        spark.createDataFrame(weights, WEIGHTS_SCHEMA).write.parquet(path)


def load_term_model(weights: DataFrame) -> TermModel:
    """Load a model from a table of `term` and `weight`."""
    columns = weights.select("term", "weight").toArrow().to_pydict()
    return TermModel(dict(zip(columns["term"], columns["weight"])))


def build_term_feature_pipeline(
    vocabulary: Sequence[str], bias: bool = False
) -> PipelineModel:
    """Build a pipeline that adds `features`, a binary vector of the terms in the payload.

    One extra feature follows the vocabulary: a constant 1 if `bias` is set, otherwise 0.
    """
    terms_sql = f"array_append({_TERMS_SQL}, '{BIAS}')" if bias else _TERMS_SQL
    tokenizer = SQLTransformer(
        statement=f"SELECT *, {terms_sql} AS terms FROM __THIS__"
    )
    # Invalid tokens can never match, so replace them with placeholders that preserve the indices.
    tokens = [
        term if re.fullmatch("[a-z]+", term) else f"({i})"
        for i, term in enumerate(vocabulary)
    ]
    # Send the vocabulary to the JVM as one string; `from_vocabulary` makes a Py4J call per term.
    jvm = SparkSession.active()._jvm
    java_vocab = jvm.java.util.regex.Pattern.compile(" ").split(
        " ".join([*tokens, BIAS])
    )
    vectorizer = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_vocab)
    )
    vectorizer.setInputCol("terms").setOutputCol("features").setBinary(True)
    return PipelineModel([tokenizer, vectorizer])


def log_odds_by_model(
    events: DataFrame, weights: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Replace `payload_json` with `log_odds`, a map from each model in `names` to its score.

    `weights` has `model_name`, `term` and `weight`. The remaining columns of `events` must form a
    unique key; they are shuffled once, along with the matched weights. Collecting those weights
    makes each task sort all its rows, so terms that match no model are filtered out first.
    """
    selected_weights = weights.filter(col("model_name").isin(*names))
    terms = explode(array_append(array_distinct(expr(_TERMS_SQL)), BIAS)).alias("term")
    key_columns = events.drop("payload_json").columns
    weight_columns = {
        f"_weight_{i}": col("_weights")[name] for i, name in enumerate(names)
    }
    matched = (
        _weights_by_term(hint_by_size(selected_weights))
        .join(events.select(*key_columns, terms), "term", "right")
        # Keep the bias row even if it has no weight, so that no event is dropped.
        .filter(col("_weights").isNotNull() | (col("term") == BIAS))
        .withColumns(weight_columns)
    )
    sums = [_deterministic_sum(collect_list(column)) for column in weight_columns]
    log_odds = map_from_arrays(lit(list(names)), array(*sums)).cast(
        "map<string, double>"
    )
    return matched.groupBy(*key_columns).agg(log_odds.alias("log_odds"))


def sigmoid(log_odds_column: str) -> Column:
    """Convert a log-odds column to a probability."""
    return 1 / (1 + exp(-col(log_odds_column)))


def _weights_by_term(weights: DataFrame) -> DataFrame:
    """Build a `_weights` map by model for each `term`. Duplicates within a model get extra rows."""
    occurrence = row_number().over(
        Window.partitionBy("term", "model_name").orderBy("weight")
    )
    weight_map = map_from_entries(collect_list(struct("model_name", "weight")))
    numbered = weights.withColumn("repeat", occurrence)
    return (
        numbered.groupBy("term", "repeat")
        .agg(weight_map.alias("_weights"))
        .drop("repeat")
    )


def _deterministic_sum(weights: Column) -> Column:
    """Sum in sorted order, so that the same terms always give the same floating-point result."""
    return aggregate(sort_array(weights), lit(0.0), lambda acc, weight: acc + weight)

"""Labelled events, for training and evaluating models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from feedloom.functions.measures import total
from feedloom.storage.workspace import materialise


def with_labels(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Join events to their `label`, keeping only those labelled 0 or 1."""
    binary_labels = labels.filter(col("label").isin(0, 1)).select("event_id", "label")
    return events.join(binary_labels, "event_id")


def aggregate_examples(examples: DataFrame) -> DataFrame:
    """Count the `events` for each distinct combination of `features` and `label`.

    A fit weighted by these counts has the same optimum and scans fewer rows. The result is
    materialised, so no iteration re-reads the payloads, even after executor loss.
    """
    example_counts = examples.groupBy("features", "label").agg(
        count("*").alias("events")
    )
    return materialise(example_counts, "patterns")


def count_total_and_positives(examples: DataFrame) -> tuple[int, int]:
    """Return the total and positive event counts from the output of `aggregate_examples`."""
    return tuple(
        examples.agg(total("events"), total(col("events") * col("label"))).first()
    )

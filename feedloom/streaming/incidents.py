"""Sessionise model-flagged events into incidents, each a burst of abuse by a single actor."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, session_window, when
from pyspark.sql.types import StructType

from feedloom.feeds import WATERMARK_DELAY, WEB
from feedloom.functions.clock import DAY, MINUTE, to_interval_string, add_duration
from feedloom.operators.dedup import WATERMARK_COLUMN, with_watermark
from feedloom.operators.parsing import read_json
from feedloom.scoring.models import load_model, score_with_model
from feedloom.streaming.queries import StreamOptions, run_stream

_ACTOR_SCHEMA = StructType().add("ip", "string").add("user_id", "string")

# Offset added to event times for session windows, so gaps between pre-1970 times are preserved.
_MAX_CLOCK_LEAD = 1_000_000 * DAY


def run_incidents(
    events: DataFrame,
    model_path: str,
    output: str,
    options: StreamOptions,
    session_gap: timedelta = 30 * MINUTE,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Append each incident once the watermark closes its session, and return the output table.

    The actor is `ip` for web events and `user_id` otherwise; events without an actor are ignored.
    An incident ends at a gap longer than `session_gap`. Only open incidents are kept in state.
    """
    scored = score_with_model(events, load_model(events.sparkSession, model_path))
    # Unflagged events must also advance the watermark. Spark would push a filter down below the
    # watermark operator, so drop them with a generator (explode), which is not pushed down.
    flagged = with_watermark(
        scored, add_duration("timestamp", _MAX_CLOCK_LEAD), watermark_delay
    ).withColumn(
        "probability", explode(when(col("prediction") == 1, array("probability")))
    )
    fields = col("record.fields")
    actor = when(col("source") == WEB.source, fields["ip"]).otherwise(fields["user_id"])
    incidents = (
        read_json(flagged, "payload_json", _ACTOR_SCHEMA)
        .filter(col("record.reason").isNull() & actor.isNotNull())
        .withColumn("actor", actor)
        .groupBy(
            "source",
            "actor",
            session_window(WATERMARK_COLUMN, to_interval_string(session_gap)),
        )
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("events"),
            F.max("probability").alias("max_probability"),
        )
    )
    return run_stream("incidents", incidents.drop("session_window"), output, options)

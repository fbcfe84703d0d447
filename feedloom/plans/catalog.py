"""Registry of plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans.analytics import jobs as analytics
from feedloom.plans.archive import jobs as archive
from feedloom.plans.cleaning import jobs as cleaning
from feedloom.plans.ingest import jobs as ingest
from feedloom.plans.monitoring import jobs as monitoring
from feedloom.plans.parsing import jobs as parsing
from feedloom.plans.scoring import jobs as scoring
from feedloom.plans.streams import jobs as streams

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        ingest,
        parsing,
        cleaning,
        streams,
        archive,
        scoring,
        monitoring,
        analytics,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

"""Parse, clean, deduplicate, unify and score event feeds on Apache Spark."""

import sys

from pyspark import cloudpickle

from feedloom.feeds import FEEDS, SALES, SOCIAL, WEB, Feed

__all__ = ["FEEDS", "SALES", "SOCIAL", "WEB", "Feed"]

# Pickle the few Python functions that run in tasks by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Run a built-in corpus job. The master and other Spark settings come from `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedloom.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given in `argv`, which defaults to the process arguments."""
    parser = argparse.ArgumentParser(prog="feedloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            help_text = inspect.getdoc(job)
            job_parser = subparsers.add_parser(
                name, help=help_text.splitlines()[0], description=help_text
            )
            job_parser.add_argument("folder", help="the folder of the corpus's tables")
            job_parser.add_argument(
                "output", help="a new Parquet folder for the result"
            )
            job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName(options.job.__name__).getOrCreate()
    options.job(spark, options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()

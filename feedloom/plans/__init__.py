"""Predefined jobs, each a function that takes a Spark session and a data directory.

A plan reads the directory's tables, runs one of the library's jobs or reports on them, and returns
the result. Any output is written to a new directory under the session's `spark.checkpoint.dir`.
Where a plan has an equivalent SQL query, it is stored next to the plan in `<plan>.sql`.
"""

"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.plans.statements import expand_views
from feedloom.sources.tables import landed_schema
from feedloom.sources.topics import MESSAGE_SCHEMA

START = datetime(2025, 3, 10, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def timestamp_at(minutes=0.0, micros=0):
    return START + timedelta(minutes=minutes, microseconds=micros)


def make_request(minutes=0.0, session="s", **fields):
    required = {"timestamp": timestamp_at(minutes), "ip": "192.0.2.1", "url": "/"}
    return {**required, "session_id": session, **fields}


def sale(transaction="t", minutes=0.0, **fields):
    required = {"transaction_id": transaction, "user_id": "u", "product_id": "p"}
    return {"timestamp": timestamp_at(minutes), **required, **fields}


def make_post(post_id="p", minutes=0.0, **fields):
    return {
        "timestamp": timestamp_at(minutes),
        "post_id": post_id,
        "user_id": "u",
        "text": "hi",
        **fields,
    }


def make_arrow_table(rows, schema):
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet_file(output_dir, rows, schema):
    """Atomically add a Parquet file to a directory, so running streams never see a partial file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, schema), output_dir / f"_{filename}")
    return (output_dir / f"_{filename}").rename(output_dir / filename)


def encode(payload):
    if isinstance(payload, dict):
        payload = json.dumps(payload, default=datetime.isoformat)
    return payload.encode() if isinstance(payload, str) else payload


def make_message_rows(payloads, first_offset=0):
    return [
        {
            "partition_id": 0,
            "msg_offset": n,
            "broker_ts": timestamp_at(n),
            "msg_value": encode(payload),
        }
        for n, payload in enumerate(payloads, first_offset)
    ]


def make_messages(spark, payloads):
    return make_df(spark, make_message_rows(payloads), MESSAGE_SCHEMA)


def make_landed_rows(records, first_id=0):
    return [
        {"record_id": record_id, "arrived_at": timestamp_at(record_id), **record}
        for record_id, record in enumerate(records, first_id)
    ]


def landed(spark, feed, records):
    return make_df(spark, make_landed_rows(records), landed_schema(feed))


def collect_dicts(rows):
    return rows.toArrow().to_pylist()


def values(rows, *columns):
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in collect_dicts(rows.select(*columns))),
        key=_nulls_first_sort_key,
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def physical_plan(rows):
    """Return the physical plan as text (the final AQE plan if the DataFrame was collected)."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def recorded_writes():
    """Yield a list that captures every DataFrame written as Parquet inside the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(expand_views(statement)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-15)
    return left == right


def _nulls_first_sort_key(row):
    return [(value is not None, value) for value in row]

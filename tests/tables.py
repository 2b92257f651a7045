"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from sunledger.schemas import INPUT_TABLES, MEASURE, STORE_TABLES, declared
from sunledger.sources.store import Store

SQL_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def parametrize_jobs(*jobs):
    """Parametrize a test to run against the `result` of each job."""
    return pytest.mark.parametrize("job", jobs)


def to_arrow(table, rows):
    """Convert dict rows to an Arrow table. Omitted columns are null, and measures may be plain numbers."""

    def coerce_value(name, value):
        return (
            Decimal(str(value))
            if table.columns[name] == MEASURE and value is not None
            else value
        )

    records = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_df(spark, table, rows):
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def write_tables(data_dir, **rows_by_table):
    """Write all declared tables as Parquet and return the directory. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in (*STORE_TABLES, *INPUT_TABLES):
        pq.write_table(
            to_arrow(table, rows_by_table.pop(table.name, [])),
            f"{data_dir}/{table.name}.parquet",
        )
    assert not rows_by_table, f"undeclared tables: {list(rows_by_table)}"
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def open_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | Decimal)
    ]
    return exact_values, [
        f"{float(value):.6g}" for value in row if isinstance(value, float | Decimal)
    ]


def _values_match(left, right):
    if isinstance(left, float | Decimal) and isinstance(right, float | Decimal):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(df, expected):
    """Assert that `df` has the expected rows in any order, given as tuples or dicts with at least its columns."""
    expected = [
        tuple(row[name] for name in df.columns) if isinstance(row, dict) else tuple(row)
        for row in expected
    ]
    actual = [tuple(row) for row in df.collect()]
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{df.columns}\n{actual_row} !=\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, connection, sql):
    expected = connection.sql(sql)
    expected_types = [
        SQL_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df, expected.fetchall())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_output_rows(df, operator):
    """Sum `numOutputRows` over the plan nodes named `operator`. Collect `df` first to populate the metrics."""
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == operator:
            total += node.metrics().apply("numOutputRows").value()
        elif name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
    return total


@contextmanager
def stop_once_at(table_name):
    """Inject a failure before `Store.put` writes to `table_name` and expect the enclosed job to raise it."""
    original_put = Store.put

    def put_or_fail(store, table, rows, **kwargs):
        if declared(table).name == table_name:
            raise RuntimeError("stopped for the test")
        return original_put(store, table, rows, **kwargs)

    with patch.object(Store, "put", put_or_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield

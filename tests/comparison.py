"""Helpers for comparing a job's output with its DuckDB reference query."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tillstar.datasets import SCHEMAS, table_path

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if Path(path).exists():
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    return connection


def sort_rows(rows: list) -> list[tuple]:
    """Return rows as sorted tuples. The sort key skips floats so rounding cannot affect order."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query, with a tolerance for floats."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = list(
            zip(relation.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types))
        )
        expected = sort_rows(relation.fetchall())
    assert df.dtypes == expected_dtypes
    actual = values(df)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(x, rel=1e-9) if type(x) is float else x
                for x in expected_row
            )
            assert actual_row == tuple(approx_row)
    assert len(actual) == len(expected)

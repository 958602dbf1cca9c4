"""Helpers for comparing a job's output with reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(file_glob)).create_view(path.stem)
    return conn


def run_query(data_dir: str | Path, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that column names, order, types and rows match the query's, ignoring row order."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order.

    Floats are compared with a tolerance because summation order can vary.
    """
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) if not isinstance(value, float) else "" for value in row]
    float_keys = [
        (value != value, 0 if value != value else value) for value in _float_values(row)
    ]
    return exact_keys, float_keys


def _float_values(row: tuple) -> list[float]:
    return [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted

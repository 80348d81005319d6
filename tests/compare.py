"""Helpers for comparing Spark results with DuckDB's, or with each other, as multisets of rows."""

import contextlib
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def collect_sorted_rows(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sort_rows(row.values() for row in frame.toArrow().to_pylist())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Convert rows to tuples and sort them, ignoring small floating-point differences."""
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized,
        key=lambda row: [f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row],
    )


def assert_rows_equal(frame: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(frame)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match a DuckDB query over ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert frame.columns == expected.columns
    for (name, spark_type), duckdb_type in zip(frame.dtypes, map(str, expected.types)):
        if not spark_type.startswith("array"):
            assert spark_type == _SPARK_TYPES.get(
                duckdb_type, duckdb_type.lower()
            ), name
    assert_rows_equal(frame, expected.fetchall())


def physical_plan(frame: DataFrame, mode: str = "simple") -> str:
    """Return the plan as text. Once the DataFrame is collected, this is the final executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        frame.explain(mode)
    return output.getvalue()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

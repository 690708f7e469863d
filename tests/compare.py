"""Helpers for comparing query results, ignoring row order."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tillbook import crosscheck
from tillbook.sources.schemas import SHEETS


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SHEETS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def sql(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the cross-check typed views and shared relations."""
    return connect(data_dir).sql(crosscheck.render_query(query)).fetchall()


def assert_same(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both results have exactly the same rows, including duplicates, in any order."""
    assert _sort_rows(actual) == _sort_rows(expected)


def assert_close(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Like :func:`assert_same`, with a tolerance for doubles that depend on summation order."""
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (
                actual_row,
                expected_row,
            )


def _sort_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    result_rows = rows(result) if isinstance(result, DataFrame) else map(tuple, result)
    return sorted(
        result_rows, key=lambda row: [(value is not None, value) for value in row]
    )

"""Helpers for comparing actual and expected results, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples."""
    return sorted(
        zip(*(column.to_pylist() for column in _to_arrow(table).columns)),
        key=_row_sort_key,
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual = rows_of(actual)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            pairs = zip(actual_row, expected_row, strict=True)
            assert all(
                _is_close(*pair, tolerance) for pair in pairs
            ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual = _to_arrow(actual)
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, rows_of(expected))


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected


def _row_sort_key(row: tuple) -> list:
    """Build a nulls-first sort key, rounding floats so that numerical noise cannot reorder rows."""
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]

"""Order-insensitive comparison of results against expected rows or DuckDB queries."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO

import duckdb
from pyspark.sql import DataFrame

from kegstack.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        )
        assert is_match, f"got {row}, expected {expected_row}"
    diff = actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :]
    assert (
        not diff
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}; one is {diff[0]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns
    assert_rows(actual, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan from ``explain``. After an action, this is the executed plan."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted

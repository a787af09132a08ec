"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the dataset's Parquet files registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement).arrow())


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, folder: str
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL result."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, folder)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(
        actual.to_pylist(), expected.select(actual.column_names).to_pylist()
    )


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that two lists of dicts or tuples match in any order, within float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row == expected_row or _close(
            actual_row, expected_row
        ), f"{str(actual_row)[:600]} != {str(expected_row)[:600]}"


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: "nested" if pa.types.is_nested(field.type) else str(field.type)
        for field in table.schema
    }


def _row_sort_key(row: dict | tuple) -> tuple:
    """Sort by non-float scalars first, so that rounding errors rarely affect the order."""
    values = list(row.values() if isinstance(row, dict) else row)
    exact_values = [
        None if isinstance(value, float | list | dict) else value for value in values
    ]
    return repr(exact_values), [
        f"{value + 0.0:.9g}" for value in values if isinstance(value, float)
    ]


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    return got == wanted

"""Assertions that compare results while ignoring row order and floating-point noise."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farelane.plain_sql import load_plain_sql


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over views of the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, and DuckDB would otherwise use them for pruning.
            source = f"read_parquet('{files}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM {source}")
        return pa.table(connection.sql(statement))


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    """Assert that the query returns the same columns, types and rows as its plain SQL reference."""
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(load_plain_sql(query), data_dir)
    )


def assert_same_frame(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns, types and rows, in any order."""
    types = [
        {field.name: field.type for field in table.schema}
        for table in (actual, expected)
    ]
    assert types[0] == types[1], set(types[0].items()) ^ set(types[1].items())
    assert_same_rows(
        _to_tuples(actual), _to_tuples(expected.select(actual.column_names))
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    if isinstance(actual, DataFrame):
        actual = _to_tuples(actual.toArrow())
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point noise cannot reorder keyed rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

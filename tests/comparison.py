"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same table snapshots."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the query result have the same columns, types and rows, including duplicates."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order. Doubles are compared with a tolerance, and NaN equals NaN."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    left, right = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(left, right)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(left)} rows for {len(right)}; the first of {len(mismatches)} differences: {mismatches[0]}"
    assert len(left) == len(right)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-11, abs_tol=1e-12
        )
    return a == b

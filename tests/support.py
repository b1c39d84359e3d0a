"""Helpers for building small inputs and for comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(tuple(row.values()) for row in table.to_pylist())


def collect_by_key(df: DataFrame, key: str) -> dict[Any, dict[str, Any]]:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def override_spark_conf(
    spark: SparkSession, changed: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame, expected: pa.Table | Iterable[Mapping[str, Any]]
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles use a tolerance, as summation order varies."""
    actual_table = actual.toArrow()
    if isinstance(expected, pa.Table):
        assert actual_table.column_names == expected.column_names
        if _tables_equal(actual_table, expected):
            return
        expected = expected.to_pylist()
    columns = actual_table.column_names
    actual_rows, expected_rows = (
        _sort_rows(tuple(row[name] for name in columns) for row in records)
        for records in (actual_table.to_pylist(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        cells = zip(columns, actual_row, expected_row, strict=True)
        differences = {name: pair for name, *pair in cells if not _values_match(*pair)}
        assert not differences, f"{differences} in {actual_row}"


def _tables_equal(actual: pa.Table, expected: pa.Table) -> bool:
    """Check for exact equality in Arrow, as a fast path for large results."""
    if actual.schema.types != expected.schema.types or any(
        map(pa.types.is_nested, actual.schema.types)
    ):
        return False
    sort_keys = [(name, "ascending") for name in actual.column_names]
    return actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        """Round doubles and compare them last, so that floating-point error cannot change the order."""
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [round(value, 7) for value in row if isinstance(value, float)]

    return sorted(tuples, key=sort_key)

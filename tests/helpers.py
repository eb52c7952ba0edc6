"""Test helpers for comparing tables and running SQL against a data directory."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as plain tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def list_tables(spark: SparkSession, database: str) -> set[str]:
    """Return the table names in a database, excluding temporary views."""
    return {
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    }


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"), value)
    return 1, value


def _values_equal(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_equal(
            list(left.values()), list(right.values())
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"array<{_normalize_type(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return f"struct<{','.join(f'{field.name}:{_normalize_type(field.type)}' for field in data_type)}>"
    if pa.types.is_timestamp(data_type) and data_type.tz:
        return f"instant[{data_type.unit}]"
    return str(data_type)


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    actual_items, expected_items = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in tables
    )
    assert actual_items == expected_items
    actual_items, expected_items = (
        sorted(table.to_pylist(), key=_sort_key) for table in tables
    )
    assert len(actual_items) == len(expected_items)
    for actual_row, expected_row in zip(actual_items, expected_items):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n{actual_row}\n{expected_row}"

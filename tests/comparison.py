"""Helpers for comparing Spark results with DuckDB results, or with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flowweir.sources.tables import TABLES

GENERATED_IDS = {"id", "row_id"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and load the tables found in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {name} AS FROM '{files}'")
    return connection


def _normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _sorted_rows(table: pa.Table, names: list[str]) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding errors cannot reorder them."""
    float_indices = {
        index
        for index, name in enumerate(names)
        if pa.types.is_floating(table[name].type)
    }

    def sort_key(value) -> tuple:
        if value is None or value != value:
            return (value is None,), ()
        return (2,), (float(f"{value:.9g}") if isinstance(value, float) else value,)

    rows = zip(*(_normalize_timestamps(table[name]).to_pylist() for name in names))
    column_order = sorted(range(len(names)), key=float_indices.__contains__)
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. Generated ids absent from ``expected`` need only be unique and non-null."""
    for name in GENERATED_IDS & set(actual.column_names) - set(expected.column_names):
        assert (
            actual[name].null_count == 0
            and len(actual[name].unique()) == actual.num_rows
        )
        actual = actual.drop_columns(name)
    names = actual.column_names
    assert sorted(names) == sorted(expected.column_names)
    assert [_normalize_timestamps(actual[name]).type for name in names] == [
        _normalize_timestamps(expected[name]).type for name in names
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows in place of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual, names), _sorted_rows(expected, names)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"columns {names}: got {actual_row}, wanted {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query over ``data_dir``."""
    with connect(data_dir) as connection:
        assert_same_rows(df.toArrow(), connection.sql(sql).to_arrow_table())

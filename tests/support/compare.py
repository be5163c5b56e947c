"""Helpers for collecting DataFrames and comparing them with each other or with reference SQL results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from squarebook.sources.schemas import INPUT_TABLES


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as tuples sorted with nulls first, or as scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted((tuple(row) for row in selected_df.collect()), key=_nulls_first_key)
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert actual_df.columns == expected_df.columns
    assert values(actual_df) == values(expected_df)


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each input table under ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns and rows match the SQL result, ignoring row order and small floating-point differences."""
    actual = actual_df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]

    actual_rows = Counter(_to_tuples(actual, exact_cols))
    expected_rows = Counter(_to_tuples(expected, exact_cols))
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}, missing: {missing[:3]}"

    for name in float_cols:
        actual_values, expected_values = (
            [
                row[-1]
                for row in sorted(
                    _to_tuples(table, [*exact_cols, name]), key=_nulls_first_key
                )
            ]
            for table in (actual, expected)
        )
        assert actual_values == [_approx(value) for value in expected_values]


def _approx(value: float | None) -> object:
    return (
        None if value is None else pytest.approx(value, rel=1e-9, abs=1e-6, nan_ok=True)
    )


def _to_tuples(table: pa.Table, columns: list[str]) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in columns)))


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]

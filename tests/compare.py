"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(landing_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with every landing table registered as a view."""
    connection = duckdb.connect()
    for path in Path(landing_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, landing_dir: str | Path, sql: str) -> None:
    """Assert that the schema and rows match the query result, ignoring row order and floating-point error."""
    actual = df.toArrow()
    expected = connect_duckdb(landing_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if left != right and not _rows_approx_equal(left, right)
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}: {mismatches[:2]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _rows(table: pa.Table) -> list[tuple]:
    rows = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(rows, key=_row_sort_key)


def _row_sort_key(row: Iterable[Any]) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def rows(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting the given SQL expressions first."""
    collected = (df.selectExpr(*exprs) if exprs else df).collect()
    return sort_nulls_first(map(tuple, collected))


def sort_nulls_first(records: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with None values first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )

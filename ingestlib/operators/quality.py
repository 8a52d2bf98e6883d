"""Data quality checks for declared keys and cursors, and reconciliation against rows written to the source."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit
from pyspark.sql.types import ArrayType, DataType, IntegerType, MapType, StructType

from ingestlib.functions.instants import parse_utc_timestamp
from ingestlib.operators.changes import any_null
from ingestlib.operators.joins import lookup_join


@dataclass(frozen=True)
class TableExpectation:
    """A table's declared keys, cursor and mode. ``cursor_layout`` is the timestamp format of a string cursor."""

    name: str
    keys: Sequence[str] = ()
    cursor: str | None = None
    mode: str = "cdc"
    cursor_layout: str | None = None


class SchemaCheckResult(NamedTuple):
    """The result of one schema check. The check passed if ``problems`` is empty."""

    check_name: str
    problems: list[str]


def check_schema(
    schema: StructType, expectation: TableExpectation
) -> list[SchemaCheckResult]:
    """Check that keys and cursor exist and are declared if the mode requires them, and that no integer is 32-bit."""
    key_problems = [
        f"no column {key}" for key in expectation.keys if not has_path(schema, key)
    ]
    if not expectation.keys and expectation.mode != "append":
        key_problems.append("no key is declared")
    cursor_problems = [
        f"no column {cursor}"
        for cursor in [expectation.cursor]
        if cursor and not has_path(schema, cursor)
    ]
    if not expectation.cursor and expectation.mode not in ("append", "snapshot"):
        cursor_problems.append("no cursor is declared")
    int32_paths = [
        path for path, data_type in _walk_fields(schema) if data_type == IntegerType()
    ]
    return [
        SchemaCheckResult("key_declared", key_problems),
        SchemaCheckResult("cursor_declared", cursor_problems),
        SchemaCheckResult(
            "integers_wide", [f"{path} has 32 bits" for path in int32_paths]
        ),
    ]


def has_path(data_type: DataType, path: str) -> bool:
    """Return whether a dotted path of struct fields and map keys resolves in ``data_type``."""
    for segment in path.split("."):
        if isinstance(data_type, MapType):
            data_type = data_type.valueType
        elif isinstance(data_type, StructType) and segment in data_type.names:
            data_type = data_type[segment].dataType
        else:
            return False
    return True


def _walk_fields(data_type: DataType, path: str = "") -> Iterator[tuple[str, DataType]]:
    yield path, data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_fields(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from _walk_fields(data_type.elementType, path)
    elif isinstance(data_type, MapType):
        yield from _walk_fields(data_type.valueType, path)


def check_rows(df: DataFrame, expectation: TableExpectation) -> DataFrame:
    """Return one row with ``checked_rows`` and the failure count of each applicable check, in a single scan.

    ``key_filled`` counts rows with a NULL key and ``cursor_valid`` counts rows with a NULL or unparseable cursor.
    For snapshots, ``key_unique`` counts the duplicate rows beyond the first for each key.
    """
    counts = {"checked_rows": F.count(lit(1))}
    if expectation.keys:
        counts["key_filled"] = count_if(any_null(expectation.keys))
    if expectation.cursor:
        cursor = (
            parse_utc_timestamp(expectation.cursor, expectation.cursor_layout)
            if expectation.cursor_layout
            else expectation.cursor
        )
        counts["cursor_valid"] = count_if(isnull(cursor))
    agg_exprs = [count.alias(name) for name, count in counts.items()]
    if expectation.mode != "snapshot" or not expectation.keys:
        return df.agg(*agg_exprs)
    per_key_df = df.groupBy(*expectation.keys).agg(*agg_exprs)
    totals = {
        **{name: name for name in counts},
        "key_unique": "if(key_filled = 0, checked_rows - 1, 0)",
    }
    return per_key_df.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in totals.items())
    )


def find_missing_rows(
    expected_df: DataFrame, actual_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return the rows of ``expected_df`` with no match in ``actual_df``, using null-safe equality.

    ``column_mapping`` maps each compared path in ``expected_df`` to its path in ``actual_df``. An empty
    result means that every expected row is present.
    """
    aliases = {path: f"_returned{index}" for index, path in enumerate(column_mapping)}
    actual_values_df = actual_df.select(
        *(col(column_mapping[path]).alias(alias) for path, alias in aliases.items())
    ).distinct()
    return lookup_join(expected_df, actual_values_df, aliases, "anti")

"""The source interface used by ``ingest``, and its implementation for the landing zone."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
)
from pyspark.sql.types import NumericType, StringType, StructField

from ingestlib.functions.instants import timestamp_literal, format_iso_timestamp
from ingestlib.functions.text import split_options
from ingestlib.operators.changes import ChangeRule
from ingestlib.operators.conform import VIOLATIONS
from ingestlib.operators.rejects import RAW_RECORD, REJECT_REASON
from ingestlib.operators.snapshots import SnapshotRule
from ingestlib.sources.landing import read_table, stream_table
from ingestlib.sources.schemas import UNIQUE_SEQUENCE_COLUMNS

INGESTION_MODES = ("cdc", "cdc_with_deletes", "snapshot", "append")
DESTINATION = "destination"

Options = Mapping[str, str]
Transformation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableInfo:
    """Ingestion metadata for a source table. A table with no ``mode`` is treated as a change feed.

    ``snapshot_by`` is the snapshot ID column; without it, a snapshot table exposes only its current
    contents. ``tie_breakers`` and ``ignored`` are delivery metadata columns.
    ``numbered_by`` is the landing sequence column used to detect redelivered rows.
    """

    keys: Sequence[str] = ()
    cursor: str | None = None
    mode: str | None = None
    tie_breakers: Sequence[str] = ()
    snapshot_by: str | None = None
    ignored: Sequence[str] = ()
    numbered_by: str | None = None

    @classmethod
    def of(
        cls, rule: ChangeRule | SnapshotRule, with_deletes: bool = False
    ) -> TableInfo:
        """Build table metadata from a change or snapshot rule."""
        if isinstance(rule, SnapshotRule):
            return cls(
                rule.keys,
                None,
                "snapshot",
                rule.tie_breakers,
                rule.snapshot_by,
                rule.ignored,
            )
        return cls(
            rule.keys,
            rule.sequence_by,
            "cdc_with_deletes" if with_deletes else "cdc",
            rule.tie_breakers,
        )


@dataclass(frozen=True)
class Request:
    """A request to read a source table with the ``options`` from its spec.

    ``sets`` combines multiple reads into one. Each row is a parameter set: a ``destination`` plus its options
    as string columns, where NULL means unset. Output rows are tagged with their ``destination``.
    """

    table: str
    options: Options = field(default_factory=dict)
    sets: DataFrame | None = None


class Source(Protocol):
    """A set of named tables."""

    def describe(self, requests: Sequence[Request]) -> Sequence[TableInfo]:
        """Return the keys, cursor and mode for each request. Raises for an unknown table."""

    def read(self, request: Request) -> DataFrame:
        """Read the full table as a batch."""

    def stream(self, request: Request, deletes: bool = False) -> DataFrame:
        """Stream the table's inserted and updated rows, or its deleted rows if ``deletes`` is set."""


class Search(NamedTuple):
    """A search triggered by any of ``options``. ``find`` maps parameter sets to results described by ``info``."""

    options: Collection[str]
    info: TableInfo
    find: Transformation


@dataclass(frozen=True)
class LandedTable:
    """A source table derived from the landing table named by ``landed``.

    ``parameters`` maps each option that selects a parent resource, such as a repository, to the column it must equal.
    """

    landed: str
    info: TableInfo
    rows: Transformation = lambda df: df
    deleted_rows: Transformation | None = None
    parameters: Mapping[str, str] = field(default_factory=dict)
    search: Search | None = None

    def derive(self, landed_df: DataFrame, deletes: bool = False) -> DataFrame:
        """Extract the table's rows from ``landed_df``, or its deleted rows if ``deletes`` is set."""
        return self.deleted_rows(landed_df) if deletes else self.rows(landed_df)

    def is_searched(self, request: Request) -> bool:
        """Return whether the request uses any of the table's search options."""
        option_names = {
            *request.options,
            *(() if request.sets is None else request.sets.columns),
        }
        return self.search is not None and not option_names.isdisjoint(
            self.search.options
        )


class LandedSource:
    """A source backed by a landing directory. ``discover_tables`` is called once, when a name is not in ``tables``.

    Options become filters and a projection that are pushed down to the scan. ``start_date`` excludes rows with
    an earlier cursor. ``fields`` lists the columns to select besides those required for ingestion. Any other
    option that the table does not define is a column filter: a comma-separated list of values, or 'all'.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        tables: Mapping[str, LandedTable],
        discover_tables: Callable[[], Mapping[str, LandedTable]] = dict,
    ) -> None:
        self._spark = spark
        self._landing = landing
        self._tables = tables
        self._more_tables = cache(discover_tables)

    def table(self, name: str) -> LandedTable:
        """Look up a table by name. Raises ValueError if it is unknown."""
        tables = (
            self._tables
            if name in self._tables
            else {**self._tables, **self._more_tables()}
        )
        if name not in tables:
            raise ValueError(f"Unknown tables {[name]}; there are {sorted(tables)}.")
        return tables[name]

    def describe(self, requests: Sequence[Request]) -> Sequence[TableInfo]:
        """Return the keys, cursor and mode for each request. Raises for an unknown table."""
        return [self._info(request) for request in requests]

    def read(self, request: Request) -> DataFrame:
        """Read the full table as a batch."""
        table = self.table(request.table)
        if not table.is_searched(request):
            return self.serve(
                request, read_table(self._spark, self._landing, table.landed)
            )
        param_sets = (
            self._spark.range(1).select(lit("").alias(DESTINATION))
            if request.sets is None
            else request.sets
        )
        param_sets = param_sets.withColumns(
            {name: lit(value) for name, value in request.options.items()}
        )
        _validate_option_names(
            request.table, param_sets.columns, [DESTINATION, *table.search.options]
        )
        results_df = table.search.find(param_sets)
        return results_df.drop(DESTINATION) if request.sets is None else results_df

    def stream(self, request: Request, deletes: bool = False) -> DataFrame:
        """Stream the table's inserted and updated rows, or its deleted rows if ``deletes`` is set."""
        return self.serve(
            request,
            stream_table(self._spark, self._landing, self.table(request.table).landed),
            deletes,
        )

    def serve(
        self, request: Request, landed_df: DataFrame, deletes: bool = False
    ) -> DataFrame:
        """Derive the requested table from ``landed_df`` and apply the options. Raises ValueError if one is invalid."""
        table = self.table(request.table)
        info = self._info(request)
        df = table.derive(landed_df, deletes)
        _validate_option_names(
            request.table,
            request.options,
            ["start_date", "fields", *table.parameters, *df.columns],
        )
        for name, value in request.options.items():
            if name == "start_date":
                df = _filter_from_start_date(df, info, value)
            elif column := table.parameters.get(name):
                param_df = self._spark.range(1).select(lit(value).alias(name))
                df = df.filter(
                    col(column) == _typed(param_df, name, df.schema[column]).first()[0]
                )
            elif name != "fields" and value != "all":
                df = df.filter(col(name).isin(_entries(value)))
        if request.sets is not None:
            _validate_option_names(
                request.table,
                request.sets.columns,
                [DESTINATION, *table.parameters, *df.columns],
            )
            df = _join_parameter_sets(df, request.sets, table.parameters)
        return (
            _select_fields(df, info, request.options["fields"])
            if "fields" in request.options
            else df
        )

    def _info(self, request: Request) -> TableInfo:
        table = self.table(request.table)
        if table.is_searched(request):
            return table.search.info
        return replace(
            table.info, numbered_by=UNIQUE_SEQUENCE_COLUMNS.get(table.landed)
        )


def _validate_option_names(
    table: str, options: Collection[str], allowed: Collection[str]
) -> None:
    if unknown := sorted(name for name in options if name.split(".")[0] not in allowed):
        raise ValueError(
            f"{table} has no options {unknown}; it takes {sorted(set(allowed))}."
        )


def _typed(param_sets: DataFrame, option: str, target_field: StructField) -> DataFrame:
    value = col(option).try_cast(target_field.dataType)
    if target_field.dataType != StringType() and (
        invalid_row := param_sets.filter(value.isNull() & isnotnull(option)).first()
    ):
        raise ValueError(
            f"{option} must be of type {target_field.dataType.simpleString()}, not {invalid_row[option]!r}."
        )
    return param_sets.withColumn(option, value)


def _join_parameter_sets(
    df: DataFrame, param_sets: DataFrame, parameters: Mapping[str, str]
) -> DataFrame:
    """Return each row once per matching parameter set, using a single join on the parameter columns."""
    join_keys = {
        option: column
        for option, column in parameters.items()
        if option in param_sets.columns
    }
    if not join_keys:
        raise ValueError(
            f"A table of parameter sets needs one of the columns {sorted(parameters)}."
        )
    for option, column in join_keys.items():
        param_sets = _typed(param_sets, option, df.schema[column])
    conditions = [
        col(column) == col("_set")[option] for option, column in join_keys.items()
    ]
    for name in set(param_sets.columns) - {DESTINATION, *join_keys}:
        allowed = coalesce(col("_set")[name], lit("all"))
        conditions.append(
            (allowed == "all")
            | array_contains(split_options(allowed), col(name).cast("string"))
        )
    return df.join(
        param_sets.distinct().select(DESTINATION, struct("*").alias("_set")), conditions
    ).drop("_set")


def _select_fields(df: DataFrame, info: TableInfo, fields: str) -> DataFrame:
    required_paths = [
        *info.keys,
        info.cursor,
        info.snapshot_by,
        info.numbered_by,
        *info.tie_breakers,
    ]
    required_columns = {path.split(".")[0] for path in required_paths if path} | {
        DESTINATION,
        REJECT_REASON,
        RAW_RECORD,
        VIOLATIONS,
    }
    return df.select(
        *dict.fromkeys(
            [
                *(name for name in df.columns if name in required_columns),
                *_entries(fields),
            ]
        )
    )


def _filter_from_start_date(
    df: DataFrame, info: TableInfo, start_date: str
) -> DataFrame:
    if info.cursor is None:
        raise ValueError("start_date needs a table with a cursor.")
    start = timestamp_literal(start_date)
    match df.select(info.cursor).schema[0].dataType:
        case NumericType():
            start = unix_seconds(start)
        case StringType():
            start = format_iso_timestamp(unix_seconds(start))
    return df.filter(isnull(info.cursor) | (col(info.cursor) >= start))


def _entries(comma_separated: str) -> list[str]:
    return [entry.strip() for entry in comma_separated.split(",") if entry.strip()]

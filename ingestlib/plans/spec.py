"""The ingestion spec, which maps source tables to destinations and configures how they are loaded.

A spec is a plain mapping, for instance loaded from JSON::

    {"objects": [
        {"table": {"source_table": "tickets"}},
        {"table": {"source_table": "tickets", "destination_table": "tickets_history",
                   "destination_catalog": "spark_catalog", "destination_schema": "desk",
                   "table_configuration": {"scd_type": "SCD_TYPE_2", "start_date": "2025-02-01"}}},
        {"matrix": {"source_table": "tickets", "parameters": [{"status": "open"}, {"status": "hold"}],
                    "common_config": {"scd_type": "APPEND_ONLY"},
                    "destination": {"table_template": "tickets_{status_slug}"}}}]}

``scd_type``, ``primary_keys`` and ``sequence_by`` configure the flow. All other settings are passed to the source.

A list of parameter sets produces one table per set. For thousands of sets, pass ``parameters`` as a DataFrame with
one column per option, and optionally a ``destination`` column instead of the template. The source is then read once
and written to a single table with a ``destination`` column. The table name is ``destination.table``, defaulting to the
source table name. Sets with the same destination name share that destination. A set added later requires a full
refresh to backfill a feed's earlier rows.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ingestlib.functions.sql import identifier
from ingestlib.plans.matrix import destination_name, with_common_options
from ingestlib.sources.base import DESTINATION, Request
from ingestlib.workspace import materialize, create_small_df

SCD_TYPES = {"SCD_TYPE_1": 1, "SCD_TYPE_2": 2, "APPEND_ONLY": None}

_TABLE_FIELDS = {
    "source_table",
    "destination_catalog",
    "destination_schema",
    "destination_table",
    "table_configuration",
}


@dataclass(frozen=True)
class DestinationSpec:
    """Settings for one table. ``scd_type=None`` means append-only; keys and sequence default to the source's."""

    source_table: str
    name: tuple[str, ...]
    scd_type: int | None = 1
    keys: Sequence[str] = ()
    sequence_by: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    sets: DataFrame | None = None

    @property
    def request(self) -> Request:
        """The source read request for this destination."""
        return Request(self.source_table, self.options, self.sets)


def parse_destinations(
    spark: SparkSession, spec: Mapping[str, Any]
) -> list[DestinationSpec]:
    """Parse a spec into destinations, expanding matrices. Raises ValueError if the spec is invalid."""
    if not spec.get("objects"):
        raise ValueError("A spec needs a non-empty list of objects.")
    destinations = []
    for entry in spec["objects"]:
        if set(entry) == {"table"}:
            destinations.append(_destination(entry["table"]))
        elif set(entry) == {"matrix"} and isinstance(
            entry["matrix"].get("parameters"), DataFrame
        ):
            destinations.append(_build_shared_destination(entry["matrix"]))
        elif set(entry) == {"matrix"}:
            destinations += map(_destination, _expand_matrix(spark, entry["matrix"]))
        else:
            raise ValueError(
                f"An object is either a table or a matrix, not {sorted(entry)}."
            )
    if duplicates := [
        name
        for name, count in Counter(dest.name for dest in destinations).items()
        if count > 1
    ]:
        raise ValueError(
            f"Several objects write to {['.'.join(name) for name in duplicates]}."
        )
    return destinations


def _destination(table: Mapping[str, Any]) -> DestinationSpec:
    if not table.get("source_table") or not set(table) <= _TABLE_FIELDS:
        raise ValueError(
            f"A table needs a source_table and takes only {sorted(_TABLE_FIELDS)}: {dict(table)}"
        )
    options = {
        name: _as_text(value)
        for name, value in (table.get("table_configuration") or {}).items()
    }
    type_name = options.pop("scd_type", "SCD_TYPE_1").upper()
    if type_name not in SCD_TYPES:
        raise ValueError(
            f"scd_type must be one of {list(SCD_TYPES)}, not {type_name!r}."
        )
    keys = options.pop("primary_keys", "[]").strip()
    namespace = (table.get("destination_catalog"), table.get("destination_schema"))
    return DestinationSpec(
        source_table=table["source_table"],
        name=(
            *(namespace if all(namespace) else ()),
            table.get("destination_table") or table["source_table"],
        ),
        scd_type=SCD_TYPES[type_name],
        keys=json.loads(keys) if keys.startswith("[") else [keys],
        sequence_by=options.pop("sequence_by", None),
        options=options,
    )


def _build_shared_destination(matrix: Mapping[str, Any]) -> DestinationSpec:
    target = matrix.get("destination", {})
    params_df = matrix["parameters"]
    names = {
        f"destination_{part}": target.get(part)
        for part in ("catalog", "schema", "table")
    }
    base_spec = _destination(
        {"source_table": matrix.get("source_table"), **names}
        | _merge_table_config(matrix, {})
    )
    # Materialize first so that the empty-matrix check does not recompute the parameter sets.
    strings_df, _ = materialize(
        params_df.select(
            *(col(identifier(name)).cast("string") for name in params_df.columns)
        )
    )
    matrix_df = with_common_options(
        strings_df,
        {
            name: value
            for name, value in base_spec.options.items()
            if name in params_df.columns
        },
    )
    if DESTINATION not in params_df.columns:
        template = lit(target.get("table_template", ""))
        matrix_df = matrix_df.select(
            "*",
            destination_name(template, params_df.columns, lit(base_spec.source_table)),
        )
    shared_options = {
        name: value
        for name, value in base_spec.options.items()
        if name not in params_df.columns
    }
    return replace(base_spec, options=shared_options, sets=matrix_df)


def _merge_table_config(
    matrix: Mapping[str, Any], parameters: Mapping[str, Any]
) -> dict[str, Any]:
    return {"table_configuration": {**matrix.get("common_config", {}), **parameters}}


def _expand_matrix(
    spark: SparkSession, matrix: Mapping[str, Any]
) -> list[dict[str, Any]]:
    source_table = matrix.get("source_table")
    parameter_sets = matrix.get("parameters")
    if not source_table or not parameter_sets:
        raise ValueError(
            "A matrix needs a source_table and at least one parameter set."
        )
    target = matrix.get("destination", {})
    names = sorted({name for parameters in parameter_sets for name in parameters})
    rows = [
        (
            f"{source_table}_{index}",
            *(
                _as_text(parameters[name]) if name in parameters else None
                for name in names
            ),
        )
        for index, parameters in enumerate(parameter_sets)
    ]
    params_df = create_small_df(
        spark,
        rows,
        ", ".join(f"{identifier(name)} string" for name in ("_numbered", *names)),
    )
    destinations_df = params_df.select(
        destination_name(lit(target.get("table_template", "")), names, col("_numbered"))
    )
    return [
        {
            "source_table": source_table,
            "destination_catalog": target.get("catalog"),
            "destination_schema": target.get("schema"),
            "destination_table": row.destination,
            **_merge_table_config(matrix, parameters),
        }
        for row, parameters in zip(
            destinations_df.collect(), parameter_sets, strict=True
        )
    ]


def _as_text(value: Any) -> str:
    return value if isinstance(value, str) else json.dumps(value)

"""Discover the nested fields of ingested records, without sampling or a depth limit."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, isnull

from ingestlib.functions.json_values import Json
from ingestlib.functions.sql import literal
from ingestlib.workspace import materialize

_LEVELS_PER_PASS = 5

_VALUE = Json("value")
_IS_EXPANDABLE = (
    f"array_size({_VALUE.elements}) > 0 OR NOT is_map AND {_VALUE.is_filled_object}"
)
_VALUE_TYPE = f"""CASE regexp_extract({_VALUE.kind}, '^[A-Z]+', 0)
    WHEN 'STRING' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
    WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN if(is_map, 'map', 'object') ELSE 'number' END"""


def profile_field_types(
    df: DataFrame, record: Json, table: str, map_fields: Collection[str] = ()
) -> DataFrame:
    """Count values (``value_count``), grouped by the ``table`` column, leaf ``path`` and type (``kind``).

    A path is an array of keys, with NULL marking an array element. Objects under a key in ``map_fields``
    are reported as 'map' and not expanded. Each pass flattens a few nesting levels, and only values
    that are still nested go on to the next pass.
    """
    values_df = df.selectExpr(
        table,
        "array_repeat('', 0) AS path",
        f"{record.whole} AS value",
        "false AS is_map",
    )
    profile_df = None
    while True:
        for _ in range(_LEVELS_PER_PASS):
            values_df = _opened(values_df, table, map_fields)
        grouped = values_df.groupBy(
            table, "path", expr(f"if({_IS_EXPANDABLE}, NULL, {_VALUE_TYPE}) AS kind")
        )
        counts_df, nested_path_count = materialize(
            grouped.agg(expr("count(*) AS value_count")), count_if(isnull("kind"))
        )
        profile_df = counts_df if profile_df is None else profile_df.union(counts_df)
        if not nested_path_count:
            return profile_df.filter("kind IS NOT NULL")
        values_df, _ = materialize(values_df.filter(_IS_EXPANDABLE))


def _opened(values_df: DataFrame, table: str, map_fields: Collection[str]) -> DataFrame:
    """Explode objects into their members, then arrays into their elements."""
    is_map_field = (
        f"coalesce(key IN ({', '.join(['NULL', *map(literal, map_fields)])}), false)"
    )
    members_df = values_df.selectExpr(
        "*", f"explode_outer(if(is_map, NULL, {_VALUE.members})) AS (key, member)"
    ).selectExpr(
        table,
        "if(key IS NULL, path, concat(path, array(key))) AS path",
        "coalesce(member, value) AS value",
        f"is_map OR {is_map_field} AS is_map",
    )
    return members_df.selectExpr(
        "*", f"posexplode_outer({_VALUE.elements}) AS (index, element)"
    ).selectExpr(
        table,
        "if(index IS NULL, path, concat(path, array(NULL))) AS path",
        "coalesce(element, value) AS value",
        "is_map",
    )

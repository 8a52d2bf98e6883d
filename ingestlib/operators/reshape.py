"""Reshape nested payloads. All transformations here are narrow, so none causes a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode, posexplode_outer, split

from ingestlib.functions.convert import only_identifier, parse_integer_text
from ingestlib.functions.json_values import Json
from ingestlib.functions.sql import sql_lambda, identifier, literal, named_struct

CUSTOM_PROPERTIES = "custom_properties"


def flatten(df: DataFrame, *columns: str | Mapping[str, str]) -> DataFrame:
    """Select flat columns. A path keeps its leaf name; a mapping assigns aliases to paths or expressions."""
    select_exprs = []
    for column in columns:
        if isinstance(column, str):
            select_exprs.append(column)
        else:
            select_exprs += [
                f"{path} AS {identifier(name)}" for name, path in column.items()
            ]
    return df.selectExpr(*select_exprs)


def explode_outer_with_position(
    df: DataFrame, path: str, element_col: str, position_col: str = "position"
) -> DataFrame:
    """Explode an array with zero-based positions. A NULL or empty array yields one row with NULLs."""
    exploded_df = df.select(
        "*", posexplode_outer(path).alias(position_col, element_col)
    )
    return exploded_df.withColumn(position_col, col(position_col).cast("bigint"))


def extract_children(
    df: DataFrame,
    path: str,
    predicate: str,
    inherited: Mapping[str, str],
    carried: Sequence[str],
) -> DataFrame:
    """Explode an array of structs and filter by the SQL ``predicate``, which refers to each element as ``child``.

    Each row has the child's fields, its ``position`` and the parent's ``carried`` columns.
    ``inherited`` maps child fields to the parent columns to fall back on when they are NULL.
    """
    children_df = explode_outer_with_position(df, path, "child").filter(
        f"child IS NOT NULL AND ({predicate})"
    )
    child_fields = {
        name: f"child.{identifier(name)}"
        for name in children_df.schema["child"].dataType.names
    }
    coalesced_fields = {
        name: f"coalesce({child_fields[name]}, {parent_col})"
        for name, parent_col in inherited.items()
    }
    return flatten(
        children_df, *carried, "position", {**child_fields, **coalesced_fields}
    )


def pivot_by_tag(
    path: str, tags_field: str, prefixes: Mapping[str, str], suffixes: Mapping[str, str]
) -> dict[str, str]:
    """Build a column mapping for ``flatten`` that selects fields from the first array element with each tag.

    Columns are named ``<prefix>_<suffix>``; ``prefixes`` is keyed by tag and ``suffixes`` by element field.
    """
    columns = {}
    for tag, prefix in prefixes.items():
        first_match = f"get(filter({path}, element -> array_contains(element.{tags_field}, {literal(tag)})), 0)"
        columns.update(
            {
                f"{prefix}_{suffix}": f"{first_match}.{name}"
                for name, suffix in suffixes.items()
            }
        )
    return columns


def explode_matrix(
    df: DataFrame,
    matrix_col: str,
    cells_field: str,
    origins_col: str,
    destinations_col: str,
    carried: Sequence[str],
) -> DataFrame:
    """Explode a matrix into one row per ``cell``. Each matrix row is a struct with an array in ``cells_field``.

    ``origin_index`` and ``destination_index`` are zero-based. The addresses are looked up by index in
    ``origins_col`` and ``destinations_col``, and are NULL if the index is out of bounds.
    """
    origins_df = df.select(
        *carried,
        origins_col,
        destinations_col,
        posexplode(matrix_col).alias("_origin", "_row"),
    )
    cells_df = origins_df.select(
        "*", posexplode(f"_row.{cells_field}").alias("_destination", "cell")
    )
    position_exprs = {
        "origin_index": "bigint(_origin)",
        "destination_index": "bigint(_destination)",
        "origin_address": f"get({origins_col}, _origin)",
        "destination_address": f"get({destinations_col}, _destination)",
    }
    return flatten(cells_df, *carried, position_exprs, "cell")


def split_properties(
    properties_col: str,
    standard_keys: Sequence[str],
    integer_keys: Collection[str] = (),
) -> str:
    """Build SQL for a struct of the ``standard_keys`` plus a ``custom_properties`` string map of the rest.

    ``properties_col`` is a string map of all properties. Standard properties stay strings, except for
    the ``integer_keys``. Keys are matched exactly, and dots are not treated as path separators.
    """
    fields = {key: f"{properties_col}[{literal(key)}]" for key in standard_keys}
    fields |= {key: parse_integer_text(fields[key]) for key in integer_keys}
    custom_map = f"map_filter({properties_col}, (_key, _) -> _key NOT IN ({', '.join(map(literal, standard_keys))}))"
    # Unlike transform_values, map_zip_with also deduplicates keys.
    deduplicated_map = f"map_zip_with({custom_map}, map(), (_key, _text, _) -> _text)"
    return named_struct(
        {**fields, CUSTOM_PROPERTIES: f"coalesce({deduplicated_map}, map())"}
    )


def extract_association_ids(association: Json) -> str:
    """Build SQL that extracts the ids of an association, given as ``{"results": [...]}`` or as a plain array.

    An object element yields its ``id``, or an empty string if it has none; a string or number is the id itself.
    An association of any other shape yields an empty array.
    """

    def extract_id(element: str) -> str:
        item = Json(element)
        return f"if({item.is_object}, coalesce({item['id'].text}, ''), {only_identifier(item)})"

    elements_sql = (
        f"coalesce({association['results'].elements}, {association.elements}, array())"
    )
    return f"array_compact(transform({elements_sql}, {sql_lambda(extract_id)}))"


def split_account(account_col: str = "account") -> dict[str, Column]:
    """Split ``owner/name`` into repository owner and name columns. The name is NULL if there is no slash."""
    parts = split(account_col, "/", 2)
    return {"repository_owner": get(parts, 0), "repository_name": get(parts, 1)}

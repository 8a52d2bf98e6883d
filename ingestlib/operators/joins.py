"""Join helpers for nullable, nested or heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull

from ingestlib.functions.sql import identifier


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Add the non-key columns of ``table`` to ``df`` using a null-safe join.

    ``on`` lists the join key paths, or maps key paths in ``df`` to those in ``table``.

    Use this wherever ``df`` may be skewed. Adaptive query execution splits a hot key across
    tasks only if both sides of the join come directly from a shuffle, which is not the case for
    a side that was just grouped by the key. The null-safe comparison forces a shuffle on that side.
    """
    key_mapping = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    aliases = [f"_match{index}" for index in range(len(key_mapping))]
    key_cols = [
        col(path).alias(alias)
        for path, alias in zip(key_mapping.values(), aliases, strict=True)
    ]
    value_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in table.columns if name not in key_mapping.values()]
    )
    join_conditions = [
        equal_null(path, alias)
        for path, alias in zip(key_mapping, aliases, strict=True)
    ]
    return df.join(
        table.select(*key_cols, *map(identifier, value_cols)), join_conditions, how
    ).drop(*aliases)


def filter_orphans(
    child_df: DataFrame, parent_df: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Keep only child rows that have a matching parent. Duplicate parents do not duplicate child rows."""
    for path in on.values():
        parent_df = parent_df.filter(isnotnull(path))
    join_keys = {child_key: f"_parent{index}" for index, child_key in enumerate(on)}
    parent_keys_df = parent_df.select(
        *(col(on[child_key]).alias(alias) for child_key, alias in join_keys.items())
    ).distinct()
    return lookup_join(child_df, parent_keys_df, join_keys, "semi")

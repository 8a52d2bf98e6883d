"""A small binary decision tree (CART with Gini impurity) that Spark evaluates as a single SQL expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand

MAX_LABELLED_ROWS = 100_000


class Split(NamedTuple):
    """An internal node that routes rows with ``feature <= threshold`` to ``low`` and all others to ``high``."""

    feature: str
    threshold: float
    low: Tree
    high: Tree


Tree = Split | bool


def fit(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    max_depth: int = 10,
    min_leaf_rows: int = 10,
    max_rows: int = MAX_LABELLED_ROWS,
) -> Tree:
    """Fit a tree predicting boolean ``label_col`` from numeric ``feature_cols`` on at most ``max_rows`` random rows.

    Rows containing a NULL are dropped. Ties between splits go to the first feature and lowest threshold. Tied
    leaves predict false, as does a tree fitted on an empty table.
    """
    complete_rows = training_df.select(
        *(col(name).cast("double") for name in feature_cols),
        col(label_col).cast("boolean"),
    ).dropna()
    sample = complete_rows.orderBy(rand(0)).limit(max_rows).toArrow()
    columns = {name: sample[name].to_numpy() for name in feature_cols}
    return _grow_tree(columns, sample[label_col].to_numpy(), max_depth, min_leaf_rows)


def as_sql(tree: Tree, prefix: str = "") -> str:
    """Compile the tree to a SQL expression over its feature columns, or over struct fields if given a ``prefix``."""
    if isinstance(tree, bool):
        return str(tree).lower()
    return f"if({prefix}{tree.feature} <= {tree.threshold!r}D, {as_sql(tree.low, prefix)}, {as_sql(tree.high, prefix)})"


def _grow_tree(
    columns: Mapping[str, np.ndarray],
    labels: np.ndarray,
    depth: int,
    min_leaf_rows: int,
) -> Tree:
    majority = bool(2 * labels.sum() > len(labels))
    if depth == 0 or (labels == majority).all():
        return majority
    splits = {
        name: _find_best_split(values, labels, min_leaf_rows)
        for name, values in columns.items()
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority
    low, high = (
        _grow_tree(
            {name: values[mask] for name, values in columns.items()},
            labels[mask],
            depth - 1,
            min_leaf_rows,
        )
        for mask in (columns[feature] <= threshold, columns[feature] > threshold)
    )
    return low if low == high else Split(feature, threshold, low, high)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_rows: int
) -> tuple[float, float]:
    """Return the best split's weighted impurity and threshold. The impurity is infinite if no split is valid."""
    order = np.argsort(values)
    values = values[order]
    positives_below = np.cumsum(labels[order])[:-1]
    n_below = np.arange(1, len(values))
    n_above = len(values) - n_below
    positives_above = labels.sum() - positives_below
    impurity = (
        positives_below * (n_below - positives_below) / n_below
        + positives_above * (n_above - positives_above) / n_above
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_below, n_above) < min_leaf_rows)
    ] = np.inf
    best_index = impurity.argmin()
    return float(impurity[best_index]), float(
        values[best_index : best_index + 2].mean()
    )

"""Connected components and shortest paths, computed with iterative joins and aggregations.

Each pass is materialized to shared storage to truncate lineage, so losing an executor costs only one pass.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr

from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import top_n_per_key
from ingestlib.workspace import materialize

_HOPS_PER_PASS = 2
_PASSES_BEFORE_SHORTCUTS = 10
_SHORTCUTS_PER_NODE = 4


def connected_components(nodes_df: DataFrame, input_edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``group_id`` (smallest node) and ``group_size`` of its connected component.

    Edges are undirected, and their ``source`` and ``target`` must both be in ``nodes_df``. Each pass
    merges every node into its highest-degree neighbour, choosing the largest hash among similar
    degrees. A hub absorbs its leaves in one pass, and a chain halves with every pass (randomised
    contraction: Bögeholz, Brand and Todor, ICDE 2020).
    """
    edges_df, edge_count = materialize(_symmetrize_edges(input_edges_df))
    root_mappings = []
    while edge_count:
        mapping_df, _ = materialize(_choose_roots(edges_df, seed=len(root_mappings)))
        root_mappings.append(mapping_df)
        edges_df = edges_df.filter("source < target")
        for endpoint in ("source", "target"):
            edges_df = (
                lookup_join(edges_df, mapping_df, {endpoint: "node"}, "inner")
                .withColumn(endpoint, col("root"))
                .drop("root")
            )
        edges_df, edge_count = materialize(_symmetrize_edges(edges_df))

    roots_df = (
        root_mappings.pop()
        if root_mappings
        else nodes_df.selectExpr("node", "node AS root")
    )
    for mapping_df in reversed(root_mappings):
        resolved_df = lookup_join(
            mapping_df, roots_df.withColumnRenamed("root", "later"), {"root": "node"}
        )
        roots_df = resolved_df.selectExpr("node", "coalesce(later, root) AS root")
    labelled_df, _ = materialize(
        lookup_join(nodes_df, roots_df, ["node"]).withColumn(
            "root", coalesce("root", "node")
        )
    )
    components_df = labelled_df.groupBy("root").agg(
        F.min("node").alias("group_id"), expr("count(*) AS group_size")
    )
    return lookup_join(labelled_df, components_df, ["root"], "inner").drop("root")


def _choose_roots(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``root`` it merges into: itself or one of its neighbours."""
    priority_expr = f"struct(int(log2(count(*))) AS degree, xxhash64({seed}, source) AS hash, source AS node) AS appeal"
    priorities_df = edges_df.groupBy("source").agg(expr(priority_expr))
    candidates_df = (
        lookup_join(edges_df, priorities_df, ["source"], "inner")
        .select("target", "appeal")
        .union(priorities_df)
    )
    return candidates_df.groupBy(col("target").alias("node")).agg(
        expr("max(appeal).node AS root")
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    both_directions = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    return edges_df.filter("source <> target").selectExpr(both_directions).distinct()


def shortest_paths(input_edges_df: DataFrame, start_nodes_df: DataFrame) -> DataFrame:
    """Return the minimum ``cost``, and the fewest ``hops`` at that cost, for each ``node`` reachable from a start node.

    ``input_edges_df`` has ``source``, ``target`` and a non-negative ``cost``. Only nodes that improved
    in the previous step are expanded. Long searches add shortcut edges that double in length with
    each pass. Shortcuts represent real paths, so they speed up convergence and keep the result exact.
    """
    edges_df = input_edges_df.selectExpr("source", "target", "cost", "1L AS hops")
    shortcuts_df = edges_df
    distances_df, _ = materialize(
        start_nodes_df.selectExpr(
            "node", "0L AS cost", "0L AS hops", "true AS improved"
        )
    )
    for completed_passes in count(1):
        for _ in range(_HOPS_PER_PASS):
            distances_df = _relax_edges(distances_df, edges_df)
        distances_df, improved_count = materialize(distances_df, count_if("improved"))
        if not improved_count:
            return distances_df.drop("improved")
        if completed_passes >= _PASSES_BEFORE_SHORTCUTS and shortcuts_df is not None:
            shortcuts_df, shortcut_count = materialize(
                _double_shortcuts(shortcuts_df, input_edges_df.count())
            )
            edges_df = edges_df.union(shortcuts_df)
            shortcuts_df = shortcuts_df if shortcut_count else None


def _relax_edges(distances_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Advance the frontier by one hop. The inner join lets Spark split a high-degree node's edges across tasks."""
    frontier_df = distances_df.filter("improved").selectExpr(
        "node", "cost AS cost_so_far", "hops AS hops_so_far"
    )
    candidates_df = lookup_join(
        edges_df, frontier_df, {"source": "node"}, "inner"
    ).selectExpr("target", "cost_so_far + cost", "hops_so_far + hops", "true")
    combined_df = distances_df.selectExpr(
        "node", "cost", "hops", "false AS improved"
    ).union(candidates_df)
    best_df = combined_df.groupBy("node").agg(
        expr("min(struct(cost, hops, improved)) AS best")
    )
    return best_df.select("node", "best.*")


def _double_shortcuts(shortcuts_df: DataFrame, max_hops: int) -> DataFrame:
    """Join each node's cheapest shortcuts end to end. Pruning the rest is safe because the original edges are kept."""
    cheapest_df = top_n_per_key(
        shortcuts_df,
        ["source"],
        ["cost", "hops", "target"],
        _SHORTCUTS_PER_NODE,
        "place",
    )
    next_hop_df = cheapest_df.selectExpr(
        "source AS target",
        "target AS onward",
        "cost AS onward_cost",
        "hops AS onward_hops",
    )
    return (
        lookup_join(cheapest_df, next_hop_df, ["target"], "inner")
        .filter(f"source <> onward AND hops + onward_hops <= {max_hops}")
        .groupBy("source", "onward")
        .agg(
            expr(
                "min(struct(cost + onward_cost AS cost, hops + onward_hops AS hops)) AS best"
            )
        )
        .selectExpr("source", "onward AS target", "best.cost", "best.hops")
    )

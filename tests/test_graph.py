"""Compare connected components and shortest paths with a local reference implementation."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict

from ingestlib.jobs.maps import fastest_route_chains
from ingestlib.operators.graph import connected_components, shortest_paths
from ingestlib.workspace import create_small_df
from tests.compare import rows
from tests.landings import damaged, read_landed_rows


def expected_shortest_paths(edges: list[tuple], start) -> list[tuple]:
    adjacency = defaultdict(list)
    visited = {}
    queue = [(0, 0, start)]
    for source, target, cost in edges:
        adjacency[source].append((target, cost))
    while queue:
        total_cost, hops, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = (node, total_cost, hops)
            for target, cost in adjacency[node]:
                heapq.heappush(queue, (total_cost + cost, hops + 1, target))
    return sorted(visited.values())


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)] + [
        (node, 200) for node in range(200, 300)
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    undirected_edges = [
        (*endpoints, 0) for edge in edges for endpoints in (edge, edge[::-1])
    ]
    expected = [
        (node, component[0][0], len(component))
        for node in range(400)
        for component in [expected_shortest_paths(undirected_edges, node)]
    ]
    result_df = connected_components(
        spark.range(400).toDF("node"),
        create_small_df(spark, edges, "source bigint, target bigint"),
    )
    assert rows(result_df, "node", "group_id", "group_size") == expected


def test_shortest_paths_on_long_chain_with_zero_cost_cycles(spark):
    rng = random.Random(2)
    edges = [(node, node + 1, rng.randrange(3)) for node in range(120)] + [
        (node + 1, node, 0) for node in range(120)
    ]
    edges += [(0, node, 500) for node in range(5, 130, 7)] + [
        (node, node + 3, 3) for node in range(0, 110, 9)
    ]
    edges_df = create_small_df(
        spark, [*edges, (999, 0, 1)], "source bigint, target bigint, cost bigint"
    )
    assert rows(
        shortest_paths(edges_df, spark.range(1).toDF("node")), "node", "cost", "hops"
    ) == expected_shortest_paths(edges, 0)


def test_fastest_route_chains_with_malformed_responses(spark, small_tables, landing):
    responses = damaged(
        "route_responses",
        read_landed_rows(small_tables, "route_responses"),
        seed=3,
        share=0.02,
    )
    landing.add("route_responses", responses)
    edges = []
    for response in responses:
        if response["status"] == "OK" and response["travel_mode"] in (None, "driving"):
            for source, row in zip(
                response["origin_addresses"] or (), response["matrix_rows"] or ()
            ):
                for target, cell in zip(
                    response["destination_addresses"] or (),
                    (row or {}).get("elements") or (),
                ):
                    seconds = (
                        (cell["duration"] or {}).get("value")
                        if cell and cell["status"] == "OK"
                        else None
                    )
                    if (
                        source
                        and target
                        and source != target
                        and seconds is not None
                        and seconds >= 0
                    ):
                        edges.append((source, target, seconds))
    out_degree = Counter(source for source, _ in {edge[:2] for edge in edges})
    depot = min(out_degree, key=lambda address: (-out_degree[address], address))
    assert rows(fastest_route_chains(spark, landing.path)) == expected_shortest_paths(
        edges, depot
    )

"""Test SimHash fingerprints and connected components against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from ingestlib.llm import queries
from ingestlib.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_spanning_edges,
)
from ingestlib.workspace import create_small_df
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    prose,
    read_sample_rows,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, set[int]]:
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            components[source] |= components[target]
            components.update(dict.fromkeys(components[target], components[source]))
    return components


def brute_force_components(
    fingerprints: set[int], max_distance: int = 4
) -> dict[int, set[int]]:
    return find_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= max_distance
        ),
    )


def expected_components(documents: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    components = brute_force_components({value for _, value in fingerprints})
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return sort_nulls_first(
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


def collect_spanning_links(
    spark, fingerprints: set[int], max_distance: int, tile_size: int
) -> list[tuple[int, int]]:
    signed_df = create_small_df(
        spark,
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
        "fingerprint bigint",
    )
    return [
        (source % 2**64, target % 2**64)
        for source, target in find_spanning_edges(
            signed_df, max_distance, tile_size
        ).collect()
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_links_pairs_for_any_split_of_differing_bits_across_halves(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for n_flips in [distance, distance + 1] * 12:
        for n_low_flips in range(n_flips + 1):
            bits = rng.sample(range(32), n_low_flips) + rng.sample(
                range(32, 64), n_flips - n_low_flips
            )
            fingerprints |= {
                (value := rng.getrandbits(64)),
                value ^ sum(1 << bit for bit in bits),
            }
    assert find_components(
        fingerprints, collect_spanning_links(spark, fingerprints, distance, 256)
    ) == brute_force_components(fingerprints, distance)


def test_dense_cluster_is_tiled_without_emitting_all_pairs(spark):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([2, 2, 6])))
        for _ in range(900)
    }
    edges = collect_spanning_links(spark, fingerprints, 4, 16)
    assert find_components(fingerprints, edges) == brute_force_components(fingerprints)
    n_pairs = sum(
        (left ^ right).bit_count() <= 4 for left, right in combinations(fingerprints, 2)
    )
    assert len(edges) < 20 * len(fingerprints) < n_pairs / 5


def test_edge_case_documents_and_edit_chains(spark):
    words = prose(77, 400).split()
    edit_chain = [
        (600 + step, " ".join(words[3 * step :] + prose(step, 2).split()))
        for step in range(40)
    ]
    documents = [*edge_case_documents(), *edit_chain, (None, edit_chain[0][1].upper())]
    components_df = group_near_duplicates(create_documents_df(spark, documents))
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0'))"
    assert rows(
        components_df, "doc_id", hex_expr, "component_id"
    ) == expected_components(documents)


def test_keeps_one_row_per_component(spark):
    text_a, text_b, text_c, text_d = (prose(seed, 50) for seed in range(4))
    documents = [
        (5, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_d),
    ]
    documents_df = create_documents_df(spark, [*documents, (9, None), (8, " ")])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_nulls_first(
        [(3, text_a.upper()), (3, text_b), (None, text_c), (None, text_d), (8, " ")]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_documents(spark, small_tables):
    expected = expected_components(
        read_sample_rows(small_tables, "documents", "doc_id", "text")
    )
    assert rows(queries.near_duplicate_components(spark, small_tables)) == expected
    assert any(doc_id != component_id for doc_id, _, component_id in expected)

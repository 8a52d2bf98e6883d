"""Near-duplicate detection with SimHash (Charikar, 2002), using the anchor points of a covering code as join keys.

If every bit string is within radius r of an *anchor*, then a string within t bits of another is within r + t
of that string's anchor (Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, 2012). Each fingerprint is
therefore indexed under one anchor, probes every anchor within r + t, and is compared with those indexed there.

Over all 64 bits, even a perfect code of radius 1 would need over 100,000 probes per fingerprint. However, two
fingerprints within Hamming distance 4 are within 2 in their low half or within 1 in their high half, so each
half is searched with its own threshold. This takes 188 probes on average and has no false negatives.

The covering code is the Hamming code plus one unconstrained bit: the 2^27 32-bit words whose *syndrome*, the
XOR of the indices of their set bits, is 0. Flipping the bit indexed by the syndrome yields an anchor, so the
covering radius is 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, xxhash64
from xxhash import xxh64_intdigest

from ingestlib.llm.documents import KEY_TYPE, carried, document_key, text_bytes
from ingestlib.operators.graph import connected_components
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import top_n_per_key
from ingestlib.workspace import (
    materialize,
    create_small_df,
    repartition_for_parallelism,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
POINTS_PER_TILE = 256

_SEED = 42
_HALF_BITS = 32
_COVERING_RADIUS = 1
# Up to this distance, a fingerprint needs under 10,000 probes and the bit-flip table has under 300,000 rows.
_MAX_SUPPORTED_DISTANCE = 8
# Small enough that a chunk's per-bit counts cannot overflow uint16.
_CHUNK_BYTES = 2**16
_WHITE_SPACE = re.compile(rb"\s")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``key`` and ``representative`` key.

    Two fingerprints share an edge if they differ in at most ``max_distance`` bits. The representative of a
    connected component is the row with the smallest id, which becomes the ``component_id``. Fingerprints are
    deduplicated before the join, so a group of exact duplicates costs no more than one document.

    Texts are never truncated, and tied bits resolve to 0. A NULL or blank text has fingerprint 0 and is matched
    like any other. Every row is returned, including duplicates. A row with a NULL id is the representative only
    if all ids in its component are NULL. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints, _ = materialize(compute_fingerprints(documents, shingle_words))
    min_key = expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first")
    nodes, _ = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(min_key)
    )
    components = connected_components(
        nodes,
        find_spanning_edges(nodes.selectExpr("node AS fingerprint"), max_distance),
    )
    representatives = components.groupBy("group_id").agg(
        expr("min(first).key AS representative")
    )
    labels = lookup_join(components, representatives, ["group_id"], "inner").select(
        "node", "representative"
    )
    return lookup_join(
        fingerprints, labels, {"fingerprint": "node"}, "inner"
    ).selectExpr(
        "key.doc_id",
        "fingerprint",
        "representative.doc_id AS component_id",
        "key",
        "representative",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one representative row, with all its columns, per group from ``group_near_duplicates``."""
    keys_to_keep = (
        group_near_duplicates(documents, shingle_words, max_distance)
        .filter("key = representative")
        .select("key")
    )
    keyed = documents.select(document_key(), carried(documents))
    deduplicated = top_n_per_key(
        keyed, ["key"], [xxhash64(col("carried").cast("string"))], 1
    )
    return deduplicated.join(keys_to_keep, "key", "left_semi").select("carried.*")


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``key`` and the 64-bit ``fingerprint`` of its ``text`` as a bigint."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    return documents.select(document_key(), text_bytes()).mapInArrow(
        fingerprint_batches, f"key {KEY_TYPE}, fingerprint bigint"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its XXH64 shingle hashes, including duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count), "little", signed=True
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the text's shingles as word sequences, one chunk of text at a time."""
    start, words = 0, []
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = separator.end() if separator else len(text)
        start, already_yielded, words = (
            end,
            len(words) >= size,
            words[-size:] + text[start:end].lower().split(),
        )
        yield zip(*(words[already_yielded + offset :] for offset in range(size)))
    if 0 < len(words) < size:
        yield [words]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    points_per_tile: int = POINTS_PER_TILE,
) -> DataFrame:
    """Return (``source``, ``target``) edges that span each connected component of near-duplicate fingerprints.

    The input ``fingerprint`` values must be distinct. Skewed anchors are salted into tiles, and each probe is
    replicated to all tiles of its anchor. Tasks emit a spanning forest of the edges they find, so a large
    component is never written out as all pairs.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must be between 0 and {_MAX_SUPPORTED_DISTANCE} bits."
        )
    halves = _split_fingerprints(
        repartition_for_parallelism(fingerprints, "fingerprint")
    )
    indexed = halves.selectExpr(
        "fingerprint", "word ^ if(syndrome = 0, 0L, shiftleft(1L, syndrome)) AS anchor"
    )
    tile_counts = indexed.groupBy("anchor").agg(
        expr(f"int(ceil(count(*) / {points_per_tile})) AS tiles")
    )
    skewed_anchors, _ = materialize(tile_counts.filter("tiles > 1"))

    tiles = (
        indexed.join(skewed_anchors, "anchor", "left")
        .groupBy(
            "anchor",
            expr("int(pmod(xxhash64(fingerprint), coalesce(tiles, 1))) AS tile"),
        )
        .agg(collect_list("fingerprint").alias("residents"))
    )
    bit_flips = create_small_df(
        fingerprints.sparkSession,
        _iter_bit_flips(max_distance),
        "half int, syndrome int, flips bigint",
    )
    probes = (
        halves.join(broadcast(bit_flips), ["half", "syndrome"])
        .selectExpr("fingerprint", "word ^ flips AS anchor")
        .join(skewed_anchors, "anchor", "left")
        .selectExpr(
            "fingerprint",
            "anchor",
            "explode(sequence(0, coalesce(tiles, 1) - 1)) AS tile",
        )
    )
    candidates = lookup_join(
        probes, tiles.hint("shuffle_hash"), ["anchor", "tile"], "inner"
    )
    compare = partial(_compare_candidates, max_distance=max_distance)
    return candidates.select("fingerprint", "residents").mapInArrow(
        compare, "source bigint, target bigint"
    )


def _split_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return one row per fingerprint ``half`` with its ``word`` and ``syndrome``. Bit 32 identifies the half."""
    bits = f"shiftrightunsigned(fingerprint, {_HALF_BITS} * half) & {2**_HALF_BITS - 1}"
    words = fingerprints.selectExpr(
        "fingerprint", "explode(array(0, 1)) AS half"
    ).selectExpr("*", f"shiftleft(bigint(half), {_HALF_BITS}) | ({bits}) AS word")
    parity_masks = {
        weight: sum(1 << bit for bit in range(_HALF_BITS) if bit & weight)
        for weight in (1, 2, 4, 8, 16)
    }
    syndrome = " + ".join(
        f"bit_count(word & {mask}) % 2 * {weight}"
        for weight, mask in parity_masks.items()
    )
    return words.selectExpr("*", f"{syndrome} AS syndrome")


def _iter_bit_flips(max_distance: int) -> Iterator[tuple[int, int, int]]:
    """Yield (half, syndrome, mask) for every XOR mask with at most radius + threshold bits set.

    Fingerprints that exceed the thresholds in both halves differ in more than ``max_distance`` bits.
    """
    for half, threshold in enumerate((max_distance // 2, (max_distance - 1) // 2)):
        for flip_count in range(_COVERING_RADIUS + threshold + 1):
            for bits in combinations(range(_HALF_BITS), flip_count):
                yield half, reduce(xor, bits, 0), sum(1 << bit for bit in bits)


def _compare_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = batch["residents"].flatten().to_numpy()
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["residents"].value_lengths()
        )
        is_match = (candidates < probes) & (
            np.bitwise_count((candidates ^ probes).view(np.uint64)) <= max_distance
        )
        yield _spanning_forest(candidates[is_match], probes[is_match])


def _spanning_forest(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one per non-root node, connecting it to the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"source": nodes[roots][is_non_root], "target": nodes[is_non_root]}
    )

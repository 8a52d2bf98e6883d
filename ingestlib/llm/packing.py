"""Pack tokenized documents into training sequences with little padding.

Packing is planned from the length histogram alone (shortest-pack-first histogram packing: Krell,
Kosec, Perez and Fitzgibbon, 2021), so planning cost depends on the sequence length, not the corpus size.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from ingestlib.llm.arrays import lengths_to_bounds, run_indices, pack_binary
from ingestlib.llm.documents import doc_id, text_bytes
from ingestlib.llm.tokenizing import ID_TYPE, JsonTokenizer, encode_texts
from ingestlib.operators.ordered import with_row_number
from ingestlib.workspace import materialize, create_small_df

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, repeats bigint, first_sequence bigint, first_offset bigint"


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences, each holding ``filled`` tokens as ``runs`` of (length, repeats)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, repeats: int, n_packs: int) -> PackingPattern:
        """Return a pattern for ``n_packs`` sequences, each with ``repeats`` more pieces of the given length."""
        runs = Counter(dict(self.runs)) + Counter({length: repeats})
        return PackingPattern(
            self.filled + length * repeats, tuple(runs.items()), n_packs
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every token a position in a sequence.

    Only documents longer than a sequence are split, into full sequences plus a remainder. Returns one row per
    piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``, ``ids``
    (little-endian uint32), ``sequence_id`` (0-based) and ``offset`` (in the sequence, contiguous from 0).

    NULL or empty text encodes to just ``end_id``. All rows are packed, including duplicates and rows without
    an id. Pieces of equal length are assigned in ``doc_id``, ``start`` order. Other columns are ignored.
    Empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    split_fn = partial(
        _split_into_pieces,
        tokenizer=JsonTokenizer(tokenizer_path),
        end_id=end_id,
        longest=sequence_length,
    )
    pieces = documents.select(doc_id(), text_bytes()).mapInArrow(
        split_fn, _PIECE_SCHEMA
    )
    pieces, _ = materialize(pieces.withColumn("piece", monotonically_increasing_id()))
    return pieces.join(
        _assign_positions(pieces, sequence_length).hint("shuffle_hash"), "piece"
    ).drop("piece")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assemble the output of ``pack_documents`` into one row per training sequence.

    The columns are ``sequence_id``, ``n_tokens``, the ``doc_ids`` and ``offsets`` of its pieces (for
    attention masks) and ``ids``. A sequence is padded to full length unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    pad_length_sql = (
        f"if(bit_count(n_tokens) = 1, 0, int({sequence_length} - n_tokens))"
    )
    padding_sql = f"unhex(repeat('{np.array(pad_id, ID_TYPE).tobytes().hex()}', {pad_length_sql}))"
    ids_sql = f"concat(aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)), {padding_sql}) AS ids"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        ids_sql,
    )


def plan_patterns(
    histogram: Mapping[int, int], sequence_length: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest packs, creating new packs only when a piece does not fit.

    All packs with the same pattern are extended in one step. Each length splits at most one pattern or creates
    at most two, so there are at most ``2 * sequence_length`` patterns.
    """
    patterns: list[PackingPattern] = []
    empty_pattern = PackingPattern(0, (), 0)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].filled + length <= sequence_length:
                shortest = heapq.heappop(patterns)
                repeats = 1
                n_packs = min(shortest.packs, remaining)
                if n_packs < shortest.packs:
                    heapq.heappush(
                        patterns, shortest._replace(packs=shortest.packs - n_packs)
                    )
            else:
                shortest = empty_pattern
                repeats = min(sequence_length // length, remaining)
                n_packs = remaining // repeats
            heapq.heappush(patterns, shortest.extended(length, repeats, n_packs))
            remaining -= repeats * n_packs
    return sorted(patterns, reverse=True)


def _assign_positions(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Assign each ``piece`` a ``sequence_id`` and ``offset``. Ranks use a range sort to avoid skew on common lengths."""
    histogram = dict(pieces.groupBy("length").count().collect())
    # A pattern's runs have distinct lengths and fit in one sequence, so sequence length also bounds the slot count.
    slots = create_small_df(
        pieces.sparkSession,
        _allocate_slots(plan_patterns(histogram, sequence_length)),
        _SLOT_SCHEMA,
    )
    sort_cols = ["length", "doc_id", "start", "piece"]
    return (
        with_row_number(pieces.select(sort_cols), sort_cols, "rank")
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def _allocate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Allocate a range of piece ranks (1-based, by ascending length) to each run of each pattern."""
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            runs.append((length, sequence_id, offset, repeats, pattern.packs))
            offset += length * repeats
        sequence_id += pattern.packs
    rank = 1
    for length, sequence_id, offset, repeats, n_packs in sorted(runs):
        yield length, rank, rank + repeats * n_packs, repeats, sequence_id, offset
        rank += repeats * n_packs


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    tokenizer: JsonTokenizer,
    end_id: int,
    longest: int,
) -> Iterator[pa.RecordBatch]:
    for batch, token_ids, bounds in encode_texts(batches, tokenizer, end_id):
        doc_tokens = np.diff(bounds)
        piece_bounds = lengths_to_bounds((doc_tokens + longest - 1) // longest)
        doc_idx = run_indices(piece_bounds)
        start = (np.arange(len(doc_idx)) - piece_bounds[doc_idx]) * longest
        length = np.minimum(doc_tokens[doc_idx] - start, longest)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": pack_binary(token_ids, lengths_to_bounds(length)),
            }
        )

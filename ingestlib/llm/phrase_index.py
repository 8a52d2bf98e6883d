"""Positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document. Each task splits its documents into *segments* of bounded size and
stores the positions of each term per segment. Building the index therefore needs no shuffle, and even the
most frequent term's posting lists are bounded by the segment size.

Words are runs of ASCII alphanumeric and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, inline

from ingestlib.llm.arrays import (
    lengths_to_bounds,
    chunk_by_weight,
    run_indices,
    pack_binary,
    rows_to_batches,
    split_batches,
    split_words,
    unpack_binary,
)
from ingestlib.llm.documents import KEY_TYPE, document_key, text_bytes
from ingestlib.workspace import new_folder

WINDOW_WORDS = 10
SEGMENT_BYTES = 12 * 2**20
BLOCK_BYTES = 4 * 2**20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# The empty term never occurs as a word, so its row is used to store the segment's document list.
_POSTINGS_SCHEMA = f"segment bigint, term binary, gaps binary, documents array<struct<key: {KEY_TYPE}, n_words: bigint>>"
_SPAN_SCHEMA = f"key {KEY_TYPE}, item_id string, start bigint, end bigint"
_ITEM_FIELDS = pa.schema({"item_id": pa.string(), "text": pa.binary()})
_NO_TERM = -1
_POSITION_BITS = 32
_CANDIDATES_AT_ONCE = 2**20


class _Windows(NamedTuple):
    """Query windows for a block of items: each window's ``terms``, padded with ``_NO_TERM``, and its item index."""

    terms: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


class PhraseIndex:
    """An index persisted in a folder. It is built once and can be searched with any number of item tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(folder)

    @classmethod
    def build(
        cls, documents: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PhraseIndex:
        """Index every word of ``text`` into a new folder. NULL text has no words, and text is never truncated."""
        texts = documents.select(document_key(), text_bytes())
        postings = texts.mapInArrow(
            partial(_postings, segment_bytes=segment_bytes), _POSTINGS_SCHEMA
        )
        postings.write.parquet(folder, compression="zstd")
        return cls(documents.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return ``key`` and ``n_words`` for every indexed row."""
        return self._postings.select(inline("documents"))

    def search(
        self,
        items: DataFrame,
        window_words: int = WINDOW_WORDS,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Find where word windows from ``items`` (``item_id``, ``text``) occur in the indexed documents.

        A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. An
        item without words has no windows. A window matches when its words appear in order in one document
        with at most ``slop`` intervening words in total, so 0 requires an exact phrase. Overlapping matches
        of the same item are merged into a span: ``doc_id``, ``key``, ``item_id`` (as a string), and the
        0-based word offsets ``start`` (inclusive) and ``end`` (exclusive).

        Items are searched in blocks of ``block_bytes`` to bound the broadcast size. Each block reads
        the postings for its own terms, and its spans are written before the next block starts.
        """
        if window_words < 1 or slop < 0:
            raise ValueError(
                "A window needs at least one word, and the slop cannot be negative."
            )
        distinct_items = items.select(
            col("item_id").cast("string"), text_bytes()
        ).distinct()
        rows = (row.asDict() for row in distinct_items.toLocalIterator())
        folder = new_folder(self._spark, "spans")
        for block in rows_to_batches(rows, _ITEM_FIELDS, "text", block_bytes):
            vocabulary, windows = _build_windows(block, window_words)
            broadcast_windows = self._spark.sparkContext.broadcast(tuple(windows))
            self._spans(vocabulary, broadcast_windows, slop).write.mode(
                "append"
            ).parquet(folder)
            broadcast_windows.destroy()
        return (
            self._spark.read.schema(_SPAN_SCHEMA)
            .parquet(folder)
            .select("key.doc_id", "*")
        )

    def _spans(
        self, vocabulary: pa.Array, broadcast_windows: Broadcast, slop: int
    ) -> DataFrame:
        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _Segment(pa.Table.from_batches(batches)).spans(
                _Windows(*broadcast_windows.value), slop
            )

        terms = pa.concat_arrays([pa.array([b""]), vocabulary])
        query_terms = self._spark.createDataFrame(
            pa.table({"term": terms, "code": np.arange(_NO_TERM, len(vocabulary))})
        )
        postings = self._postings.join(broadcast(query_terms), "term").drop("term")
        return postings.groupBy("segment").applyInArrow(search_segment, _SPAN_SCHEMA)


def _postings(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build each segment's postings. Positions are segment-relative and delta-encoded per term to compress well."""
    for segment_idx, batch in enumerate(split_batches(batches, segment_bytes)):
        words = split_words(batch["text"], _NORMALIZATION_TABLE)
        positions = np.sort(_entries(words.codes, np.arange(len(words.codes)))).astype(
            "<u4"
        )
        bounds = lengths_to_bounds(np.bincount(words.codes))
        gaps = np.diff(positions, prepend=np.uint32(0))
        gaps[bounds[:-1]] = positions[bounds[:-1]]
        documents = pa.StructArray.from_arrays(
            [batch["key"], np.diff(words.bounds)], ["key", "n_words"]
        )
        yield pa.record_batch(
            {
                "segment": np.full(
                    len(bounds), TaskContext.get().partitionId() << 32 | segment_idx
                ),
                "term": pa.concat_arrays([pa.array([b""]), words.vocabulary]),
                "gaps": pack_binary(gaps, np.append(0, bounds)),
                "documents": pa.ListArray.from_arrays(
                    np.append(0, np.full(len(bounds), len(batch))), documents
                ),
            }
        )


def _entries(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack codes and positions into int64 keys that sort by code, then by position."""
    return (codes.astype(np.int64) << _POSITION_BITS) + positions


def _build_windows(
    items: pa.RecordBatch, window_words: int
) -> tuple[pa.Array, _Windows]:
    """Return the vocabulary of ``items`` and each item's distinct windows, ordered by item."""
    words = split_words(items["text"], _NORMALIZATION_TABLE)
    n_words = np.diff(words.bounds)
    window_bounds = lengths_to_bounds(
        np.maximum(n_words - window_words + 1, n_words > 0)
    )
    item_idx = run_indices(window_bounds)
    window_starts = (
        words.bounds[item_idx] + np.arange(len(item_idx)) - window_bounds[item_idx]
    )
    columns = [
        np.where(
            word_idx < words.bounds[item_idx + 1],
            words.codes.take(word_idx, mode="clip"),
            _NO_TERM,
        )
        for word_idx in (window_starts + offset for offset in range(window_words))
    ]
    distinct_windows = np.unique(
        np.column_stack([item_idx.astype(np.int32), *columns]), axis=0
    )
    return words.vocabulary, _Windows(
        distinct_windows[:, 1:], distinct_windows[:, 0], items["item_id"]
    )


class _Segment:
    """One segment's postings for a block's query terms, stored as a single sorted array of entries."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("code")
        documents = rows["documents"][0].values
        self._keys = documents.field("key")
        self._bounds = lengths_to_bounds(documents.field("n_words").to_numpy())
        gaps, bounds = unpack_binary(rows["gaps"].combine_chunks(), "<u4")
        prefix_sums = lengths_to_bounds(gaps)
        bases = _entries(rows["code"].to_numpy(), -prefix_sums[bounds[:-1]])
        self._entries = np.append(
            np.repeat(bases, np.diff(bounds)) + prefix_sums[1:],
            _entries(np.int32(2**31 - 1), 0),
        )

    def spans(self, windows: _Windows, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield the merged matches of all windows, processing in chunks to bound the number of candidates."""
        term_bounds = np.searchsorted(
            self._entries, _entries(np.arange(windows.terms.max(initial=0) + 2), 0)
        )
        # The last count is a sentinel so that _NO_TERM is never chosen as the rarest term.
        term_counts = np.append(np.diff(term_bounds), np.iinfo(np.int32).max).astype(
            np.int32
        )
        min_counts = term_counts[windows.terms].min(axis=1)
        candidates = np.flatnonzero(min_counts)
        weights = (
            min_counts[candidates].astype(np.int64) * (slop + 1)
            + windows.terms.shape[1]
        )
        pending_spans = np.empty((2, 0), np.int64)
        for chunk in chunk_by_weight(weights, _CANDIDATES_AT_ONCE):
            terms = windows.terms[candidates[chunk]]
            items = windows.items[candidates[chunk]]
            window_idx, start, end = self._verified(
                terms, *self._intersected(terms, term_bounds, term_counts, slop), slop
            )
            spans = _merge_overlapping_spans(
                np.hstack(
                    [pending_spans, _entries(items[window_idx], np.stack([start, end]))]
                )
            )
            is_last_item = spans[0] >> _POSITION_BITS == items[-1]
            pending_spans = spans[:, is_last_item]
            yield self._described(spans[:, ~is_last_item], windows.item_ids)
        yield self._described(pending_spans, windows.item_ids)

    def _intersected(
        self,
        terms: np.ndarray,
        term_bounds: np.ndarray,
        term_counts: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (window index, start) pairs by intersecting offset-adjusted postings, rarest term first."""
        rarity_order = np.argsort(term_counts[terms], axis=1)
        rarest_terms = terms[np.arange(len(terms)), rarity_order[:, 0]]
        bounds = lengths_to_bounds(term_counts[rarest_terms])
        window_idx = run_indices(bounds)
        entries = self._entries[
            term_bounds[rarest_terms][window_idx]
            + np.arange(len(window_idx))
            - bounds[window_idx]
        ]
        start = entries.astype(np.uint32) - rarity_order[window_idx, 0]
        window_idx = np.repeat(window_idx, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).reshape(-1)
        window_idx = window_idx[start >= 0]
        start = start[start >= 0]
        for offsets in rarity_order.T[1:]:
            term = terms[window_idx, offsets[window_idx]]
            expected_pos = start + offsets[window_idx]
            is_candidate = (term == _NO_TERM) | (
                self._next(term, expected_pos) <= expected_pos + slop
            )
            window_idx = window_idx[is_candidate]
            start = start[is_candidate]
        return window_idx, start

    def _verified(
        self, terms: np.ndarray, window_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return (window index, start, end) for candidates whose words are in order, within slop and in one document."""
        end = start
        for column in terms.T:
            end = np.where(
                column[window_idx] == _NO_TERM,
                end,
                self._next(column[window_idx], end) + 1,
            )
        n_words = (terms != _NO_TERM).sum(axis=1)[window_idx]
        document_end = self._bounds[np.searchsorted(self._bounds, start, "right")]
        is_match = (
            (self._next(terms[window_idx, 0], start) == start)
            & (end - start <= n_words + slop)
            & (end <= document_end)
        )
        return window_idx[is_match], start[is_match], end[is_match]

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after ``position``, or the segment end if there is none."""
        next_entries = self._entries[
            np.searchsorted(self._entries, _entries(term, position))
        ]
        return np.where(
            next_entries >> _POSITION_BITS == term,
            next_entries.astype(np.uint32),
            self._bounds[-1],
        )

    def _described(self, spans: np.ndarray, item_ids: pa.Array) -> pa.RecordBatch:
        positions = spans.astype(np.uint32)
        doc_idx = np.searchsorted(self._bounds, positions[0], "right") - 1
        start, end = positions - self._bounds[doc_idx]
        item_id = item_ids.take(spans[0] >> _POSITION_BITS)
        return pa.record_batch(
            {
                "key": self._keys.take(doc_idx),
                "item_id": item_id,
                "start": start,
                "end": end,
            }
        )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals, given as one (start, end) pair per column."""
    start, end = spans[:, np.argsort(spans[0])]
    max_end = np.maximum.accumulate(end)
    is_new_span = start >= np.append(0, max_end)[:-1]
    return np.stack([start[is_new_span], max_end[np.roll(is_new_span, -1)]])

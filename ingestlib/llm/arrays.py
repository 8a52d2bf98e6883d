"""Flat array representations of texts and words, for vectorized document processing in bounded memory.

A sequence of variable-length runs, such as the bytes of texts or the words of documents, is stored as a values
array and an offsets array (*bounds*): run ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# Translation table that makes ``split_words`` split on ASCII whitespace only.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

_BATCH_BYTES = 4 * 2**20
_SMALL_FIELDS_BYTES = 64


class EncodedWords(NamedTuple):
    """Dictionary-encoded words, with one run per text. ``codes`` index the distinct words in ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def run_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    return np.diff(lengths_to_bounds(values)[bounds])


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split items into balanced slices, each weighing at most ``max_weight`` excluding its last item."""
    bounds = lengths_to_bounds(weights)
    target_offsets = np.linspace(
        0, bounds[-1], bounds[-1] // max_weight + 1, endpoint=False
    )
    split_points = np.unique(
        np.append(np.searchsorted(bounds, target_offsets), len(weights))
    )
    return (slice(start, end) for start, end in pairwise(split_points.tolist()))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries, limiting each to roughly ``max_bytes`` of ``text``."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in chunk_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), max_bytes
            )
        )


def rows_to_batches(
    rows: Iterable[dict],
    schema: pa.Schema,
    large_field: str,
    max_bytes: int = _BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into one or more batches, each at most ``max_bytes`` excluding its last row."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        if buffered_bytes >= max_bytes:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
        buffer.append(row)
        buffered_bytes += len(row[large_field] or b"") + _SMALL_FIELDS_BYTES
    yield pa.RecordBatch.from_pylist(buffer, schema)


def unpack_binary(
    column: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and bounds of a binary column, which must not contain NULLs."""
    _, offsets, data = (large_binary := column.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of each run."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def dictionary_encode_words(
    data: np.ndarray, starts: np.ndarray, bounds: np.ndarray
) -> EncodedWords:
    """Dictionary-encode the contiguous words in ``data`` that begin at the offsets ``starts``."""
    encoded = pack_binary(data, np.append(starts, len(data))).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_words(texts: pa.Array, translation_table: bytes) -> EncodedWords:
    """Tokenize UTF-8 texts into words. ``translation_table`` normalizes each byte and maps delimiters to a space."""
    data, bounds = unpack_binary(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    after_boundary = np.append(True, ~in_word)
    after_boundary[bounds] = True
    is_start = in_word & after_boundary[:-1]
    return dictionary_encode_words(
        data[in_word],
        np.flatnonzero(is_start[in_word]),
        np.searchsorted(np.flatnonzero(is_start), bounds),
    )

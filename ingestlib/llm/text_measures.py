"""Text metrics used by the quality rules, computed in a single pass over the full texts."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from ingestlib.llm.arrays import (
    WHITESPACE_TO_SPACE,
    EncodedWords,
    run_indices,
    split_batches,
    split_words,
    sum_runs,
)
from ingestlib.llm.block_list import BLOCKED_WORDS, bare
from ingestlib.llm.documents import text_bytes

MEASURES = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "dup_line_chars": "code points in the words of the duplicate lines",
    "n_capitals": "characters of A-Z",
    "n_letters": "ASCII letters, and all characters beyond ASCII",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_closed_lines": "lines that end like a sentence",
    "n_blocked_words": "words of the block list, in any case and with any punctuation around them",
}

_REPEAT_WINDOW = 5
_SLICE_BYTES = 2**20
_NOT_WORD_CHARS = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_letters": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
}
_BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•", "·"))
_ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»。')


def measure(
    documents: DataFrame,
    passthrough: Sequence[Column],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return each row's ``passthrough`` columns and the ``MEASURES`` of its ``text`` (all 0 if NULL or empty)."""
    blocked = bare(pa.array(blocked_words, pa.string()))
    compute = partial(
        _compute_measures, blocked=blocked.filter(pc.not_equal(blocked, ""))
    )
    fields = [
        *documents.select(*passthrough).schema,
        *(StructField(name, LongType()) for name in MEASURES),
    ]
    return documents.select(*passthrough, text_bytes()).mapInArrow(
        compute, StructType(fields)
    )


def _compute_measures(
    batches: Iterator[pa.RecordBatch], blocked: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        words = split_words(batch["text"], WHITESPACE_TO_SPACE)
        is_blocked = pc.is_in(bare(words.vocabulary), blocked).to_numpy(
            zero_copy_only=False
        )
        counts = pa.RecordBatch.from_pylist(
            [_count_characters_and_lines(text) for text in batch["text"].to_pylist()]
        )
        columns = dict(zip(counts.schema.names, counts.columns)) | {
            "n_words": np.diff(words.bounds),
            "n_repeat_words": sum_runs(_in_repeated_window(words), words.bounds),
            "n_blocked_words": sum_runs(is_blocked[words.codes], words.bounds),
        }
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *map(columns.get, MEASURES)],
            [*passthrough.schema.names, *MEASURES],
        )


def _count_characters_and_lines(text: bytes) -> dict[str, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct_lines = set(lines)
    word_chars = len(text.translate(None, _NOT_WORD_CHARS))
    return {
        name: len(text) - len(text.translate(None, chars))
        for name, chars in _CHARACTERS.items()
    } | {
        "word_chars": word_chars,
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(distinct_lines),
        "dup_line_chars": word_chars
        - len(b"".join(distinct_lines).translate(None, _NOT_WORD_CHARS)),
        "n_bullet_lines": sum(line.lstrip().startswith(_BULLETS) for line in lines),
        "n_ellipsis_lines": sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        "n_closed_lines": sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
    }


def _in_repeated_window(words: EncodedWords) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text.

    N-grams are extended one word at a time and pruned once they become unique. Dictionary encoding gives
    identical n-grams the same id at each step, so there are no hash collisions and the result is exact.
    """
    text_indices = run_indices(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + _REPEAT_WINDOW <= words.bounds[text_indices + 1]
    )
    prefix_ids = text_indices[starts]
    for offset in range(_REPEAT_WINDOW):
        ngram_ids = (
            pa.array(prefix_ids << 32 | words.codes[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = ngram_ids[is_repeated].astype(np.int64)
    is_covered = np.zeros(len(text_indices), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered

"""Wrappers for public tokenizers that encode each distinct pre-token once, rather than every occurrence.

A *pre-token* begins at the start of a text and at every space that follows a visible character. Tokens in
common vocabularies never span these boundaries, so tokenizing a text is equivalent to concatenating the
tokens of its pre-tokens. This is validated on load, and tokenizers that violate it are rejected.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from ingestlib.llm.arrays import (
    SPACE,
    EncodedWords,
    lengths_to_bounds,
    chunk_by_weight,
    dictionary_encode_words,
    split_batches,
    unpack_binary,
)

ID_TYPE = np.dtype("<u4")

_ID_LISTS = pa.large_list(pa.uint32())
_SLICE_BYTES = 8 * 2**20
_ENCODE_CHUNK_BYTES = 2**12
_REMEMBERED_BYTES = 32 * 2**20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character and of SentencePiece's space marker.
_WIDE_SPACE_BYTES = np.isin(np.arange(256), (0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2))
# Safe as a delimiter because no pre-token contains a visible character followed by a space.
_SEPARATOR = "| "
_SPACE_INSIDE = re.compile("[^ ▁][ ▁]")
_PUNCTUATION_MARKS = "!#$%&)*,.:;?"
# Latin, Greek and Cyrillic letters.
_LETTERS = [
    letter
    for letter in map(chr, (*range(0x250), *range(0x386, 0x482)))
    if letter.isalpha()
]
_PROBE_TEXT = (
    " It's 12 o'clock,  and all of the\n\n café's \t guests\u00a0 are in the garden. "
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Give the folder that holds {name}, or name it in the environment variable TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def pre_tokenize(texts: pa.Array, punctuation: bytes = b"") -> EncodedWords:
    """Losslessly split UTF-8 texts into pre-tokens, also splitting where ``punctuation`` follows an ASCII letter."""
    data, bounds = unpack_binary(texts)
    positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_byte_mask(b" " + punctuation)), bool)
    )
    previous_bytes = data[positions - 1]
    follows_visible = (previous_bytes > SPACE) & (
        (previous_bytes < 0x80)
        | ~_WIDE_SPACE_BYTES[data.take(positions - 2, mode="clip")]
    )
    is_boundary = np.where(
        data[positions] == SPACE,
        follows_visible,
        _byte_mask(string.ascii_letters.encode())[previous_bytes],
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[positions[is_boundary]] = is_start[bounds] = True
    starts = np.flatnonzero(is_start[:-1])
    return dictionary_encode_words(data, starts, np.searchsorted(starts, bounds))


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` JSON file, without truncation, padding or added special tokens.

    The file is read once on the driver and serialized to the tasks with the query. Normalization and
    pre-tokenization dominate the library's runtime, so this class precomputes the normalized form of each
    common letter and the punctuation ``marks`` that the library splits from words. Words containing only
    those letters are then passed directly to the model.
    """

    lead = ""

    def __init__(self, path: str) -> None:
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self.size = max(self._library.get_vocab().values()) + 1
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        split_marks = (
            mark
            for mark in _PUNCTUATION_MARKS
            if self._split(f" a{mark}") == self._split(" a") + self._split(mark)
        )
        self.marks = "".join(
            mark for mark in split_marks if mark not in "".join(added_tokens)
        ).encode()
        self._spelling = (
            {}
            if any(token.strip().isalpha() for token in added_tokens)
            else self._letter_spellings()
        )

        expected_ids = self._library.encode(_PROBE_TEXT, add_special_tokens=False).ids
        has_multiword_tokens = any(map(_SPACE_INSIDE.search, self._library.get_vocab()))
        self._library.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        words = pre_tokenize(pa.array([_PROBE_TEXT.encode()]), self.marks)
        if (
            has_multiword_tokens
            or self.ids(words.vocabulary).take(words.codes).flatten().to_pylist()
            != expected_ids
        ):
            raise ValueError(f"The tokens of {path} reach across spaces.")

    def ids(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of each pre-token."""
        letters = "".join(map(chr, self._spelling)).strip()
        is_fast_path = pc.match_substring_regex(
            words.view(pa.string()), f"^ [{letters}]+$" if letters else "^$"
        )
        normalized = "\n".join(
            words.filter(is_fast_path).view(pa.string()).to_numpy(False)
        ).translate(self._spelling)
        model = self._library.model
        fast_path_ids = pa.array(
            [
                [token.id for token in model.tokenize(word)]
                for word in normalized.splitlines()
            ],
            _ID_LISTS,
        )
        all_ids = pa.concat_arrays(
            [self._ids_of_any(words.filter(pc.invert(is_fast_path))), fast_path_ids]
        )
        return all_ids.take(
            pc.inverse_permutation(pc.sort_indices(is_fast_path).cast(pa.int64()))
        )

    def piece_counts(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        return self.ids(words).value_lengths().to_numpy()

    def _ids_of_any(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words with the full pipeline, batching them because call overhead exceeds the cost of a word."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        separator = _SEPARATOR.encode()
        id_chunks = [np.empty(0, ID_TYPE)]
        for chunk in chunk_by_weight(
            pc.binary_length(words).to_numpy(), _ENCODE_CHUNK_BYTES
        ):
            joined = (
                separator.join(words[chunk].to_numpy(zero_copy_only=False)) + separator
            )
            (encoding,) = self._library.encode_batch_fast(
                [joined.decode(errors="replace")], add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(id_chunks)
        separator_positions = np.flatnonzero(
            ids == self._library.token_to_id(_SEPARATOR)
        )
        return pa.LargeListArray.from_arrays(
            np.append(0, separator_positions - np.arange(len(separator_positions))),
            np.delete(ids, separator_positions),
        )

    def _split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text, returning the words that the model would receive."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _letter_spellings(self) -> dict[int, str]:
        """Map the leading space, and each letter that never creates a word boundary, to its normalized form."""
        space_prefix = self._split(" a")[-1].removesuffix("a")
        translation_table = {ord(" "): space_prefix}
        for letter in _LETTERS:
            normalized = "".join(self._split(f" {letter}")).removeprefix(space_prefix)
            if self._split(f" a{letter}{letter}a") == [
                f"{space_prefix}a{normalized}{normalized}a"
            ]:
                translation_table[ord(letter)] = normalized
        return translation_table


class SentencePieceTokenizer:
    """Wrapper for a SentencePiece ``.model`` file. ``lead`` is the prefix the model adds to non-empty text."""

    def __init__(self, path: str) -> None:
        self._library = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        self.lead = " " if self._library.normalize("a").startswith("▁") else ""
        pieces = self._library.id_to_piece(list(range(self._library.vocab_size())))
        words = pre_tokenize(pa.array([(self.lead + _PROBE_TEXT).encode()]))
        token_count = self.piece_counts(words.vocabulary)[words.codes].sum()
        if token_count != len(self._library.encode(_PROBE_TEXT)) or any(
            map(_SPACE_INSIDE.search, pieces)
        ):
            raise ValueError(f"The tokens of {path} reach across spaces.")

    def piece_counts(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token.

        A dummy word is prepended to absorb the model's ``lead`` prefix, and its token count is subtracted.
        """
        dummy_word = "a" if self.lead else ""
        texts = (
            dummy_word + word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        )
        counts = np.fromiter(
            map(len, self._library.encode(list(texts), num_threads=1)), np.int64
        )
        return counts - len(self._library.encode(dummy_word))


def load_tokenizer(path: str) -> JsonTokenizer | SentencePieceTokenizer:
    """Load a tokenizer from a ``.model`` or ``.json`` file."""
    return (
        SentencePieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path)
    )


def encode_texts(
    batches: Iterable[pa.RecordBatch], tokenizer: JsonTokenizer, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Tokenize the ``text`` column, yielding the rows, token IDs and row bounds of each batch slice.

    Each text is terminated by ``end_id``. The token IDs of pre-tokens are cached per task, and the cache is
    cleared when it exceeds its size limit.
    """
    empty_words = pa.array([], pa.binary())
    cached_words = empty_words
    cached_ids = tokenizer.ids(empty_words)
    for batch in split_batches(batches, _SLICE_BYTES):
        if cached_words.nbytes + cached_ids.nbytes > _REMEMBERED_BYTES:
            cached_words = empty_words
            cached_ids = tokenizer.ids(empty_words)
        words = pre_tokenize(batch["text"], tokenizer.marks)
        cache_indices = (
            pc.index_in(words.vocabulary, cached_words).fill_null(-1).to_numpy().copy()
        )
        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        cached_words = pa.concat_arrays([cached_words, new_words])
        cached_ids = pa.concat_arrays([cached_ids, tokenizer.ids(new_words)])

        ids_per_word = cached_ids.take(cache_indices[words.codes])
        bounds = ids_per_word.offsets.to_numpy()[words.bounds]
        yield batch, np.insert(
            ids_per_word.flatten().to_numpy(), bounds[1:], end_id
        ), lengths_to_bounds(np.diff(bounds) + 1)

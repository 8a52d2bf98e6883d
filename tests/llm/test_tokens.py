"""Test token counts, token files and sequence packing against the tokenizer libraries run on full texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ingestlib.llm import queries, stream_vbyte, tokenizing
from ingestlib.llm.packing import assemble_sequences, pack_documents, plan_patterns
from ingestlib.llm.token_counts import count_tokens
from ingestlib.llm.token_files import read_token_files, write_token_files
from ingestlib.llm.tokenizing import (
    encode_texts,
    load_tokenizer,
    pre_tokenize,
    tokenizer_file,
)
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    prose,
    read_sample_rows,
)

PIECES = queries.COUNTING_VOCABULARY
WORDS = queries.FILE_VOCABULARY
BYTES = queries.PACKING_VOCABULARY
FRAGMENTS = [
    *" \n\r\t|'s1aé▁\u00a0\u2003\u3000\u0301Σ.,#AİßяǅÅ\x1c\x85",
    " ",
    " ",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    max_size=8,
)


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def loaded(name: str):
    return load_tokenizer(tokenizer_file(name))


def expected_token_bytes(name: str, text: str | None, end_id: int) -> bytes:
    return np.array([*library(name)(text or ""), end_id], "<u4").tobytes()


def encode_to_bytes(name: str, texts: list[str]) -> list[bytes]:
    batch = pa.record_batch(
        {"text": pa.array([text.encode() for text in texts], pa.binary())}
    )
    encoded_batches = encode_texts([batch], loaded(name), 7)
    return [
        token_ids.tobytes()
        for _, ids, offsets in encoded_batches
        for token_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXT_STRATEGY)
def test_pre_tokenized_ids_match_full_text_encoding(name, texts):
    assert encode_to_bytes(name, texts) == [
        expected_token_bytes(name, text, 7) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXT_STRATEGY)
def test_pre_tokenized_piece_counts_match_full_text_encoding(texts):
    for text in filter(None, texts):
        pre_tokens = pre_tokenize(pa.array([(loaded(PIECES).lead + text).encode()]))
        assert loaded(PIECES).piece_counts(pre_tokens.vocabulary)[
            pre_tokens.codes
        ].sum() == len(library(PIECES)(text))


def test_pre_token_cache_eviction_preserves_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 500)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 4000)
    texts = [prose(seed, 60) for seed in range(40)]
    assert encode_to_bytes(BYTES, texts) == [
        expected_token_bytes(BYTES, text, 7) for text in texts
    ]


def test_rejects_vocabulary_with_multi_word_tokens(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTES))
    tokenizer.add_tokens(["New York"])
    tokenizer.save(str(tmp_path / "phrases.json"))
    with pytest.raises(ValueError, match="across spaces"):
        load_tokenizer(str(tmp_path / "phrases.json"))


@pytest.mark.parametrize(
    ("name", "common_bytes"),
    [(PIECES, 0), (PIECES, 2000), (PIECES, 2**20), (BYTES, 2000)],
)
def test_token_counts_are_independent_of_common_pre_token_budget(
    spark, name, common_bytes
):
    counts_df = count_tokens(
        create_documents_df(spark, edge_case_documents()),
        tokenizer_file(name),
        common_bytes,
    )
    documents = [(doc_id, text or "") for doc_id, text in edge_case_documents()]
    assert rows(counts_df) == sort_nulls_first(
        (doc_id, len(text.encode()), len(library(name)(text)))
        for doc_id, text in documents
    )


def test_sample_document_token_counts(spark, small_tables):
    documents = read_sample_rows(small_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), len(library(PIECES)(text)))
        for doc_id, text in documents
    ]
    actual = rows(queries.document_token_counts(spark, small_tables))
    assert actual == sort_nulls_first((*row, row[2] > 4096) for row in expected)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    assert (
        stream_vbyte.decode(
            stream_vbyte.encode(np.array(values, "<u4")), len(values)
        ).tolist()
        == values
    )


def test_stream_vbyte_stores_control_bytes_separately_from_data():
    encoded = stream_vbyte.encode(np.array([1, 256, 65536, 2**24], "<u4"))
    assert encoded == bytes([0b11_10_01_00]) + bytes.fromhex("01 0001 000001 00000001")
    with pytest.raises(ValueError, match="announce"):
        stream_vbyte.decode(encoded[:-1], 4)


def test_token_files_contain_all_rows_in_order(spark, tmp_path):
    output_dir = str(tmp_path / "odd tokens")
    manifest_df = write_token_files(
        create_documents_df(spark, edge_case_documents()),
        output_dir,
        tokenizer_file(WORDS),
        70_000,
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = sort_nulls_first(
        (doc_id, expected_token_bytes(WORDS, text, 70_000))
        for doc_id, text in edge_case_documents()
    )

    assert sort_nulls_first((row.doc_id, bytes(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    *offsets, total_tokens = accumulate((row.n_tokens for row in actual), initial=0)
    assert [row.start for row in actual] == offsets and rows(
        manifest_df, "sum(n_tokens)"
    ) == [(total_tokens,)]

    frequency = Counter(
        np.frombuffer(b"".join(ids for _, ids in expected), "<u4").tolist()
    )
    ranks = rows(spark.read.parquet(f"{output_dir}/ranks"), "rank", "token_id")
    assert ranks == list(
        enumerate(sorted(frequency, key=lambda token: (-frequency[token], token)))
    )


def test_start_offsets_are_contiguous_across_files(
    spark, small_tables, tmp_path, separate_partitions
):
    actual = rows(
        queries.token_file_contents(
            spark, small_tables, output=str(tmp_path / "tokens")
        )
    )
    documents = sorted(read_sample_rows(small_tables, "documents", "doc_id", "text"))
    token_bytes_by_doc = {
        doc_id: expected_token_bytes(WORDS, text, 2) for doc_id, text in documents
    }
    offsets = accumulate(
        (len(token_bytes) // 4 for token_bytes in token_bytes_by_doc.values()),
        initial=0,
    )
    assert actual == [
        (doc_id, next(offsets), len(token_bytes) // 4, zlib.crc32(token_bytes))
        for doc_id, token_bytes in token_bytes_by_doc.items()
    ]
    file_sizes = [
        file.stat().st_size for file in (tmp_path / "tokens" / "data").iterdir()
    ]
    assert len(file_sizes) > 1 and sum(file_sizes) < 1.7 * next(offsets)


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-1] + b"\xff", lambda data: data[:12]]
)
def test_detects_corrupt_token_file(spark, tmp_path, damage):
    write_token_files(
        create_documents_df(spark, [(1, "some text")]),
        str(tmp_path / "tokens"),
        tokenizer_file(WORDS),
        2,
    )
    (file,) = (tmp_path / "tokens" / "data").iterdir()
    # Simulate file corruption.
    file.write_bytes(damage(file.read_bytes()))
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path / "tokens")).collect()


def shortest_pack_first(lengths: list[int], capacity: int) -> list[int]:
    packs = []
    for length in sorted(lengths, reverse=True):
        if packs and min(packs) + length <= capacity:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    return sorted(packs)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20)))
def test_patterns_match_shortest_pack_first_reference(histogram):
    patterns = plan_patterns(histogram, 32)
    pack_lengths = sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.packs)
    )
    assert pack_lengths == shortest_pack_first(list(Counter(histogram).elements()), 32)
    assert len(patterns) <= 2 * len(histogram)


def test_pattern_count_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) // length for length in range(1, 2049)}
    patterns = plan_patterns(histogram, 2048)
    assert len(patterns) <= 4096
    assert sum(pattern.filled * pattern.packs for pattern in patterns) == sum(
        length * n for length, n in histogram.items()
    )


def test_packs_every_token_exactly_once(spark):
    equal_length_documents = [(doc_id, "one two three") for doc_id in range(1000, 1100)]
    documents = edge_case_documents() + equal_length_documents
    packed_df = pack_documents(
        create_documents_df(spark, documents),
        tokenizer_file(BYTES),
        1,
        sequence_length=96,
    )
    expected = [
        (doc_id, start, len(ids) // 4, ids[4 * start : 4 * (start + 96)])
        for doc_id, ids in (
            (doc_id, expected_token_bytes(BYTES, text, 1)) for doc_id, text in documents
        )
        for start in range(0, len(ids) // 4, 96)
    ]
    assert rows(packed_df, "doc_id", "start", "doc_tokens", "ids") == sort_nulls_first(
        expected
    )

    sequences = defaultdict(bytes)
    for sequence_id, offset, length, ids in rows(
        packed_df, "sequence_id", "offset", "length", "ids"
    ):
        assert (4 * offset, 4 * length) == (
            len(sequences[sequence_id]),
            len(ids),
        ) and offset + length <= 96
        sequences[sequence_id] += ids
    assert list(sequences) == list(range(len(sequences)))

    for sequence_id, n_tokens, ids in rows(
        assemble_sequences(packed_df, 9, 96), "sequence_id", "n_tokens", "ids"
    ):
        padding = 0 if n_tokens.bit_count() == 1 else 96 - n_tokens
        assert ids == sequences[sequence_id] + b"\x09\0\0\0" * padding


def test_sample_documents_need_little_padding(spark, medium_tables):
    pieces = queries.packed_pieces(spark, medium_tables).collect()
    documents = read_sample_rows(medium_tables, "documents", "doc_id", "text")
    token_bytes_by_doc = {
        doc_id: expected_token_bytes(BYTES, text, 1) for doc_id, text in documents
    }
    assert all(
        row.ids_crc32
        == zlib.crc32(token_bytes_by_doc[row.doc_id][4 * row.start :][: 4 * row.length])
        for row in pieces
    )
    total_tokens = sum(row.length for row in pieces)
    assert total_tokens == sum(map(len, token_bytes_by_doc.values())) // 4
    assert total_tokens > 0.99 * 2048 * len({row.sequence_id for row in pieces})


def test_empty_tables(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    output_dir = str(tmp_path / "tokens")
    assert count_tokens(empty_df, tokenizer_file(PIECES)).collect() == []
    assert (
        assemble_sequences(
            pack_documents(empty_df, tokenizer_file(BYTES), 1), 0
        ).collect()
        == []
    )
    assert (
        write_token_files(empty_df, output_dir, tokenizer_file(WORDS), 2).collect()
        == []
    )
    assert read_token_files(spark, output_dir).collect() == []

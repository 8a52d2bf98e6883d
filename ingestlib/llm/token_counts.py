"""Count tokens per document from the piece counts of distinct pre-tokens, without building a document's token ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
)

from ingestlib.llm.arrays import run_indices, split_batches, sum_runs
from ingestlib.llm.documents import doc_id, text_or_empty
from ingestlib.llm.tokenizing import (
    JsonTokenizer,
    SentencePieceTokenizer,
    load_tokenizer,
    pre_tokenize,
)
from ingestlib.operators.joins import lookup_join
from ingestlib.workspace import materialize

COMMON_BYTES = 8 * 2**20

_SLICE_BYTES = 8 * 2**20
_ENTRY_OVERHEAD_BYTES = 8
_COUNTS_SCHEMA = "doc_id bigint, n_bytes bigint, n_common bigint, rare array<struct<pre_token: binary, frequency: bigint>>"


def count_tokens(
    documents: DataFrame, tokenizer_path: str, common_bytes: int = COMMON_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each ``text``, excluding BOS and EOS tokens.

    Each distinct pre-token in the corpus is tokenized once. A document's count is the sum of frequency
    times piece count over its pre-tokens. The most frequent pre-tokens would skew a shuffle, so as many
    as fit in ``common_bytes`` are joined map-side. The rest go through a shuffle join, so the limit
    affects performance but not the result.

    A NULL or empty text has 0 bytes and 0 tokens, and long texts are never truncated. Every row gets a count,
    including duplicates and rows with a NULL id. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    text = text_or_empty()
    prefixed = (
        when(text != "", concat(lit(tokenizer.lead), text)).otherwise("").cast("binary")
    )
    texts = documents.select(
        doc_id(),
        octet_length(text).cast("bigint").alias("n_bytes"),
        prefixed.alias("text"),
    )

    common, rare = _split_by_frequency(
        _build_vocabulary(texts, tokenizer), common_bytes
    )
    partial_counts = texts.mapInArrow(
        partial(_count_per_document, common=common.toArrow()), _COUNTS_SCHEMA
    )
    partial_counts, _ = materialize(
        partial_counts.withColumn("row", monotonically_increasing_id())
    )
    rare_counts = (
        lookup_join(
            partial_counts.select("row", inline("rare")), rare, ["pre_token"], "inner"
        )
        .groupBy("row")
        .agg(expr("sum(frequency * pieces) AS n_rare"))
    )
    counts = partial_counts.join(rare_counts, "row", "left")
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_common + coalesce(n_rare, 0) AS n_tokens"
    )


def _build_vocabulary(
    texts: DataFrame, tokenizer: JsonTokenizer | SentencePieceTokenizer
) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus ``frequency`` and its number of ``pieces``."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            words = pre_tokenize(batch["text"])
            yield pa.record_batch(
                {"pre_token": words.vocabulary, "frequency": np.bincount(words.codes)}
            )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "pieces",
                pa.array(tokenizer.piece_counts(batch["pre_token"]), pa.int32()),
            )

    batch_counts = texts.select("text").mapInArrow(
        count_pre_tokens, "pre_token binary, frequency bigint"
    )
    corpus_counts = batch_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return materialize(
        corpus_counts.mapInArrow(
            add_piece_counts, "pre_token binary, frequency bigint, pieces int"
        )
    )[0]


def _split_by_frequency(
    vocabulary: DataFrame, common_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split the vocabulary into the most frequent entries that fit in ``common_bytes`` and the rest.

    Frequencies are bucketed on a log scale, so at most 512 rows are collected to the driver.
    """
    bucket = floor(log2("frequency") * 8)
    sizes = (
        vocabulary.groupBy(bucket)
        .agg(F.sum(length("pre_token") + _ENTRY_OVERHEAD_BYTES))
        .collect()
    )
    sizes.sort(reverse=True)
    running_totals = accumulate(size for _, size in sizes)
    cutoff = max(
        (
            bucket_id
            for (bucket_id, _), total in zip(sizes, running_totals)
            if total > common_bytes
        ),
        default=-1,
    )
    return vocabulary.filter(bucket > cutoff).drop("frequency"), vocabulary.filter(
        bucket <= cutoff
    ).drop("frequency")


def _count_per_document(
    batches: Iterator[pa.RecordBatch], common: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Compute each document's token count for common pre-tokens and the frequency of each rare pre-token."""
    for batch in split_batches(batches, _SLICE_BYTES):
        words = pre_tokenize(batch["text"])
        common_indices = pc.index_in(
            words.vocabulary, common["pre_token"].combine_chunks()
        )
        piece_counts = common["pieces"].take(common_indices).fill_null(0).to_numpy()
        is_rare = common_indices.is_null().to_numpy(zero_copy_only=False)[words.codes]

        packed_keys, frequency = np.unique(
            run_indices(words.bounds)[is_rare] << 32 | words.codes[is_rare],
            return_counts=True,
        )
        entries = pa.StructArray.from_arrays(
            [words.vocabulary.take(packed_keys & 0xFFFFFFFF), frequency],
            ["pre_token", "frequency"],
        )
        rare = pa.ListArray.from_arrays(
            np.searchsorted(packed_keys >> 32, np.arange(len(batch) + 1)), entries
        )
        n_common = pa.array(sum_runs(piece_counts[words.codes], words.bounds))
        yield batch.drop_columns("text").append_column(
            "n_common", n_common
        ).append_column("rare", rare)

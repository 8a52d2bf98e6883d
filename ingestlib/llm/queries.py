"""Queries that run each operator over its full input table with production settings.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and, optionally, ``labels`` (doc_id, toxic). Vocabulary files are read from ``tokenizers``, which
defaults to ``TOKENIZER_DIR``. Files are written to a new folder ``output``, by default under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, length, sha2, when

from ingestlib.llm.block_list import BLOCKED_WORDS, learn_blocked_words
from ingestlib.llm.decontamination import measure_contamination
from ingestlib.llm.line_spread import remove_boilerplate
from ingestlib.llm.main_text import extract_main_text
from ingestlib.llm.packing import pack_documents
from ingestlib.llm.quality_ledger import BASE, apply_policy, write_ledger
from ingestlib.llm.simhash import group_near_duplicates
from ingestlib.llm.surrogates import replace_personal_data
from ingestlib.llm.token_counts import count_tokens
from ingestlib.llm.token_files import read_token_files, write_token_files
from ingestlib.llm.tokenizing import tokenizer_file
from ingestlib.llm.warc import read_archive, write_archive
from ingestlib.operators.joins import lookup_join
from ingestlib.sources.landing import is_landed, read_table
from ingestlib.workspace import materialize, new_folder

COUNTING_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
FILE_VOCABULARY = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 1


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page, dropping the surrounding boilerplate."""
    return extract_main_text(read_table(spark, tables, "pages"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the benchmark items matched, per document."""
    report = measure_contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    items_sha256 = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return report.select(
        "doc_id", "n_words", "n_hit", "n_items", items_sha256, "contaminated"
    )


def document_token_counts(
    spark: SparkSession, tables: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, tables, "documents"),
        tokenizer_file(COUNTING_VOCABULARY, tokenizers),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def documents_with_surrogates(
    spark: SparkSession, tables: str, *, key: str | None = None
) -> DataFrame:
    """Replace the PII in each document's text with surrogates."""
    return replace_personal_data(
        read_table(spark, tables, "documents").select("doc_id", "text"), key
    )


def token_file_contents(
    spark: SparkSession,
    tables: str,
    *,
    tokenizers: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_dir = output or new_folder(spark, "tokens")
    tokenizer_path = tokenizer_file(FILE_VOCABULARY, tokenizers)
    write_token_files(
        read_table(spark, tables, "documents"), output_dir, tokenizer_path, FILE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, tables: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and token id checksum."""
    return pack_for_training(read_table(spark, tables, "documents"), tokenizers).drop(
        "ids"
    )


def pack_for_training(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Run ``pack_documents`` with the training vocabulary and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        documents, tokenizer_file(PACKING_VOCABULARY, tokenizers), PACKING_END_ID
    )
    ids_crc32 = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        ids_crc32,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document's text."""
    return remove_boilerplate(
        read_table(spark, tables, "documents").select("doc_id", "source", "text")
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's main quality metrics, its failed rules, and whether it passes the standard policy."""
    documents = read_table(spark, tables, "documents")
    evaluated = apply_policy(
        write_ledger(documents, blocked_words=build_block_list(documents, tables))
    )
    base_failed = (col("failures").bitwiseAND(BASE.mask) != 0).alias("base_failed")
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_columns,
        base_failed,
        "kept",
        "failures",
        "failed_rules",
        "policy",
    )


def build_block_list(documents: DataFrame, tables: str) -> list[str]:
    """Return the built-in blocked words, plus those learned from the ``labels`` table if it exists."""
    spark = documents.sparkSession
    if not is_landed(spark, tables, "labels"):
        return BLOCKED_WORDS
    return BLOCKED_WORDS + learn_blocked_words(
        documents, read_table(spark, tables, "labels")
    )


def archived_pages(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and resolve each revisit record to its response record."""
    output_dir = output or new_folder(spark, "archive")
    write_archive(read_table(spark, tables, "pages"), output_dir)
    archive = read_archive(spark, output_dir).withColumn(
        "stored_bytes", length("payload").cast("bigint")
    )
    records, _ = materialize(
        archive.drop("payload", "url").withColumn(
            "response", coalesce("refers_to", "record_id")
        )
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "response", "page_id AS response_page", "stored_bytes AS payload_bytes"
    )
    refers_to = when(col("record_type") == "revisit", col("response_page")).alias(
        "refers_to"
    )
    resolved = lookup_join(records, responses, ["response"])
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    groups = group_near_duplicates(read_table(spark, tables, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )

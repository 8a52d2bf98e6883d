"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last
return documents (doc_id, text, lang, source, n_chars); extra input columns are dropped. Every stage handles
NULL in any column, empty and very long texts, duplicate rows and empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ingestlib.llm.decontamination import drop_contaminated
from ingestlib.llm.line_spread import remove_boilerplate
from ingestlib.llm.quality_ledger import drop_low_quality
from ingestlib.llm.queries import build_block_list, pack_for_training
from ingestlib.llm.simhash import drop_near_duplicates
from ingestlib.sources.landing import read_table
from ingestlib.workspace import materialize, new_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including NULL and empty texts. Does not deduplicate."""
    return drop_low_quality(
        docs.select(COLUMNS), blocked_words=build_block_list(docs, sf_dir)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines found in ten or more sources and recompute ``n_chars`` for modified texts.

    No rows are dropped, and NULL text stays NULL. Fully duplicated pages are left intact so that the next
    stage keeps one copy instead of losing the page entirely.
    """
    cleaned_df = remove_boilerplate(docs.select(COLUMNS), spare_whole_copies=True)
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. NULL and blank texts form one cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Keeps NULL and empty texts and duplicates."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the chunks into sequences. NULL or empty text yields only the end-of-text token."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        docs, _ = materialize(
            stage(spark, docs, sf_dir), folder=f"{staging_dir}/{name}"
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the packed chunks as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces as Parquet")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus_pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.tables).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()

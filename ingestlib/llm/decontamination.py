"""Detect training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, sort_array

from ingestlib.llm.documents import without
from ingestlib.llm.phrase_index import WINDOW_WORDS, PhraseIndex
from ingestlib.workspace import materialize, scratch_folder


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Index ``documents``, search for ``benchmark`` passages and return the ``summarize_contamination`` report.

    The index is dropped afterwards; to check several benchmarks, build a ``PhraseIndex`` and reuse it.

    Texts are indexed without truncation. NULL or empty text has no words and is uncontaminated, as is every
    document if the benchmark is empty. Every row is reported, including duplicates and rows with a NULL id.
    Items that share an id count as one, and an item without an id contributes matched words but is not listed.
    Other columns are ignored, and an empty documents table produces no rows.
    """
    with scratch_folder(documents.sparkSession) as scratch:
        index = PhraseIndex.build(documents, f"{scratch}/index")
        return materialize(
            summarize_contamination(index, index.search(benchmark, window_words, slop))
        )[0]


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the ``documents`` flagged by ``measure_contamination``, preserving all columns."""
    return without(
        documents,
        measure_contamination(documents, benchmark, window_words, slop).filter(
            "contaminated"
        ),
    )


def summarize_contamination(index: PhraseIndex, spans: DataFrame) -> DataFrame:
    """Aggregate the matched ``spans`` of a search into one row per indexed document.

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (words inside any span), ``n_items``, ``item_ids``
    (sorted lexicographically), ``contaminated`` and ``key``.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        spans.select("key", "item_id", "start", "end")
        .distinct()
        .withColumn("covered", F.max("end").over(preceding_window))
        .groupBy("key")
        .agg(
            expr("sum(greatest(end - greatest(start, covered), 0)) AS n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "bigint(coalesce(array_size(item_ids), 0)) AS n_items",
            "coalesce(item_ids, array()) AS item_ids",
            "n_hit IS NOT NULL AS contaminated",
            "key",
        )
    )

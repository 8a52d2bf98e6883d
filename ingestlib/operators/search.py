"""Keyword search using an inverted index, with optional spelling correction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    levenshtein,
    row_number,
    size,
    struct,
)

from ingestlib.operators.changes import deduplicate_by_key
from ingestlib.operators.joins import lookup_join
from ingestlib.workspace import materialize, repartition_for_parallelism

DOCUMENTS_PER_SHARD = 2_000

# A single edit leaves either the prefix or the suffix of a long word intact, so these serve as its join keys.
_LONG_WORD_LENGTH = 40
_AFFIX_LENGTH = 16


def document_frequencies(documents: DataFrame) -> DataFrame:
    """Return each ``word`` in the ``words`` arrays with its ``frequency``, the number of documents containing it."""
    words_df = documents.selectExpr("explode(array_distinct(words)) AS word")
    return words_df.groupBy("word").agg(expr("count(*) AS frequency"))


def match_rarest_word(
    queries: DataFrame, documents: DataFrame, per_shard: int = DOCUMENTS_PER_SHARD
) -> DataFrame:
    """Join each query to the documents that contain the rarest of its ``terms``.

    ``queries`` must be distinct and have a ``terms`` array, and ``documents`` a ``words`` array.
    Joining on the rarest term avoids skew from very common words, unless a query has no other
    terms. In that case the word's documents are salted into shards of about ``per_shard``
    documents, and the query is replicated to each shard.
    """
    rarest_terms_df = _rank_terms_by_rarity(
        queries, document_frequencies(documents)
    ).filter("_rank = 1")
    return _join_matching_documents(rarest_terms_df, documents, per_shard).select(
        "_query.*", *documents.columns
    )


def match_best_overlap(
    queries: DataFrame,
    documents: DataFrame,
    tie_breakers: Sequence[Column | str],
    per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Join each query to the document that matches the most ``terms``, listing the matched terms in ``shared``.

    ``tie_breakers`` sort ascending, and unmatched queries are dropped. Terms are searched from rarest to most
    common. A document not found so far can match only the remaining terms, so a query terminates early once
    its best match exceeds that bound, usually before reaching its common words.
    """
    pending_df, _ = materialize(
        _rank_terms_by_rarity(queries, document_frequencies(documents))
    )
    best_df, max_rank = None, 0
    while True:
        max_rank += 1 + max_rank // 4
        matches_df = _join_matching_documents(
            pending_df.filter(col("_rank") <= max_rank), documents, per_shard
        )
        matches_df = matches_df.withColumn(
            "shared", expr("array_intersect(_query.terms, words)")
        )
        candidates_df = (
            matches_df if best_df is None else matches_df.unionByName(best_df)
        )
        best_df, _ = materialize(
            deduplicate_by_key(
                candidates_df, ["_query"], [-size("shared"), *tie_breakers], first=True
            )
        )
        remaining_df = lookup_join(
            pending_df.filter(col("_rank") > max_rank),
            best_df.select("_query", "shared"),
            ["_query"],
        )
        pruned_df = remaining_df.filter(
            "shared IS NULL OR size(_query.terms) - _rank + 1 >= size(shared)"
        ).drop("shared")
        pending_df, pending_count = materialize(pruned_df)
        if not pending_count:
            return best_df.select("_query.*", *documents.columns, "shared")


def match_all_words(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each query to the documents that contain all of its terms; ``score`` counts the term occurrences."""
    matches_df = match_rarest_word(queries, documents).filter(
        "size(array_except(terms, words)) = 0"
    )
    return matches_df.withColumn(
        "score",
        expr("bigint(size(filter(words, word -> array_contains(terms, word))))"),
    )


def suggest_corrections(query_words: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Map each query ``word`` to its most likely correction in the vocabulary, ``known``, and its ``frequency``.

    Vocabulary words and words with digits are not corrected. Others use symmetric delete matching: two words are
    candidates if they are equal after deleting at most one letter from each. This covers a substitution, deletion,
    insertion or transposition without a cross join. Candidates rank by lowest edit distance, then highest frequency.
    """
    vocabulary_df = frequencies.select(
        col("word").alias("known"),
        "frequency",
        explode(_spelling_variants()).alias("variant"),
    )
    query_variants_df = (
        query_words.select("word")
        .distinct()
        .withColumn("variant", explode(_spelling_variants()))
    )
    edit_distance = levenshtein("word", "known", 2)
    candidates_df = (
        query_variants_df.join(vocabulary_df, "variant")
        .drop("variant")
        .filter(edit_distance >= 0)
    )
    return deduplicate_by_key(
        candidates_df, ["word"], [edit_distance, -col("frequency"), "known"], first=True
    )


def _spelling_variants() -> Column:
    deletions = "transform(sequence(1, length(word)), index -> overlay(word PLACING '' FROM index FOR 1))"
    affixes = f"array(left(word, {_AFFIX_LENGTH}) || '-', '-' || right(word, {_AFFIX_LENGTH}))"
    variants = f"""array_union(if(length(word) <= {_LONG_WORD_LENGTH}, {deletions}, array()),
        if(length(word) >= {_LONG_WORD_LENGTH}, {affixes}, array()))"""
    return expr(
        rf"array_union(array(word), if(word RLIKE r'^\p{{L}}++\z', {variants}, array()))"
    )


def _rank_terms_by_rarity(queries: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return one row per ``_query`` and indexed ``word``. ``_rank`` is assigned before unindexed terms are dropped."""
    terms_df = queries.select(
        struct("*").alias("_query"), explode("terms").alias("word")
    )
    rank = row_number().over(Window.partitionBy("_query").orderBy("frequency", "word"))
    return (
        lookup_join(terms_df, frequencies, ["word"])
        .withColumn("_rank", rank)
        .filter("frequency IS NOT NULL")
    )


def _join_matching_documents(
    terms: DataFrame, documents: DataFrame, per_shard: int
) -> DataFrame:
    """Join each ``_query`` to the documents that contain its ``word``, salting the join key to limit skew."""
    shard_counts_df = terms.selectExpr(
        "_query", "word", f"ceil(frequency / {per_shard}) AS _shards"
    )
    replicated_terms_df = shard_counts_df.selectExpr(
        "_query", "word", "explode(sequence(0, _shards - 1)) AS _shard"
    )
    postings_df = documents.selectExpr(
        "*", "xxhash64(*) AS _hash", "explode(array_distinct(words)) AS word"
    )
    matched_df = lookup_join(
        postings_df,
        shard_counts_df.select("word", "_shards").distinct(),
        ["word"],
        "inner",
    )
    salted_df = matched_df.selectExpr(
        "* EXCEPT (_hash, _shards)", "pmod(_hash, _shards) AS _shard"
    )
    join_keys = ["word", "_shard"]
    return (
        repartition_for_parallelism(salted_df, *join_keys)
        .join(repartition_for_parallelism(replicated_terms_df, *join_keys), join_keys)
        .drop(*join_keys)
    )

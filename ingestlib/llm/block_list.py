"""Block lists for the ``blocked_words`` quality rule.

A static list covers only one language and goes out of date. A corpus-specific list can be learned from a few
thousand documents manually labelled as toxic or non-toxic.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    count_distinct,
    desc,
    expr,
    when,
    xxhash64,
)

from ingestlib.llm.arrays import (
    WHITESPACE_TO_SPACE,
    run_indices,
    split_batches,
    split_words,
)
from ingestlib.llm.documents import doc_id, text_bytes
from ingestlib.workspace import materialize, scratch_folder

# Common English insults.
BLOCKED_WORDS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass garbage idiot idiots imbecile jerk loser losers moron
    morons pathetic scum scumbag stupid trash worthless""".split()

MAX_LABELLED_DOCUMENTS = 20_000
MAX_LEARNED_WORDS = 10_000

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
# Long texts contain rare words by chance, so a word in a toxic text counts only if its frequency exceeds 1 in this many.
_INDICATIVE_DENSITY = 1000
_SLICE_BYTES = 2**20


def bare(words: pa.Array) -> pa.Array:
    """Normalize words for block list lookup: replace invalid UTF-8, strip surrounding punctuation and lowercase."""
    try:
        decoded = words.cast(pa.string())
    except pa.ArrowInvalid:
        decoded = pa.array(
            [word.decode(errors="replace") for word in words.to_pylist()]
        )
    return pc.utf8_lower(pc.utf8_trim(decoded, _PUNCTUATION))


def learn_blocked_words(
    documents: DataFrame,
    labels: DataFrame,
    min_texts: int = 3,
    min_lift: float = 20,
    max_labelled: int = MAX_LABELLED_DOCUMENTS,
    most_words: int = MAX_LEARNED_WORDS,
) -> list[str]:
    """Learn a block list from ``labels`` (``doc_id``, ``toxic``), sorted by descending toxic document frequency.

    A word qualifies if it occurs in at least ``min_texts`` distinct toxic texts and its relative document frequency
    in toxic texts is at least ``min_lift`` times that in non-toxic documents. Non-toxic counts use add-one smoothing,
    so nothing is learned from too few non-toxic examples. The list is fitted on the full texts of a deterministic
    sample of at most ``max_labelled`` ids and is capped at ``most_words``; ties are broken lexicographically.

    Labels containing a NULL and ids with conflicting labels are skipped, and duplicate labels count once. NULL or
    empty text has no words. Other columns are ignored, and an empty table produces an empty list.
    """
    labels_by_doc = (
        labels.select(doc_id(), col("toxic").cast("boolean")).dropna().groupBy("doc_id")
    )
    consistent_labels = labels_by_doc.agg(
        bool_and("toxic").alias("toxic"), bool_or("toxic").alias("ever")
    ).filter("toxic = ever")
    sample = (
        consistent_labels.select("doc_id", "toxic")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    texts = documents.select(doc_id(), text_bytes()).join(broadcast(sample), "doc_id")
    counts = (
        texts.select("text", when(col("toxic"), xxhash64("text")).alias("toxic_text"))
        .mapInArrow(_extract_distinct_words, "toxic_text bigint, word string")
        .groupBy("word")
        .agg(
            count_distinct("toxic_text").alias("n_toxic"),
            expr("count_if(toxic_text IS NULL) + 1 AS n_harmless"),
        )
    )
    with scratch_folder(documents.sparkSession) as scratch:
        totals = expr("array(coalesce(max(n_toxic), 0), coalesce(max(n_harmless), 0))")
        counts, (total_toxic, total_non_toxic) = materialize(
            counts, totals, f"{scratch}/counts"
        )
        meets_min_lift = (
            col("n_toxic") * total_non_toxic
            >= col("n_harmless") * total_toxic * min_lift
        )
        candidates = counts.filter(
            meets_min_lift & (col("n_toxic") >= min_texts) & (col("word") != "")
        )
        return [
            row.word
            for row in candidates.orderBy(desc("n_toxic"), "word").take(most_words)
        ]


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct words (only indicative ones if toxic), plus an empty sentinel for counting texts."""
    for batch in split_batches(batches, _SLICE_BYTES):
        words = split_words(batch["text"], WHITESPACE_TO_SPACE)
        encoded = bare(words.vocabulary).dictionary_encode()
        pairs, term_counts = np.unique(
            run_indices(words.bounds) << 32 | encoded.indices.to_numpy()[words.codes],
            return_counts=True,
        )
        toxic_hash = batch["toxic_text"].take(pairs >> 32)
        word = encoded.dictionary.take(pairs & 0xFFFFFFFF)
        should_count = pc.or_(
            toxic_hash.is_null(),
            term_counts * _INDICATIVE_DENSITY > np.diff(words.bounds)[pairs >> 32],
        )
        occurrences = pa.record_batch({"toxic_text": toxic_hash, "word": word})
        yield occurrences.filter(pc.and_(should_count, pc.not_equal(word, "")))
        yield pa.record_batch(
            {"toxic_text": batch["toxic_text"], "word": pa.repeat("", len(batch))}
        )

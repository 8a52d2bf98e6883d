"""Test quality metrics against a reference implementation, and verdicts against labels and policy reruns."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ingestlib.llm import queries
from ingestlib.llm.quality_ledger import (
    RULE_BITS,
    RULES,
    STANDARD,
    STRICT,
    Policy,
    compute_ablations,
    apply_policy,
    drop_low_quality,
    write_ledger,
)
from ingestlib.sources.landing import read_table
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    prose,
    read_sample_rows,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
VALID_TEXT = prose(1, 80) + "."
# Synthetic texts, each constructed to fail the rule named by its key.
INVALID_TEXTS = {
    "too_few_words": prose(1, 9),
    "repeated_windows": f"{VALID_TEXT} {prose(1, 20)}.",
    "many_symbols": VALID_TEXT.replace(" ", "# "),
    "mostly_capitals": VALID_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1080))) + ".",
    "odd_word_length": VALID_TEXT.replace(" ", "x" * 20 + " "),
    "repeated_line_text": f"{VALID_TEXT}\n{'y' * 400}.\n{'y' * 400}.",
    "mostly_bullets": "\n".join(f"• {prose(seed, 9)}." for seed in range(9)),
    "many_ellipses": "\n".join(f"{prose(seed, 9)}..." for seed in range(9)),
    "blocked_words": f"Idiot, {VALID_TEXT} So STUPID!",
    "repeated_lines": f"{VALID_TEXT}\nYes.\nYes.",
    "short": prose(1, 49) + ".",
    "few_closed_lines": VALID_TEXT[:-1],
}


def expected_metrics(text: str | None) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_for_edge_case_documents(spark):
    repetition_cases = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "A b c d e a b c d e",
        "x\nx \nx\n \n ",
        "a b c d",
    ]
    documents = [
        *edge_case_documents(),
        *enumerate(repetition_cases * 2, 800),
        (900, prose(3, 5000, vocabulary=6)),
    ]
    actual = rows(write_ledger(create_documents_df(spark, documents)), *METRIC_COLUMNS)
    assert actual == sort_nulls_first(
        (doc_id, *expected_metrics(text)) for doc_id, text in documents
    )


def test_each_rule_sets_its_bit_and_policies_select_rules(spark, tmp_path):
    assert list(INVALID_TEXTS) == list(RULES)
    write_ledger(
        create_documents_df(
            spark, [(-1, VALID_TEXT), *enumerate(INVALID_TEXTS.values())]
        ),
        str(tmp_path / "ledger"),
    )
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    valid_row, *invalid_rows = rows(
        apply_policy(ledger_df, STRICT), "doc_id", "failures", "failed_rules", "kept"
    )
    assert valid_row == (-1, 0, [], True)
    for rule, (_, failure_mask, failed_rules, is_kept) in zip(RULES, invalid_rows):
        assert failure_mask & RULE_BITS[rule] and rule in failed_rules and not is_kept
    allowed_ids = [
        (doc_id,) for doc_id, rule in enumerate(RULES) if rule not in STANDARD.rules
    ]
    assert rows(apply_policy(ledger_df).filter("kept"), "doc_id") == [
        (-1,),
        *allowed_ids,
    ]
    with pytest.raises(ValueError, match="unknown rules"):
        apply_policy(ledger_df, Policy("typo", ("shrot",)))


def test_ratio_at_threshold_passes(spark):
    repeated_phrase = "one two three four five"
    texts = [
        " ".join(
            [repeated_phrase, *(f"word{i}" for i in range(n_unique)), repeated_phrase]
        )
        for n_unique in (40, 39)
    ]
    documents_df = create_documents_df(
        spark,
        [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, None), (None, VALID_TEXT)],
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert rows(filtered_df, "doc_id", "text") == [
        (None, VALID_TEXT),
        (1, texts[0]),
        (1, texts[0]),
    ]


def test_ablations_match_policy_with_rule_removed(spark, small_tables):
    ledger_df = write_ledger(read_table(spark, small_tables, "documents"))
    policy_results = [
        (set(row.failed_rules), row.n_words)
        for row in apply_policy(ledger_df, STRICT).collect()
    ]
    report = compute_ablations(ledger_df, [STRICT]).collect()
    assert sorted(row.rule for row in report) == sorted(RULES)
    for row in report:
        regained_word_counts = [
            n_words for rules, n_words in policy_results if rules == {row.rule}
        ]
        failed_rule_sets = [rules for rules, _ in policy_results if row.rule in rules]
        assert (row.n_regained, row.words_regained, row.n_failed) == (
            len(regained_word_counts),
            sum(regained_word_counts),
            len(failed_rule_sets),
        )
        assert row.n_kept == sum(not rules for rules, _ in policy_results)
        assert row.always_with == sum(
            RULE_BITS[rule]
            for rule in set.intersection(*failed_rule_sets or [set()]) - {row.rule}
        )


def test_empty_table(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        drop_low_quality(empty_df).collect()
        == compute_ablations(write_ledger(empty_df)).collect()
        == []
    )


def test_sample_document_verdicts_match_labels(spark, medium_tables):
    verdicts_df = queries.quality_verdicts(spark, medium_tables)
    expected = [
        (doc_id, *expected_metrics(text))
        for doc_id, text in read_sample_rows(
            medium_tables, "documents", "doc_id", "text"
        )
    ]
    expected_with_base_failed = sort_nulls_first(
        (*row, row[1] < 10 or 5 * row[5] > row[1]) for row in expected
    )
    assert (
        rows(verdicts_df, *METRIC_COLUMNS, "base_failed") == expected_with_base_failed
    )

    kept_by_doc_id = dict(rows(verdicts_df, "doc_id", "kept"))
    labels = read_sample_rows(medium_tables, "labels", "doc_id", "quality", "toxic")
    agreement_counts = Counter(
        kept_by_doc_id[doc_id] == (quality == 1 and toxic == 0)
        for doc_id, quality, toxic in labels
    )
    assert agreement_counts[True] > 0.93 * len(labels)

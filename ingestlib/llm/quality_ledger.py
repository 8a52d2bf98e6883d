"""Evaluate quality rules once and store the metrics and failure bitmasks in a ledger.

A policy is a set of rules, represented as a bitmask. Changing a policy, comparing policies or measuring a
rule's impact only reads the small ledger, without rescanning the text. Most rules follow those published for
Gopher (Rae et al., 2021) and C4 (Raffel et al., 2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, expr, lit, when

from ingestlib.functions.sql import literal
from ingestlib.llm.block_list import BLOCKED_WORDS
from ingestlib.llm.documents import carried, doc_id, document_key
from ingestlib.llm.text_measures import measure
from ingestlib.workspace import materialize

# Failure condition for each rule. A rule's position determines its bit in stored ledgers, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_line_text": "100 * dup_line_chars > 30 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "n_ellipsis_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "blocked_words": "n_blocked_words > 1 AND 200 * n_blocked_words > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short": "n_words < 50",
    "few_closed_lines": "100 * n_closed_lines < 12 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


class Policy(NamedTuple):
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        if unknown := sorted(set(self.rules) - RULE_BITS.keys()):
            raise ValueError(f"Policy {self.version} names unknown rules: {unknown}")
        return sum(RULE_BITS[name] for name in set(self.rules))


BASE = Policy("base-1", ("too_few_words", "repeated_windows"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        "many_symbols",
        "mostly_capitals",
        "few_letters",
        "odd_word_length",
        "repeated_line_text",
        "mostly_bullets",
        "many_ellipses",
        "blocked_words",
    ),
)
STRICT = Policy(
    "strict-1", (*STANDARD.rules, "repeated_lines", "short", "few_closed_lines")
)
POLICIES = (BASE, STANDARD, STRICT)


def write_ledger(
    documents: DataFrame,
    folder: str | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    carry: bool = False,
) -> DataFrame:
    """Write and return a ledger with each row's ``doc_id``, ``key``, ``text`` metrics and ``failures`` bitmask.

    ``folder`` must be new and defaults to a path under the shared folder. Text is never truncated. NULL or
    empty text scores 0 on all metrics and fails ``too_few_words``. A ratio exactly at its threshold passes. Every
    row gets an entry, including duplicates and rows without an id. Other columns are ignored. Empty input
    returns no rows.

    If ``carry`` is set, each entry also stores its input row as ``carried``, so a policy can filter without a join.
    """
    passthrough_cols = [
        doc_id(),
        document_key(),
        *([carried(documents)] if carry else []),
    ]
    failures_sql = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    ledger = measure(documents, passthrough_cols, blocked_words).selectExpr(
        "*", f"{failures_sql} AS failures"
    )
    return materialize(ledger, folder=folder)[0]


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a ``kept`` flag, the names of the policy's ``failed_rules``, and the ``policy`` version to each entry."""
    passes_policy = col("failures").bitwiseAND(policy.mask) == 0
    rule_names = (
        when(col("failures").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    )
    failed_rules = array_compact(array(*rule_names).cast("array<string>"))
    return ledger.withColumns(
        {
            "kept": passes_policy,
            "failed_rules": failed_rules,
            "policy": lit(policy.version),
        }
    )


def drop_low_quality(
    documents: DataFrame,
    policy: Policy = STANDARD,
    ledger_folder: str | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return the rows of ``documents`` that pass the policy, with all their columns. See ``write_ledger``."""
    ledger = write_ledger(documents, ledger_folder, blocked_words, carry=True)
    return apply_policy(ledger, policy).filter("kept").select("carried.*")


def compute_ablations(
    ledger: DataFrame, policies: Iterable[Policy] = POLICIES
) -> DataFrame:
    """Measure the effect of removing each ``rule`` from each ``policy``. An empty ledger returns no rows.

    ``n_kept`` counts documents that pass the policy and ``n_failed`` those that fail the rule. ``n_regained`` and
    ``words_regained`` count the extra documents and words kept without the rule. ``always_with`` is the bitmask
    of the policy's other rules that fail whenever this one does, making it redundant.
    """
    rule_structs_sql = ", ".join(
        f"struct({literal(policy.version)} AS policy, {policy.mask}L AS mask, '{name}' AS rule, {RULE_BITS[name]}L AS bit)"
        for policy in policies
        for name in policy.rules
    )
    failure_counts = ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    return (
        failure_counts.selectExpr("*", f"inline(array({rule_structs_sql}))")
        .groupBy("policy", "rule")
        .agg(
            expr("sum(if(failures & mask = 0, documents, 0)) AS n_kept"),
            expr("sum(if(failures & bit = bit, documents, 0)) AS n_failed"),
            expr("sum(if(failures & mask = bit, documents, 0)) AS n_regained"),
            expr("sum(if(failures & mask = bit, words, 0)) AS words_regained"),
            expr(
                "coalesce(bit_and(failures & mask & ~bit) FILTER (WHERE failures & bit = bit), 0) AS always_with"
            ),
        )
    )

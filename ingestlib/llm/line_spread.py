"""Remove boilerplate lines shared across many sites, such as cookie notices and licence footers.

The threshold applies to the number of distinct sites containing a line, not to its total frequency, so a line
repeated on every page of a single site is kept. Uses only built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    posexplode,
    split,
    transform,
    when,
    xxhash64,
)

from ingestlib.llm.documents import carried, document_key
from ingestlib.operators.joins import lookup_join
from ingestlib.workspace import materialize

MIN_SITES = 10
SKETCH_BITS = 12

_PADDING = " \t\r\v\f"
_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    spare_whole_copies: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that occur in at least ``min_sites`` distinct values of ``site_col``.

    Lines are split on ``\\n``, trimmed and compared by 64-bit hash. Blank lines are kept. Returns every
    row with its other columns, followed by ``text``, ``n_lines`` (before removal) and ``n_removed``.
    Input columns with these names are replaced.

    A document containing only boilerplate ends up blank. Such a page is duplicated across many sites, so
    ``spare_whole_copies`` leaves it unchanged, letting a later deduplication step keep one copy.

    NULL text stays NULL and has no lines, empty text stays empty, and long text is processed in full.
    A NULL site is not counted, but its documents are still cleaned. Duplicate rows do not affect site counts
    and are preserved, as are rows without an id. Empty input returns no rows.
    """
    lines, _ = materialize(hash_lines(documents, site_col))
    removals = (
        lookup_join(
            lines,
            find_boilerplate_lines(lines, min_sites, sketch_bits),
            ["line_hash"],
            "semi",
        )
        .groupBy("key")
        .agg(collect_set("line_no").alias("removed"))
    )
    keyed = documents.select(
        document_key(), carried(documents, "text", "n_lines", "n_removed"), "text"
    )
    joined = lookup_join(keyed, removals, ["key"]).selectExpr(
        "carried", "text", r"split(text, '\n') AS lines", "removed"
    )
    kept_indices_sql = "array_except(sequence(0, array_size(lines) - 1), removed)"
    cleaned = joined.selectExpr(
        "*",
        rf"array_join(transform({kept_indices_sql}, line_no -> lines[line_no]), '\n') AS rest",
    )
    use_cleaned = (
        btrim("rest", lit(_PADDING + "\n")) != ""
        if spare_whole_copies
        else isnotnull("rest")
    )
    return cleaned.select(
        "carried.*",
        when(use_cleaned, col("rest")).otherwise(col("text")).alias("text"),
        expr("bigint(coalesce(array_size(lines), 0)) AS n_lines"),
        when(use_cleaned, array_size("removed"))
        .otherwise(0)
        .cast("bigint")
        .alias("n_removed"),
    )


def hash_lines(documents: DataFrame, site_col: str = "source") -> DataFrame:
    """Return ``key``, ``site``, ``line_no`` (0-based) and ``line_hash`` for each non-blank line."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_PADDING)))
    hashes = transform(trimmed, lambda line: when(line != "", xxhash64(line)))
    keyed = documents.select(
        document_key(), col(site_col).cast("string").alias("site"), "text"
    )
    return keyed.select(
        "key", "site", posexplode(hashes).alias("line_no", "line_hash")
    ).dropna(subset="line_hash")


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Find the lines from ``hash_lines`` that occur on at least ``min_sites`` sites.

    Returns ``line_hash``, ``n_sites`` and ``exact``, which is false when the count is an estimate.

    Each task aggregates a line's sites into a HyperLogLog sketch with 2^``sketch_bits`` registers, and the
    sketches are then merged, so a line on millions of sites costs only a few kilobytes per task. Lines
    whose estimate is within six standard errors of the threshold are recounted exactly.
    """
    if min_sites < 1:
        raise ValueError("The threshold must be at least one site.")
    margin = 1 + math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    # Hash the sites first: HLL sketches ignore the empty string, which is a valid site.
    occurrences = lines.filter("site IS NOT NULL").select("line_hash", "site")
    sketches = occurrences.groupBy("line_hash").agg(
        hll_sketch_agg(xxhash64("site"), sketch_bits).alias("sketch")
    )
    estimates = sketches.select(
        "line_hash", hll_sketch_estimate("sketch").alias("n_sites")
    )
    candidates, _ = materialize(estimates.filter(col("n_sites") >= min_sites - margin))

    is_above_margin = col("n_sites") > min_sites + margin
    exact_counts = (
        lookup_join(
            occurrences, candidates.filter(~is_above_margin), ["line_hash"], "semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return materialize(
        candidates.filter(is_above_margin)
        .withColumn("exact", lit(False))
        .unionByName(exact_counts)
    )[0]

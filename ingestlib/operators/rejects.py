"""Flag invalid rows instead of dropping them or failing, so that a flow can quarantine them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from ingestlib.operators.conform import VIOLATIONS

REJECT_REASON = "reject_reason"
RAW_RECORD = "raw_record"


def flag_rejects(
    df: DataFrame, rules: Mapping[str, Column | str], raw: str | None = None
) -> DataFrame:
    """Set ``reject_reason`` from the first matching rule, preserving any existing reason.

    ``rules`` maps reasons to conditions, given as Columns or SQL. ``raw`` is a SQL expression for the
    original record, which is stored for rejected rows only.
    """
    input_columns = df.columns
    reason_exprs = [col(REJECT_REASON)] if REJECT_REASON in input_columns else []
    for reason, condition in rules.items():
        reason_exprs.append(
            when(expr(condition) if isinstance(condition, str) else condition, reason)
        )
    flagged_df = df.withColumn(REJECT_REASON, coalesce(*reason_exprs))
    if raw is None:
        return flagged_df
    raw_record_sql = (
        f"coalesce({RAW_RECORD}, {raw})" if RAW_RECORD in input_columns else raw
    )
    return flagged_df.withColumn(
        RAW_RECORD, expr(f"if({REJECT_REASON} IS NULL, NULL, {raw_record_sql})")
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that were not rejected, without the reject metadata columns."""
    if REJECT_REASON not in df.columns:
        return df
    return df.filter(isnull(REJECT_REASON)).drop(REJECT_REASON, RAW_RECORD, VIOLATIONS)


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have a reject reason."""
    return df.filter(isnotnull(REJECT_REASON))


def reject_counts(df: DataFrame) -> DataFrame:
    """Count the rejected rows by reason."""
    return (
        get_rejected_rows(df)
        .groupBy(REJECT_REASON)
        .agg(count(lit(1)).alias("row_count"))
    )

"""Numeric helpers for scores and aggregates that handle NULL, NaN and infinite values."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

# Decimal sums are exact for values below this magnitude. Larger values are summed as doubles.
_EXACT_VALUE_LIMIT = 1e10


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with NULL."""
    return when(F.abs(value) < float("inf"), value)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the rounded quotient, or NULL on division by zero or a non-finite result."""
    return F.round(finite_or_null(try_divide(numerator, denominator)), scale)


def exact_mean(col_name: str, scale: int = 2) -> Column:
    """Aggregate a column's finite values to their mean, rounded half away from zero.

    Uses decimal summation and integer division so that the result is deterministic regardless of
    partitioning, even when the mean falls exactly on a rounding tie.
    """
    total = f"sum(CAST(if(abs({col_name}) < {_EXACT_VALUE_LIMIT}, {col_name}, NULL) AS decimal(26,16)))"
    count = f"count_if(abs({col_name}) < {_EXACT_VALUE_LIMIT})"
    factor = 10**scale
    scaled_mean = (
        f"(floor(abs({total}) * {2 * factor}) + {count}) div nullif(2 * {count}, 0)"
    )
    finite_value = f"if(abs({col_name}) < double('Infinity'), {col_name}, NULL)"
    return expr(
        f"if(max(abs({finite_value})) < {_EXACT_VALUE_LIMIT}, signum({total}) * ({scaled_mean}) / {factor}D + 0D, "
        f"round(avg({finite_value}), {scale}))"
    )


def count_true(flags: Sequence[str]) -> Column:
    """Count the boolean columns that are true in each row, treating NULL as false."""
    return reduce(operator.add, (expr(f"if({flag}, 1L, 0L)") for flag in flags))


def bucketize(value: Column, buckets: Mapping[float, str], default: str) -> Column:
    """Return the label of the first upper bound greater than ``value``, or ``default`` for no match or NULL."""
    return coalesce(
        *(when(value < bound, label) for bound, label in buckets.items()), lit(default)
    )

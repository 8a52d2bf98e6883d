"""Compare running aggregates, ranks and row numbers with brute-force results."""

from __future__ import annotations

import operator
import random
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit

from ingestlib.operators import cursors
from ingestlib.operators.ordered import (
    RunningAggregate,
    as_of_join,
    dense_ranks,
    with_row_number,
    with_running_aggregates,
)
from ingestlib.workspace import create_small_df
from tests.compare import sort_nulls_first, rows

COMPARATORS = {
    "before": operator.lt,
    "until": operator.le,
    "after": operator.gt,
    "from": operator.ge,
}


def test_running_sums_span_segment_boundaries(spark):
    rng = random.Random(1)
    data = [
        (rng.choice([1, 1, 2, None]), ts, rng.randrange(9))
        for ts in rng.sample(range(-20000, 20000), 200)
    ]
    aggregates = {side: RunningAggregate("sum", "value", side) for side in COMPARATORS}

    def compute_expected_sum(key, ts, comparator):
        values = [
            value
            for other_key, other_ts, value in data
            if other_key == key and comparator(other_ts, ts)
        ]
        return sum(values) if values else None

    expected = [
        (
            *row,
            *(
                compute_expected_sum(*row[:2], comparator)
                for comparator in COMPARATORS.values()
            ),
        )
        for row in data
    ]
    result_df = with_running_aggregates(
        create_small_df(spark, data, "key bigint, at bigint, value bigint"),
        ["key"],
        "at",
        aggregates,
    )
    assert rows(result_df) == sort_nulls_first(expected)


@pytest.mark.parametrize("side", ["before", "from"])
def test_as_of_join_with_ties_and_nulls(spark, side):
    rng = random.Random(2)
    timestamps = [None, *range(0, 30000, 1500)]
    facts = [
        (rng.randrange(3), rng.choice(timestamps), rng.randrange(99)) for _ in range(60)
    ]
    probes = [(rng.randrange(4), rng.choice(timestamps)) for _ in range(60)]

    def compute_expected_max(key, probe_ts):
        candidates = [
            fact for fact in facts if fact[0] == key and None not in (probe_ts, fact[1])
        ]
        return max(
            (
                value
                for _, fact_ts, value in candidates
                if COMPARATORS[side](fact_ts, probe_ts)
            ),
            default=None,
        )

    result_df = as_of_join(
        create_small_df(spark, probes, "key bigint, asked bigint"),
        create_small_df(spark, facts, "key bigint, at bigint, value bigint"),
        keys=["key"],
        probe_time="asked",
        fact_time="at",
        name="answer",
        running=RunningAggregate("max", "value", side),
    )
    assert rows(result_df) == sort_nulls_first(
        (*probe, compute_expected_max(*probe)) for probe in probes
    )


def test_dense_ranks_sort_nulls_last(spark):
    values_df = create_small_df(
        spark, [(value,) for value in (1e9, -5.5, None, 0.25, 1e9, 0.5)], "value double"
    )
    ranks_df = dense_ranks(values_df, "value", "rank", descending=True)
    assert rows(ranks_df, "rank", "value") == list(
        enumerate([1e9, 0.5, 0.25, -5.5, None], 1)
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    numbered_df = with_row_number(
        session.range(500), [expr("id % 3").desc(), "id"], "position"
    )
    expected = sorted(range(500), key=lambda value: (-(value % 3), value))
    assert rows(numbered_df, "position", "id") == list(enumerate(expected, 1))


def test_offset_range_breaks_cursor_ties_by_id(spark):
    feed_df = spark.range(12).selectExpr("id div 4 AS cursor", "id")
    start, end = (
        [lit(value).cast("bigint") for value in offset] for offset in ((0, 1), (2, 8))
    )
    assert rows(
        cursors.filter_offset_range(feed_df, ["cursor", "id"], start, end), "id"
    ) == [(n,) for n in range(2, 9)]
    assert cursors.filter_offset_range(feed_df, ["cursor", "id"], end, end).isEmpty()


def test_date_chunks_end_today():
    today = date(2025, 3, 31)
    assert cursors.split_date_range(None, today) == [
        (date(2025, 3, 21), date(2025, 3, 27)),
        (date(2025, 3, 28), today),
    ]
    assert cursors.split_date_range(date(2030, 1, 1), today) == [(today, today)]

"""Test change feed and snapshot processing against pure Python reference implementations."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from ingestlib import ChangeRule, SnapshotRule
from ingestlib.operators import changes, snapshots
from ingestlib.sinks import writers
from ingestlib.streaming.flows import load
from ingestlib.workspace import create_small_df
from tests.compare import sort_nulls_first, rows

CHANGE_RULE = ChangeRule(["key"], "at", ["row_id"])
FEED_SCHEMA = "row_id bigint, key bigint, at bigint, _deleted boolean, value string"
SNAPSHOT_RULE = SnapshotRule(["key"], "number", ["row_id"])


@pytest.fixture(scope="module")
def feed() -> list[tuple]:
    """Generate a skewed feed with half the changes on key 0. Timestamps often tie and span many segments."""
    rng = random.Random(1)
    keys = [0] * 20 + list(range(1, 21))
    values = ["a", "b", None]
    return [
        (
            row_id,
            rng.choice(keys),
            rng.randrange(-10, 40) * 1500,
            rng.random() < 0.2,
            rng.choice(values),
        )
        for row_id in range(300)
    ]


def versions_by_key(feed: list[tuple]) -> dict[int, list[tuple]]:
    deduped = {}
    for _, key, ts, deleted, value in sorted(
        feed, key=lambda change: (change[3], change[0])
    ):
        deduped[key, ts] = (ts, deleted, value)
    return {
        key: [deduped[key_ts] for key_ts in group]
        for key, group in groupby(sorted(deduped), key=lambda key_ts: key_ts[0])
    }


def apply_in_batches(spark, table, writer, feed):
    for batch in (feed[200:], feed[:120], feed[100:]):
        result_df = load(create_small_df(spark, batch, FEED_SCHEMA), table, writer)
    return result_df


def test_latest_state_is_independent_of_order_batching_and_replays(
    spark, warehouse, feed
):
    latest_df = apply_in_batches(
        spark, warehouse.table("t"), writers.upsert_latest(CHANGE_RULE), feed
    )
    latest_by_key = {
        key: versions[-1] for key, versions in versions_by_key(feed).items()
    }
    expected = [
        (key, ts, value)
        for key, (ts, deleted, value) in latest_by_key.items()
        if not deleted
    ]
    assert rows(latest_df, "key", "at", "value") == expected


def test_history_handles_late_arriving_versions_and_deletes(spark, warehouse, feed):
    history_df = apply_in_batches(
        spark, warehouse.table("t"), writers.upsert_history(CHANGE_RULE), feed
    )
    expected = [
        (key, start, end, ended_by_delete, value)
        for key, versions in versions_by_key(feed).items()
        for (start, deleted, value), (end, ended_by_delete, _) in zip(
            versions, [*versions[1:], (None, False, None)]
        )
        if not deleted
    ]
    assert (
        rows(history_df, "key", "valid_from", "valid_to", "ended_by_delete", "value")
        == expected
    )
    assert rows(changes.current(history_df), "key", "at") == [
        row[:2] for row in expected if row[2] is None
    ]
    expected_as_of = [
        (key, start)
        for key, start, end, *_ in expected
        if start <= 3000 and (end is None or end > 3000)
    ]
    assert rows(changes.as_of(history_df, [lit(3000)]), "key", "at") == expected_as_of


def test_compact_history_merges_consecutive_equal_versions(spark, feed):
    upserts = [change for change in feed if not change[3]]
    expected = []
    for key, versions in versions_by_key(upserts).items():
        runs = [
            list(run) for _, run in groupby(versions, key=lambda version: version[2])
        ]
        ends = [*(run[0][0] for run in runs[1:]), None]
        expected += [(key, run[0][0], end, len(run)) for run, end in zip(runs, ends)]
    runs = changes.compact_history(
        create_small_df(spark, upserts, FEED_SCHEMA), CHANGE_RULE, ["value"]
    )
    assert rows(runs, "key", "valid_from", "valid_to", "version_count") == expected


def test_latest_is_deterministic_with_nested_keys_and_no_tie_breakers(spark):
    records = [({"$id": 1, "time": 5}, {"k": value}) for value in "acb"] + [
        ({"$id": 1, "time": 4}, {"k": "z"})
    ]
    schema = "`$p` struct<`$id`: bigint, time: bigint>, tags map<string, string>"
    for batch in (records, records[::-1]):
        latest_df = changes.latest(
            create_small_df(spark, batch, schema), ChangeRule(["$p.$id"], "$p.time")
        )
        assert rows(latest_df, "tags['k']") == [("c",)]


@pytest.mark.parametrize("per_commit", [2, 100])
def test_snapshot_history_merges_consecutive_unchanged_rows(
    spark, warehouse, per_commit
):
    rng = random.Random(2)
    snapshot_ids = [1, 2, 5, 6, 9]
    value_choices = [[], [], [], [1], None]
    values = {
        (n, key): rng.choice(value_choices)
        for n in snapshot_ids
        for key in range(12)
        if rng.random() < 0.8
    }
    records = [(1, *row_key, value) for row_key, value in values.items()] + [
        (0, *row_key, [7]) for row_key in values
    ]
    snapshots_df = create_small_df(
        spark, records, "row_id bigint, number bigint, key bigint, value array<bigint>"
    )
    table = warehouse.table("t")
    for _ in range(2):
        writers.apply_snapshots(
            table, snapshots_df, SNAPSHOT_RULE, keep_history=True, per_commit=per_commit
        )
    expected = []
    for key in range(12):
        runs = [
            (state, next(run))
            for state, run in groupby(
                snapshot_ids, lambda n: values.get((n, key), "absent")
            )
        ]
        ends = [*(start for _, start in runs[1:]), None]
        expected += [
            (key, start, end, state)
            for (state, start), end in zip(runs, ends)
            if state != "absent"
        ]
    assert rows(table.read(), "key", "valid_from", "valid_to", "value") == expected


def test_snapshot_diff_compares_maps_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "SNAPSHOTS_PER_PASS", 2)
    records = [
        (0, 1, 1, {"a": 1, "b": 2}),
        (0, 1, 2, None),
        (0, 2, 1, {"b": 2, "a": 1}),
        (0, 3, 1, {}),
        (0, 3, 2, None),
    ]
    snapshots_df = create_small_df(
        spark,
        records,
        "row_id bigint, number bigint, key bigint, tags map<string, bigint>",
    )
    expected = [
        (1, 1, "insert", []),
        (1, 2, "insert", []),
        (2, 1, "same", []),
        (2, 2, "delete", []),
    ]
    expected += [(3, 1, "update", ["tags"]), (3, 2, "insert", [])]
    assert rows(
        snapshots.diff_snapshots(snapshots_df, SNAPSHOT_RULE)
    ) == sort_nulls_first(expected)

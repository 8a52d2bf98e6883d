"""Test the change feed output and read volume of scheduled runs. All rows are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest

from ingestlib.jobs.ingestion import scheduled_runs_change_feed
from ingestlib.operators.changes import ChangeRule, Reduction
from ingestlib.plans.change_feed import ChangeFeedSpec, compute_row_changes
from ingestlib.sinks.table import Table
from ingestlib.workspace import create_small_df
from tests.compare import rows
from tests.metering import metered

RUN_END_DATES = ["2025-03-02", "2025-03-03", None]


def make_ticket(row_id: int, ticket_id: int | None, day: int, **overrides) -> dict:
    timestamps = {
        "fetched_at": datetime(2025, 3, day, tzinfo=timezone.utc),
        "updated_at": f"2025-03-0{day}T00:00:00Z",
    }
    return {"row_id": row_id, "ticket_id": ticket_id, **timestamps, **overrides}


def test_small_run_scans_each_destination_once_without_shuffling_it(
    spark, landing, warehouse
):
    num_tickets = 5_000
    landing.add("crm_records")
    landing.add("ticket_feed", [make_ticket(n, n, 1) for n in range(num_tickets)])
    landing.add(
        "ticket_feed", [make_ticket(num_tickets + day, 7, day) for day in (2, 3)]
    )
    scheduled_runs_change_feed(
        spark, landing.path, warehouse, run_ends=RUN_END_DATES[:2]
    )
    with metered(spark) as metrics:
        feed_df = scheduled_runs_change_feed(
            spark, landing.path, warehouse, run_ends=RUN_END_DATES
        )
    assert (
        2 * num_tickets <= metrics.rows_read < 3 * num_tickets
        and metrics.rows_shuffled < num_tickets
    )
    assert rows(feed_df.filter("run_no = 3"), "change_type") == [
        ("insert",),
        ("update",),
        ("update",),
    ]


@pytest.mark.parametrize(
    ("kind", "tie_breakers"), [("latest", ["n"]), ("latest", []), ("history", ["n"])]
)
def test_change_feed_matches_upsert_for_late_duplicate_and_null_changes(
    spark, warehouse, monkeypatch, kind, tie_breakers
):
    def read_table_state() -> dict:
        key_expr = f"concat_ws(':', {', '.join(spec.key)})"
        values_expr = f"to_json(struct({', '.join(spec.columns)}))"
        return dict(rows(table.read(), key_expr, values_expr)) if table.exists() else {}

    monkeypatch.setattr("ingestlib.sinks.table.PENDING_SHARE", 100)
    rng = random.Random(1)
    table = warehouse.table("t")
    reduction = Reduction(kind, ChangeRule(["k"], "at", tie_breakers))
    spec = (
        ChangeFeedSpec(["k", "valid_from"], ["v", "valid_to"])
        if kind == "history"
        else ChangeFeedSpec(["k"], ["v"])
    )
    for run, (batch_size, timestamps) in enumerate(
        [(60, range(20)), (30, range(22)), (15, range(15, 25)), (0, ())]
    ):
        records = [
            (
                100 * run + n,
                rng.randrange(8),
                rng.choice(timestamps),
                rng.choice([None, 1, 2]),
                rng.random() < 0.2,
            )
            for n in range(batch_size)
        ]
        batch_df = create_small_df(
            spark,
            records + records[:5],
            "n bigint, k bigint, at bigint, v bigint, _deleted boolean",
        )
        actual = rows(
            compute_row_changes(table, batch_df, reduction, spec),
            "record_key",
            "old_values",
            "new_values",
        )
        old = read_table_state()
        table.upsert(batch_df, reduction)
        new = read_table_state()
        assert actual == [
            (key, old.get(key), new.get(key))
            for key in sorted(old | new)
            if old.get(key) != new.get(key)
        ]


def test_retry_publishes_inserts_after_first_run_crashes(
    spark, landing, warehouse, monkeypatch
):
    def append_or_crash(table: Table, *args, original_append=Table.append) -> None:
        if table.path.endswith("change_feed"):
            raise ConnectionError("crashed")
        original_append(table, *args)

    landing.add("crm_records")
    landing.add(
        "ticket_feed",
        [
            make_ticket(1, 1, 1),
            make_ticket(1, 1, 1),
            make_ticket(2, None, 1),
            make_ticket(3, 3, 1, updated_at=""),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", append_or_crash)
        scheduled_runs_change_feed(
            spark, landing.path, warehouse, run_ends=RUN_END_DATES[:1]
        )
    for _ in range(2):
        feed_df = scheduled_runs_change_feed(
            spark, landing.path, warehouse, run_ends=RUN_END_DATES[:1]
        )
        assert rows(feed_df) == [
            (1, "tickets", "1", "insert", []),
            (1, "tickets_history", "1:1740787200", "insert", []),
        ]
    assert warehouse.table("tickets").quarantine.progress["reject_counts"] == {
        "missing_key": 1,
        "invalid_sequence": 1,
    }

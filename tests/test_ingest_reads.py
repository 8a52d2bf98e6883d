"""Tests for the read volume and reported row counts of spec runs. All data is synthetic."""

from __future__ import annotations

from ingestlib.jobs.ingestion import ingest_spec_run
from ingestlib.jobs.maps.search import searched_places
from ingestlib.plans.spec import parse_destinations
from ingestlib.workspace import create_small_df
from tests.compare import rows
from tests.landings import geocode, place
from tests.metering import metered
from tests.test_ingest import TICKETS, make_matrix_spec, table


def test_snapshots_are_scanned_once_for_sizing_and_once_for_loading(
    spark, landing, warehouse
):
    row_count = 500
    landing.add("place_snapshots", [place(n, 50, 8) for n in range(row_count)])
    spec = {
        "objects": [
            table("place_snapshots", table_configuration={"scd_type": "SCD_TYPE_2"})
        ]
    }
    with metered(spark) as metrics:
        report_df = ingest_spec_run(spark, landing.path, warehouse, spec=spec)
    assert 2 * row_count <= metrics.rows_read < 3 * row_count and rows(
        report_df, "row_count"
    ) == [(row_count,)]
    assert rows(warehouse.table("place_snapshots").quarantine.read()) == []


def test_reported_counts_match_tables_with_empty_input_duplicates_null_keys_and_deletes(
    spark, landing, warehouse
):
    def make_deal(row_id: int, record_id: str | None, archived: bool | None) -> dict:
        record = {
            "object_type": "deals",
            "record_id": record_id,
            "updated_at": f"2025-01-0{row_id}T00:00:00Z",
        }
        return {"row_id": row_id, "archived": archived, **record}

    initial_deals = [
        make_deal(1, "a", None),
        make_deal(2, "b", False),
        make_deal(3, "b", True),
        make_deal(4, None, False),
    ]
    initial_places = [
        place(1, 50, 8),
        place(1, 50, 8),
        place(2, 51, 8),
        place(3, 52, 8, place_id=None),
    ]
    # Expected counts, in order: crm, last_ticket_per_requester, places_history, tickets, ticket history, ticket log.
    batches = [
        ([], [], [], [0, 0, 0, 0, 0, 0]),
        (TICKETS * 2, initial_deals, initial_places, [1, 0, 2, 2, 3, 8]),
        (
            TICKETS[:1],
            [make_deal(5, "a", True)],
            [place(1, 53, 8, sync_no=2)],
            [0, 0, 3, 2, 3, 9],
        ),
    ]
    for *inputs, expected in batches:
        for name, new_rows in zip(
            ("ticket_feed", "crm_records", "place_snapshots"), inputs
        ):
            landing.add(name, new_rows)
        names, counts = zip(
            *rows(
                ingest_spec_run(spark, landing.path, warehouse),
                "destination",
                "row_count",
            )
        )
        assert (
            list(counts)
            == expected
            == [warehouse.table(name).read().count() for name in names]
        )
    assert warehouse.table("places_history").quarantine.progress["reject_counts"] == {
        "missing_key": 1
    }


def test_parameter_sets_are_computed_once_and_nulls_default_to_common_options(
    spark, tmp_path
):
    row_count = 10_000
    path = str(tmp_path / "numbers")
    spark.range(row_count).write.parquet(path)
    parameters_df = (
        spark.read.parquet(path).selectExpr("nullif(id % 3, 0) AS repo").distinct()
    )
    with metered(spark) as metrics:
        (destination,) = parse_destinations(
            spark,
            {"objects": [make_matrix_spec("t", "r{repo}", parameters_df, repo="9")]},
        )
    assert row_count <= metrics.rows_read < row_count + 100
    assert rows(destination.sets) == [("1", "r1"), ("2", "r2"), ("9", "r9")]


def test_place_text_index_is_built_only_for_text_queries(spark, landing, capsys):
    mill_place = place(2, 51, 8, formatted_address="Mill Lane")
    landing.add(
        "place_snapshots",
        [place(1, 50.001, 8), mill_place, mill_place, place(3, None, None)],
    )
    landing.add("geocode_responses", [geocode(1, "Old Town", 50, 8)])
    schema = (
        "destination string, location_address string, radius string, text_query string"
    )
    location_queries = [("a", "Old Town", "500", None)] * 2 + [
        ("b", "Nowhere", "500", None)
    ]
    text_queries = [("c", None, None, "mill"), ("d", None, None, "")]
    for extra_queries, expected in (
        ([], [("a", "p1")]),
        (text_queries, [("a", "p1"), ("c", "p2")]),
    ):
        result_df = searched_places(
            spark,
            landing.path,
            create_small_df(spark, location_queries + extra_queries, schema),
        )
        result_df.explain()
        assert ("frequency" in capsys.readouterr().out) == bool(extra_queries)
        assert rows(result_df, "destination", "place_id") == expected

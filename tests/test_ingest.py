"""Tests for ingestion specs and custom connectors. The service used here is fictional."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from ingestlib import ConnectorSource, Request, ingest
from ingestlib.__main__ import main
from ingestlib.jobs import JOBS
from ingestlib.jobs.ingestion import (
    ingest_spec_run,
    matrix_spec_run,
    source_plugin_stream_read,
)
from ingestlib.plans.spec import parse_destinations
from ingestlib.sources.landed_connector import LandedFeedConnector
from ingestlib.workspace import create_small_df
from tests.compare import rows
from tests.landings import geocode, page, place
from tests.notes_connector import NotesConnector

TICKETS = [
    {
        "row_id": 1,
        "ticket_id": 1,
        "status": "open",
        "updated_at": "2025-01-01T00:00:00Z",
    },
    {
        "row_id": 2,
        "ticket_id": 1,
        "status": "On Hold",
        "updated_at": "2025-02-01T00:00:00Z",
    },
    {
        "row_id": 3,
        "ticket_id": 2,
        "status": "open",
        "updated_at": "2025-03-01T00:00:00Z",
    },
    {
        "row_id": 4,
        "ticket_id": None,
        "status": "open",
        "updated_at": "2025-03-01T00:00:00Z",
    },
]


def table(source_table: str = "ticket_feed", **fields) -> dict:
    return {"table": {"source_table": source_table, **fields}}


@pytest.mark.parametrize(
    ("faulty", "message"),
    [
        (table(table_configuration={"scd_type": "SCD_TYPE_3"}), "scd_type"),
        (table("nowhere"), "Unknown tables"),
        (table(colour="red"), "takes only"),
        (table(destination_table="first"), "Several objects"),
        ({"matrix": {"source_table": "ticket_feed", "parameters": []}}, "at least one"),
        ({"view": {}}, "table or a matrix"),
    ],
)
def test_invalid_spec_writes_nothing(spark, landing, warehouse, faulty, message):
    with pytest.raises(ValueError, match=message):
        ingest_spec_run(
            spark,
            landing.path,
            warehouse,
            spec={"objects": [table(destination_table="first"), faulty]},
        )
    assert not Path(warehouse.root).exists()


def test_parse_destinations_resolves_names_keys_and_options(spark):
    objects = [
        table(
            destination_schema="lonely",
            table_configuration={"primary_keys": "id", "per_page": 5},
        ),
        table(
            destination_catalog="c",
            destination_schema="s",
            table_configuration={"primary_keys": '["a", "b"]'},
        ),
        {
            "matrix": {
                "source_table": "t",
                "common_config": {"a": "0", "b": "0"},
                "parameters": [{"a": "1"}],
            }
        },
    ]
    assert [
        (dest.name, dest.keys, dest.options)
        for dest in parse_destinations(spark, {"objects": objects})
    ] == [
        (("ticket_feed",), ["id"], {"per_page": "5"}),
        (("c", "s", "ticket_feed"), ["a", "b"], {}),
        (("t_0",), [], {"a": "1", "b": "0"}),
    ]


def test_matrix_applies_options_and_publishes_views_across_rerun_and_full_refresh(
    spark, landing, warehouse
):
    landing.add("ticket_feed", TICKETS)
    matrix = {
        "source_table": "ticket_feed",
        "parameters": [{"status": "open"}, {"status": "On Hold"}],
        "common_config": {
            "scd_type": "append_only",
            "start_date": "2025-01-15",
            "fields": "status",
        },
        "destination": {
            "catalog": "spark_catalog",
            "schema": "desk",
            "table_template": "log_{status_slug}",
        },
    }
    for refresh in (False, False, ["spark_catalog.desk.log_open"]):
        spec = {"objects": [{"matrix": matrix}]}
        report_df = ingest_spec_run(
            spark, landing.path, warehouse, spec=spec, full_refresh=refresh
        )
        assert rows(report_df, "row_count") == [(1,), (2,)]
    assert rows(spark.table("desk.log_on_hold").drop("updated_at")) == [
        (2, 1, "On Hold")
    ]


def test_connector_ingests_cdc_with_deletes_and_snapshots(spark, warehouse, tmp_path):
    log_path = tmp_path / "notes.json"
    source = ConnectorSource(spark, NotesConnector, {"log": str(log_path)})
    spec = {
        "objects": [
            table("notes"),
            table("pinned", table_configuration={"scd_type": "SCD_TYPE_2"}),
        ]
    }
    initial_records = [
        {"id": 1, "at": 1, "text": "a", "extra": 0},
        {"id": "2", "at": 2, "text": 7},
        {"id": "x", "at": 3},
    ]
    for records in (
        initial_records,
        [*initial_records, {"id": 1, "at": 4, "deleted": True}, {"id": 3, "at": 5}],
    ):
        log_path.write_text(json.dumps(records))
        report_df = ingest(spark, spec, source, warehouse)
    assert rows(report_df, "destination", "ingestion_type") == [
        ("notes", "cdc_with_deletes"),
        ("pinned", "snapshot"),
    ]
    assert rows(warehouse.table("notes").read()) == [(2, 2, "7"), (3, 5, None)]
    assert rows(warehouse.table("notes").quarantine.read(), "violations.raw_value") == [
        (['"x"'],)
    ]
    assert rows(warehouse.table("pinned").read(), "id", "valid_from") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    with pytest.raises(Exception, match="Unknown tables"):
        source.describe([Request("nowhere")])
    table_infos = source.describe(
        [Request("notes"), Request("notes", {"key": "text"}), Request("notes")]
    )
    assert [info.keys for info in table_infos] == [["id"], ["text"], ["id"]]


def test_connector_reads_partition_directories_and_limits_batch_size(spark, landing):
    for day in (1, 2):
        landing.add(
            "crm_records",
            [
                {"row_id": day * 10**12 + 7 * n, "object_type": "deals"}
                for n in range(50)
            ],
        )
        (file,) = Path(landing.path, "crm_records.parquet").glob("*.parquet")
        (file.parent / f"day={day}").mkdir()
        file.rename(file.parent / f"day={day}" / file.name)
    assert (
        ConnectorSource(spark, LandedFeedConnector, {"landing": landing.path})
        .read(Request("deals"))
        .count()
        == 100
    )
    connector = LandedFeedConnector({"landing": landing.path, "batch_rows": "10"})
    offsets = [{}]
    while (next_offset := connector.next_offset("deals", offsets[-1])) != offsets[-1]:
        offsets.append(next_offset)
    assert len(offsets) == 1 + 10


def make_matrix_spec(source_table: str, template: str, parameters, **common) -> dict:
    config = {
        "parameters": parameters,
        "common_config": common,
        "destination": {"table_template": template},
    }
    return {"matrix": {"source_table": source_table, **config}}


def make_issue(issue_id: int, state: str) -> dict:
    return {"id": issue_id, "state": state, "updated_at": "2025-01-01T00:00:00Z"}


def test_source_options_filter_by_repository_pull_request_and_location(
    spark, landing, warehouse
):
    reviews = [
        page(number, "reviews", [{"id": number}], parent_number=number)
        for number in (7, 8)
    ]
    issues = [
        page(1, "issues", [make_issue(1, "open")]),
        page(2, "issues", [make_issue(2, "open")], account="octo/dog"),
    ]
    landing.add("api_pages", [*issues, *reviews])
    landing.add(
        "crm_properties",
        [
            {
                "object_type": "devices",
                "property_name": "size",
                "property_type": "number",
            }
        ],
    )
    device = {"object_type": "devices", "record_id": "d", "properties": '{"size": "3"}'}
    landing.add(
        "crm_records", [{"row_id": 1, "updated_at": "2025-01-01T00:00:00Z", **device}]
    )
    landing.add(
        "place_snapshots",
        [place(1, 50.001, 8, formatted_address="Mill Lane"), place(2, 51, 8)],
    )
    landing.add("geocode_responses", [geocode(1, "Old Town", 50, 8)])
    objects = [
        make_matrix_spec(
            "code.issues",
            "{repo}_issues",
            [{"repo": "cat"}, {"repo": "dog"}],
            owner="octo",
            state="all",
        ),
        table(
            "code.reviews",
            table_configuration={"owner": "octo", "repo": "cat", "pull_number": 8},
        ),
        make_matrix_spec(
            "maps.places",
            "{location_address_slug}",
            [{"location_address": "old town"}],
            radius=500,
        ),
        table("maps.places", table_configuration={"text_query": "mill"}),
        table("crm.devices"),
    ]
    ingest_spec_run(spark, landing.path, warehouse, spec={"objects": objects})
    assert rows(warehouse.table("dog_issues").read(), "id", "repository_name") == [
        (2, "dog")
    ]
    assert rows(
        warehouse.table("code.reviews").read(), "repository_owner", "pull_number"
    ) == [("octo", 8)]
    assert [
        rows(warehouse.table(name).read(), "place_id")
        for name in ("old_town", "maps.places")
    ] == [[("p1",)]] * 2
    assert rows(warehouse.table("crm.devices").read(), "properties.size") == [(3,)]


def test_parameter_dataframe_runs_as_single_resumable_flow(spark, landing, warehouse):
    parameter_sets = [
        ("octo", "cat", None),
        ("octo", "Cat!", "closed"),
        ("octo", "dog", "all"),
    ]
    parameters_df = create_small_df(
        spark, parameter_sets, "owner string, repo string, state string"
    )
    matrix = make_matrix_spec("code.issues", "{repo_slug}", parameters_df, state="open")
    for index, repo in enumerate(["cat", "Cat!", "dog", "unlisted"]):
        issues = [make_issue(2 * index, "open"), make_issue(2 * index + 1, "closed")]
        landing.add(
            "api_pages", [page(index, "issues", issues, account=f"octo/{repo}")]
        )
        if index % 2:
            ingest_spec_run(spark, landing.path, warehouse, spec={"objects": [matrix]})
    stored_rows = rows(warehouse.table("code.issues").read(), "destination", "id")
    assert stored_rows == [("cat", 0), ("cat", 3), ("dog", 4), ("dog", 5)]


def test_matrix_spec_run_is_idempotent(spark, small_tables, warehouse):
    first_run, second_run = (
        rows(matrix_spec_run(spark, small_tables, warehouse)) for _ in range(2)
    )
    assert (
        first_run == second_run
        and len({source_table for source_table, *_ in first_run}) == 4
    )
    assert rows(warehouse.table("maps.places").read(), "max(valid_from)") == [(1,)]


def test_invalid_options_are_reported_before_any_write(spark, landing, warehouse):
    for name in ("api_pages", "ticket_feed"):
        landing.add(name)
    pull_numbers_df = create_small_df(spark, [("1",), ("2.5",)], "pull_number string")
    invalid_specs = {
        "no options ..colour": table(
            "code.issues", table_configuration={"colour": "red"}
        ),
        "pull_number must be": table(
            "code.reviews", table_configuration={"pull_number": "seven"}
        ),
        "not '2.5'": make_matrix_spec("code.reviews", "{pull_number}", pull_numbers_df),
        "matrix is empty": make_matrix_spec(
            "code.reviews", "{pull_number}", pull_numbers_df.limit(0)
        ),
        "no_radius": table(
            "maps.places", table_configuration={"location_address": "Old Town"}
        ),
    }
    for message, invalid_spec in invalid_specs.items():
        with pytest.raises(ValueError, match=message):
            ingest_spec_run(
                spark,
                landing.path,
                warehouse,
                spec={"objects": [table(), invalid_spec]},
            )
    assert not Path(warehouse.root).exists()


def test_offsets_advance_terminate_and_replay_deterministically(
    spark, small_tables, warehouse
):
    connector = LandedFeedConnector({"landing": small_tables})
    offsets = [{}]
    while (next_offset := connector.next_offset("deals", offsets[-1])) != offsets[-1]:
        offsets.append(next_offset)

    def read_row_ids(start: dict, end: dict) -> list[int]:
        batches = (
            batch
            for partition in connector.pieces("deals", start, end)
            for batch in connector.records("deals", partition, False)
        )
        return sorted(
            row_id for batch in batches for row_id in batch["row_id"].to_pylist()
        )

    assert (
        len(connector.pieces("deals", {}, offsets[-1])) > 1
        and read_row_ids(offsets[-1], offsets[-1]) == []
    )
    assert [
        row_id
        for bounds in zip(offsets, offsets[1:])
        for row_id in read_row_ids(*bounds)
    ] == read_row_ids({}, offsets[-1])
    source_plugin_stream_read(spark, small_tables, warehouse)
    assert (
        warehouse.table("deal_changes").progress["last_batch"] == len(offsets) - 2 > 0
    )


def test_cli_lists_and_runs_jobs(spark, landing, warehouse, tmp_path, capsys):
    main([])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(JOBS)
    landing.add("ticket_feed", TICKETS)
    args = [
        "tickets_sync_latest",
        "--landing",
        landing.path,
        "--warehouse",
        warehouse.root,
    ]
    main([*args, "--set", "start_date=2025-02-15", "--output", str(tmp_path / "out")])
    assert rows(spark.read.parquet(str(tmp_path / "out")), "ticket_id") == [(2,)]
    assert rows(
        warehouse.table("tickets").quarantine.read(), "row_id", "reject_reason"
    ) == [(4, "missing_key")]
    with pytest.raises(SystemExit):
        main([*args, "--set", "colour=red"])

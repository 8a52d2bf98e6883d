"""Test the table catalogue, its declared schemas and API field profiling with synthetic pages."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import functions as F

from ingestlib.jobs.ingestion import (
    api_field_profile,
    full_catalogue_sync,
    ingest_spec_run,
)
from ingestlib.jobs.ingestion.catalogue import (
    CRM_TABLES,
    FREE_FORM_KEYS,
    LANDED_TABLES,
    PAGED_TABLES,
)
from tests.compare import connect_duckdb, rows
from tests.landings import damaged, page, read_landed_rows
from tests.test_jobs_match_sql import SQL_BY_JOB

JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    list: "list",
    dict: "object",
}


def charges(page_id: int, *records: dict) -> dict:
    return page(page_id, "charges", {"data": records}, source_name="payments")


def make_spec(*table_names: str) -> dict:
    return {"objects": [{"table": {"source_table": name}} for name in table_names]}


def test_catalogue_has_54_tables_with_keys():
    assert (
        len({*(table.name for table in PAGED_TABLES), *CRM_TABLES, *LANDED_TABLES})
        == 54
    )
    for info in (table.info for table in (*PAGED_TABLES, *LANDED_TABLES.values())):
        assert info.keys and (info.cursor or info.mode in ("append", "snapshot"))


def test_catalogue_sync_matches_individual_jobs_and_spec_run(
    spark, small_tables, warehouse
):
    job_by_table = {
        "desk.tickets": "tickets_sync_latest",
        "desk.ticket_comments": "ticket_comments_sync",
        "people.events": "usage_events_sync",
        "code.collaborators": "collaborators_snapshot_sync",
        "code.commits": "commits_append_sync",
        "maps.places": "places_snapshot_sync",
        "maps.geocoder": "geocode_sync",
        "maps.distance_matrix": "route_matrix_append",
    }
    reference_sql = {name: SQL_BY_JOB[job] for name, job in job_by_table.items()} | {
        "people.profiles": f"FROM ({SQL_BY_JOB['profiles_sync']}) WHERE last_seen IS NOT NULL",
        "crm.deals": f"FROM ({SQL_BY_JOB['crm_sync_with_deletes']}) WHERE object_type = 'deals'",
        "crm.devices": f"FROM ({SQL_BY_JOB['matrix_spec_run']}) WHERE destination = 'devices'",
        "payments.plans": f"FROM ({SQL_BY_JOB['payments_event_catch_up']}) WHERE resource = 'plans' AND outcome <> 'unlisted'",
    }
    report_df = full_catalogue_sync(spark, small_tables, warehouse)
    row_counts = dict(rows(report_df, "table_name", "row_count"))
    assert {name: row_counts[name] for name in reference_sql} == {
        name: len(connect_duckdb(small_tables).sql(sql).fetchall())
        for name, sql in reference_sql.items()
    }
    assert sorted(row_counts) == sorted(
        row["table_name"] for row in read_landed_rows(small_tables, "source_tables")
    )
    assert rows(report_df.filter("status <> 'ok'"), "table_name") == [
        ("example.my_table",),
        ("example.your_table",),
    ]

    table_names = [
        "code.reviews",
        "code.teams",
        "crm.calls",
        "crm.notes",
        "payments.coupons",
    ]
    ingest_spec_run(spark, small_tables, warehouse, spec=make_spec(*table_names))
    for name in table_names:
        spec_df, catalogue_df = (
            warehouse.table(*path).read() for path in ([name], name.split("."))
        )
        assert rows(spec_df, "to_json(struct(*))") == rows(
            catalogue_df, "to_json(struct(*))"
        )


def test_empty_landing_zone_creates_all_tables_with_schemas(spark, landing, warehouse):
    report_df = full_catalogue_sync(
        spark, landing.path, warehouse, fields={"payments.coupons": "redeem_by bigint"}
    )
    assert rows(
        report_df.groupBy("status").agg(F.count("*"), F.min("column_count") > 2)
    ) == [("empty", 54, True)]
    coupons_df = warehouse.table("payments", "coupons").read()
    assert {("percent_off", "double"), ("redeem_by", "bigint")} < set(coupons_df.dtypes)


def test_incremental_and_full_loads_match_without_data_loss(spark, landing, warehouse):
    first_batch = [
        {"id": "a", "created": 1, "exchange_rate": 2, "fee": "n/a"},
        {"created": 1},
    ]
    second_batch = [
        {
            "id": "b",
            "created": 1,
            "exchange_rate": 2.5,
            "fee": "3",
            "account": "x",
            "new": {"deep": 1},
        }
    ]
    table_name = "payments.balance_transactions"
    full_load_warehouse = warehouse.schema("at_once")
    for page_id, records in enumerate([first_batch, second_batch]):
        landing.add(
            "api_pages",
            [
                page(
                    page_id,
                    "balance_transactions",
                    {"data": records},
                    source_name="payments",
                )
            ],
        )
        ingest_spec_run(spark, landing.path, warehouse, spec=make_spec(table_name))
    ingest_spec_run(
        spark, landing.path, full_load_warehouse, spec=make_spec(table_name)
    )

    for table in (warehouse.table(table_name), full_load_warehouse.table(table_name)):
        assert rows(
            table.read(),
            "id",
            "exchange_rate",
            "fee",
            "misfits.raw_value",
            "other_fields",
        ) == [
            ("a", 2.0, None, ['"n/a"'], {}),
            ("b", 2.5, 3, [], {"account": "x", "new": '{"deep":1}'}),
        ]
        assert rows(table.quarantine.read(), "reject_reason", "raw_record") == [
            ("missing_key", '{"created":1}')
        ]


def test_undeclared_fields_are_preserved_at_any_depth(spark, landing, warehouse):
    lines = {
        "url": "/lines",
        "data": [
            {"id": "a"},
            None,
            {"period": {"start": 1, "zone": "UTC"}, "taxes": [1, 2]},
        ],
    }
    invoice = {
        "id": "i",
        "created": 1,
        "lines": lines,
        "lines.url": "same path",
        "note": None,
    }
    landing.add(
        "api_pages", [page(1, "invoices", {"data": [invoice]}, source_name="payments")]
    )
    ingest_spec_run(spark, landing.path, warehouse, spec=make_spec("payments.invoices"))
    assert warehouse.table("payments.invoices").read().first().other_fields == {
        "lines.url": "/lines",
        "lines.data.2.period.zone": "UTC",
        "lines.data.2.taxes": "[1,2]",
        r"lines\.url": "same path",
        "note": None,
    }


def test_field_profile_has_no_depth_or_width_limit(spark, landing):
    nested_record = reduce(
        lambda acc, key: {key: acc}, reversed("abcdefghijkl"), [[True]]
    )
    landing.add(
        "api_pages",
        [charges(1, nested_record | {"wide": {f"key{n}": n for n in range(500)}})],
    )
    expected = [
        ("a.b.c.d.e.f.g.h.i.j.k.l.[].[]", "boolean"),
        *((f"wide.key{n}", "integer") for n in range(500)),
    ]
    assert rows(api_field_profile(spark, landing.path), "field_path", "kind") == sorted(
        expected
    )


def test_spec_accepts_any_catalogue_table(spark, landing, warehouse):
    landing.add(
        "api_pages",
        [
            charges(1, {"id": "c", "created": 1}, {"id": "c", "created": 2}),
            page(2, "teams", [{"id": 1}]),
        ],
    )
    landing.add(
        "crm_records",
        [
            {
                "row_id": 1,
                "object_type": "notes",
                "record_id": "1",
                "updated_at": "2025-01-01T00:00:00Z",
            }
        ],
    )
    scd2_config = {"scd_type": "SCD_TYPE_2"}
    table_names = ("code.teams", "crm.notes", "payments.charges")
    spec = {
        "objects": [
            {"table": {"source_table": name, "table_configuration": scd2_config}}
            for name in table_names
        ]
    }
    report_df = ingest_spec_run(spark, landing.path, warehouse, spec=spec)
    assert rows(report_df, "destination", "row_count") == list(
        zip(table_names, (1, 1, 2))
    )


def test_field_profile_counts_every_leaf_value(spark, small_tables, landing):
    def iter_leaves(value, path: tuple) -> Iterator[tuple]:
        if isinstance(value, dict) and set(path) & set(FREE_FORM_KEYS):
            yield ".".join(path), "map"
        elif value and isinstance(value, (dict, list)):
            for key, child in (
                value.items()
                if isinstance(value, dict)
                else (("[]", item) for item in value)
            ):
                yield from iter_leaves(child, (*path, key))
        else:
            yield ".".join(path), (
                "number" if value == 2**70 else JSON_TYPE_NAMES[type(value)]
            )

    issue_pages = [
        row
        for row in read_landed_rows(small_tables, "api_pages")
        if row["resource"] == "issues"
    ]
    pages = damaged("api_pages", issue_pages, seed=2)
    expected = Counter()
    landing.add("api_pages", pages)
    for row in (row for row in pages if row["http_status"] == 200):
        try:
            records = [
                record for record in json.loads(row["body"]) if isinstance(record, dict)
            ]
        except (TypeError, ValueError):
            continue
        expected.update(leaf for record in records for leaf in iter_leaves(record, ()))
    actual = rows(
        api_field_profile(spark, landing.path), "field_path", "kind", "value_count"
    )
    assert actual == sorted((*leaf, count) for leaf, count in expected.items())

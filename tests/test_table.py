"""Tests for destination tables: atomic commits, write amplification and schema evolution."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, md5

from ingestlib import ChangeRule, Table
from ingestlib.operators.changes import Reduction
from ingestlib.sinks import writers
from ingestlib.workspace import create_small_df
from tests.compare import rows

UPSERT = writers.upsert_latest(ChangeRule(["id"], "version"))


def create_versioned_df(spark, start: int, end: int, version: int):
    return spark.range(start, end).withColumn("version", lit(version))


def data_bytes(table: Table) -> int:
    return sum(
        file.stat().st_size for file in Path(table.path, "data").rglob("*.parquet")
    )


def replace(table: Table, new) -> None:
    table.replace_groups(new, new.select("id"))


@pytest.mark.parametrize("kind", ["latest", "history"])
def test_sparse_upsert_has_low_write_amplification(spark, warehouse, kind):
    table = warehouse.table("t")
    reduction = Reduction(kind, ChangeRule(["id"], "version", ["version"]))
    initial_df = create_versioned_df(spark, 0, 100_000, 1).withColumn(
        "payload", md5(col("id").cast("string"))
    )
    table.upsert(initial_df, reduction)
    folders_before = table.folders()
    bytes_before = data_bytes(table)
    table.upsert(
        initial_df.filter("id % 333 = 0").withColumn("version", lit(2)), reduction
    )
    assert data_bytes(table) < 1.05 * bytes_before and set(folders_before) < set(
        table.folders()
    )

    expected = [(1, 100_000 if kind == "history" else 99_699), (2, 301)]
    assert rows(table.read().groupBy("version").count()) == expected
    table.compact()
    assert (
        rows(table.read().groupBy("version").count()) == expected
        and len(table.folders()) == 1
    )


def test_history_insert_affects_only_adjacent_versions(spark):
    reduction = Reduction("history", ChangeRule(["key"], "id", ["id"]))
    history_df = reduction.apply(
        spark.range(0, 20_000, 2).withColumn("key", lit("hot"))
    )
    affected_df, unaffected_df = reduction.split(
        history_df, spark.range(19_997, 19_998).withColumn("key", lit("hot"))
    )
    assert (
        rows(affected_df, "id") == [(19_996,), (19_998,)]
        and unaffected_df.count() == 9_998
    )


@pytest.mark.parametrize(
    "reduction",
    [
        Reduction("latest", ChangeRule(["key"], "at", ["n"]), ["total"]),
        Reduction("history", ChangeRule(["key"], "at", ["n"])),
        Reduction("counts", ChangeRule(["key"], "total"), ["total"]),
    ],
    ids=lambda reduction: reduction.kind,
)
def test_merge_on_read_matches_single_batch_and_bounds_folder_count(
    spark, warehouse, monkeypatch, reduction
):
    monkeypatch.setattr("ingestlib.sinks.table.PENDING_SHARE", 100)
    monkeypatch.setattr("ingestlib.sinks.table.MOST_SMALL_PARTS", 2)
    rng = random.Random(1)
    table = warehouse.table("t")
    records = [
        (
            n,
            rng.randrange(12),
            rng.randrange(6),
            rng.choice([-1, 1]),
            rng.random() < 0.2,
        )
        for n in range(60)
    ]
    changes_df = create_small_df(
        spark,
        records,
        "n bigint, key bigint, at bigint, total bigint, _deleted boolean",
    )
    for batch in range(5):
        table.upsert(changes_df.filter(f"n % 5 = {batch}"), reduction)
    assert (
        rows(table.stored()) == rows(reduction.apply(changes_df))
        and len(table.folders()) == 3
    )


def test_pending_changes_are_compacted_above_threshold(spark, warehouse):
    table = warehouse.table("t")
    UPSERT(table, create_versioned_df(spark, 0, 100, 1), {})
    UPSERT(table, create_versioned_df(spark, 50, 200, 2), {"cursor": 2})
    assert rows(table.read()) == [(key, 1 if key < 50 else 2) for key in range(200)]
    assert (len(table.folders()), len(table.unused_folders()), table.progress) == (
        1,
        2,
        {"cursor": 2},
    )


def test_changing_merge_keys_requires_reset(spark, warehouse):
    table = warehouse.table("t")
    upsert_by_version = writers.upsert_latest(ChangeRule(["version"], "id"))
    UPSERT(table, create_versioned_df(spark, 0, 3, 1), {})
    with pytest.raises(ValueError, match="full refresh"):
        upsert_by_version(table, create_versioned_df(spark, 0, 3, 1), {})
    table.reset()
    upsert_by_version(table, create_versioned_df(spark, 0, 3, 1), {})
    assert rows(table.read()) == [(2, 1)]


def test_replace_groups_rewrites_only_affected_buckets(spark, tmp_path):
    table = Table(spark, str(tmp_path), rows_per_bucket=20)
    replace(table, create_versioned_df(spark, 0, 100, 1))
    folders_before = set(table.folders())
    replace(table, create_versioned_df(spark, 7, 8, 2))
    assert len(folders_before) == 8 and table.unused_folders() == list(
        folders_before - set(table.folders())
    )
    assert len(table.unused_folders()) == 1
    assert rows(table.read()) == [(key, 2 if key == 7 else 1) for key in range(100)]
    assert rows(table.read_key(7)) == [(7, 2)]


def test_bucket_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ingestlib.sinks.table.BROADCAST_KEY_BYTES", 0)
    table = Table(spark, str(tmp_path), rows_per_bucket=20)
    replace(table, create_versioned_df(spark, 0, 10, 1))
    replace(table, create_versioned_df(spark, 5, 100, 2))
    assert len(table.folders()) == 8
    assert rows(table.read()) == [(key, 1 if key < 5 else 2) for key in range(100)]


@pytest.mark.parametrize(
    "write",
    [replace, lambda table, new: UPSERT(table, new, {})],
    ids=["replace", "upsert"],
)
def test_narrower_key_type_matches_existing_rows(spark, tmp_path, write):
    table = Table(spark, str(tmp_path), rows_per_bucket=10)
    write(table, create_versioned_df(spark, 0, 100, 1))
    write(
        table,
        create_versioned_df(spark, 0, 2, 2).withColumn("id", col("id").cast("int")),
    )
    assert rows(table.read()) == [(key, 2 if key < 2 else 1) for key in range(100)]


def test_failed_write_changes_neither_rows_nor_progress(spark, warehouse):
    warehouse.table("t").append(spark.range(3), {"cursor": 3})
    with pytest.raises(Exception, match="boom"):
        warehouse.table("t").overwrite(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('boom')) AS id"),
            {"cursor": 9},
        )
    assert (warehouse.table("t").read().count(), warehouse.table("t").progress) == (
        3,
        {"cursor": 3},
    )


def test_schema_evolution_adds_fields_and_rejects_type_changes(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.sql("SELECT 1 AS id, named_struct('a', 1) AS nested"))
    table.append(
        spark.sql("SELECT named_struct('b', 'x') AS nested, 2 AS id, true AS flag")
    )
    assert rows(table.read()) == [(1, (1, None), None), (2, (None, "x"), True)]
    with pytest.raises(TypeError, match="id int"):
        table.append(spark.sql("SELECT 1.5D AS id"))


def test_append_new_never_rewrites_stored_rows(spark, warehouse):
    table = warehouse.table("t")
    append_new = writers.append_new(["id"], ["version"])
    append_new(
        table,
        create_versioned_df(spark, 0, 2, 2).union(create_versioned_df(spark, 1, 2, 3)),
        {},
    )
    folders_before = table.folders()
    append_new(table, create_versioned_df(spark, 1, 3, 1), {})
    assert rows(table.read()) == [(0, 2), (1, 2), (2, 1)] and set(folders_before) < set(
        table.folders()
    )


def test_compacting_small_appends_preserves_rows_and_progress(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("ingestlib.sinks.table.MOST_SMALL_PARTS", 2)
    table = warehouse.table("t")
    for start in range(3):
        table.append(spark.range(start, start + 1), {"cursor": start})
    assert (rows(table.read()), len(table.folders()), table.progress) == (
        [(0,), (1,), (2,)],
        1,
        {"cursor": 2},
    )


def test_reset_clears_rows_progress_and_checkpoint(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(3), {"cursor": 3})
    table.quarantine.append(spark.range(1))
    snapshot_df = table.read()
    checkpoint = table.checkpoint
    table.reset()
    assert (
        not (table.exists() or table.quarantine.exists() or table.progress)
        and table.checkpoint != checkpoint
    )
    assert snapshot_df.count() == 3


def test_table_names_are_escaped_to_prevent_path_traversal(warehouse):
    names = ["..", "a/b", "a-2fb", "_x", "", "*"]
    folders = {
        warehouse.table(name).path.removeprefix(f"{warehouse.root}/") for name in names
    }
    assert len(folders) == len(names) and not any(
        set(folder) & set("./*") for folder in folders
    )

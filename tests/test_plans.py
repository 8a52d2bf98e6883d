"""Tests for the query plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ingestlib.jobs import JOBS
from ingestlib.jobs.analytics.events import read_typed_events
from ingestlib.jobs.maps.raw import current_places
from ingestlib.operators.joins import lookup_join
from ingestlib.workspace import materialize

LAZY_JOBS = """cohort_activity cohort_overlap crm_dangling_associations free_text_geocode payments_net_revenue
    people_across_sources straight_line_matrix ticket_events_point_in_time tickets_lookback_misses""".split()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_joins_python_udfs_or_unaggregated_single_partition_shuffles(
    spark, small_tables, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small_tables), "simple")
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert all(
        "Aggregate" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n\W*(\w+)", plan)
    )


def test_hot_keys_are_deduplicated_before_shuffle_and_nested_columns_are_pruned(
    spark, small_tables, plan_of
):
    plan = plan_of(current_places(spark, small_tables, "location.latitude"))
    assert "row_number(), 1, Partial" in plan
    assert (
        "struct<row_id:bigint,sync_no:bigint,place_id:string,location:struct<latitude:double>>"
        in plan
    )


def test_json_is_parsed_once_and_page_filters_are_pushed_down(
    spark, small_tables, plan_of
):
    revenue_plan = plan_of(JOBS["payments_net_revenue"](spark, small_tables))
    assert (
        revenue_plan.count("parseJson(") == 2
        and "EqualTo(resource,charges)" in revenue_plan
    )
    assert (
        plan_of(read_typed_events(spark, small_tables)).count(
            "from_json(StructField(value,"
        )
        == 1
    )


def test_lookup_join_allows_aqe_skew_join_optimization(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    facts_df = session.range(0, 90_000, 1, 8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000 and "skew=true" in plan_of(
        joined_df, "simple"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df, count = materialize(spark.range(5))
    assert count == 5 and all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )

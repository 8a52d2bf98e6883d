"""User cohort jobs based on full membership snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds, xxhash64

from ingestlib.functions.instants import timestamp_literal
from ingestlib.jobs.analytics.events import deduplicate_events
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.rejects import accepted, flag_rejects
from ingestlib.operators.snapshots import SnapshotRule
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sinks.writers import apply_snapshots
from ingestlib.sources.landing import read_table
from ingestlib.workspace import repartition_for_parallelism

MEMBERSHIP_SNAPSHOT_RULE = SnapshotRule(
    ["cohort_id", "distinct_id"], "sync_no", ["generated_timestamp"]
)
COHORTS_PER_BLOCK = 64


def membership_snapshots(landed: DataFrame) -> DataFrame:
    """Flag snapshot rows with a NULL or empty ``distinct_id`` as rejects."""
    return flag_rejects(landed, {"no_member": "coalesce(distinct_id, '') = ''"})


def read_current_members(spark: SparkSession, landing: str) -> DataFrame:
    """Return the distinct (cohort, user) pairs in the latest snapshot."""
    raw_df = read_table(spark, landing, "cohort_members")
    latest_df = raw_df.filter(col("sync_no") == raw_df.agg(F.max("sync_no")).scalar())
    return (
        accepted(membership_snapshots(latest_df))
        .select(*MEMBERSHIP_SNAPSHOT_RULE.keys)
        .distinct()
    )


def cohort_members_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain SCD Type 2 membership history in ``cohort_memberships``; rejected rows are quarantined and counted."""
    table = resolve_warehouse(spark, warehouse).table("cohort_memberships")
    snapshots_df = membership_snapshots(read_table(spark, landing, "cohort_members"))
    apply_snapshots(table, snapshots_df, MEMBERSHIP_SNAPSHOT_RULE, keep_history=True)
    return table.read().select(
        *MEMBERSHIP_SNAPSHOT_RULE.keys, "valid_from", "valid_to", "is_current"
    )


def cohort_activity(
    spark: SparkSession,
    landing: str,
    *,
    start: str = "2025-03-01",
    end: str = "2025-04-01",
) -> DataFrame:
    """Count each cohort's current members, plus its active members, buyers and events in ``[start, end)``.

    Events are pre-aggregated to one row per user so that high-volume users do not skew the join.
    """
    time = col("time")
    user_activity_df = (
        deduplicate_events(read_table(spark, landing, "usage_lines"))
        .filter(
            (time >= unix_seconds(timestamp_literal(start)))
            & (time < unix_seconds(timestamp_literal(end)))
        )
        .groupBy("distinct_id")
        .agg(
            expr("count(*) AS events"),
            expr("bool_or(event = 'Purchase') AS has_bought"),
        )
    )
    return (
        lookup_join(
            read_current_members(spark, landing), user_activity_df, ["distinct_id"]
        )
        .groupBy("cohort_id")
        .agg(
            expr("count(*) AS member_count"),
            expr("count(events) AS active_count"),
            expr("count_if(has_bought) AS buyer_count"),
            expr("coalesce(sum(events), 0) AS event_count"),
        )
    )


def cohort_overlap(
    spark: SparkSession, landing: str, *, cohorts_per_block: int = COHORTS_PER_BLOCK
) -> DataFrame:
    """Compute the shared member count and Jaccard index for each pair of cohorts with current members in common.

    To avoid exploding pairs per user, each user's cohorts are hashed into blocks of bounded size. Users
    with identical blocks are aggregated, and each distinct block pair is exploded once. This also limits
    skew: the blocks of a user who belongs to nearly every cohort are distributed across the cluster.
    """
    members_df = read_current_members(spark, landing)
    block_counts_df = members_df.groupBy("distinct_id").agg(
        expr(f"ceil(count(*) / {cohorts_per_block}) AS blocks")
    )
    blocks_df = (
        lookup_join(members_df, block_counts_df, ["distinct_id"], "inner")
        .groupBy(
            "distinct_id", "blocks", expr("pmod(xxhash64(cohort_id), blocks) AS block")
        )
        .agg(expr("sort_array(collect_list(cohort_id)) AS cohorts"))
    )
    block_pairs_df = (
        blocks_df.selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
        .groupBy(
            "distinct_id",
            expr("least(block, partner)"),
            expr("greatest(block, partner)"),
        )
        .agg(
            expr("max(if(block <= partner, cohorts, NULL)) AS ones"),
            expr("max(if(block >= partner, cohorts, NULL)) AS others"),
        )
        .groupBy("ones", "others")
        .agg(expr("count(*) AS users"))
    )
    overlap_df = (
        repartition_for_parallelism(block_pairs_df, xxhash64("ones", "others"))
        .selectExpr(
            "users", "ones = others AS is_one_block", "others", "explode(ones) AS one"
        )
        .selectExpr("users", "is_one_block", "one", "explode(others) AS other")
        .filter("one < other OR NOT is_one_block")
        .groupBy(
            expr("least(one, other) AS cohort_a"),
            expr("greatest(one, other) AS cohort_b"),
        )
        .agg(F.sum("users").alias("shared_count"))
    )
    sizes_df = members_df.groupBy("cohort_id").count()
    for side in ("a", "b"):
        overlap_df = lookup_join(
            overlap_df,
            sizes_df.withColumnRenamed("count", f"size_{side}"),
            {f"cohort_{side}": "cohort_id"},
            "inner",
        )
    jaccard = "shared_count / (size_a + size_b - shared_count) AS jaccard"
    return overlap_df.selectExpr("cohort_a", "cohort_b", "shared_count", jaccard)

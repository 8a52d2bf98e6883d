"""CRM association jobs: ID extraction, referential integrity checks, account grouping and company ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr

from ingestlib.functions.sql import literal
from ingestlib.jobs.crm.feeds import (
    LINKED_TYPES,
    OBJECT_KEY,
    read_live_objects,
    read_latest_changes,
    with_linked_ids,
)
from ingestlib.operators.changes import DELETED
from ingestlib.operators.conform import RecordSchema, conform_json
from ingestlib.operators.graph import connected_components
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import dense_ranks
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table
from ingestlib.workspace import cached

ACCOUNT_TYPES = ("contacts", "companies", "deals")
DEAL_SCHEMA = RecordSchema("dealstage string, amount decimal(20,2)", checked=())
COMPANY_SCHEMA = RecordSchema("name string", checked=())


def explode_links(
    objects: DataFrame, linked_types: Sequence[str] = LINKED_TYPES
) -> DataFrame:
    """Return one row per object and distinct (``target_type``, ``target_id``) association, skipping empty IDs."""
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in linked_types)
    return (
        with_linked_ids(objects, linked_types)
        .selectExpr(
            *OBJECT_KEY,
            f"stack({len(linked_types)}, {stack_args}) AS (target_type, ids)",
        )
        .selectExpr(
            *OBJECT_KEY,
            "target_type",
            "explode(array_remove(array_distinct(ids), '')) AS target_id",
        )
    )


def crm_association_ids(spark: SparkSession, landing: str) -> DataFrame:
    """Normalize each record's associations to ID arrays, regardless of the source format."""
    return with_linked_ids(read_table(spark, landing, "crm_records")).select(
        "row_id", *OBJECT_KEY, *LINKED_TYPES
    )


def crm_dangling_associations(spark: SparkSession, landing: str) -> DataFrame:
    """Return associations from live objects to 'deleted' or 'unknown' targets."""
    links = explode_links(read_live_objects(spark, landing))
    targets = read_latest_changes(spark, landing).select(*OBJECT_KEY, DELETED)
    joined = lookup_join(
        links, targets, {"target_type": "object_type", "target_id": "record_id"}
    )
    reason = f"if({DELETED}, 'deleted', 'unknown') AS reason"
    return joined.filter(f"coalesce({DELETED}, true)").selectExpr(
        *links.columns, reason
    )


def crm_account_groups(spark: SparkSession, landing: str) -> DataFrame:
    """Group live contacts, companies and deals into accounts, one per connected component of the association graph."""
    objects = read_live_objects(spark, landing).filter(
        col("object_type").isin(*ACCOUNT_TYPES)
    )
    nodes = objects.select(*OBJECT_KEY, concat_ws(":", *OBJECT_KEY).alias("node"))
    edges = explode_links(objects, ACCOUNT_TYPES).select(
        concat_ws(":", *OBJECT_KEY).alias("source"),
        concat_ws(":", "target_type", "target_id").alias("target"),
    )
    return connected_components(
        nodes, lookup_join(edges, nodes, {"target": "node"}, "semi")
    ).drop("node")


def crm_company_deal_ranking(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build ``company_deal_ranking`` from the raw feeds, ranking live companies by total won deal amount.

    A deal's full amount is attributed to each associated company. Non-numeric amounts count as 0.
    """
    objects = read_live_objects(spark, landing)
    deals = conform_json(
        with_linked_ids(objects.filter("object_type = 'deals'"), ["companies"]),
        "properties",
        DEAL_SCHEMA,
    )
    totals = (
        deals.selectExpr(
            "explode(array_distinct(companies)) AS record_id",
            "dealstage <=> 'won' AS is_won",
            "amount",
        )
        .groupBy("record_id")
        .agg(
            expr("count(*) AS deal_count"),
            expr("count_if(is_won) AS won_count"),
            expr("sum(if(is_won, amount, NULL)) AS won_amount"),
        )
    )
    companies = conform_json(
        objects.filter("object_type = 'companies'"), "properties", COMPANY_SCHEMA
    )
    company_metrics = companies.join(totals, "record_id", "left").selectExpr(
        "record_id AS company_id",
        "name AS company_name",
        "coalesce(deal_count, 0) AS deal_count",
        "coalesce(won_count, 0) AS won_count",
        "CAST(coalesce(won_amount, 0) AS decimal(30,2)) AS won_amount",
    )
    with cached(company_metrics):
        ranks = dense_ranks(
            company_metrics, "won_amount", "amount_rank", descending=True
        )
        return resolve_warehouse(spark, warehouse).replace(
            "company_deal_ranking", lookup_join(company_metrics, ranks, ["won_amount"])
        )

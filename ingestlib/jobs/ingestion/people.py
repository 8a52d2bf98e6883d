"""Match people across four services by email address."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from ingestlib.functions.text import normalize_text
from ingestlib.jobs.analytics.profiles import PROFILE_CHANGE_RULE, parse_profile_changes
from ingestlib.jobs.crm.feeds import read_live_objects
from ingestlib.jobs.helpdesk.feeds import PAGED_CHANGE_RULE, parse_paged_changes
from ingestlib.jobs.payments.records import load_latest_objects
from ingestlib.operators.changes import latest
from ingestlib.operators.conform import RecordSchema, conform_json
from ingestlib.operators.rejects import accepted
from ingestlib.sources.landing import read_table


def people_across_sources(spark: SparkSession, landing: str) -> DataFrame:
    """Count current CRM contacts, payment customers, help-desk users and analytics profiles per email address.

    The sources are unioned and aggregated rather than joined, which avoids join fan-out when
    many records share an address.
    """
    pages = read_table(spark, landing, "api_pages")
    contacts = read_live_objects(spark, landing).filter("object_type = 'contacts'")
    customers = load_latest_objects(
        spark, landing, "customers", "email string, deleted boolean"
    )
    users = latest(
        accepted(parse_paged_changes(pages.filter("resource = 'users'"))),
        PAGED_CHANGE_RULE,
    )
    profiles = latest(accepted(parse_profile_changes(pages)), PROFILE_CHANGE_RULE)
    sources = {
        "contact_count": conform_json(
            contacts, "properties", RecordSchema("email string", checked=())
        ).select("email"),
        "customer_count": customers.filter("NOT deleted <=> true").select("email"),
        "desk_user_count": users.select("email"),
        "profile_count": profiles.selectExpr(
            "properties.`$email` AS email", "last_seen"
        ),
    }
    tagged_dfs = (df.withColumn("source", lit(name)) for name, df in sources.items())
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )
        .withColumn("email", normalize_text("email"))
        .filter("email <> ''")
        .groupBy("email")
        .agg(
            *(expr(f"count_if(source = '{name}') AS {name}") for name in sources),
            expr(
                " + ".join(f"bigint(bool_or(source = '{name}'))" for name in sources)
            ).alias("source_count"),
            F.max("last_seen").alias("last_seen"),
        )
    )

"""Sync user profiles from paginated API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestlib.functions.convert import only_identifier
from ingestlib.functions.instants import ISO_LOOSE, parse_utc_timestamp
from ingestlib.operators.changes import ChangeRule, flag_missing_keys
from ingestlib.operators.conform import PARSED
from ingestlib.operators.envelopes import (
    PAGE_ORDER,
    RECORD,
    RECORD_JSON,
    fixed_key_envelope,
    explode_pages,
)
from ingestlib.operators.reshape import CUSTOM_PROPERTIES, flatten, split_properties
from ingestlib.sinks import writers
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import stream_table
from ingestlib.streaming.flows import sync

PROFILE_CHANGE_RULE = ChangeRule(["account", "distinct_id"], "last_seen", PAGE_ORDER)

# The standard properties of a profile. All others are custom.
STANDARD_KEYS = """$first_name $last_name $email $created $last_seen $name $phone $city $region $country_code
    $timezone $browser $os""".split()


def parse_profile_changes(pages: DataFrame) -> DataFrame:
    """Parse profiles from API pages, flagging those without an ID. An unparseable ``last_seen`` becomes NULL."""
    records = explode_pages(
        pages.filter("resource = 'profiles'"),
        fixed_key_envelope("results"),
        ["account"],
    )
    source_fields = {
        "distinct_id": only_identifier(RECORD["$distinct_id"]),
        "_texts": RECORD["$properties"].read_as("map<string, string>"),
    }
    with_properties = flatten(
        flatten(records, "*", source_fields),
        "*",
        {"properties": split_properties("_texts", STANDARD_KEYS)},
    )
    profiles = with_properties.withColumn(
        "last_seen", parse_utc_timestamp("properties.$last_seen", ISO_LOOSE)
    )
    return flag_missing_keys(profiles, ["distinct_id"], RECORD_JSON).drop(
        PARSED, "_texts"
    )


def profiles_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each user's most recently seen profile into ``profiles``. Invalid timestamps never advance the cursor."""
    table = resolve_warehouse(spark, warehouse).table("profiles")
    writer = writers.with_cursor(
        writers.upsert_latest(PROFILE_CHANGE_RULE), "unix_micros(last_seen)"
    )
    profiles = sync(
        parse_profile_changes(stream_table(spark, landing, "api_pages")), table, writer
    )
    output_columns = {
        "email": "properties.`$email`",
        "city": "properties.`$city`",
        "custom_keys": f"sort_array(map_keys(properties.{CUSTOM_PROPERTIES}))",
    }
    return flatten(profiles, "account", "distinct_id", "last_seen", output_columns)

"""Parse a JSON Lines export into typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, explode, expr, hll_sketch_agg

from ingestlib.functions.convert import parse_integer_text
from ingestlib.functions.json_values import Json
from ingestlib.functions.sql import literal
from ingestlib.operators.changes import ChangeRule, flag_unusable, latest
from ingestlib.operators.json_lines import (
    LINE,
    preserve_number_literals,
    parse_lines,
    parse_and_validate_lines,
)
from ingestlib.operators.rejects import RAW_RECORD, REJECT_REASON, accepted
from ingestlib.operators.reshape import CUSTOM_PROPERTIES, flatten, split_properties
from ingestlib.sinks import writers
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table, stream_table
from ingestlib.streaming.flows import sync

EVENT_KEY = "$insert_id"
EVENT_CHANGE_RULE = ChangeRule([EVENT_KEY], "properties.time", ["line_id"])
SKETCH_BITS = 14

# Standard event properties and their integer-typed subset. All other properties are custom.
STANDARD_KEYS = """time distinct_id $browser $browser_version $city $current_url $device_id $initial_referrer
    $initial_referring_domain $lib_version $mp_api_endpoint $mp_api_timestamp_ms $os $region $screen_height
    $screen_width mp_country_code mp_lib mp_processing_time_ms mp_sent_by_lib_version""".split()
INTEGER_KEYS = "time $browser_version $mp_api_timestamp_ms $screen_height $screen_width mp_processing_time_ms".split()

_NON_STRING_JSON_PATTERN = r"^(?:[\[{]|(?:true|false|-?\d[\d.eE+-]*+)\z)"


def event_changes(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into events with typed ``properties``, flagging invalid lines as rejects."""
    parsed_df = parse_and_validate_lines(
        lines, "line", "event: string, properties: map<string, string>"
    )
    props = f"{LINE}.properties"
    required = {
        EVENT_KEY: _extract_event_key(f"{props}['{EVENT_KEY}']"),
        "time": parse_integer_text(f"{props}['time']"),
    }
    flagged_df = flag_unusable(
        flatten(parsed_df, "*", required), ChangeRule([EVENT_KEY], "time"), raw="line"
    )
    events_df = flatten(
        flagged_df,
        "*",
        f"{LINE}.event",
        {"_texts": preserve_number_literals("line", "properties")},
    )
    properties = {"properties": split_properties("_texts", STANDARD_KEYS, INTEGER_KEYS)}
    return flatten(
        events_df,
        "line_id",
        "project_id",
        "event",
        f"`{EVENT_KEY}`",
        properties,
        REJECT_REASON,
        RAW_RECORD,
    )


def parse_keyed_lines(lines: DataFrame) -> DataFrame:
    """Extract ``insert_id``, ``event``, ``time`` and ``distinct_id`` (NULL if empty) from lines with an event key.

    Reports use this as their input because the pruned schema lets the parser skip all other properties.
    """
    schema = f"event: string, properties: struct<`{EVENT_KEY}`: string, time: string, distinct_id: string>"
    fields = {
        "insert_id": _extract_event_key(f"{LINE}.properties.`{EVENT_KEY}`"),
        "event": f"{LINE}.event",
        "time": parse_integer_text(f"{LINE}.properties.time"),
        "distinct_id": f"nullif({LINE}.properties.distinct_id, '')",
    }
    return flatten(
        parse_lines(lines, "line", schema), "line_id", "project_id", fields
    ).filter("insert_id IS NOT NULL")


def deduplicate_events(lines: DataFrame) -> DataFrame:
    """Deduplicate the output of ``parse_keyed_lines`` by ``insert_id``, keeping the row with the latest time."""
    return latest(
        parse_keyed_lines(lines).filter("time IS NOT NULL"),
        ChangeRule(["insert_id"], "time", ["line_id"]),
    )


def read_typed_events(spark: SparkSession, landing: str) -> DataFrame:
    """Read valid, deduplicated events from the landing zone with all their properties."""
    return latest(
        accepted(event_changes(read_table(spark, landing, "usage_lines"))),
        EVENT_CHANGE_RULE,
    )


def usage_events_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert exported events into ``usage_events`` with an ingestion timestamp.

    Blank lines are skipped. Other invalid lines are quarantined and counted.
    """
    changes_df = event_changes(stream_table(spark, landing, "usage_lines")).withColumn(
        "ingested_at", current_timestamp()
    )
    events_df = sync(
        changes_df,
        resolve_warehouse(spark, warehouse).table("usage_events"),
        writers.upsert_latest(EVENT_CHANGE_RULE),
    )
    output_columns = {
        "insert_id": f"`{EVENT_KEY}`",
        "project_id": "project_id",
        "event_name": "event",
        "event_time": "properties.time",
        "distinct_id": "properties.distinct_id",
        **{
            name: f"properties.`${name}`"
            for name in ("browser", "browser_version", "city", "os", "screen_width")
        },
        "country_code": "properties.mp_country_code",
    }
    return flatten(events_df, output_columns)


def usage_property_split(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write events with standard properties as fields and custom ones as a string map; return the exploded map."""
    events_df = resolve_warehouse(spark, warehouse).replace(
        "usage_event_properties", read_typed_events(spark, landing)
    )
    entries = explode(f"properties.{CUSTOM_PROPERTIES}").alias(
        "property_name", "property_value"
    )
    return events_df.select(col(EVENT_KEY).alias("insert_id"), entries)


def usage_key_counts_approx(spark: SparkSession, landing: str) -> DataFrame:
    """Count lines and approximate distinct events and users per project, with a grand total under a NULL project.

    More lines than events indicates duplicates. Only HyperLogLog sketches are shuffled; their error is about 1%.
    """
    projects_df = (
        parse_keyed_lines(read_table(spark, landing, "usage_lines"))
        .groupBy("project_id")
        .agg(
            expr("count(*) AS line_count"),
            hll_sketch_agg("insert_id", SKETCH_BITS).alias("events"),
            hll_sketch_agg("distinct_id", SKETCH_BITS).alias("users"),
        )
    )
    total_df = projects_df.selectExpr(
        "coalesce(sum(line_count), 0) AS line_count",
        "hll_union_agg(events) AS events",
        "hll_union_agg(users) AS users",
    )
    estimates = {
        "approx_events": "hll_sketch_estimate(events)",
        "approx_users": "hll_sketch_estimate(users)",
    }
    return flatten(
        projects_df.unionByName(total_df, allowMissingColumns=True),
        "project_id",
        "line_count",
        estimates,
    )


def _extract_event_key(text: str) -> str:
    """Return the key if it is a non-empty JSON string, else NULL. Reparses the line only if the type is ambiguous."""
    raw_key = Json("try_parse_json(line)")["properties"][EVENT_KEY]
    return f"if({text} <> '' AND ({text} NOT RLIKE {literal(_NON_STRING_JSON_PATTERN)} OR {raw_key.is_string}), {text}, NULL)"

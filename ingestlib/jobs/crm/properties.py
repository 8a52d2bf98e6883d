"""Convert free-form CRM properties to the types declared in the property catalogue, and report schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, unix_millis

from ingestlib.functions import convert
from ingestlib.functions.json_values import Json, preserve_number_precision
from ingestlib.operators.conform import DOCUMENT, evaluate_once, parse_json
from ingestlib.operators.reshape import flatten
from ingestlib.sources.landing import read_table

PROPERTY_KEY = ["object_type", "property_name"]
VALUE = Json("value")


def explode_properties(records: DataFrame, text: str = "properties") -> DataFrame:
    """Return one row per record and property key, with the parsed ``VALUE``. Malformed JSON produces no rows."""
    entries = f"explode({DOCUMENT.members}) AS (property_name, value)"
    return parse_json(records, text).selectExpr(
        "row_id", "fetched_at", "object_type", entries
    )


def read_declared_values(
    spark: SparkSession, landing: str, *property_types: str, text: str = "properties"
) -> DataFrame:
    """Read the non-null values of properties with the given catalogue types, across all record versions."""
    catalogue = read_table(spark, landing, "crm_properties")
    declared_keys = catalogue.filter(
        lower("property_type").isin(*property_types)
    ).select(*PROPERTY_KEY)
    values = explode_properties(read_table(spark, landing, "crm_records"), text).filter(
        "NOT is_variant_null(value)"
    )
    return values.join(declared_keys, PROPERTY_KEY, "semi")


def conform_numbers(spark: SparkSession, landing: str) -> DataFrame:
    """Convert each numeric property to an integer, a double and a decimal. Failed conversions are NULL."""
    conversions = {
        "long_value": convert.to_integer(VALUE),
        "double_value": convert.to_floating(VALUE),
        "decimal_value": convert.to_decimal(VALUE, 20, 2),
    }
    values = read_declared_values(
        spark, landing, "number", text=preserve_number_precision("properties")
    )
    return flatten(values, "row_id", "property_name", conversions)


def conform_booleans(spark: SparkSession, landing: str) -> DataFrame:
    """Normalize each boolean property to true or false, regardless of the source representation."""
    conversions = {"bool_value": convert.to_boolean(VALUE)}
    return flatten(
        read_declared_values(spark, landing, "bool"),
        "row_id",
        "property_name",
        conversions,
    )


def conform_dates(spark: SparkSession, landing: str) -> DataFrame:
    """Parse each date property, returning NULL if it matches no supported format."""
    conversions = {"date_value": convert.to_date(VALUE)}
    return flatten(
        read_declared_values(spark, landing, "date"),
        "row_id",
        "property_name",
        conversions,
    )


def conform_timestamps(spark: SparkSession, landing: str) -> DataFrame:
    """Convert each datetime property from a string or epoch seconds to a timestamp and epoch milliseconds."""
    values = read_declared_values(spark, landing, "datetime", "date-time")
    timestamps = flatten(
        values,
        "row_id",
        "property_name",
        {"timestamp_value": convert.to_timestamp(VALUE)},
    )
    return timestamps.withColumn("epoch_millis", unix_millis("timestamp_value"))


def conform_binary(
    spark: SparkSession,
    landing: str,
    *,
    object_type: str = "devices",
    property_name: str = "fingerprint",
) -> DataFrame:
    """Decode a binary property (base64, hex, text or byte list) and return its encoding, hex value and byte count."""
    records = read_table(spark, landing, "crm_records").filter(
        col("object_type") == object_type
    )
    value = DOCUMENT[property_name]
    records_with_value = parse_json(records, "properties").filter(value.is_present)
    output_columns = {
        "read_as": convert.detect_binary_encoding(value),
        "bytes_hex": "translate(hex(bytes), 'ABCDEF', 'abcdef')",
        "byte_count": "bigint(length(bytes))",
    }
    return flatten(
        evaluate_once(records_with_value, "bytes", convert.to_binary(value)),
        "row_id",
        output_columns,
    )


def crm_schema_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Classify each property as 'known', 'unknown' (only in the data) or 'unused' (only in the catalogue)."""
    observed = (
        explode_properties(read_table(spark, landing, "crm_records"))
        .groupBy(*PROPERTY_KEY)
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(is_variant_null(value)) AS null_count"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )
    catalogued = read_table(spark, landing, "crm_properties").selectExpr(
        *PROPERTY_KEY, "true AS is_catalogued"
    )
    return observed.join(catalogued, PROPERTY_KEY, "full").selectExpr(
        *PROPERTY_KEY,
        "CASE WHEN row_count IS NULL THEN 'unused' WHEN is_catalogued THEN 'known' ELSE 'unknown' END AS status",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(null_count, 0) AS null_count",
        "first_fetched_at",
    )

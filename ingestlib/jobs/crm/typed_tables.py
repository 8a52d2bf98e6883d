"""Typed CRM tables whose schemas are discovered at run time from the property catalogue."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ingestlib.functions.sql import identifier, literal, named_struct
from ingestlib.jobs.crm.feeds import ASSOCIATIONS, read_live_objects, with_linked_ids
from ingestlib.operators.conform import (
    DOCUMENT,
    PARSED,
    VIOLATIONS,
    RecordSchema,
    json_key,
    parse_json,
    with_field,
)
from ingestlib.operators.reshape import flatten
from ingestlib.sinks.table import Table
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table
from ingestlib.workspace import (
    collect_bounded,
    cached,
    run_concurrently,
    create_small_df,
)

# Maps catalogue types to Spark types. All other types are stored as strings.
COLUMN_TYPES = {"number": LongType(), "bool": BooleanType()}
MAX_CATALOGUE_ROWS = 100_000

_PROFILE_SCHEMA = """object_type string, property_name string, column_type string, value_count bigint, bad_count bigint,
    true_count bigint, min_value bigint, max_value bigint"""


def schemas_from_catalogue(catalogue: DataFrame) -> dict[str, StructType]:
    """Build the properties schema for each object type in the catalogue, including custom ones."""
    rows = collect_bounded(
        catalogue.select("object_type", "property_name", "property_type"),
        MAX_CATALOGUE_ROWS,
        "properties",
    )
    schemas: dict[str, StructType] = defaultdict(StructType)
    for object_type, property_name, property_type in sorted(
        rows, key=lambda row: row[:2]
    ):
        column_type = COLUMN_TYPES.get((property_type or "").lower(), StringType())
        schemas[object_type] = with_field(
            schemas[object_type], property_name, column_type
        )
    return dict(schemas)


def parse_typed_objects(
    records: DataFrame, object_type: str, properties_schema: StructType
) -> DataFrame:
    """Parse records of one object type into association ID arrays, a typed ``properties`` struct and ``violations``.

    Properties missing from the schema are dropped, and values that fail conversion become NULL. If the
    schema is empty, all properties are kept in the string map ``raw_properties``.
    """
    objects = with_linked_ids(
        records.filter(col("object_type") == object_type),
        ASSOCIATIONS.get(object_type, ()),
    )
    schema = RecordSchema(properties_schema)
    if properties_schema:
        property_columns = {"properties": named_struct(schema.values(DOCUMENT))}
    else:
        property_columns = {"raw_properties": DOCUMENT.read_as("map<string, string>")}
    parsed = parse_json(objects, "properties").drop("properties", "associations")
    return flatten(
        parsed, "*", property_columns, {VIOLATIONS: schema.violations(DOCUMENT)}
    ).drop(PARSED)


def crm_discovered_schema_sync(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the live objects into one typed table per catalogued type, and profile each property.

    The tables are written to the ``crm_objects`` schema. Values that fail conversion are quarantined. The
    profile reports counts of valid, invalid and true values, and the min and max of numeric properties.
    """
    target_schema = resolve_warehouse(spark, warehouse).schema("crm_objects")
    schemas = schemas_from_catalogue(read_table(spark, landing, "crm_properties"))
    with cached(read_live_objects(spark, landing)) as objects:

        def load_and_profile(object_type: str) -> DataFrame:
            table = target_schema.table(object_type)
            _write_objects(
                table, parse_typed_objects(objects, object_type, schemas[object_type])
            )
            return _profile_properties(table, object_type, schemas[object_type])

        profiles = run_concurrently(spark, load_and_profile, schemas)
    return reduce(
        DataFrame.unionByName, profiles, create_small_df(spark, [], _PROFILE_SCHEMA)
    )


def _write_objects(table: Table, objects: DataFrame) -> None:
    with cached(
        objects.withColumnRenamed("record_id", "id").drop("object_type", "row_id")
    ) as df:
        table.quarantine.overwrite(df.select("id", inline(VIOLATIONS)))
        table.overwrite(df.drop(VIOLATIONS))


def _profile_properties(
    table: Table, object_type: str, properties_schema: StructType
) -> DataFrame:
    def build_profile_expr(field: StructField) -> str:
        value = f"properties.{identifier(field.name)}"
        numeric_value = value if field.dataType == LongType() else "bigint(NULL)"
        profile = {
            "object_type": literal(object_type),
            "property_name": literal(json_key(field)),
            "column_type": literal(field.dataType.simpleString()),
            "value_count": f"count({value})",
            "bad_count": f"count_if(field_name = {literal(field.name)})",
            "true_count": (
                f"count_if({value})" if field.dataType == BooleanType() else "0L"
            ),
            "min_value": f"min({numeric_value})",
            "max_value": f"max({numeric_value})",
        }
        return named_struct(profile)

    df = (
        table.read()
        .select("properties")
        .unionByName(table.quarantine.read().select("field_name"), True)
    )
    return df.selectExpr(
        f"array({', '.join(map(build_profile_expr, properties_schema))}) AS profiles"
    ).select(inline("profiles"))

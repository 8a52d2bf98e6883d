"""Reconcile contacts written to the CRM against the ingested records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, least

from ingestlib.functions.convert import only_string
from ingestlib.functions.sql import named_struct
from ingestlib.jobs.crm.feeds import upserts
from ingestlib.operators.conform import DOCUMENT, PARSED, parse_json
from ingestlib.operators.cursors import with_high_watermark
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import RunningAggregate, as_of_join
from ingestlib.operators.quality import find_missing_rows
from ingestlib.sources.landing import read_table
from ingestlib.workspace import materialize

# Maps each written column to its field path in an ingested contact.
CONTACT_COLUMNS = {
    name: f"properties.{name}"
    for name in ("email", "firstname", "lastname", "phone", "jobtitle", "company")
}


def reconcile_contact_writes(
    spark: SparkSession, landing: str, *, columns: Mapping[str, str] = CONTACT_COLUMNS
) -> DataFrame:
    """Return the writes that do not match any ingested contact version on the mapped ``columns``.

    The reason is 'differs' if a contact with the same email exists, otherwise 'absent'.
    """
    contacts = _parse_string_properties(
        _read_contacts(spark, landing), [*columns.values(), CONTACT_COLUMNS["email"]]
    )
    unmatched_writes = find_missing_rows(
        read_table(spark, landing, "contact_writes"),
        contacts.filter("is_comparable"),
        columns,
    )
    emails = (
        contacts.selectExpr("properties.email", "true AS is_known")
        .filter("email IS NOT NULL")
        .distinct()
    )
    reason = "if(is_known, 'differs', 'absent') AS reason"
    return lookup_join(unmatched_writes, emails, ["email"]).selectExpr(
        "write_id", "written_at", "email", reason
    )


def increment_after_write(spark: SparkSession, landing: str) -> DataFrame:
    """Check whether each written contact appears in the next incremental read from the cursor saved before the write.

    The cursor is monotonic, so a row is in the incremental read for every write made up to a deadline: the
    earlier of its own fetch time and that of the first newer row, which advances the cursor past it. An as-of
    join then finds the earliest matching row whose deadline is at or after the write, avoiding a many-to-many join.
    """
    contacts = _read_contacts(spark, landing).filter("updated_at IS NOT NULL")
    writes = read_table(spark, landing, "contact_writes").withColumn(
        "content", array(*CONTACT_COLUMNS)
    )
    comparable_contacts = (
        _parse_string_properties(contacts, CONTACT_COLUMNS.values())
        .filter("is_comparable")
        .select(
            "fetched_at",
            "updated_at",
            array(*CONTACT_COLUMNS.values()).alias("content"),
        )
    )
    matches, _ = materialize(
        lookup_join(
            comparable_contacts,
            writes.select("content").distinct(),
            ["content"],
            "semi",
        )
    )

    first_newer_fetch = RunningAggregate("min", "fetched_at", "after")
    matches_with_newer_fetch = as_of_join(
        matches,
        contacts,
        probe_time="updated_at",
        fact_time="updated_at",
        name="overtaken_at",
        running=first_newer_fetch,
    )
    writes_with_first_fetch = as_of_join(
        writes.select("write_id", "written_at", "content"),
        matches_with_newer_fetch.withColumn(
            "deadline", least("fetched_at", "overtaken_at")
        ),
        keys=["content"],
        probe_time="written_at",
        fact_time="deadline",
        name="first_fetched_at",
        running=RunningAggregate("min", "fetched_at", "from"),
    )
    cursors = with_high_watermark(
        writes.select("write_id", "written_at"),
        "written_at",
        contacts,
        "updated_at",
        "cursor_at",
    )
    return cursors.join(writes_with_first_fetch, "write_id").selectExpr(
        "write_id",
        "cursor_at",
        "first_fetched_at IS NOT NULL AS is_returned",
        "first_fetched_at",
    )


def _read_contacts(spark: SparkSession, landing: str) -> DataFrame:
    return upserts(
        read_table(spark, landing, "crm_records").filter("object_type = 'contacts'")
    )


def _parse_string_properties(contacts: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Parse ``properties`` into a struct with one string field per ``properties.*`` path in ``paths``.

    Contacts whose properties are not a valid JSON object are dropped. A non-string value, such as a number
    or array, can never match a written value, so it sets ``is_comparable`` to false.
    """
    names = [
        path.removeprefix("properties.")
        for path in paths
        if path.startswith("properties.")
    ]
    struct_expr = named_struct({name: only_string(DOCUMENT[name]) for name in names})
    comparable_expr = " AND ".join(
        f"({DOCUMENT[name].is_string} OR NOT {DOCUMENT[name].is_present})"
        for name in names
    )
    parsed = parse_json(contacts, "properties").filter(DOCUMENT.is_object)
    return parsed.withColumns(
        {"properties": expr(struct_expr), "is_comparable": expr(comparable_expr)}
    ).drop(PARSED)

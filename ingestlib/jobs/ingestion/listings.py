"""Build the initial request for each listing that a pull should fetch.

Each function takes a DataFrame with ``account`` and ``base_url`` columns and returns one listing per row
and table. ``parent_number`` distinguishes listings that share an account and resource.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from ingestlib.functions.sql import literal
from ingestlib.functions.text import split_options, render_template
from ingestlib.jobs.crm.feeds import ASSOCIATIONS
from ingestlib.jobs.ingestion.catalogue import CRM_TABLES, PAGED_TABLES, PagedTable
from ingestlib.operators.cursors import CHUNK_DAYS, FIRST_SYNC_DAYS, PAGE_SIZE
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.reshape import flatten, split_account
from ingestlib.workspace import create_small_df

# The catalogue's paged tables, plus the endpoints whose responses ``answers`` converts to landing tables.
LISTED_TABLES = (
    *PAGED_TABLES,
    PagedTable("desk", "tickets", "incremental/tickets.json"),
    PagedTable(
        "desk", "ticket_events", "incremental/ticket_events.json?include=comment_events"
    ),
    PagedTable(
        "people",
        "cohort_members",
        "query/engage?where=properties%5B%22$cohort%22%5D==%22{parent_number}%22",
    ),
)

# For ``next_cursors``: the listed resources that support incremental sync, grouped by cursor type.
CURSOR_KINDS = {
    "updated_with_lookback": ("issues", "pulls", "comments"),
    "authored": ("commits",),
    "created": tuple(
        table.resource for table in PAGED_TABLES if table.cursor == "created"
    ),
    "updated_seconds": ("users", "organizations", "tickets", "ticket_events"),
    "last_page": ("articles", "topics", "brands", "groups"),
}

_PAGE_SIZE_PARAMETERS = {"payments": "limit", "people": "page_size"}


def build_table_listings(
    accounts: DataFrame,
    cursors: DataFrame | None = None,
    tables: Sequence[PagedTable] = LISTED_TABLES,
) -> DataFrame:
    """Build a listing per table of each account's ``source_name``, resuming from its ``next_cursors`` cursor.

    A row with a ``parent_number`` (a pull request or cohort) yields listings for that parent's child tables instead.
    """
    templates = [
        (table.source_name, table.resource, *_build_url_template(table))
        for table in tables
    ]
    columns = "source_name string, resource string, template string, resume_with string, start string"
    if "parent_number" not in accounts.columns:
        accounts = accounts.withColumn("parent_number", expr("bigint(NULL)"))
    listings = (
        accounts.join(
            create_small_df(accounts.sparkSession, templates, columns), "source_name"
        )
        .filter("contains(template, '{parent_number}') = (parent_number IS NOT NULL)")
        .withColumns(split_account())
        .withColumn(
            "url",
            render_template(
                "template", ["base_url", "account", "repository_owner", "parent_number"]
            ),
        )
    )
    if cursors is not None:
        joined = lookup_join(
            listings,
            cursors.select("resource", "account", "next_cursor"),
            ["resource", "account"],
        )
        listings = joined.withColumn("start", coalesce("next_cursor", "start"))
    return _build_listings(
        listings,
        next_url="concat_ws('&', url, concat(url_encode(resume_with), '=', url_encode(start)))",
        next_body="if(source_name = 'people', '', NULL)",
        next_page_no="if(resume_with <=> 'page', bigint(start), 1L)",
    )


def build_crm_listings(
    accounts: DataFrame, properties: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build listings for each object type's ``properties``, including archived objects for types that track deletes."""
    request_params = [
        (
            object_type,
            archived,
            ",".join(property_names),
            ",".join(ASSOCIATIONS.get(object_type, ())) or None,
        )
        for object_type, property_names in properties.items()
        for archived in (False, True)
        if not archived or CRM_TABLES.get(object_type) == "cdc_with_deletes"
    ]
    params_df = create_small_df(
        accounts.sparkSession,
        request_params,
        "resource string, archived boolean, names string, linked string",
    )
    query = _query(
        limit=str(PAGE_SIZE),
        archived="archived",
        properties="names",
        associations="linked",
    )
    return _build_listings(
        accounts.join(params_df.withColumn("source_name", lit("crm")), "source_name"),
        parent_number="bigint(archived)",
        next_url=f"concat(base_url, '/crm/v3/objects/', url_encode(resource), {query})",
    )


def build_export_listings(projects: DataFrame, today: str) -> DataFrame:
    """Build one event export per date chunk, from each ``project_id``'s nullable ``resume_date`` through ``today``."""
    end_date = f"DATE {literal(today)}"
    start_date = f"least(coalesce(resume_date, date_sub({end_date}, {FIRST_SYNC_DAYS})), {end_date})"
    chunks = projects.selectExpr(
        "*",
        f"explode(sequence({start_date}, {end_date}, INTERVAL {CHUNK_DAYS} DAYS)) AS day",
    )
    query = _query(
        project_id="project_id",
        from_date="day",
        to_date=f"least(date_add(day, {CHUNK_DAYS - 1}), {end_date})",
    )
    key_exprs = {
        "source_name": "'export'",
        "resource": "'events'",
        "parent_number": "bigint(unix_date(day))",
    }
    return _build_listings(
        chunks, **key_exprs, next_url=f"concat(base_url, '/export', {query})"
    )


def build_place_listings(searches: DataFrame) -> DataFrame:
    """Build one search request per row of ``place_searches``. To search near an address, geocode it first."""
    text_body = """named_struct('textQuery', text_query, 'includedType', included_type, 'minRating', min_rating,
        'openNow', open_now, 'maxResultCount', max_result_count)"""
    circle = "named_struct('circle', named_struct('center', struct(latitude, longitude), 'radius', radius))"
    nearby_body = f"""named_struct('locationRestriction', {circle}, 'includedTypes', included_types,
        'excludedTypes', excluded_types, 'rankPreference', upper(rank_preference),
        'maxResultCount', max_result_count)"""
    return _build_listings(
        searches.withColumns(
            {name: split_options(name) for name in ("included_types", "excluded_types")}
        ),
        **{
            "source_name": "'maps'",
            "resource": "'places'",
            "parent_number": "search_id",
        },
        next_url="concat(base_url, '/places:', nvl2(text_query, 'searchText', 'searchNearby'))",
        next_body=f"nvl2(text_query, to_json({text_body}), to_json({nearby_body}))",
    )


def build_geocode_listings(addresses: DataFrame) -> DataFrame:
    """Build one geocoding request per distinct ``address``."""
    return _build_maps_listings(
        addresses, "geocoder", "geocode", _query(address="address")
    )


def build_route_listings(matrices: DataFrame) -> DataFrame:
    """Build one distance matrix request per distinct ``origins``, ``destinations`` and ``travel_mode`` combination."""
    location_params = {
        name: f"array_join({name}, '|')" for name in ("origins", "destinations")
    }
    return _build_maps_listings(
        matrices,
        "distance_matrix",
        "distancematrix",
        _query(**location_params, mode="travel_mode"),
    )


def _build_maps_listings(
    rows: DataFrame, resource: str, path: str, query: str
) -> DataFrame:
    key_exprs = {
        "source_name": "'maps'",
        "resource": literal(resource),
        "parent_number": f"xxhash64({query})",
    }
    return _build_listings(
        rows, **key_exprs, next_url=f"concat(base_url, '/{path}/json', {query})"
    ).distinct()


def _build_listings(rows: DataFrame, **columns: str) -> DataFrame:
    key_exprs = {
        name: name for name in ("source_name", "resource", "account", "parent_number")
    }
    return flatten(
        rows,
        {
            **key_exprs,
            "next_url": None,
            "next_body": "string(NULL)",
            "next_page_no": "1L",
            **columns,
        },
    )


def _query(**parameters: str) -> str:
    """Return SQL that builds a URL query string from SQL expressions, omitting NULL values."""
    pairs = (
        f"concat('{name}=', url_encode(string({value})))"
        for name, value in parameters.items()
    )
    return f"concat('?', concat_ws('&', {', '.join(pairs)}))"


def _build_url_template(table: PagedTable) -> tuple[str, str | None, str | None]:
    """Return a table's first-page URL template, cursor parameter name and initial cursor value."""
    page_size = (
        f"{_PAGE_SIZE_PARAMETERS.get(table.source_name, 'per_page')}={PAGE_SIZE}"
    )
    template = (
        f"{{base_url}}/{table.path}{'&' if '?' in table.path else '?'}{page_size}"
    )
    if table.source_name == "desk":
        return (
            (template, "start_time", "0")
            if table.path.startswith("incremental/")
            else (template, "page", "1")
        )
    return (
        template,
        {"code": "since", "payments": "created[gte]"}.get(table.source_name),
        None,
    )

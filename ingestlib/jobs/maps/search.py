"""Run all configured searches in batch against the current places and geocoder responses."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    upper,
)
from pyspark.sql.types import StructType

from ingestlib.functions.geo import has_valid_coordinates
from ingestlib.functions.text import normalize_text, split_options, words
from ingestlib.jobs.maps.raw import (
    GEOCODE_LOCATION,
    PLACE_LOCATION,
    current_places,
    geocodes,
)
from ingestlib.operators import search
from ingestlib.operators.changes import deduplicate_by_key
from ingestlib.operators.joins import lookup_join
from ingestlib.operators.ordered import top_n_per_key
from ingestlib.operators.rejects import (
    REJECT_REASON,
    accepted,
    flag_rejects,
    get_rejected_rows,
)
from ingestlib.operators.spatial import top_k_within_radius
from ingestlib.plans import matrix
from ingestlib.sinks.warehouse import Warehouse, resolve_warehouse
from ingestlib.sources.landing import read_table
from ingestlib.sources.schemas import LANDING_SCHEMAS
from ingestlib.workspace import cached, materialize

# Each search returns up to three pages of at most twenty places.
PAGES, MAX_PAGE_SIZE = 3, 20
RESULT_LIMIT = f"{PAGES} * if(max_result_count BETWEEN 1 AND {MAX_PAGE_SIZE}, max_result_count, {MAX_PAGE_SIZE})"

SEARCH_OPTIONS = """location_address latitude longitude radius included_types excluded_types rank_preference text_query
    included_type min_rating open_now max_result_count""".split()

NEARBY_ERROR_CONDITIONS = {
    "address_and_coordinates": "location_address IS NOT NULL AND coalesce(latitude, longitude) IS NOT NULL",
    "no_location": "location_address IS NULL AND (latitude IS NULL OR longitude IS NULL)",
    "no_radius": "radius IS NULL",
}
TEXT_ERROR_CONDITIONS = {
    "text_and_nearby_options": "text_query IS NOT NULL AND radius IS NOT NULL"
}
TEXT_FILTERS = """
    (included_type IS NULL OR array_contains(types, included_type))
    AND (min_rating IS NULL OR (rating >= min_rating AND NOT isnan(rating)))
    AND (NOT open_only OR is_open)"""


def nearby_places(spark: SparkSession, landing: str, searches: DataFrame) -> DataFrame:
    """Return each radius search's top places by distance or popularity, with ``result_rank`` and ``distance_m``."""
    queries = searches.select(
        "search_id",
        "latitude",
        "longitude",
        "radius",
        split_options("included_types").alias("included"),
        split_options("excluded_types").alias("excluded"),
        F.expr("upper(rank_preference) <=> 'DISTANCE' AS by_distance"),
        F.expr(f"{RESULT_LIMIT} AS result_limit"),
    )
    types_expr = (
        "sort_array(array_distinct(array_compact(coalesce(types, array())))) AS types"
    )
    matches = top_k_within_radius(
        queries,
        current_places(
            spark, landing, *PLACE_LOCATION, "user_rating_count", types_expr
        ),
        probe_id="search_id",
        point_id="place_id",
        radius_m=col("radius"),
        most=PAGES * MAX_PAGE_SIZE,
        count=col("result_limit"),
        priority=F.expr("struct(user_rating_count IS NULL, ~user_rating_count)"),
        by_distance=col("by_distance"),
        kind="types",
        accepts=F.expr(
            "(size(included) = 0 OR arrays_overlap(types, included)) AND NOT arrays_overlap(types, excluded)"
        ),
    )
    return matches.selectExpr(
        "search_id", "place_id", "rank AS result_rank", "distance_m"
    )


def with_search_centres(
    spark: SparkSession, landing: str, searches: DataFrame
) -> DataFrame:
    """Add each search's geocoding ``outcome`` and, if 'found', the first result's place ID and coordinates."""
    responses = read_table(spark, landing, "geocode_responses").filter(
        "status IN ('OK', 'ZERO_RESULTS')"
    )
    top_hits = responses.select(
        normalize_text("address").alias("asked"), "request_id", "status", "results"
    ).selectExpr(
        "asked",
        "request_id",
        "status = 'OK' AND size(results.place_id) > 0 AS has_results",
        "get(results.place_id, 0) AS place_id",
        "get(results.geometry.location, 0) AS location",
    )
    latest_hits = deduplicate_by_key(
        top_hits.filter("asked IS NOT NULL"), ["asked"], ["request_id"]
    )
    outcome_expr = """CASE WHEN request_id IS NULL THEN 'not_asked' WHEN NOT has_results <=> true THEN 'no_results'
        WHEN location.lat IS NULL OR location.lng IS NULL THEN 'no_coordinates' ELSE 'found' END"""
    centre_cols = {
        "place_id": "place_id",
        "latitude": "location.lat",
        "longitude": "location.lng",
    }
    return (
        lookup_join(
            searches.withColumn("asked", normalize_text("location_address")),
            latest_hits,
            ["asked"],
        )
        .withColumn("outcome", F.expr(outcome_expr))
        .withColumns(
            {
                name: F.expr(f"if(outcome = 'found', {value}, NULL)")
                for name, value in centre_cols.items()
            }
        )
        .drop("asked", "request_id", "has_results", "location")
    )


def places_nearby_search(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write coordinate-based search results to ``nearby_results`` and quarantine invalid searches."""
    table = resolve_warehouse(spark, warehouse).table("nearby_results")
    searches = read_table(spark, landing, "place_searches").filter(
        "text_query IS NULL OR radius IS NOT NULL"
    )
    validated = flag_rejects(searches, TEXT_ERROR_CONDITIONS | NEARBY_ERROR_CONDITIONS)
    table.quarantine.overwrite(get_rejected_rows(validated))
    table.overwrite(
        nearby_places(
            spark, landing, accepted(validated).filter("location_address IS NULL")
        )
    )
    return table.read()


def places_text_search(
    spark: SparkSession, landing: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write text search results to ``text_results`` and quarantine invalid searches."""
    table = resolve_warehouse(spark, warehouse).table("text_results")
    validated = flag_rejects(
        read_table(spark, landing, "place_searches").filter("text_query IS NOT NULL"),
        TEXT_ERROR_CONDITIONS,
    )
    table.quarantine.overwrite(get_rejected_rows(validated))
    table.overwrite(find_matching_places(spark, landing, accepted(validated)))
    return table.read()


def find_matching_places(
    spark: SparkSession, landing: str, searches: DataFrame
) -> DataFrame:
    """Return each text search's top places matching all terms and filters, with ``score`` and ``result_rank``.

    Searches with identical terms and filters are evaluated only once.
    """
    query_key = ["terms", "included_type", "min_rating", "open_only"]
    searches = searches.withColumns(
        {
            "terms": sort_array(array_distinct(words("text_query"))),
            "open_only": F.expr("open_now <=> true"),
        }
    )
    attribute_cols = (
        "types",
        "rating",
        "current_opening_hours.open_now AS is_open",
        "user_rating_count",
    )
    documents = current_places(
        spark,
        landing,
        "concat_ws(' ', display_name.text, formatted_address, types) AS text",
        *attribute_cols,
    )
    places = documents.withColumn("words", words("text")).drop("text")
    matches = search.match_all_words(
        searches.select(query_key).distinct(), places
    ).filter(TEXT_FILTERS)
    order_by = [desc("score"), desc("user_rating_count"), "place_id"]
    top_matches = top_n_per_key(
        matches, query_key, order_by, PAGES * MAX_PAGE_SIZE, "result_rank"
    )
    results = lookup_join(searches, top_matches, query_key, "inner").filter(
        f"result_rank <= {RESULT_LIMIT}"
    )
    return results.select("search_id", "place_id", "score", "result_rank")


def searched_places(spark: SparkSession, landing: str, sets: DataFrame) -> DataFrame:
    """Run each row of ``SEARCH_OPTIONS`` in ``sets`` and return full place records, deduplicated per ``destination``.

    Raises ValueError if any row's options have the wrong type, are incomplete or conflict with each other.
    """
    schema = StructType.fromDDL(LANDING_SCHEMAS["place_searches"])
    options = sets.withColumns(
        {name: lit(None) for name in SEARCH_OPTIONS if name not in sets.columns}
    )
    cast_cols = {
        name: col(name).try_cast(schema[name].dataType) for name in SEARCH_OPTIONS
    }
    cast_errors = {
        f"invalid_{name}": value.isNull() & isnotnull(name)
        for name, value in cast_cols.items()
    }
    option_errors = TEXT_ERROR_CONDITIONS | {
        name: f"text_query IS NULL AND {expr}"
        for name, expr in NEARBY_ERROR_CONDITIONS.items()
    }
    validated = flag_rejects(
        flag_rejects(options, cast_errors).withColumns(cast_cols), option_errors
    )
    with_ids = validated.withColumn("search_id", monotonically_increasing_id())
    searches, (reject_reason, text_count) = materialize(
        with_ids, struct(F.min(REJECT_REASON), count("text_query"))
    )
    if reject_reason:
        raise ValueError(f"A search for places is faulty: {reject_reason}.")

    radius_searches = searches.filter("text_query IS NULL")
    geocoded = with_search_centres(
        spark, landing, radius_searches.filter("location_address IS NOT NULL")
    ).select(searches.columns)
    nearby_hits = nearby_places(
        spark,
        landing,
        geocoded.union(radius_searches.filter("location_address IS NULL")),
    )
    # With no text searches, the literal predicate lets Spark prune the word index over all places from the plan.
    text_hits = find_matching_places(
        spark, landing, searches.filter(isnotnull("text_query") & lit(text_count > 0))
    )
    results = nearby_hits.unionByName(text_hits, allowMissingColumns=True).join(
        searches, "search_id"
    )
    destination_places = results.select("destination", "place_id").distinct()
    return lookup_join(
        destination_places, current_places(spark, landing), ["place_id"], "inner"
    )


def get_address_searches(searches: DataFrame) -> DataFrame:
    """Return address-based radius searches, each with a ``destination`` rendered from its table template."""
    fallback = F.expr("concat('places_', search_id)")
    destination = matrix.destination_name(
        col("table_template"), ["location_address", "included_types"], fallback
    )
    with_address = searches.filter(
        "location_address IS NOT NULL AND radius IS NOT NULL"
    )
    return with_address.filter(
        "latitude IS NULL AND longitude IS NULL AND text_query IS NULL"
    ).select("*", destination)


def search_center_lookup(spark: SparkSession, landing: str) -> DataFrame:
    """Resolve each search's address from the latest geocoder response, reporting any failure reason in ``outcome``."""
    searches = read_table(spark, landing, "place_searches").filter(
        "location_address IS NOT NULL"
    )
    return with_search_centres(spark, landing, searches).select(
        "search_id", "outcome", "place_id", "latitude", "longitude"
    )


def places_matrix_fan_out(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | None = None,
    *,
    searches: DataFrame | None = None,
    common: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a matrix of address-based searches and write one ``nearby_places`` destination per rendered name.

    ``searches`` defaults to the ``place_searches`` landing table and has the same columns.
    ``common`` provides defaults for unset options. Searches whose address cannot be
    geocoded are written to ``unlocated_searches``.
    """
    warehouse = resolve_warehouse(spark, warehouse)
    configured_searches = (
        read_table(spark, landing, "place_searches") if searches is None else searches
    )
    address_searches = get_address_searches(
        matrix.with_common_options(configured_searches, common or {})
    )
    destinations = matrix.BucketedDestinations(warehouse, "nearby_places")
    with cached(with_search_centres(spark, landing, address_searches)) as geocoded:
        warehouse.replace("unlocated_searches", geocoded.filter("outcome <> 'found'"))
        destination_places = (
            nearby_places(spark, landing, geocoded)
            .join(geocoded.select("search_id", "destination"), "search_id")
            .groupBy("destination", "place_id")
            .agg(
                F.expr("count(*) AS search_count"),
                F.min("result_rank").alias("best_rank"),
            )
        )
        details = current_places(
            spark,
            landing,
            "display_name.text AS name",
            "formatted_address",
            *PLACE_LOCATION,
            "rating",
        )
        destinations.replace(
            geocoded, lookup_join(destination_places, details, ["place_id"], "inner")
        )
    return destinations.read_all().select(
        "destination", "place_id", "search_count", "best_rank"
    )


def free_text_geocode(spark: SparkSession, landing: str) -> DataFrame:
    """Fuzzy-match each search's address, which may be incomplete or misspelled, to a known location."""
    searches = read_table(spark, landing, "place_searches").filter(
        "location_address IS NOT NULL"
    )
    return with_best_location(
        spark,
        landing,
        searches.select("search_id", "location_address"),
        "location_address",
    )


def typed_addresses_geocode(spark: SparkSession, landing: str) -> DataFrame:
    """Fuzzy-match user-entered addresses, which may contain typos and extra words, to known locations."""
    return with_best_location(
        spark, landing, read_table(spark, landing, "address_queries"), "address"
    )


def with_best_location(
    spark: SparkSession, landing: str, df: DataFrame, address_col: str
) -> DataFrame:
    """Add the geocoded location that best matches ``address_col``, along with its ``similarity``.

    Tokens are first spell-corrected against the vocabulary of known addresses. Candidates are ranked by most
    shared tokens, then greatest total length of shared tokens, then fewest other tokens. ``similarity`` is the
    Jaccard similarity of the two token sets. Rows with no recognisable token are retained with NULLs.
    """
    geocoded = geocodes(spark, landing, "formatted_address", *GEOCODE_LOCATION).filter(
        has_valid_coordinates()
    )
    locations, _ = materialize(
        geocoded.withColumn("words", _tokenize_address("formatted_address"))
    )
    queries = df.withColumn("_asked", _tokenize_address(address_col))
    query_tokens = (
        queries.select("_asked").distinct().withColumn("word", explode("_asked"))
    )
    corrected, _ = materialize(
        lookup_join(
            query_tokens,
            search.suggest_corrections(
                query_tokens, search.document_frequencies(locations)
            ),
            ["word"],
            "inner",
        )
        .groupBy("_asked")
        .agg(F.expr("sort_array(collect_set(known)) AS terms"))
    )
    tie_breakers = [-length(array_join("shared", "")), size("words"), "place_id"]
    best_matches = search.match_best_overlap(
        corrected.select("terms").distinct(), locations, tie_breakers
    )
    location_cols = ("place_id", "formatted_address", "latitude", "longitude")
    similarity = F.expr(
        "array_size(shared) / (size(_asked) + size(words) - size(shared)) AS similarity"
    )
    return lookup_join(
        lookup_join(queries, corrected, ["_asked"]), best_matches, ["terms"]
    ).select(*df.columns, *location_cols, similarity)


def _tokenize_address(column: str) -> Column:
    """Return sorted, distinct address tokens. Uppercasing first makes a sharp s (ß) match "ss"."""
    return sort_array(array_distinct(words(upper(column))))

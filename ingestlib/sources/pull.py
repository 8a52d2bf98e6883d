"""Fetch paginated API listings in parallel and write every response to the ``api_pages`` landing table.

A *listing* is one paginated read of one resource for one account. Its pages are fetched sequentially,
but listings are distributed across the cluster. Fetching runs in *waves* of a bounded number of pages.
Each wave is written before the next starts, so losing an executor repeats at most one wave of its listings.

Each stored page includes the request for the next page. No other checkpoint state is needed: pulling
the same listings again resumes where they stopped.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ingestlib.operators.changes import deduplicate_by_key
from ingestlib.operators.joins import lookup_join
from ingestlib.sources.landing import is_landed, table_path
from ingestlib.sources.schemas import LANDING_SCHEMAS
from ingestlib.sources.web_service import ServiceConfig, walk
from ingestlib.workspace import (
    materialize,
    register_modules_by_value,
    repartition_for_parallelism,
    task_count,
)

PAGES_PER_WAVE = 50
LISTING_KEY = ("source_name", "resource", "account", "parent_number", "sync_id")
NEXT_REQUEST = ("next_url", "next_body", "next_page_no")

_FETCHED_PAGE_SCHEMA = f"{LANDING_SCHEMAS['api_pages']}, is_readable boolean, next_url string, next_body string, next_page_no bigint"
_PAGES_PER_ARROW_BATCH = 100


def fetch_wave(
    requests: DataFrame,
    services: Mapping[str, ServiceConfig],
    max_pages: int = PAGES_PER_WAVE,
) -> DataFrame:
    """Fetch up to ``max_pages`` more pages per listing, returning one row per HTTP attempt.

    ``page_id`` is unique within the wave. An account's listings are salted across as many tasks as the
    service allows connections, and each task is throttled to its share of the rate limit.
    """
    spark = requests.sparkSession
    register_modules_by_value(
        walk,
        *(
            function
            for service in services.values()
            for function in (service.paging, service.send)
        ),
    )
    schema = to_arrow_schema(StructType.fromDDL(_FETCHED_PAGE_SCHEMA))

    def iter_attempts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        next_request_times = defaultdict(dict)
        for listing in (row for batch in batches for row in batch.to_pylist()):
            for attempt in walk(
                services[listing["source_name"]],
                listing,
                max_pages,
                next_request_times[listing["source_name"]],
            ):
                yield {
                    **listing,
                    "fetched_at": time.time_ns() // 1000,
                    "page_no": attempt.page_no,
                    "request_url": attempt.request.url,
                    "http_status": attempt.response.status,
                    "link_header": attempt.response.link_header,
                    "body": attempt.response.body,
                    "is_readable": attempt.is_readable,
                    "next_url": attempt.following and attempt.following.url,
                    "next_body": attempt.following and attempt.following.body,
                    "next_page_no": attempt.page_no + attempt.is_readable,
                }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempts = iter_attempts(batches)
        while chunk := list(islice(attempts, _PAGES_PER_ARROW_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    connection_limits = create_map(
        *(
            lit(item)
            for name, service in services.items()
            for item in (name, service.connections)
        )
    )
    salt = pmod(xxhash64(*LISTING_KEY), connection_limits[col("source_name")])
    pages_df = repartition_for_parallelism(
        requests, "source_name", "account", salt
    ).mapInArrow(fetch_partition, _FETCHED_PAGE_SCHEMA)
    page_id_expr = f"pmod(monotonically_increasing_id(), shiftleft(1L, 33)) * {task_count(spark)} + spark_partition_id()"
    return pages_df.withColumn("page_id", expr(page_id_expr))


def pull(
    listings: DataFrame, landing: str, fetch: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Paginate through the listings using ``fetch``, a configured ``fetch_wave``, and return a summary of each.

    ``listings`` holds the ``LISTING_KEY`` columns and the initial ``NEXT_REQUEST``. If a page keeps
    failing, its listing stops there with ``is_complete`` false while the other listings continue.
    """
    spark = listings.sparkSession
    path = table_path(landing, "api_pages")
    requests = listings.select(*LISTING_KEY, *NEXT_REQUEST)
    first_id = 1

    def read_landed_pages() -> DataFrame:
        return lookup_join(
            spark.read.schema(_FETCHED_PAGE_SCHEMA).parquet(path),
            listings,
            LISTING_KEY,
            "semi",
        )

    if is_landed(spark, landing, "api_pages"):
        first_id += (
            spark.read.schema(_FETCHED_PAGE_SCHEMA)
            .parquet(path)
            .agg(F.max("page_id"))
            .first()[0]
            or 0
        )
        progress = requests.unionByName(
            read_landed_pages().where("is_readable"), allowMissingColumns=True
        )
        requests = _next_requests(
            deduplicate_by_key(progress, LISTING_KEY, ["page_id"])
        )
    while True:
        pages_df = fetch(requests).withColumn("page_id", col("page_id") + first_id)
        wave_df, last_id = materialize(pages_df, F.max("page_id"))
        wave_df.write.parquet(path, mode="append")
        requests = _next_requests(
            deduplicate_by_key(wave_df, LISTING_KEY, ["page_id"]).where("is_readable")
        )
        if requests.isEmpty():
            break
        first_id = last_id + 1
    return (
        read_landed_pages()
        .groupBy(*LISTING_KEY)
        .agg(
            expr("count_if(is_readable) AS page_count"),
            expr("count_if(NOT is_readable) AS failed_calls"),
            expr("bool_or(is_readable AND next_url IS NULL) AS is_complete"),
        )
    )


def _next_requests(last_pages: DataFrame) -> DataFrame:
    return last_pages.where("next_url IS NOT NULL").select(*LISTING_KEY, *NEXT_REQUEST)

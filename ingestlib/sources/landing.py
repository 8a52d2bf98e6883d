"""Batch and streaming reads from the landing zone.

A landing table is stored at ``<landing>/<name>.parquet``, as either an append-only directory of Parquet
files or a single immutable file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestlib.files import FileStore
from ingestlib.sources.schemas import LANDING_SCHEMAS
from ingestlib.workspace import create_small_df, task_count

BATCH_BYTES_SETTING = "spark.ingestlib.maxBytesPerBatch"
BATCH_BYTES_PER_TASK = 128 * 2**20


def table_path(landing: str, name: str) -> str:
    """Return the path of a landing table."""
    return f"{landing.rstrip('/')}/{name}.parquet"


def is_landed(spark: SparkSession, landing: str, name: str) -> bool:
    """Return whether the table exists in the landing zone."""
    return FileStore(spark, landing).exists(f"{name}.parquet")


def read_table(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(LANDING_SCHEMAS[name])
        if name in LANDING_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(landing, name))


def read_if_landed(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Read a landing table with a declared schema, returning an empty DataFrame if it does not exist yet."""
    if is_landed(spark, landing, name):
        return read_table(spark, landing, name)
    return create_small_df(spark, [], LANDING_SCHEMAS[name])


def stream_table(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Read a landing table as a stream, oldest files first.

    ``spark.ingestlib.maxBytesPerBatch`` sets the micro-batch size, which defaults to one file split per task.
    """
    batch_bytes = spark.conf.get(
        BATCH_BYTES_SETTING, None
    ) or BATCH_BYTES_PER_TASK * task_count(spark)
    reader = spark.readStream.schema(
        LANDING_SCHEMAS.get(name) or read_table(spark, landing, name).schema
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        table_path(landing, f"{{{name}}}")
    )

"""Shared storage and scheduling helpers for work that spans several Spark jobs."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ingestlib.files import FileStore

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session that lacks the setting gets a temporary folder. On a cluster the
    setting is required, because a folder on one machine is lost with that machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ingestlib-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary directory in shared storage for large intermediate results, deleted on context exit."""
    return FileStore(spark, shared_folder(spark)).scratch()


def materialize(
    rows: DataFrame, metric: Column | None = None, folder: str | None = None
) -> tuple[DataFrame, Any]:
    """Truncate the lineage of ``rows`` by writing them to a new ``folder``, by default in shared storage.

    Returns the materialized DataFrame and the value of the aggregate ``metric``, by default the row count.
    The result survives executor loss, and Spark plans downstream joins using its actual size.
    """
    spark = rows.sparkSession
    folder = folder or new_folder(spark, "step")
    observation = Observation()
    observed_df = rows.observe(
        observation, (expr("count(*)") if metric is None else metric).alias("measure")
    )
    observed_df.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder), observation.get["measure"]


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions or the default parallelism, whichever is greater."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_parallelism(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into ``task_count`` partitions before a compute-heavy step on a small input.

    Adaptive query execution sizes partitions by input bytes, so it would give such a step too few tasks.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small metadata result to the driver. Raises if it has more than ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"There are over {limit} {description}.")
    return collected


def register_modules_by_value(*definitions: Any) -> None:
    """Register the modules of these functions or classes for pickling by value, so executors need not install them."""
    for definition in definitions:
        cloudpickle.register_pickle_by_value(sys.modules[definition.__module__])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the Spark jobs for independent items in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few parameter or report rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Order-dependent operations that avoid sorting an entire table or key in a single task.

A regular window sends all rows of a key to one task. Here the ordering column is bucketed into
*segments*, such as one per minute. Windows are partitioned by key and segment, and the contribution
of earlier or later segments is carried over from one pre-aggregated row per segment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    expr,
    floor,
    get,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    log1p,
    minute,
    monotonically_increasing_id,
    pmod,
    shiftright,
    signum,
    struct,
    substring,
    unix_seconds,
)
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from ingestlib.functions.sql import identifier
from ingestlib.operators.joins import lookup_join
from ingestlib.workspace import materialize

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda left, right: coalesce(left + right, left, right),
    "min": least,
    "max": greatest,
}
_ISO_MINUTE_LENGTH = len("2025-01-31T09:30")
_ROW_BITS = 33


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the rows preceding or following the current row.

    'before' and 'after' exclude the current row; 'until' and 'from' include it. For a struct whose
    first field is the ordering column, the minimum 'after' is the next row (lead) and the maximum
    'before' is the previous row (lag).
    """

    aggregate: Literal["sum", "min", "max"]
    value: Column | str
    rows: Literal["before", "until", "after", "from"]


def range_bucket(df: DataFrame, path: str) -> Column:
    """Return a coarse bucket key that is monotonically non-decreasing in the column's value.

    Buckets span about a minute for timestamps, ISO strings and epoch values of any unit, and a range
    of 64 for small numbers. This limits both the values per segment and the segments per key.
    """
    value = col(path)
    match df.select(value).schema[0].dataType:
        case TimestampType():
            return floor(unix_seconds(value) / 60)
        case TimestampNTZType():
            return struct(value.cast("date"), hour(value), minute(value))
        case NumericType():
            number = value.cast("double")
            return floor(signum(number) * log1p(F.abs(number) / 2**32) * 2**26)
        case StringType():
            return substring(value, 1, _ISO_MINUTE_LENGTH)
    return value


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates over each key's rows. ``order_by`` must be unique within a key."""
    key_fields = [col(key).alias(f"key{index}") for index, key in enumerate(keys)]
    segmented_df = df.withColumn(
        "_group", struct(*key_fields, range_bucket(df, order_by).alias("segment"))
    )
    key_paths = [f"_group.key{index}" for index in range(len(keys))]

    total_cols = []
    carry_cols = []
    partial_cols = []
    result_cols = []
    for name, running in aggregates.items():
        agg_func = _AGGREGATES[running.aggregate]
        descending = running.rows in ("after", "from")
        inclusive = running.rows in ("until", "from")
        across_segments = _preceding_window(
            key_paths, "_group.segment", descending, inclusive=False
        )
        within_segment = _preceding_window(["_group"], order_by, descending, inclusive)
        total_cols.append(agg_func(running.value).alias(f"_total_{name}"))
        carry_cols.append(
            agg_func(f"_total_{name}").over(across_segments).alias(f"_carry_{name}")
        )
        partial_cols.append(
            agg_func(running.value).over(within_segment).alias(f"_inside_{name}")
        )
        result_cols.append(
            _MERGE_FUNCTIONS[running.aggregate](
                col(f"_inside_{name}"), col(f"_carry_{name}")
            ).alias(name)
        )

    carry_df = (
        segmented_df.groupBy("_group").agg(*total_cols).select("_group", *carry_cols)
    )
    passthrough_cols = [
        identifier(name) for name in df.columns if name not in aggregates
    ]
    return (
        segmented_df.select("*", *partial_cols)
        .join(carry_df, "_group", "left")
        .select(*passthrough_cols, *result_cols)
    )


def _preceding_window(
    partition_by: Sequence[str], order_by: str, descending: bool, inclusive: bool
) -> WindowSpec:
    # Sort descending to look ahead, because an UNBOUNDED FOLLOWING frame is O(n^2).
    window = Window.partitionBy(*partition_by).orderBy(
        desc(order_by) if descending else asc(order_by)
    )
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )


def as_of_join(
    probe_df: DataFrame,
    fact_df: DataFrame,
    *,
    probe_time: str,
    fact_time: str,
    name: str,
    running: RunningAggregate,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` to each probe row, aggregating the facts with the same key before or after its time.

    Probes and facts are unioned into one timeline, so the cost is that of sorting both and no
    probe-fact pairs are generated. Probe rows with a NULL time get NULL.
    """
    timeline_df = (
        fact_df.withColumn(
            "_value",
            col(running.value) if isinstance(running.value, str) else running.value,
        )
        .select(*keys, col(fact_time).alias("_time"), "_value")
        .unionByName(
            probe_df.select(*keys, col(probe_time).alias("_time")),
            allowMissingColumns=True,
        )
        .filter("_time IS NOT NULL")
        .groupBy(*keys, "_time")
        .agg(_AGGREGATES[running.aggregate]("_value").alias("_value"))
    )
    aggregated_df = with_running_aggregates(
        timeline_df, keys, "_time", {name: running._replace(value="_value")}
    )
    join_keys = {**{key: key for key in keys}, probe_time: "_time"}
    return lookup_join(probe_df, aggregated_df.select(*keys, "_time", name), join_keys)


def dense_ranks(
    df: DataFrame, column: str, name: str, descending: bool = False
) -> DataFrame:
    """Return the 1-based dense rank of each distinct value of a numeric column. NULL always ranks last.

    Join the result back with ``lookup_join``. Only distinct values are sorted, so ties add no sorting cost.
    """
    distinct_df = (
        df.select(column)
        .distinct()
        .withColumn("_merit", col(column) if descending else -col(column))
    )
    return with_running_aggregates(
        distinct_df, [], "_merit", {name: RunningAggregate("sum", lit(1), "from")}
    ).drop("_merit")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number following a total order, regardless of data skew.

    Rows are range-sorted and materialized once, which fixes each row's partition and its position
    within it. Only one count per partition is collected to the driver.
    """
    sorted_df, _ = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return sorted_df.withColumn(
        name, partition_offset + pmod("_place", 2**_ROW_BITS)
    ).drop("_place")


def with_row_number_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each key. A hot key can span multiple range partitions."""
    numbered_df = with_row_number(df, [*keys, *order_by], name)
    offsets_df = numbered_df.groupBy(*keys).agg(F.min(name).alias("_first"))
    return (
        lookup_join(numbered_df, offsets_df, keys, "inner")
        .withColumn(name, col(name) - col("_first") + 1)
        .drop("_first")
    )


def median_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact median of each key's non-NULL values in ``value_col``.

    A key's rows do not have to fit in a single task.
    """
    non_null_df = df.select(*keys, value_col).filter(isnotnull(value_col))
    numbered_df = with_row_number(non_null_df, [*keys, value_col], "_position")
    midpoints_df = numbered_df.groupBy(*keys).agg(
        expr("min(_position) + max(_position) AS _twice_centre")
    )
    middle_rows_df = lookup_join(numbered_df, midpoints_df, keys, "inner").filter(
        "abs(2 * _position - _twice_centre) <= 1"
    )
    return middle_rows_df.groupBy(*keys).agg(avg(value_col).alias(value_col))


def top(
    df: DataFrame, order_by: Sequence[Column | str], n: int, name: str
) -> DataFrame:
    """Return the top ``n`` rows with a 1-based row number. Each task emits at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).withColumn(name, row_number)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in column ``name`` if given.

    Spark pushes a constant limit on a row number into every map task (a partial WindowGroupLimit),
    so even a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn("_number", row_number).filter(f"_number <= {n}")
    return top_df.selectExpr(
        "* EXCEPT (_number)", *([f"bigint(_number) AS {name}"] if name else [])
    )

"""Fan one job out over a matrix of parameter sets.

The matrix is a DataFrame that is joined with the data, so even a million parameter sets need only
one pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from ingestlib.functions.text import null_if_empty, render_template
from ingestlib.sinks.table import Table
from ingestlib.sinks.warehouse import Warehouse
from ingestlib.sinks.writers import replace_groups
from ingestlib.sources.base import DESTINATION
from ingestlib.streaming.flows import load

ROWS_PER_DESTINATION_BUCKET = 100_000


def with_common_options(matrix_df: DataFrame, common: Mapping[str, Any]) -> DataFrame:
    """Apply the ``common`` options as defaults for every parameter set. Raises ValueError if the matrix is empty."""
    if matrix_df.isEmpty():
        raise ValueError("The parameter matrix is empty.")
    column_types = {column.name: column.dataType for column in matrix_df.schema}
    return matrix_df.withColumns(
        {
            name: (
                coalesce(name, lit(value).cast(column_types[name]))
                if name in column_types
                else lit(value)
            )
            for name, value in common.items()
        }
    )


def destination_name(
    template: Column, parameters: Sequence[str], fallback: Column | None = None
) -> Column:
    """Render the ``destination`` column from the template and parameters, using ``fallback`` if there is no template."""
    return coalesce(
        render_template(null_if_empty(template), parameters), lit(fallback)
    ).alias(DESTINATION)


class BucketedDestinations:
    """A collection of named destinations that can be overwritten and read independently.

    They share one hash-bucketed table, since a directory per destination would create millions of small files.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        rows_per_bucket = min(warehouse.rows_per_bucket, ROWS_PER_DESTINATION_BUCKET)
        self._table = Table(
            warehouse.spark, warehouse.table(name).path, rows_per_bucket
        )

    def replace(self, destinations_df: DataFrame, rows: DataFrame) -> None:
        """Overwrite the destinations in ``destinations_df`` with ``rows``. Any with no incoming rows are emptied."""
        load(rows, self._table, replace_groups(destinations_df.select(DESTINATION)))

    def read(self, name: str) -> DataFrame:
        """Read one destination, scanning only its bucket."""
        return self._table.read_key(name)

    def read_all(self) -> DataFrame:
        """Read all destinations, identified by the ``destination`` column."""
        return self._table.read()

"""Column expressions and joins shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from ingestlib.functions.sql import identifier

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
MOST_BROADCAST_KEYS = 250_000


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing NULL with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return a column as UTF-8 bytes aliased to ``text``, the input format that tasks expect."""
    return text_or_empty(column).cast("binary").alias("text")


def document_key() -> Column:
    """Build the non-null ``key`` that joins results to their source rows and distinguishes texts sharing an id."""
    return (
        struct(doc_id(), xxhash64(text_or_empty()).alias("text_hash"))
        .cast(KEY_TYPE)
        .alias("key")
    )


def carried(documents: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a ``carried`` struct to avoid name collisions."""
    return struct(
        *(
            identifier(name)
            for name in documents.columns
            if name.lower() not in excluded_cols
        )
    ).alias("carried")


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with the materialized table ``rejected`` on ``key``, preserving all columns.

    Texts are shuffled only if there are too many keys to broadcast.
    """
    keyed_docs = documents.select(document_key(), carried(documents))
    rejected_keys = rejected.select("key")
    rejected_keys = (
        broadcast(rejected_keys)
        if rejected_keys.count() <= MOST_BROADCAST_KEYS
        else rejected_keys
    )
    return keyed_docs.join(rejected_keys, "key", "left_anti").select("carried.*")

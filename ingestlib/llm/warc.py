"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, deduplicating identical payloads.

An archive folder contains ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each ``record_id``
and ``page_id`` to its ``bundle``, ``frame``, ``offset`` in the frame and ``length``. The index is committed
after the bundles, and readers open only the bundles it lists.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, row_number, when
from pyspark.sql.pandas.types import from_arrow_schema

from ingestlib.files import FileStore
from ingestlib.llm import task_files
from ingestlib.llm.arrays import rows_to_batches, split_batches
from ingestlib.llm.documents import text_bytes
from ingestlib.llm.seekable_zstd import FrameReader, FrameWriter
from ingestlib.operators.joins import lookup_join
from ingestlib.workspace import materialize, repartition_for_parallelism

FRAME_BYTES = 2**18
BUNDLE_BYTES = 2**30

# Defined by the WARC 1.1 standard.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_UNKNOWN_URL = "about:invalid"
_SLICE_BYTES = 4 * 2**20
_FRAMES_PER_READ = 16
_INDEX_FIELDS = pa.schema(
    {"record_id": pa.string(), "page_id": pa.int64(), "bundle": pa.string()}
    | {"frame": pa.int64(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_FIELDS = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
    }
    | {"refers_to": pa.string(), "payload_digest": pa.string(), "payload": pa.binary()}
)


def write_archive(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new ``folder`` and return its index.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest ID becomes the response
    record and the others become revisit records that refer to it. ``captured_at`` is the record timestamp and
    defaults to now. Row order within each task is deterministic, so task retries write identical bundles.

    A NULL ``html`` becomes an empty payload, and an oversized one simply enlarges its frame. A NULL ID sorts
    lowest and reads back as NULL. A NULL or empty ``url`` also reads back as NULL, and invalid URL characters
    are percent-encoded. Each duplicate row gets its own record, a revisit of the first occurrence. Other
    columns are ignored, and empty input produces an empty archive.
    """
    write_partition = partial(
        _write_bundles,
        folder=FileStore(pages_df.sparkSession, folder).location,
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    index_df = _with_originals(pages_df, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_FIELDS)
    )
    return materialize(index_df, folder=f"{folder}/index")[0]


def read_archive(
    spark: SparkSession, folder: str, record_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those whose ``record_id`` is in ``record_ids_df``, loading only the required frames.

    The columns are ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to`` (a record ID),
    ``payload_digest`` (base32 SHA-1) and ``payload`` (NULL for revisits). A corrupt record raises an error.
    """
    index_df = spark.read.schema(from_arrow_schema(_INDEX_FIELDS)).parquet(
        f"{folder}/index"
    )
    if record_ids_df is not None:
        index_df = index_df.join(
            record_ids_df.select("record_id"), "record_id", "left_semi"
        )
    locations_df = repartition_for_parallelism(
        index_df.drop("record_id", "page_id"),
        "bundle",
        expr(f"frame DIV {_FRAMES_PER_READ}"),
    )
    read_partition = partial(
        _read_indexed_records, folder=FileStore(spark, folder).location
    )
    return locations_df.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_FIELDS)
    )


def _with_originals(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the page that each row revisits, if any.

    Originals are selected using only IDs and hashes. Payloads are shuffled once, keyed by page, so a
    payload shared by many pages does not cause skew.
    """
    texts_df = pages_df.select(
        col("page_id").cast("bigint"), col("url").cast("string"), text_bytes("html")
    )
    keyed_df = texts_df.selectExpr(
        "struct(page_id, unhex(sha2(text, 256)) AS content) AS page", "url", "text"
    )
    meets_min_size = length("text") >= min_revisit_bytes
    hashes_df, _ = materialize(keyed_df.where(meets_min_size).select("page").distinct())
    originals_df = hashes_df.groupBy("page.content").agg(
        F.max("page").alias("original"), count("*").alias("pages")
    )
    revisits_df = lookup_join(
        hashes_df, originals_df.where("pages > 1"), {"page.content": "content"}, "inner"
    )

    numbered_df = keyed_df.withColumn(
        "copy", row_number().over(Window.partitionBy("page").orderBy("url")) - 1
    )
    return (
        numbered_df.join(
            revisits_df.where("page <> original").drop("pages"), "page", "left"
        )
        .withColumn(
            "original",
            coalesce("original", when(meets_min_size & (col("copy") > 0), col("page"))),
        )
        .sortWithinPartitions("page", "url", "copy")
    )


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    def write_bundle(
        bundle_name: str, remaining_rows: Iterator[dict]
    ) -> Iterator[dict]:
        with task_files.create(folder, f"bundles/{bundle_name}") as stream:
            writer = FrameWriter(stream, frame_bytes)
            writer.add(_build_warcinfo_record(bundle_name, date))
            for row in remaining_rows:
                record_id = _record_id(row["page"], row["copy"])
                frame_index, offset = writer.add(
                    record := _build_page_record(record_id, row, date)
                )
                location = {
                    "bundle": bundle_name,
                    "frame": frame_index,
                    "offset": offset,
                    "length": len(record),
                }
                yield {
                    "record_id": record_id,
                    "page_id": row["page"]["page_id"],
                    **location,
                }
                if writer.written_bytes >= bundle_bytes:
                    break
            writer.finish()

    rows = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, _SLICE_BYTES)
    )
    for bundle_index, first_row in enumerate(rows):
        bundle_name = (
            f"part-{TaskContext.get().partitionId():07d}-{bundle_index:04d}.warc.zst"
        )
        yield from rows_to_batches(
            write_bundle(bundle_name, chain([first_row], rows)),
            _INDEX_FIELDS,
            "record_id",
        )


def _record_id(page: Mapping, copy_index: int = 0) -> str:
    """Derive a deterministic record ID from the page, so a revisit can refer to a response written by another task."""
    return _uuid(f"page:{page['page_id']}:{page['content'].hex()}:{copy_index}")


def _uuid(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_warcinfo_record(bundle_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _uuid(f"bundle:{date}:{bundle_name}"),
        "WARC-Date": date,
    }
    headers |= {"WARC-Filename": bundle_name, "Content-Type": "application/warc-fields"}
    return _serialize_record(
        headers, b"software: ingestlib\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(record_id: str, row: Mapping, date: str) -> bytes:
    payload, original = row["text"], row["original"]
    http_header = _head(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or _UNKNOWN_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and _record_id(original),
        "Page-ID": row["page"]["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return _serialize_record(
        headers, http_header if original else http_header + payload
    )


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        _head(_VERSION, {**headers, "Content-Length": len(block)}) + block + _BLANK_LINE
    )


def _head(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_indexed_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        index_entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for bundle_name, bundle_entries in groupby(index_entries, itemgetter("bundle")):
            with task_files.open_seekable(folder, f"bundles/{bundle_name}") as file:
                reader = FrameReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    yield from (
                        _parse_record(
                            frame[entry["offset"] : entry["offset"] + entry["length"]]
                        )
                        for entry in frame_entries
                    )

    return rows_to_batches(iter_records(), _RECORD_FIELDS, "payload")


def _parse_record(record: bytes) -> dict:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    if version != _VERSION:
        raise ValueError(
            f"The index points at {version[:40]!r}, which is no WARC record."
        )
    headers = dict(line.split(": ", 1) for line in lines)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == "response":
        payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
        if _digest(payload) != digest:
            raise ValueError(
                f"The payload of {headers['WARC-Record-ID']} does not match its digest."
            )
    return {
        "record_id": headers["WARC-Record-ID"],
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": (
            None
            if headers["WARC-Target-URI"] == _UNKNOWN_URL
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "refers_to": headers.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload,
    }

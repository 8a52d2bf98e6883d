"""Store a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

Token IDs are replaced by their corpus-wide frequency rank, so the 256 most frequent tokens take a single
byte in ``stream_vbyte``. The output folder contains:

* ``ranks``: a Parquet table of ``token_id``, ``frequency`` and ``rank`` (zero-based; ties broken by ID).
* ``data/part-N.tokens``: an eight-byte magic number, then one record per document. A record is a
  little-endian header (has-ID flag: 1 byte; doc_id: 8; token count: 4; encoded length: 4; CRC-32 of the
  encoded bytes: 4), followed by the control bytes and the data bytes.
* ``manifest``: a Parquet table of the data files, with their order and sizes. It is committed after the
  data files, and readers open only the files it lists.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from ingestlib.files import FileStore
from ingestlib.llm import stream_vbyte, task_files
from ingestlib.llm.arrays import pack_binary, rows_to_batches, unpack_binary
from ingestlib.llm.documents import doc_id, text_bytes
from ingestlib.llm.tokenizing import ID_TYPE, JsonTokenizer, encode_texts
from ingestlib.workspace import (
    materialize,
    scratch_folder,
    repartition_for_parallelism,
    task_count,
)

FILE_TOKENS = 2**27

_MAGIC = b"RANKVB01"
_HEADER = "<?qIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_MANIFEST_SCHEMA = "part bigint, file string, n_documents bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_DOCUMENT_FIELDS = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the IDs to a new ``folder`` and return its manifest.

    Texts are tokenized once, and token IDs are shuffled only in encoded form. Each ``doc_id`` range becomes
    one file of up to roughly ``tokens_per_file`` tokens. Task retries write identical bytes.

    A NULL or empty text produces only ``end_id``, and long texts are never split or truncated. Every row is
    written, including duplicates. Rows with a NULL ``doc_id`` sort first, and ties are broken by the encoded
    bytes. Other columns are ignored. Empty input produces a folder that reads back empty.
    """
    spark = documents_df.sparkSession
    tokenizer = JsonTokenizer(tokenizer_path)
    id_count = max(tokenizer.size, end_id + 1)
    with scratch_folder(spark) as scratch_dir:
        tokenized_df = documents_df.select(doc_id(), text_bytes()).mapInArrow(
            partial(_tokenize, tokenizer=tokenizer, end_id=end_id, id_count=id_count),
            "doc_id bigint, ids binary, token_id bigint, frequency bigint",
        )
        tokenized_df, n_tokens = materialize(
            tokenized_df,
            expr("coalesce(sum(frequency), 0)"),
            folder=f"{scratch_dir}/ids",
        )
        _rank_tokens(tokenized_df.filter("token_id IS NOT NULL")).write.parquet(
            f"{folder}/ranks"
        )

        by_rank = _load_ids_by_rank(spark, folder)
        rank_of = np.zeros(id_count, ID_TYPE)
        rank_of[by_rank] = np.arange(len(by_rank))
        doc_tokens_df = tokenized_df.filter("token_id IS NULL").select("doc_id", "ids")
        last_ids = _compute_range_bounds(
            doc_tokens_df, max(task_count(spark), n_tokens // tokens_per_file + 1)
        )
        encode_records = partial(_records, rank_of=rank_of, last_ids=last_ids)
        records_df = doc_tokens_df.mapInArrow(
            encode_records, "part int, doc_id bigint, record binary"
        )
        sorted_df = records_df.repartitionById(
            len(last_ids) or 1, "part"
        ).sortWithinPartitions("doc_id", "record")
        manifest_df = sorted_df.mapInArrow(
            partial(_write_file, folder=FileStore(spark, folder).location),
            _MANIFEST_SCHEMA,
        )
        return materialize(manifest_df, folder=f"{folder}/manifest")[0]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files into one row per document.

    The columns are ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids`` (little-endian
    uint32). A corrupt or truncated file raises ``ValueError`` in the task that reads it.
    """
    preceding_files_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files_df = manifest_df.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_files_window), lit(0))
    )
    read_partition = partial(
        _read_files,
        folder=FileStore(spark, folder).location,
        by_rank=_load_ids_by_rank(spark, folder),
    )
    return repartition_for_parallelism(files_df).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _rank_tokens(frequencies_df: DataFrame) -> DataFrame:
    """Rank tokens by total frequency. There is one row per observed ID, so the vocabulary bounds the size."""
    totals_df = frequencies_df.groupBy("token_id").agg(
        F.sum("frequency").alias("frequency")
    )
    return totals_df.withColumn(
        "rank", row_number().over(Window.orderBy(desc("frequency"), "token_id")) - 1
    )


def _compute_range_bounds(df: DataFrame, num_partitions: int) -> np.ndarray:
    """Return the maximum ``doc_id`` of each of up to ``num_partitions`` balanced ranges.

    Bounds are computed up front because sampling the encoded records would encode them twice.
    """
    partitioned_df = (
        df.select("doc_id").dropna().repartitionByRange(num_partitions, "doc_id")
    )
    upper_bounds_df = partitioned_df.groupBy(spark_partition_id()).agg(
        F.max("doc_id").alias("last_id")
    )
    return np.sort(upper_bounds_df.toArrow()["last_id"].to_numpy())


def _load_ids_by_rank(spark: SparkSession, folder: str) -> np.ndarray:
    ranks = (
        spark.read.schema("token_id bigint, rank int")
        .parquet(f"{folder}/ranks")
        .toArrow()
    )
    return ranks.sort_by("rank")["token_id"].to_numpy().astype(ID_TYPE)


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    tokenizer: JsonTokenizer,
    end_id: int,
    id_count: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row of ``ids`` per document, then one row per ``token_id`` with its frequency in this partition."""
    frequency = np.zeros(id_count, np.int64)
    for batch, ids, bounds in encode_texts(batches, tokenizer, end_id):
        frequency += np.bincount(ids, minlength=id_count)
        packed_ids = pack_binary(ids.astype(np.min_scalar_type(id_count)), bounds)
        nulls = pa.nulls(len(batch), pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": packed_ids,
                "token_id": nulls,
                "frequency": nulls,
            }
        )
    seen_ids = np.flatnonzero(frequency)
    null_doc_columns = {
        "doc_id": pa.nulls(len(seen_ids), pa.int64()),
        "ids": pa.nulls(len(seen_ids), pa.binary()),
    }
    yield pa.record_batch(
        null_doc_columns | {"token_id": seen_ids, "frequency": frequency[seen_ids]}
    )


def _records(
    batches: Iterator[pa.RecordBatch], rank_of: np.ndarray, last_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    def encode_record(document_id: int | None, ids: np.ndarray) -> bytes:
        encoded = stream_vbyte.encode(rank_of.take(ids))
        return (
            struct.pack(
                _HEADER,
                document_id is not None,
                document_id or 0,
                len(ids),
                len(encoded),
                zlib.crc32(encoded),
            )
            + encoded
        )

    for batch in batches:
        ids, bounds = unpack_binary(batch["ids"], np.min_scalar_type(len(rank_of)))
        records = map(
            encode_record, batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1])
        )
        partition_ids = np.searchsorted(
            last_ids, batch["doc_id"].fill_null(-(2**63)).to_numpy()
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "part": partition_ids,
                "doc_id": batch["doc_id"],
                "record": pa.array(records, pa.binary()),
            }
        )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    entry = {
        "part": partition_id,
        "file": f"data/part-{partition_id:07d}.tokens",
        "n_documents": 0,
        "n_tokens": 0,
    }
    with task_files.create(folder, entry["file"]) as stream:
        stream.write(_MAGIC)
        for batch in chain([first_batch], batches):
            data, bounds = unpack_binary(batch["record"])
            stream.write(data)
            entry["n_documents"] += len(batch)
            entry["n_tokens"] += sum(
                struct.unpack_from(_HEADER, data, offset)[2] for offset in bounds[:-1]
            )
    yield pa.RecordBatch.from_pylist([entry])


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with task_files.open_sequential(folder, entry["file"]) as stream:
            yield from rows_to_batches(
                _read_documents(stream, entry, by_rank), _DOCUMENT_FIELDS, "ids"
            )


def _read_documents(
    stream: pa.NativeFile, entry: dict, by_rank: np.ndarray
) -> Iterator[dict]:
    if stream.read(len(_MAGIC)) != _MAGIC:
        raise ValueError(f"{entry['file']} is not a token file.")
    token_offset = entry["start"]
    for _ in range(entry["n_documents"]):
        if len(header := stream.read(_HEADER_BYTES)) < _HEADER_BYTES:
            raise ValueError(
                f"{entry['file']} is damaged: it ends at token {token_offset}."
            )
        has_id, document_id, n_tokens, n_bytes, checksum = struct.unpack(
            _HEADER, header
        )
        if zlib.crc32(encoded := stream.read(n_bytes)) != checksum:
            raise ValueError(f"{entry['file']} is damaged at token {token_offset}.")
        ids = by_rank.take(stream_vbyte.decode(encoded, n_tokens))
        yield {
            "doc_id": document_id if has_id else None,
            "start": token_offset,
            "n_tokens": n_tokens,
            "ids": ids.tobytes(),
        }
        token_offset += n_tokens

"""A Parquet table that commits data and ingestion progress atomically.

Plain Parquet has no MERGE, and overwriting a directory in place loses data if the job fails midway.
Each write therefore goes to a new directory, and a small commit file then lists the directories that
make up the table. Uncommitted writes are never visible. Only one job may write to a table at a time.

Upserts are merge-on-read: changes are stored as a *pending* part and applied at read time. They are compacted
once they exceed a fixed fraction of the base data, so an upsert's amortized cost is proportional to its batch size.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    equal_null,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from ingestlib.files import FileStore
from ingestlib.operators.changes import DELETED, ChangeRule, Reduction, live
from ingestlib.operators.joins import lookup_join

Progress = Mapping[str, Any]

ROWS_PER_BUCKET = 2_000_000
BROADCAST_KEY_BYTES = 32 * 2**20
PENDING_SHARE = 0.5
SMALL_PART_BYTES = 2**30
MOST_SMALL_PARTS = 32

_PART = "_part"
_APPENDED = "appended-"
_PENDING = "pending-"
_COMPACTED = "settled-"
_KEY_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    generation: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)
    bucket_keys: list[str] = field(default_factory=list)
    buckets: int = 1
    most_rows: int = 0
    part_bytes: dict[str, int] = field(default_factory=dict)
    reduction: dict | None = None


class Table:
    """A table stored at ``path``, created on first write.

    With ``clustered_by``, each write clusters rows by that column, so that filtered reads can skip
    data using Parquet statistics. With ``counted``, each write collects its row count as an observed
    metric for use by ``row_count``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
        clustered_by: str | None = None,
        counted: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_per_bucket = rows_per_bucket
        self.clustered_by = clustered_by
        self.counted = counted
        self._folder = FileStore(spark, self.path)
        self._known: _Commit | None = None
        self._live_rows_written: dict[frozenset[str], int] = {}

    @cached_property
    def quarantine(self) -> Table:
        """The quarantine table for rows rejected during ingestion."""
        return Table(self.spark, f"{self.path}/quarantine")

    @property
    def progress(self) -> Progress:
        """The progress metadata committed by writers, such as cursors and batch IDs."""
        return self._head().progress

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the stream writing to this table. ``reset`` switches to a new one."""
        return f"{self.path}/checkpoints/{self._head().generation}"

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._head().schema is not None

    def folders(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the Parquet directories for the whole table or the given parts."""
        committed_parts = self._head().parts.items()
        return [
            f"{self.path}/{folder}"
            for part, folder in committed_parts
            if parts is None or part in parts
        ]

    def stored(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read all rows, including tombstones, with pending changes merged; or read the given ``parts`` unmerged."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}.")
        if parts is None and (pending_parts := self._parts_named(_PENDING)):
            reduction = self._reduction()
            changes_df = self.stored(pending_parts)
            affected_df, unaffected_df = reduction.split(
                self.stored(self._parts_except(pending_parts)), changes_df
            )
            return unaffected_df.unionByName(
                reduction.apply(affected_df.unionByName(changes_df))
            )
        schema = StructType.fromJson(self._head().schema)
        if folders := self.folders(parts):
            return self.spark.read.schema(schema).parquet(*folders)
        return self.spark.range(0).select(
            *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )

    def unmerged(self) -> DataFrame:
        """Read base rows and pending changes in one scan without merging. Reducing the result gives ``stored``."""
        return self.stored(self._head().parts)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        return live(self.stored(parts))

    def row_count(self) -> int:
        """Count the rows ``read`` returns, skipping the scan if all come from intact writes this instance counted."""
        active_folders = set(self._head().parts.values())
        write_counts = {
            folders: count
            for folders, count in self._live_rows_written.items()
            if folders <= active_folders
        }
        if (
            write_counts
            and set().union(*write_counts) == active_folders
            and not self._parts_named(_PENDING)
        ):
            return sum(write_counts.values())
        return self.read().count()

    def read_key(self, *values: Any) -> DataFrame:
        """Read one group written by ``replace_groups``, scanning only its bucket."""
        head = self._head()
        key = [lit(value) for value in values]
        df = self.read(
            {self.spark.range(1).select(self._stored_bucket(key)).first()[0]}
        )
        for path, value in zip(head.bucket_keys, key, strict=True):
            df = df.filter(equal_null(path, value))
        return df

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append rows, compacting small appended parts when there are too many."""
        self._add(_APPENDED, self._with_stored_columns(rows), (), progress)
        if len(small_parts := self._small_parts(_APPENDED)) > MOST_SMALL_PARTS:
            self._add(
                _APPENDED, self.stored(small_parts).hint("rebalance"), small_parts
            )

    def upsert(
        self,
        changes_df: DataFrame,
        reduction: Reduction,
        progress: Progress | None = None,
    ) -> None:
        """Upsert changes, usually without reading or rewriting existing rows. A table's ``reduction`` cannot change."""
        reduction_config = json.loads(json.dumps(asdict(reduction)))
        if not self.exists():
            self._add(
                _COMPACTED,
                reduction.apply(changes_df),
                (),
                progress,
                reduction=reduction_config,
            )
            return
        if self._head().reduction not in (None, reduction_config):
            raise ValueError(
                f"{self.path} is kept as {self._reduction()}; another way needs a full refresh."
            )
        self._add(
            _PENDING,
            self._with_stored_columns(reduction.condense(changes_df)),
            (),
            progress,
            reduction=reduction_config,
        )
        sizes = self._head().part_bytes
        pending_bytes = sum(sizes[part] for part in self._parts_named(_PENDING))
        if pending_bytes > PENDING_SHARE * (sum(sizes.values()) - pending_bytes):
            self.compact()
        elif len(small_parts := self._small_parts(_PENDING)) > MOST_SMALL_PARTS:
            self._add(
                _PENDING,
                self._with_stored_columns(reduction.condense(self.stored(small_parts))),
                small_parts,
            )

    def compact(self) -> None:
        """Merge pending changes into the base data so that reads are plain scans again."""
        if self._parts_named(_PENDING):
            self._add(_COMPACTED, self.stored(), self._head().parts)

    def overwrite(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Replace all rows and the schema."""
        self._add(_COMPACTED, rows, self._head().parts, progress, reduction=None)

    def replace_parts(
        self,
        rows: DataFrame,
        part_col: Column,
        replaced_parts: Collection[str],
        progress: Progress | None = None,
    ) -> None:
        """Drop ``replaced_parts`` and write ``rows`` partitioned by ``part_col``."""
        rows = self._with_stored_columns(rows)
        new_parts = self._write_parts(
            rows.withColumn(_PART, part_col).hint("rebalance", _PART)
        )
        self._commit(
            rows,
            progress,
            parts={**self._parts_except(replaced_parts), **new_parts},
            bucket_keys=[],
        )

    def replace_groups(
        self, rows: DataFrame, groups_df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Replace the groups in ``groups_df``, whose columns form the group key, with ``rows`` from those groups.

        Groups are hash-bucketed, and the bucket count grows with the table. Only the affected buckets
        are rewritten. Both inputs are evaluated twice, so cache them if they are expensive to compute.
        """
        head, keys = self._head(), groups_df.columns
        key_bytes = (
            octet_length(concat_ws("", *(col(key).cast("string") for key in keys)))
            + _KEY_OVERHEAD_BYTES
        )
        current_bucket = (
            self._stored_bucket(keys) if head.bucket_keys == keys else _bucket(keys, 1)
        )
        bucket_stats = (
            rows.select(keys)
            .unionByName(
                groups_df.withColumn("_bytes", key_bytes), allowMissingColumns=True
            )
            .groupBy(current_bucket.alias("bucket"))
            .agg(
                expr("count_if(_bytes IS NULL) AS rows"),
                expr("coalesce(sum(_bytes), 0) AS key_bytes"),
            )
            .collect()
        )
        num_buckets, max_rows = self._size_for(
            keys, sum(stats.rows for stats in bucket_stats)
        )
        same_layout = (head.bucket_keys, head.buckets) == (keys, num_buckets)
        replaced_parts = (
            {stats.bucket for stats in bucket_stats} if same_layout else set(head.parts)
        )

        def assign_buckets(df: DataFrame, rebalance: bool) -> DataFrame:
            bucketed_df = df.withColumn(_PART, _bucket(keys, num_buckets))
            return (
                bucketed_df.hint("rebalance", _PART)
                if rebalance and num_buckets > 1
                else bucketed_df
            )

        merged_df = assign_buckets(self._with_stored_columns(rows), rebalance=True)
        if self.exists():
            # Broadcasting the keys lets unchanged rows be rewritten without a shuffle.
            can_broadcast = (
                sum(stats.key_bytes for stats in bucket_stats) <= BROADCAST_KEY_BYTES
            )
            stored_df = self.stored(replaced_parts if same_layout else None)
            unchanged_df = lookup_join(
                stored_df,
                broadcast(groups_df) if can_broadcast else groups_df,
                keys,
                "anti",
            )
            merged_df = merged_df.unionByName(
                assign_buckets(unchanged_df, not (can_broadcast and same_layout)),
                allowMissingColumns=True,
            )

        output_df = merged_df.drop(_PART)
        new_parts = (
            self._write_parts(merged_df)
            if num_buckets > 1 or not bucket_stats
            else {"0": self._write(output_df)}
        )
        parts = {**self._parts_except(replaced_parts), **new_parts}
        self._commit(
            output_df,
            progress,
            parts=parts,
            bucket_keys=keys,
            buckets=num_buckets,
            most_rows=max_rows,
        )

    def reset(self) -> None:
        """Clear the table, its quarantine and its progress so that the next run starts from scratch."""
        if self.quarantine.exists():
            self.quarantine.reset()
        head = self._head()
        self._publish(_Commit(version=head.version + 1, generation=head.generation + 1))

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories for a retention job to delete between runs."""
        active_folders = set(self._head().parts.values())
        parent_folders = {folder.rpartition("/")[0] for folder in active_folders}
        unused = []
        for folder in (f"data/{name}" for name in self._folder.list("data")):
            candidates = (
                self._part_folders(folder).values()
                if folder in parent_folders
                else [folder]
            )
            unused += [
                f"{self.path}/{name}"
                for name in candidates
                if name not in active_folders
            ]
        return sorted(unused)

    def _add(
        self,
        prefix: str,
        rows: DataFrame,
        replaced_parts: Collection[str],
        progress: Progress | None = None,
        **updates: Any,
    ) -> None:
        """Commit ``rows`` as a single new part that supersedes ``replaced_parts``."""
        head = self._head()
        name = f"{prefix}{head.version + 1}"
        folder = self._write(rows)
        sizes = {
            part: size
            for part, size in head.part_bytes.items()
            if part in head.parts and part not in replaced_parts
        }
        updates.update(
            part_bytes={**sizes, name: self._folder.size(folder)}, bucket_keys=[]
        )
        self._commit(
            rows,
            progress,
            parts={**self._parts_except(replaced_parts), name: folder},
            **updates,
        )

    def _parts_named(self, prefix: str) -> set[str]:
        return {
            part
            for part in self._head().parts.keys() & self._head().part_bytes
            if part.startswith(prefix)
        }

    def _small_parts(self, prefix: str) -> set[str]:
        return {
            part
            for part in self._parts_named(prefix)
            if self._head().part_bytes[part] < SMALL_PART_BYTES
        }

    def _reduction(self) -> Reduction:
        config = self._head().reduction
        return Reduction(config["kind"], ChangeRule(**config["rule"]), config["totals"])

    def _size_for(self, keys: Sequence[str], incoming_count: int) -> tuple[int, int]:
        """Return the post-write bucket count and row count upper bound, recounting when the bound exceeds capacity."""
        head = self._head()
        max_rows = head.most_rows + incoming_count
        if (
            head.bucket_keys == list(keys)
            and max_rows <= 2 * head.buckets * self.rows_per_bucket
        ):
            return head.buckets, max_rows
        max_rows = incoming_count + (self.stored().count() if self.exists() else 0)
        return (
            max(head.buckets, 2 ** (max_rows // self.rows_per_bucket).bit_length()),
            max_rows,
        )

    def _stored_bucket(self, key: Sequence[Column | str]) -> Column:
        """Return a key's current bucket. Hashes are type-dependent, so the key is cast to the stored types."""
        head = self._head()
        if head.buckets > 1:
            key_schema = self.stored(()).select(*head.bucket_keys).schema
            key = [
                coalesce(value).cast(column.dataType)
                for value, column in zip(key, key_schema, strict=True)
            ]
        return _bucket(key, head.buckets)

    def _with_stored_columns(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` with the table schema, keeping new fields. Raises TypeError if a stored type would change."""
        if not self.exists():
            return rows
        empty_df = self.stored(())
        aligned_df = empty_df.unionByName(rows, allowMissingColumns=True)
        if changed_fields := _leaf_types(empty_df.schema) - _leaf_types(
            aligned_df.schema
        ):
            raise TypeError(
                f"New rows for {self.path} would change the type of {sorted(changed_fields)}."
            )
        return aligned_df

    def _parts_except(self, excluded_parts: Collection[str]) -> dict[str, str]:
        return {
            part: folder
            for part, folder in self._head().parts.items()
            if part not in excluded_parts
        }

    def _write(self, rows: DataFrame, partition_by: Sequence[str] | None = None) -> str:
        folder = f"data/{self._head().version + 1:08d}-{uuid4().hex[:12]}"
        sort_cols = (
            [*(partition_by or ()), self.clustered_by] if self.clustered_by else []
        )
        rows = rows.hint("rebalance", *sort_cols) if sort_cols else rows
        if self.counted:
            # Observe after the last shuffle so that retried tasks are not double-counted.
            is_live = f"NOT {DELETED} <=> true" if DELETED in rows.columns else "true"
            rows = rows.observe(
                observation := Observation(), expr(f"count_if({is_live}) AS live")
            )
        rows = rows.sortWithinPartitions(*sort_cols) if sort_cols else rows
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        if self.counted:
            written_folders = (
                self._part_folders(folder).values() if partition_by else [folder]
            )
            self._live_rows_written[frozenset(written_folders)] = observation.get[
                "live"
            ]
        return folder

    def _write_parts(self, df: DataFrame) -> dict[str, str]:
        return self._part_folders(self._write(df, [_PART]))

    def _part_folders(self, folder: str) -> dict[str, str]:
        prefix = f"{_PART}="
        names = [name for name in self._folder.list(folder) if name.startswith(prefix)]
        return {
            unquote(name.removeprefix(prefix)): f"{folder}/{name}" for name in names
        }

    def _commit(
        self, rows: DataFrame, progress: Progress | None, **updates: Any
    ) -> None:
        head = self._head()
        updates.update(
            schema=rows.schema.toNullable().jsonValue(),
            progress={**head.progress, **(progress or {})},
        )
        self._publish(replace(head, version=head.version + 1, **updates))

    def _publish(self, commit: _Commit) -> None:
        self._folder.create(_commit_file(commit.version), json.dumps(asdict(commit)))
        self._known = commit

    def _head(self) -> _Commit:
        if self._known is None or self._folder.exists(
            _commit_file(self._known.version + 1)
        ):
            latest_file = max(
                (
                    name
                    for name in self._folder.list("commits")
                    if name.endswith(".json")
                ),
                default=None,
            )
            self._known = (
                _Commit(**json.loads(self._folder.read(f"commits/{latest_file}")))
                if latest_file
                else _Commit()
            )
        return self._known


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"


def _bucket(key: Sequence[Column | str], num_buckets: int) -> Column:
    return pmod(xxhash64(*key), num_buckets).cast("string")


def _leaf_types(data_type: DataType, path: str = "") -> set[str]:
    if isinstance(data_type, StructType):
        return {
            leaf
            for child in data_type
            for leaf in _leaf_types(child.dataType, f"{path}.{child.name}")
        }
    if isinstance(data_type, ArrayType):
        return _leaf_types(data_type.elementType, path)
    return {f"{path.removeprefix('.')} {data_type.simpleString()}"}

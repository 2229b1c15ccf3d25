"""Tables stored as plain Parquet folders, so any reader of the folder sees exactly the table's contents.

Spark's overwrite mode deletes before it writes, so an interrupted job loses the data and a table cannot be
rewritten from itself. Writes therefore go to a staging folder (a draft) and are committed by renaming. If a job
stops mid-commit, reads return the new data and the next writer completes the commit. A table supports only one
writer at a time.

Replaced data is deleted only if the same job wrote it. Output from earlier jobs is moved to a ``_replaced``
folder next to the table, for its owner to clean up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glyphmill.errors import SettingsError
from glyphmill.functions.common import null_safe_key
from glyphmill.session import cached, create_local_df
from glyphmill.sources.files import HadoopPath, TemporaryFolder

MergeFunction = Callable[[DataFrame], DataFrame]

# Records the latest write and the last batch committed by each stream.
_COMMIT_MARKER_FILE = "_last_write.json"

# Log2 of the number of consecutive IDs that share a bucket, so that new IDs affect few buckets.
_ID_RANGE_BITS = 12


def merge_by_max(key: Sequence[str], *column_groups: Sequence[str]) -> MergeFunction:
    """Build a merge function that deduplicates by key, taking the lexicographic maximum of each column group."""

    def merge(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*key).agg(
            *(F.max(F.struct(*group)).alias(group[0]) for group in column_groups)
        )
        return merged_df.select(*key, *(f"{group[0]}.*" for group in column_groups))

    return merge


def id_range_position(name: str) -> Column:
    """Return a ``BucketSpec`` position that colocates ranges of consecutive IDs."""
    return F.shiftright(name, _ID_RANGE_BITS)


@dataclass(frozen=True)
class BucketSpec:
    """Partitions rows into ``count`` subfolders by an integer ``position`` derived only from the row key."""

    position: Column
    count: int

    def name(self) -> Column:
        """Return the row's bucket name, e.g. ``3-of-8``. Rows with a null key get a separate bucket."""
        return F.format_string(
            f"%d-of-{self.count}", F.pmod(self.position, F.lit(self.count))
        )


@dataclass(frozen=True)
class Batch:
    """Idempotency key of a write: writer name and batch number. A table commits each batch at most once."""

    writer: str
    number: int


class StoredTable:
    """A file-backed table. Input is matched to its schema by name: missing columns are null, extras are dropped."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        rows_per_file: int = 0,
        file_format: str = "parquet",
    ) -> None:
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = (
            [*partition_by, "bucket"] if buckets else list(partition_by)
        )
        self._buckets = buckets
        self._rows_per_file = rows_per_file
        self._format = file_format
        self._folder = HadoopPath(spark, path)
        self._staging = self._folder.parent / "_staging" / self._folder.name
        self._last_draft: str | None = None
        self._own_entries: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._folder.exists() or self._ready() is not None

    def has(self, batch: Batch) -> bool:
        """Return whether ``batch`` is already committed. Only the table's writer should call this."""
        return batch.number <= self._last_write()["batches"].get(batch.writer, -1)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. It stays valid after appends, but not after a replace or an upsert."""
        return self._scan().select(*self.schema.names)

    def initialize(self, df: DataFrame) -> StoredTable:
        """Create the table from ``df`` if it does not exist."""
        return self if self.exists() else self.replace(df)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> StoredTable:
        """Overwrite the whole table with ``df``, even if ``df`` is empty."""
        return self._write(df, 0, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> StoredTable:
        """Append ``df`` without deduplicating."""
        return self._write(df, len(self._partition_by) + 1, batch)

    def append_new(
        self, df: DataFrame, key: Sequence[str] | None = None
    ) -> StoredTable:
        """Append the rows whose key (all columns by default) is not yet in the table.

        Existing rows are prefiltered by the incoming key hashes, so a small append does not shuffle the table.
        """
        if not self.exists():
            return self.append(df)
        join_key = null_safe_key(*(key or self.schema.names))
        incoming_df = df.to(self.schema).withColumns(join_key)
        existing_df = (
            self.read()
            .withColumns(join_key)
            .join(incoming_df.select("_hash").distinct(), "_hash", "left_semi")
        )
        return self.append(
            incoming_df.join(
                existing_df.select(*join_key).distinct(), list(join_key), "left_anti"
            )
        )

    def upsert(
        self,
        df: DataFrame,
        merge_fn: MergeFunction,
        also_keys: DataFrame | None = None,
        cache: bool = True,
    ) -> StoredTable:
        """Rewrite the buckets affected by ``df`` or ``also_keys``, merging existing and new rows with ``merge_fn``.

        The upsert is idempotent if ``merge_fn`` selects rows rather than summing them.
        Without ``cache``, ``df`` is evaluated twice. If it then maps to additional buckets, nothing is committed.
        """

        def merge_and_rebalance(input_df: DataFrame, bucket: Column) -> DataFrame:
            """Merge rows and rebalance by bucket, so that tasks do not each write a small file to every bucket."""
            return (
                merge_fn(input_df)
                .withColumn("bucket", bucket)
                .hint("rebalance", "bucket")
            )

        bucket = self._buckets.name()
        if not self.exists():
            return self.replace(merge_and_rebalance(df.to(self.schema), bucket))
        self._move_in()
        entries = [
            entry
            for entry in self._folder.entries(len(self._partition_by))
            if "bucket=" in entry
        ]
        if not all(entry.endswith(f"-of-{self._buckets.count}") for entry in entries):
            raise SettingsError(
                f"{self.path} was not written with {self._buckets.count} buckets"
            )
        with (cached if cache else nullcontext)(df.to(self.schema)) as updates_df:
            buckets_df = updates_df.select(bucket)
            buckets_df = (
                buckets_df
                if also_keys is None
                else buckets_df.union(also_keys.select(bucket))
            )
            affected_buckets = [name for (name,) in buckets_df.distinct().collect()]
            if not affected_buckets:
                return self
            existing_df = (
                self._scan()
                .filter(F.col("bucket").isin(affected_buckets))
                .drop("bucket")
            )
            replaced_entries = [
                entry
                for entry in entries
                if entry.rpartition("=")[2] in affected_buckets
            ]
            bucket_error = F.raise_error(
                "the rows changed while they were being merged"
            )
            merged_df = merge_and_rebalance(
                existing_df.unionByName(updates_df),
                F.when(bucket.isin(affected_buckets), bucket).otherwise(bucket_error),
            )
            return self._write(
                merged_df, len(self._partition_by), None, replaced_entries
            )

    def _write(
        self,
        df: DataFrame,
        depth: int,
        batch: Batch | None,
        replaced_entries: Sequence[str] = (),
    ) -> StoredTable:
        """Stage and commit ``df``. ``depth`` sets the commit granularity: whole table, buckets or files."""
        last_commit = self._last_write()
        if batch and self.has(batch):
            return self
        if last_commit["draft"] != self._last_draft:
            self._own_entries.clear()
        depth = depth if self._folder.exists() else 0
        df = df.to(self.schema)
        df = df.withColumn("bucket", self._buckets.name()) if self._buckets else df
        with TemporaryFolder(self.spark, str(self._staging), "draft-") as staging_dir:
            writer = df.write.option("maxRecordsPerFile", self._rows_per_file)
            writer.save(str(staging_dir), self._format, partitionBy=self._partition_by)
            if (
                depth == 0
                and self._format == "parquet"
                and not staging_dir.has_entries()
            ):
                # An empty DataFrame writes no partitions, so add an empty file for readers to infer the schema from.
                df.limit(0).write.parquet(str(staging_dir), mode="append")
            for entry in replaced_entries:
                (staging_dir / entry).make_folder()
            batches = last_commit["batches"] | (
                {batch.writer: batch.number} if batch else {}
            )
            (staging_dir / _COMMIT_MARKER_FILE).create(
                json.dumps({"draft": staging_dir.name, "batches": batches}).encode()
            )
            staging_dir.move_to(self._staging / f"ready-{depth}")
        self._last_draft = staging_dir.name
        self._move_in(own_draft=True)
        return self

    def _last_write(self) -> dict:
        self._move_in()
        marker = self._folder / _COMMIT_MARKER_FILE
        return (
            json.loads(marker.read())
            if marker.exists()
            else {"draft": "", "batches": {}}
        )

    def _ready(self) -> tuple[HadoopPath, int] | None:
        """Return the path and entry depth of a fully staged write that is pending commit, if any."""
        name = next(self._staging.names_descending("ready-*"), None)
        return name and (self._staging / name, int(name.removeprefix("ready-")))

    def _move_in(self, own_draft: bool = False) -> None:
        if not (pending_commit := self._ready()):
            return
        staging_dir, depth = pending_commit
        if not own_draft:
            self._own_entries.clear()
        for entry in staging_dir.entries(depth):
            self._clear(
                self._folder / entry, own=not self._own_entries.isdisjoint(["", entry])
            )
            (staging_dir / entry).move_to(self._folder / entry)
            if own_draft and depth <= len(self._partition_by):
                self._own_entries.add(entry)
        if staging_dir.exists():
            (self._folder / _COMMIT_MARKER_FILE).write(
                (staging_dir / _COMMIT_MARKER_FILE).read(), replace=True
            )
            self._clear(staging_dir, own_draft)

    def _clear(self, place: HadoopPath, own: bool) -> None:
        """Delete the path if this instance wrote it; otherwise move it to ``_replaced``."""
        if own:
            place.remove_own()
        elif place.exists():
            place.move_to(
                self._folder.parent
                / "_replaced"
                / self._folder.name
                / uuid.uuid4().hex
                / place.name
            )

    def _scan(self) -> DataFrame:
        schema = self.schema.toDDL() + (", bucket string" if self._buckets else "")

        def load(root: HadoopPath, entries: Sequence[str]) -> DataFrame:
            if not (entries and root.has_entries()):
                return create_local_df(self.spark, [], schema)
            # A unique option value stops Spark from treating scans before and after a write as identical.
            reader = self.spark.read.schema(schema).options(
                basePath=str(root), listing=uuid.uuid4().hex
            )
            return reader.load([str(root / entry) for entry in entries], self._format)

        if not (pending_commit := self._ready()):
            return load(self._folder, self._folder.entries(0))
        staging_dir, depth = pending_commit
        staged_entries = staging_dir.entries(depth)
        return load(staging_dir, staged_entries).unionByName(
            load(
                self._folder,
                sorted(set(self._folder.entries(depth)) - set(staged_entries)),
            )
        )


def overwrite_table(df: DataFrame, path: str) -> StoredTable:
    """Overwrite the table at ``path`` with ``df``, using the DataFrame's schema."""
    return StoredTable(df.sparkSession, path, df.schema.toNullable()).replace(df)

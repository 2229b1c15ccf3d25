"""Load directory trees as DataFrames, with one row per file and paths relative to the root.

Spark's built-in file source lists all files in a single process and skips files that are empty or
start with an underscore. A tracking folder has millions of files and those must be included, so
listing and reading run in Spark tasks using PyArrow filesystems.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.errors import NotFoundError
from glyphmill.session import checkpoint, create_local_df, get_shuffle_partitions

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, modified_at timestamp, n_bytes long"
)

# Folders down to this depth are repartitioned across tasks; deeper levels are listed in one recursive pass.
_REPARTITIONED_LEVELS = 2


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``root`` to a PyArrow filesystem and path, for use inside tasks."""
    uri = root.replace("s3a://", "s3://", 1) if ":/" in root else os.path.abspath(root)
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem, path.rstrip("/")


def _expand_folders(entries_df: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each folder row with rows for its contents."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve_filesystem(root)
        for batch in batches:
            yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False))
            for folder in batch["file_path"].filter(batch["is_folder"]).to_pylist():
                listing = filesystem.get_file_info(
                    fs.FileSelector(f"{base}/{folder}".rstrip("/"), recursive=recursive)
                )
                rows = [
                    (
                        f.path[len(base) + 1 :],
                        f.type == fs.FileType.Directory,
                        f.mtime,
                        f.size,
                    )
                    for f in listing
                ]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(batch.schema.names, row)) for row in rows], batch.schema
                )

    return entries_df.mapInArrow(list_folders, _ENTRY_SCHEMA).repartition(
        get_shuffle_partitions(entries_df.sparkSession)
    )


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot ``(file_path, modified_at, n_bytes, root)`` for every file under ``root``, without reading contents."""
    filesystem, base = resolve_filesystem(root)
    if filesystem.get_file_info(base).type != fs.FileType.Directory:
        raise NotFoundError(f"there is no folder at {root}")
    root = root if ":/" in root else base
    entries_df = create_local_df(spark, [("", True, None, None)], _ENTRY_SCHEMA)
    for level in range(_REPARTITIONED_LEVELS + 1):
        entries_df = _expand_folders(
            entries_df, root, recursive=level == _REPARTITIONED_LEVELS
        )
    return checkpoint(entries_df.filter("NOT is_folder").drop("is_folder")).withColumn(
        "root", F.lit(root)
    )


def read_range(start: Column, length: Column) -> Column:
    """Read a byte range from each file listed by ``list_folder``, truncated at end of file."""

    @F.arrow_udf("binary")
    def read_ranges(
        roots: pa.Array, paths: pa.Array, starts: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        filesystems = {
            root: resolve_filesystem(root) for root in roots.unique().to_pylist()
        }
        chunks = []
        for root, path, offset, size in zip(
            *(column.to_pylist() for column in (roots, paths, starts, lengths))
        ):
            filesystem, base = filesystems[root]
            with filesystem.open_input_file(f"{base}/{path}") as file:
                chunks.append(file.read_at(size, offset))
        return pa.array(chunks, pa.binary())

    return read_ranges("root", "file_path", start, length)


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(file_path, modified_at, file_bytes)`` per file. Contents are read only if a query needs them."""
    contents = read_range(F.lit(0), F.col("n_bytes")).alias("file_bytes")
    return list_folder(spark, root).select("file_path", "modified_at", contents)


def select_subfolder(files_df: DataFrame, name: str) -> DataFrame:
    """Filter to files under the top-level folder ``name`` and make their paths relative to it."""
    subfolder_df = files_df.filter(F.col("file_path").startswith(f"{name}/"))
    return subfolder_df.withColumn(
        "file_path", F.substr("file_path", F.lit(len(name) + 2))
    )


def extract_path_columns(
    files_df: DataFrame, pattern: str, *col_names: str
) -> DataFrame:
    """Filter to files whose full path matches ``pattern`` and extract its capture groups as ``col_names``."""
    anchored_pattern = rf"(?s)\A{pattern}\z"
    path_cols = {
        name: F.regexp_extract("file_path", anchored_pattern, i)
        for i, name in enumerate(col_names, 1)
    }
    return files_df.filter(F.col("file_path").rlike(anchored_pattern)).withColumns(
        path_cols
    )

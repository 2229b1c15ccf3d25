"""Utilities for small files and folders on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Spark treats names starting with "_" or "." as hidden.
_VISIBLE_FILES_GLOB = "[^_.]*"


class HadoopPath:
    """A path on a Hadoop file system. Use ``path / name`` to build a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._classes = spark._jvm.org.apache.hadoop.fs
        self._make_path = self._classes.Path
        self._fs = self._make_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(self._make_path(path))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return self._at(self._make_path(f"{self}/{name}"))

    def _at(self, path: object) -> HadoopPath:
        clone = object.__new__(HadoopPath)
        vars(clone).update(vars(self), _path=path)
        return clone

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> HadoopPath:
        """The parent folder."""
        return self._at(self._path.getParent())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Return the names of this folder's entries that match a glob, in descending order."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        return (statuses[i].getPath().getName() for i in reversed(range(len(statuses))))

    def entries(self, depth: int) -> list[str]:
        """List the relative paths of non-hidden entries at ``depth``, where 0 is the folder itself."""
        statuses = (
            self._fs.globStatus((self / "/".join([_VISIBLE_FILES_GLOB] * depth))._path)
            or []
        )
        prefix_length = len(str(self)) + 1
        return [status.getPath().toString()[prefix_length:] for status in statuses]

    def has_entries(self) -> bool:
        """Return whether this folder contains any non-hidden entries."""
        return bool(self._fs.globStatus((self / _VISIBLE_FILES_GLOB)._path))

    def read(self) -> bytes:
        """Read the entire file."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, data: bytes) -> None:
        """Create a new file. The write is not atomic, so there must be no concurrent readers."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(data)

    def write(self, data: bytes, replace: bool = False) -> None:
        """Write to a hidden temporary file and rename it, so that readers never see a partial file."""
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        temp_file.create(data)
        rename_enum = getattr(self._classes, "Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._classes.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(temp_file._path, self._path, options)

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or folder. The target must not exist."""
        target.parent.make_folder()
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def remove_own(self) -> None:
        """Delete this path recursively. Use only on paths created by the calling job."""
        self._fs.delete(self._path, True)


class TemporaryFolder(HadoopPath):
    """A uniquely named folder that is deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove_own()

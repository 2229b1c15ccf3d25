"""Reads WARC files (ISO 28500), uncompressed or with one gzip member per record, as one row per record.

Every stored byte belongs to exactly one row and is hashed as stored. Malformed data gets its own row, which
extends to the next well-formed record. Files are read in chunks, so records do not need to fit in memory.
"""

import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from glyphmill.llm.frames import union_all
from glyphmill.sources.trees import list_folder, resolve_filesystem

RECORDS_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "well_formed": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)

_PLAIN_MARK = b"WARC/1."
_GZIP_MARK = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_RECORD_MARKERS = re.compile(re.escape(_PLAIN_MARK) + b"|" + _GZIP_MARK)
_VERSION = re.compile(rb"WARC/1\.[0-9]\r\n")
_FIELD = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r]*)",
    re.IGNORECASE,
)

_CHUNK_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 20
_BATCH_ROWS = 4096


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under each replica's directory into ``RECORDS_SCHEMA`` rows.

    The archive name is the file's path relative to that directory.
    """

    def open_archives(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, str, BinaryIO]]:
        for batch in batches:
            for replica, root, path in zip(*batch.to_pydict().values()):
                filesystem, base = resolve_filesystem(root)
                with io.BufferedReader(
                    filesystem.open_input_file(f"{base}/{path}"), 1 << 22
                ) as file:
                    yield replica, path, file

    files = union_all(
        list_folder(spark, root).withColumn("replica", F.lit(name))
        for name, root in replica_dirs.items()
    )
    files = files.where(F.col("file_path").rlike(r"\.warc(\.gz)?$")).select(
        "replica", "root", "file_path"
    )
    return files.mapInArrow(
        lambda batches: _scan_files(open_archives(batches)),
        from_arrow_schema(RECORDS_SCHEMA),
    )


def read_records(archives: DataFrame) -> DataFrame:
    """Parse rows of ``replica``, ``archive`` and file ``content`` into ``RECORDS_SCHEMA`` rows.

    Null or empty content produces a single malformed record of length zero. Other columns are ignored.
    """

    def open_archives(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, str, BinaryIO]]:
        for batch in batches:
            for replica, archive, content in zip(*batch.columns):
                yield replica.as_py(), archive.as_py(), io.BytesIO(
                    content.as_py() or b""
                )

    files = archives.select(
        F.col("replica").cast("string"), F.col("archive").cast("string"), "content"
    )
    return files.mapInArrow(
        lambda batches: _scan_files(open_archives(batches)),
        from_arrow_schema(RECORDS_SCHEMA),
    )


def _scan_files(files: Iterable[tuple[str, str, BinaryIO]]) -> Iterator[pa.RecordBatch]:
    rows = []
    for replica, archive, file in files:
        for record in _scan(file):
            rows.append((replica, archive, *record))
            if len(rows) == _BATCH_ROWS:
                yield pa.record_batch(list(zip(*rows)), RECORDS_SCHEMA)
                rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), RECORDS_SCHEMA)


def _scan(file: BinaryIO) -> Iterator[tuple]:
    offset, file_size = 0, file.seek(0, io.SEEK_END)
    while True:
        record = _parse_record_at(file, offset, file_size)
        end, fields = record or (_find_next_record(file, offset + 1, file_size), {})
        identifiers = (
            fields.get(name) for name in (b"warc-record-id", b"warc-target-uri")
        )
        yield offset, end - offset, _hash_byte_range(file, offset, end), bool(
            record
        ), *identifiers
        if (offset := end) == file_size:
            return


def _parse_record_at(
    file: BinaryIO, offset: int, file_size: int
) -> tuple[int, dict[bytes, str]] | None:
    """Return the end offset and header fields of the record at ``offset``, or None if it is malformed."""
    file.seek(offset)
    head = file.read(_CHUNK_BYTES)
    if head.startswith(_GZIP_MARK):
        return _inflate_record(file, head)
    while (
        _VERSION.match(head)
        and _RECORD_END not in head
        and len(head) < min(_MAX_HEADER_BYTES, file_size - offset)
    ):
        head += file.read(len(head))
    length, fields = _parse_header(head)
    if not fields or offset + length > file_size:
        return None
    file.seek(offset + length - len(_RECORD_END))
    return (
        (offset + length, fields)
        if file.read(len(_RECORD_END)) == _RECORD_END
        else None
    )


def _inflate_record(
    file: BinaryIO, chunk: bytes
) -> tuple[int, dict[bytes, str]] | None:
    """Decompress the gzip member that starts with ``chunk`` to verify its CRC and find its end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    head = b""
    while chunk:
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        head += decompressed[: _MAX_HEADER_BYTES - len(head)]
        if decompressor.eof:
            _, fields = _parse_header(head)
            return (
                (file.tell() - len(decompressor.unused_data), fields)
                if fields
                else None
            )
        chunk = file.read(_CHUNK_BYTES)
    return None


def _parse_header(head: bytes) -> tuple[int, dict[bytes, str]]:
    """Return the record's total declared length and header fields, or ``(0, {})`` if the header is invalid."""
    end = head.find(_RECORD_END)
    if end < 0 or not _VERSION.match(head):
        return 0, {}
    fields = {
        name.lower(): value.decode(errors="replace").strip()
        for name, value in _FIELD.findall(head, 0, end)
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get(b"content-length", "")):
        return 0, {}
    return end + int(fields[b"content-length"]) + 2 * len(_RECORD_END), fields


def _find_next_record(file: BinaryIO, offset: int, file_size: int) -> int:
    """Return the offset of the next well-formed record, or ``file_size`` if there is none."""
    for start in range(offset, file_size, _CHUNK_BYTES):
        file.seek(start)
        for marker in _RECORD_MARKERS.finditer(
            file.read(_CHUNK_BYTES + len(_PLAIN_MARK))
        ):
            if _parse_record_at(file, start + marker.start(), file_size):
                return start + marker.start()
    return file_size


def _hash_byte_range(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    digest = hashlib.sha256()
    for offset in range(start, end, _CHUNK_BYTES):
        digest.update(file.read(min(_CHUNK_BYTES, end - offset)))
    return digest.digest()

"""Tests for reading WARC files and auditing their replicas. All records and corruption are synthetic."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from glyphmill.errors import SettingsError
from glyphmill.llm.fixity import audit_fixity, build_merkle_trees
from glyphmill.llm.warc import read_records, read_replicas
from glyphmill.session import create_local_df
from tests.support import assert_rows_equal

ARCHIVE_SCHEMA = "replica string, archive string, content binary"


def make_warc_record(record_id, body):
    header = f"WARC/1.1\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: http://example.org/{record_id}\r\n"
    return f"{header}content-length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


A = make_warc_record("a", b"x" * 100_000)
B = make_warc_record("b", make_warc_record("quoted", b""))
C = make_warc_record("c", b"last")


def test_table_and_directory_readers_assign_every_byte_to_one_record(spark, tmp_path):
    files = {
        "plain.warc": [
            (A, "a"),
            (B, "b"),
            (b"noise WARC/1.1 noise", None),
            (C, "c"),
            (C[:-9], None),
        ],
        "sub/zipped.warc.gz": [
            (gzip.compress(A), "a"),
            (gzip.compress(B)[:-5], None),
            (gzip.compress(C), "c"),
        ],
        "empty.warc": [(b"", None)],
    }
    (tmp_path / "sub").mkdir()
    (tmp_path / "notes.txt").write_text("not an archive")
    expected, archives = [], []
    for name, parts in files.items():
        content = b""
        for part, record_id in parts:
            digest = hashlib.sha256(part).digest()
            expected.append(
                ("r", name, len(content), len(part), digest, bool(record_id), record_id)
            )
            content += part
        (tmp_path / name).write_bytes(content)
        archives.append(("r", name, content or None))
    assert_rows_equal(
        read_records(create_local_df(spark, archives, ARCHIVE_SCHEMA)).drop(
            "target_uri"
        ),
        expected,
    )
    assert_rows_equal(
        read_replicas(spark, {"r": str(tmp_path)}).drop("target_uri"), expected
    )


def test_single_byte_change_affects_one_merkle_node_per_level(spark):
    archives = create_local_df(
        spark,
        [("p", "f", A * 30 + C), ("q", "f", A * 30 + C.replace(b"last", b"lost"))],
        ARCHIVE_SCHEMA,
    )
    levels = build_merkle_trees(read_records(archives))
    for level in levels:
        assert (
            level.groupBy("offset")
            .agg(F.count_distinct("sha256").alias("n"))
            .filter("n > 1")
            .count()
            == 1
        )
    assert_rows_equal(
        levels[-1].select("n_records", "length"), [(31, 30 * len(A) + len(C))] * 2
    )


def test_audit_locates_each_corruption_type(spark):
    original, c_offset = A + B + C, len(A + B)
    archives = {
        "sound": [original, original, original],
        "flipped": [original, original.replace(b"last", b"lost"), original],
        "cut": [A + B, original, original],
        "grown": [original, original, original + C],
        "gap": [original, A + C, original],
        "lost": [C, C, None],
        "torn": [C, C.replace(b"last", b"lost"), C.replace(b"last", b"list")],
    }
    rows = [
        (replica, name, data)
        for name, contents in archives.items()
        for replica, data in zip("pqr", contents)
        if data
    ]
    rows += [rows[0], ("unlisted", "sound", C), (None, "sound", C), ("p", None, C)]
    records = read_records(
        create_local_df(spark, rows, ARCHIVE_SCHEMA).withColumn("offset", F.lit(1))
    )
    report = audit_fixity(records.withColumn("state", F.lit(1)), ["p", "q", "r"])
    faults = [
        ("q", "flipped", "altered", c_offset, "c", None),
        ("p", "cut", "missing", c_offset, "c", None),
        ("r", "grown", "extra", len(original), "c", None),
        ("q", "gap", "altered", len(A), "b", None),
        ("q", "gap", "moved", c_offset, "c", len(A)),
        ("r", "lost", "missing", 0, "c", None),
        *((replica, "torn", "disputed", 0, "c", None) for replica in "pqr"),
    ]
    intact_keys = {(replica, name) for replica in "pqr" for name in archives} - {
        fault[:2] for fault in faults
    }
    expected = faults + [(*key, "intact", None, None, None) for key in intact_keys]
    assert_rows_equal(
        report.select("replica", "archive", "state", "offset", "record_id", "found_at"),
        expected,
    )


def test_audit_marks_two_replica_mismatch_as_disputed_and_rejects_single_replica(spark):
    records = read_records(
        create_local_df(spark, [("p", "f", B + C), ("q", "f", B)], ARCHIVE_SCHEMA)
    )
    expected = [("p", "disputed", len(B)), ("q", "disputed", len(B))]
    assert_rows_equal(
        audit_fixity(records, ["p", "q"]).select("replica", "state", "offset"), expected
    )
    assert audit_fixity(records.limit(0), ["p", "q"]).isEmpty()
    with pytest.raises(SettingsError):
        audit_fixity(records, ["p", "p"])

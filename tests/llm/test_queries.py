"""Validate each corpus query on the sample tables against SQL, brute force or held-out labels."""

import struct
import zlib

import duckdb
import numpy as np
import pytest

from glyphmill.llm import queries, queries_sql
from glyphmill.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.support import assert_rows_equal


def run_sql(data_dir, table_name, statement):
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, table_name)).create_view(table_name)
    return connection.sql(statement).to_arrow_table()


@pytest.mark.query(run=queries.license_scan)
def test_license_scan(result, texts):
    assert_rows_equal(
        result.drop_columns(["labels", "score"]),
        brute_force.find_license_phrases(texts),
    )
    for row in result.to_pylist():
        assert (
            set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )


@pytest.mark.query(run=queries.bpe_round_trip)
def test_bpe_round_trip(result, texts, tokenizer):
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded),
            )
        )
    assert_rows_equal(result, expected)


@pytest.mark.query(run=queries.suffix_array_dedup)
def test_suffix_array_dedup(result, texts):
    rows = brute_force.without_repeated_bytes(texts, 200, keep_first=False)
    assert_rows_equal(
        result,
        [
            (*fields, len(spans), sha256(deduped_bytes))
            for *fields, spans, deduped_bytes in rows
        ],
    )


@pytest.mark.query(run=queries.quality_scores)
def test_quality_scores(result, texts, column_by_id):
    labels = column_by_id("labels", "quality")
    rows = result.to_pylist()
    assert_rows_equal(
        result.select(["doc_id", "held_out"]),
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in texts],
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean(is_correct) >= 0.8


@pytest.mark.query(run=queries.substring_dedup)
def test_substring_dedup(result, data_dir):
    assert_rows_equal(
        result, run_sql(data_dir, "documents", queries_sql.SUBSTRING_DEDUP)
    )


@pytest.mark.query(run=queries.near_duplicates)
def test_near_duplicates(result, texts):
    assert_rows_equal(result, brute_force.near_duplicate_classes(texts, 3, 85))


@pytest.mark.query(run=queries.nearest_vectors)
def test_nearest_vectors(result, data_dir):
    assert_rows_equal(
        result, run_sql(data_dir, "embeddings", queries_sql.NEAREST_VECTORS)
    )


@pytest.mark.query(run=queries.benchmark_contamination)
def test_benchmark_contamination(result, texts, column_by_id):
    rows = brute_force.measure_contamination(
        texts, column_by_id("benchmark", "text").items(), 10
    )
    assert_rows_equal(
        result,
        [
            (*counts, len(items), sha256(",".join(items)), is_contaminated)
            for *counts, items, is_contaminated in rows
        ],
    )

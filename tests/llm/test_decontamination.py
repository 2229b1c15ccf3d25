"""Tests for detecting and removing benchmark contamination."""

import numpy as np
import pyarrow as pa
import pytest

from glyphmill.llm import decontamination
from glyphmill.llm.decontamination import (
    BROADCAST_BYTES,
    decontaminate,
    find_contamination,
)
from glyphmill.session import create_local_df
from tests.llm import brute_force
from tests.llm.brute_force import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_rows_equal

BENCHMARK_ITEMS = [
    (9, "a b c d e f"),
    (10, "C, d; E f!"),
    (10, "c d e f"),
    (2, "Short one"),
    (None, "x"),
    (3, "?!"),
    (4, None),
]
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            "z A-b c\nd z c d e f short ONE",
            "a b",
            "c d",
            "short",
            "one x",
            "é a b c d é",
        ]
    )
)


@pytest.fixture
def benchmark(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force_with_broadcast_or_join(
    spark, benchmark, broadcast_bytes
):
    actual = find_contamination(
        make_documents(spark, [*TEXTS.items()] * 2), benchmark, 4, broadcast_bytes
    )
    assert_rows_equal(
        actual.drop("text", "spans"),
        [*brute_force.measure_contamination(TEXTS, BENCHMARK_ITEMS, 4)] * 2,
    )


def test_empty_benchmark_leaves_documents_unchanged(spark, benchmark):
    assert_rows_equal(
        decontaminate(make_documents(spark, TEXTS), benchmark.limit(0)), TEXTS.items()
    )


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs = make_documents(
        spark, {1: "É: A-b c\nd, then short one.", 2: "Clean  text", 3: None}
    )
    clean_rows = [(2, "Clean  text"), (3, None)]
    assert_rows_equal(decontaminate(docs, benchmark, 4), clean_rows)
    assert_rows_equal(
        decontaminate(docs, benchmark, 4, remove="spans"),
        [(1, "É: , then ."), *clean_rows],
    )


def test_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, width: np.zeros_like(hashes[width - 1 :]),
    )
    ngram_index = decontamination._NgramIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2
    )
    _, n_matched, _, item_ids = ngram_index.scan(pa.array(["b a c", "x c d"]))
    assert (n_matched.tolist(), item_ids.to_pylist()) == ([0, 2], [[], ["2"]])

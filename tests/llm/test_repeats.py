"""Tests for byte- and word-level substring deduplication, the suffix array and the FM-index."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glyphmill.llm import suffix_dedup
from glyphmill.llm.arrays import sizes_to_offsets
from glyphmill.llm.fm_index import FmIndex, WaveletTree
from glyphmill.llm.passages import WindowConfig, shard_passages, documents_to_sources
from glyphmill.llm.substring_dedup import remove_repeated_words
from glyphmill.llm.suffix_dedup import (
    longest_previous_factors,
    remove_repeated_bytes,
    suffix_array,
)
from glyphmill.llm.symbols import WordBatch
from tests.llm import brute_force
from tests.llm.brute_force import make_documents, generate_text
from tests.support import assert_rows_equal

CORPUS = brute_force.make_repetitive_corpus()


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=60).map(bytes))
def test_longest_previous_factors(text):
    prefixes = brute_force.sliding_windows(text, 6)
    order, lcp = suffix_array(
        np.frombuffer(text, np.uint8), np.arange(len(prefixes)), 6
    )
    assert [prefixes[start] for start in order] == sorted(prefixes)
    match_lengths = [
        [
            len(os.path.commonprefix([prefixes[start], other]))
            for other in prefixes[:start]
        ]
        for start in order
    ]
    assert longest_previous_factors(order, lcp).tolist() == [
        max(lengths, default=0) for lengths in match_lengths
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_ranks(values):
    tree = WaveletTree(np.array(values))
    positions = np.arange(len(values) + 1)
    for symbol in set(values):
        expected = [
            sum(value < symbol for value in values) + values[:end].count(symbol)
            for end in positions
        ]
        assert tree.leaf_positions(np.array(symbol), positions).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("abc", min_size=1, max_size=25)),
        min_size=1,
        max_size=8,
    )
)
def test_matching_statistics_only_consider_lower_owner_ids(passages):
    expected = [
        max(
            length
            for length in range(len(text) - start + 1)
            if not length
            or any(
                other_id < owner_id and text[start : start + length] in other_text
                for other_id, other_text in passages
            )
        )
        for owner_id, text in passages
        for start in range(len(text))
    ]
    owner_ids, texts = zip(*passages)
    shard = (
        np.array([ord(c) - 96 for c in "".join(texts)]),
        sizes_to_offsets([len(t) for t in texts]),
        np.array(owner_ids),
    )
    assert FmIndex(*shard).matching_statistics(*shard).tolist() == expected


@pytest.mark.parametrize(
    ("width", "keep_first", "shard"),
    [(200, False, 200_000), (96, True, 500), (96, False, 500)],
)
def test_byte_dedup_matches_brute_force(spark, monkeypatch, width, keep_first, shard):
    monkeypatch.setattr(suffix_dedup, "STRETCH_WINDOWS", shard)
    deduped_df = remove_repeated_bytes(
        make_documents(spark, CORPUS), width, keep_first, shard
    ).drop("text")
    assert_rows_equal(
        deduped_df, brute_force.without_repeated_bytes(CORPUS, width, keep_first)
    )


@pytest.mark.parametrize(("width", "shard"), [(50, 200_000), (13, 60), (1, 60)])
def test_word_dedup_matches_brute_force(spark, width, shard):
    deduped_df = remove_repeated_words(
        make_documents(spark, CORPUS), width, shard
    ).drop("text")
    assert_rows_equal(deduped_df, brute_force.without_repeated_words(CORPUS, width))


def test_shard_size_is_bounded_with_common_passages_and_duplicate_documents(spark):
    common_passage = generate_text(0, 20)
    texts = [
        f"{generate_text(seed, 15)} {common_passage} {generate_text(seed + 1000, 15)}"
        for seed in range(1, 300)
    ] + [generate_text(0, 99)] * 300
    sources_df = documents_to_sources(make_documents(spark, dict(enumerate(texts))))
    passages_df, _ = shard_passages(
        sources_df, WindowConfig(WordBatch, 24, ("doc_id",), 200)
    )
    assert (
        passages_df.groupBy("anchor")
        .agg(F.sum("size").alias("load"))
        .agg(F.max("load"))
        .first()[0]
        <= 200
    )


def test_duplicate_rows_do_not_self_match_and_null_id_rows_are_unchanged(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "a b c"),
            (1, "a b c"),
            (None, "a b c"),
            (2, "x a b c"),
            (2, "y"),
            (3, "p q r"),
        ]
        * 2,
    )
    expected = {(1, "a b c"), (None, "a b c"), (2, "x"), (2, "y"), (3, "p q r")}
    assert {
        (row.doc_id, row.kept) for row in remove_repeated_words(docs_df, 3).collect()
    } == expected
    assert {
        (row.doc_id, row.kept.decode().strip())
        for row in remove_repeated_bytes(docs_df, 5).collect()
    } == expected


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    docs_df = make_documents(
        spark, [(1, "a b c"), (2, "a b c x"), (2, "p q r s"), (3, "t p q r")]
    )
    assert_rows_equal(
        remove_repeated_words(docs_df, 3).select("kept"),
        [("a b c",), ("x",), ("p q r s",), ("t",)],
    )
    assert_rows_equal(
        remove_repeated_bytes(docs_df, 5).select("kept"),
        [(b"a b c",), (b" x",), (b"p q r s",), (b"t ",)],
    )


def test_duplicate_rows_do_not_increase_shard_size(spark):
    sources_df = documents_to_sources(
        make_documents(spark, [(1, "a b c")] * 3000 + [(2, "a b c")])
    )
    passages_df, surplus_df = shard_passages(
        sources_df, WindowConfig(WordBatch, 3, ("doc_id",))
    )
    assert (passages_df.count(), surplus_df.count()) == (2, 0)

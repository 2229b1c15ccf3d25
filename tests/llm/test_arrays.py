"""Tests for the batch-level primitives used by all corpus operators."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from glyphmill.llm.arrays import (
    Cover,
    mix64,
    sizes_to_offsets,
    window_hashes,
    window_minima,
)
from glyphmill.llm.frames import SLICE_BYTES, blocks, slices
from glyphmill.llm.symbols import BARE_WORDS, PLAIN_WORDS, WordBatch
from tests.llm import brute_force

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb,é😀 \n\x00\x0b") | st.text("ab", min_size=7, max_size=40),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_tokenization_and_hashing(texts):
    for rule, tokenize in (
        (PLAIN_WORDS, brute_force.split_on_whitespace),
        (BARE_WORDS, brute_force.split_normalized_words),
    ):
        words, expected = WordBatch(pa.array(texts, pa.string()), rule), [
            tokenize(text) for text in texts
        ]
        flat_words = [word.encode() for doc_words in expected for word in doc_words]
        assert words.strings().to_pylist() == flat_words
        assert np.diff(words.offsets).tolist() == [
            len(doc_words) for doc_words in expected
        ]
        assert (
            len(set(words.hashes()))
            == len(set(flat_words))
            == len(set(zip(flat_words, words.hashes())))
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
def test_sliding_window_hashes_and_minima(values, width):
    expected = brute_force.sliding_windows(tuple(values), width)
    hashes = window_hashes(mix64(np.array(values)), width)
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )
    assert window_minima(np.array(values), width).tolist() == [
        min(window) for window in expected
    ]


def test_spans_merge_within_a_row_but_not_across_rows():
    cover = Cover(
        sizes_to_offsets([4, 0, 6]),
        np.array([4, 2, 1, 5, 9, 8]),
        np.array([6, 4, 2, 6, 10, 8]),
    )
    assert cover.spans().to_pylist() == [
        [{"start": 1, "end": 4}],
        [],
        [{"start": 0, "end": 2}, {"start": 5, "end": 6}],
    ]
    assert cover.sizes().tolist() == [3, 0, 3]
    assert np.flatnonzero(cover.outside()).tolist() == [0, 6, 7, 8]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9), max_size=40).map(sorted),
    st.integers(1, 7),
    st.integers(1, 9),
)
def test_blocks_preserve_key_groups_and_exceed_limit_only_in_last_group(
    keys, batch_size, limit
):
    table = pa.table(
        {
            "key": pa.array(keys, pa.int64()),
            "weight": pa.array([1] * len(keys), pa.int64()),
        }
    )
    actual = [
        block["key"].to_pylist()
        for block in blocks(table.to_batches(batch_size), "key", "weight", limit)
    ]
    assert [key for block in actual for key in block] == keys
    assert sum(len(list(groupby(block))) for block in actual) == len(set(keys))
    assert all(block.index(block[-1]) < limit for block in actual)


def test_slices_limit_size_without_splitting_texts():
    texts = ["x" * (SLICE_BYTES // 2)] * 4 + [None, "y" * 3 * SLICE_BYTES, ""]
    actual = [
        batch["text"].to_pylist()
        for batch in slices([pa.record_batch({"text": texts})], "text")
    ]
    assert actual == [texts[:2], texts[2:4], texts[4:6], texts[6:]]

"""Removes word sequences that also appear in an earlier document, using one FM-index per shard of passages."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from glyphmill.llm.arrays import SPANS_TYPE, Cover
from glyphmill.llm.fm_index import FmIndex
from glyphmill.llm.passages import (
    SHARD_SYMBOLS,
    WindowConfig,
    apply_spans,
    find_spans,
    documents_to_sources,
)
from glyphmill.llm.symbols import WordBatch


def remove_repeated_words(
    docs: DataFrame, min_words: int = 50, shard_words: int = SHARD_SYMBOLS
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates within a single document
    are ignored. Each shard's passages are streamed through its index, and every interval with a matching
    statistic of at least ``min_words`` is reported.

    Adds ``n_words``, ``n_removed``, ``spans`` (the maximal removed ranges, in words) and ``kept`` (the remaining
    words, joined by single spaces). Null text is treated as empty. Rows with a null id keep all their words and
    never match. Rows that share an id are not matched against each other, and each is evaluated on its own text.
    """
    config = WindowConfig(WordBatch, min_words, ("doc_id",), shard_words)

    def find_duplicates(
        words: WordBatch, doc_ids: np.ndarray, _starts: np.ndarray
    ) -> np.ndarray:
        symbols = words.strings().dictionary_encode().indices.to_numpy() + 1
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
        index = FmIndex(symbols, words.offsets, doc_ranks)
        return np.flatnonzero(
            index.matching_statistics(symbols, words.offsets, doc_ranks) >= min_words
        )

    schema = f"n_words long, n_removed long, spans {SPANS_TYPE}, kept string"
    return apply_spans(
        docs,
        find_spans(documents_to_sources(docs), config, find_duplicates),
        config,
        schema,
        _remove_covered_words,
    )


def _remove_covered_words(words: WordBatch, cover: Cover) -> Sequence:
    n_words = np.diff(words.offsets)
    n_removed = cover.sizes()
    return (
        n_words,
        n_removed,
        cover.spans(),
        words.joined(np.flatnonzero(cover.outside()), n_words - n_removed),
    )

"""Removes duplicate byte substrings using suffix arrays and longest-previous-factor (LPF) arrays.

A suffix's longest common prefix (LCP) with any earlier suffix is found among its nearest neighbours in suffix
order that have a smaller position (Crochemore and Ilie, 2008). One array is built per shard of passages.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.llm.arrays import SPANS_TYPE, Cover, sizes_to_offsets, concat_ranges
from glyphmill.llm.passages import (
    SHARD_SYMBOLS,
    WindowConfig,
    apply_spans,
    find_spans,
    documents_to_sources,
)
from glyphmill.llm.symbols import ByteBatch, binary_column

# Hashing needs about 40 bytes of memory per input byte, so texts are searched in chunks of this many windows.
STRETCH_WINDOWS = 1 << 20


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    shard_bytes: int = SHARD_SYMBOLS,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs at an earlier position in the corpus.

    The corpus is ordered by ``doc_id`` and offset. Matches may overlap and occur within one document, but never
    span document boundaries. If ``keep_first`` is false, the first occurrence is removed as well.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges) and ``kept``, which is binary
    because a span may split a UTF-8 character. Null text is treated as empty. Rows with a null id keep all
    their bytes and never match. Duplicate rows count once. Different texts that share an id are treated as
    separate documents, ordered by hash.
    """
    config = WindowConfig(ByteBatch, min_bytes, ("doc_id", "start"), shard_bytes)

    def find_duplicates(
        text: ByteBatch, doc_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        counts = np.diff(text.offsets) - min_bytes + 1
        suffixes = concat_ranges(text.offsets[:-1], counts)
        corpus_order = np.lexsort((starts, doc_ids))
        positions = concat_ranges(
            sizes_to_offsets(counts[corpus_order])[np.argsort(corpus_order)], counts
        )
        order, lcp = suffix_array(text.values, suffixes, min_bytes)
        lpf = longest_previous_factors(positions[order], lcp, min_bytes)
        if not keep_first:
            lpf = np.maximum(
                lpf, longest_previous_factors(-positions[order], lcp, min_bytes)
            )
        return suffixes[order[lpf >= min_bytes]]

    schema = f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    return apply_spans(
        docs,
        find_spans(_split_overlapping_chunks(docs, min_bytes), config, find_duplicates),
        config,
        schema,
        _remove_covered_bytes,
    )


def suffix_array(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the given suffixes by their first ``depth`` bytes and return the sort order and the LCP array."""
    prefixes = sliding_window_view(text, depth)
    order = np.argsort(prefixes[suffixes].view(f"V{depth}").ravel(), kind="stable")
    sorted_prefixes = prefixes[suffixes[order]]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the LPF array in suffix order, with values below ``min_length`` set to 0."""
    left_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(left_lcp, right_lcp[::-1])


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, by pointer jumping."""
    neighbour = np.arange(len(positions)) - 1
    lengths = np.where(lcp >= min_length, lcp, 0)
    active = np.flatnonzero(lengths)
    while len(
        active := active[
            (lengths[active] > 0) & (positions[neighbour[active]] > positions[active])
        ]
    ):
        skipped = neighbour[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        neighbour[active] = neighbour[skipped]
    return lengths


def _split_overlapping_chunks(docs: DataFrame, width: int) -> DataFrame:
    """Split texts into chunks that overlap by ``width - 1`` bytes, so each window is in exactly one chunk."""
    last_window_start = F.greatest(F.octet_length("data") - width, F.lit(0))
    offsets = F.explode(F.sequence(F.lit(0), last_window_start, F.lit(STRETCH_WINDOWS)))
    chunk = F.substring("data", F.col("offset") + 1, STRETCH_WINDOWS + width - 1)
    chunks = documents_to_sources(docs).withColumn("offset", offsets)
    return chunks.withColumns(
        {"source": F.col("source") + F.col("offset"), "data": chunk}
    ).drop("offset")


def _remove_covered_bytes(text: ByteBatch, cover: Cover) -> Sequence:
    n_bytes = np.diff(text.offsets)
    n_removed = cover.sizes()
    return (
        n_bytes,
        n_removed,
        cover.spans(),
        binary_column(
            text.values[cover.outside()], sizes_to_offsets(n_bytes - n_removed)
        ),
    )

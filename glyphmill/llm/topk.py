"""Exact top-k search by integer inner product, on a bit-sliced index (Rinfret et al., 2001).

A bit-sliced number is an array ``[slice, ..., word]`` of bitmaps: bit ``r`` of slice ``s`` is bit ``s`` of
row ``r``'s value in two's complement. One machine operation therefore processes 64 rows, and a component uses only
the bits it needs. Rows and queries are both partitioned into blocks, since either can be arbitrarily large. Each task
holds one query block and maintains its top-k rows while streaming through a *stripe* (subset) of the index blocks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.errors import SettingsError
from glyphmill.llm.frames import explode_range
from glyphmill.session import get_shuffle_partitions, materialize

_BLOCKS_SCHEMA = "block int, ids binary, dimensions long, n_slices long, longest double, slices binary"

# Queries are scored in batches of this size so that their score slices stay in the CPU cache.
_QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class BitSlicedIndex:
    """A reusable index, materialised in the shared directory as a table with one row per block of vectors."""

    blocks: DataFrame
    n_blocks: int
    scale: int


def build_index(
    vectors: DataFrame, scale: int = 64, block_rows: int = 4096
) -> BitSlicedIndex:
    """Build an index from ``vec_id`` and ``embedding``, quantising each component ``x`` to ``floor(scale * x)``.

    A row is dropped if its id, its vector or any component is null or non-finite, or if the vector's norm is
    large enough that scores could overflow 64 bits. Vectors with fewer dimensions are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    if min(scale, block_rows) < 1:
        raise SettingsError("the scale and the size of a block must be positive")
    rows = _quantize_vectors(vectors, scale)
    n_blocks = rows.count() // block_rows + 1
    rows = rows.groupBy("vec_id").agg(F.min("x").alias("x"))
    blocks = rows.withColumn(
        "block", F.pmod(F.hash("vec_id"), F.lit(n_blocks))
    ).groupBy("block")
    return BitSlicedIndex(
        materialize(
            blocks.applyInArrow(_build_index_block, _BLOCKS_SCHEMA), "bit-slices"
        ),
        n_blocks,
        scale,
    )


def top_inner_products(
    index: BitSlicedIndex, queries: DataFrame, k: int, block_queries: int = 8192
) -> DataFrame:
    """Return the top ``k`` rows for each query, as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Queries are preprocessed as in ``build_index``, and the score is the quantised inner product. Ties are broken by
    the smaller id. A query never matches the row with its own id. The result is empty if either input is empty.
    """
    if k < 1:
        raise SettingsError("k must be positive")
    query_index = build_index(queries, index.scale, block_queries)
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    n_stripes = min(index.n_blocks, math.ceil(4 * n_partitions / query_index.n_blocks))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile in groupby(rows, itemgetter("query_block", "stripe")):
            if (first_row := next(tile))["is_query"]:
                yield _search_stripe(_IndexBlock(first_row), map(_IndexBlock, tile), k)

    query_blocks = query_index.blocks.withColumns(
        {"query_block": F.col("block"), "is_query": F.lit(True)}
    )
    stripes = index.blocks.withColumns(
        {"stripe": F.col("block") % n_stripes, "is_query": F.lit(False)}
    )
    tiles = query_blocks.withColumn("stripe", explode_range(n_stripes))
    tiles = tiles.unionByName(
        stripes.withColumn("query_block", explode_range(query_index.n_blocks))
    )
    tiles = tiles.repartition(n_partitions, "query_block", "stripe")
    tiles = tiles.sortWithinPartitions("query_block", "stripe", F.desc("is_query"))
    candidates = tiles.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    squared_norm = F.aggregate(
        components, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) * scale + 1, 2)
    )
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**63))
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("x"),
    )


def _build_index_block(rows: pa.Table) -> pa.Table:
    """Encode a block of vectors, sorted by id, as a single index row."""
    rows = rows.sort_by("vec_id")
    vectors = rows["x"].combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.zeros((len(rows), lengths.max()), np.int64)
    values[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    n_slices = int(np.abs(values).max(initial=0)).bit_length() + 1
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy().astype("<i8").tobytes()],
            "dimensions": [values.shape[1]],
            "n_slices": [n_slices],
            "longest": [np.linalg.norm(values, axis=1).max()],
            "slices": [
                b"".join(
                    _to_bit_slices(attribute, n_slices).tobytes()
                    for attribute in values.T
                )
            ],
        }
    )


class _IndexBlock:
    """A deserialised index row: ``ids``, a bit-sliced number per attribute, and the maximum norm (``longest``)."""

    def __init__(self, row: dict) -> None:
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.longest = row["longest"]
        shape = row["dimensions"], row["n_slices"], math.ceil(len(self.ids) / 64)
        self.attributes = np.frombuffer(row["slices"], "<u8").reshape(shape)


def _search_stripe(
    queries: _IndexBlock, blocks: Iterable[_IndexBlock], k: int
) -> pa.RecordBatch:
    """Return the top ``k`` rows for each query across the given blocks."""
    query_indices = np.arange(len(queries.ids))
    weights = [
        _decode_bit_slices(attribute[:, query_indices // 64], query_indices)
        for attribute in queries.attributes
    ]
    batches = [
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in query_indices[::_QUERY_BATCH_SIZE]
    ]
    top_k = np.zeros((3, 0), np.int64)
    for block in blocks:
        n_slices = min(int(block.longest * queries.longest + 1).bit_length() + 1, 64)
        candidates = [
            _search_block(
                block, queries.ids[batch], [row[batch] for row in weights], n_slices, k
            )
            for batch in batches
        ]
        top_k = np.concatenate([top_k, *candidates], axis=1)
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        top_k = top_k[:, _rank_within_key(top_k[0]) < k]
    return pa.record_batch(dict(zip(("query_id", "vec_id", "score"), top_k)))


def _search_block(
    block: _IndexBlock,
    query_ids: np.ndarray,
    weights: list[np.ndarray],
    n_slices: int,
    k: int,
) -> np.ndarray:
    """Return each query's top ``k`` matches in one block, as stacked query ids, vector ids and scores."""
    scores = np.zeros((n_slices, len(query_ids), block.attributes.shape[2]), np.uint64)
    sign_extended = np.minimum(np.arange(n_slices), block.attributes.shape[1] - 1)
    for attribute, column in zip(block.attributes, weights):
        factors, factor_indices = np.unique(column, return_inverse=True)
        _add_bit_sliced(
            scores,
            _multiply_bit_sliced(attribute[sign_extended], factors),
            factor_indices,
        )
    query_indices, row_indices = _select_top_k(
        scores, _pack_bitmaps(query_ids[:, None] != block.ids), k
    )
    return np.stack(
        [
            query_ids[query_indices],
            block.ids[row_indices],
            _decode_bit_slices(
                scores[:, query_indices, row_indices // 64], row_indices
            ),
        ]
    )


def _decode_bit_slices(words: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Decode the integer values of the given rows from the 64-bit word that contains each row in every slice."""
    bits = (words.view(np.int64) >> (row_indices % 64)) & 1
    bits[-1] *= -1
    return (bits << np.arange(len(bits))[:, None]).sum(axis=0)


def _rank_within_key(keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group of equal keys. ``keys`` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    padded = np.pad(flags, [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and bit position of every set bit, in order."""
    return np.nonzero(
        np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
    )


def _to_bit_slices(values: np.ndarray, n_slices: int) -> np.ndarray:
    return _pack_bitmaps((values >> np.arange(n_slices)[:, None]) & 1 == 1)


def _add_bit_sliced(
    totals: np.ndarray,
    terms: np.ndarray,
    term_indices: np.ndarray | slice = slice(None),
) -> None:
    """Add the selected bit-sliced terms to ``totals`` in place, using ripple-carry addition."""
    carry = np.zeros_like(totals[0])
    for total, term_slice in zip(totals, terms, strict=True):
        term = term_slice[term_indices]
        carry_out = total & term
        total ^= term
        carry_out |= total & carry
        total ^= carry
        carry = carry_out


def _multiply_bit_sliced(attribute: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply a bit-sliced attribute by each factor using shift-and-add."""
    n_slices, all_ones = len(attribute), ~np.uint64(0)
    negated = attribute.copy()
    negated[1:] ^= np.bitwise_or.accumulate(attribute[:-1])
    signed = np.where((factors < 0)[:, None], negated[:, None], attribute[:, None])
    products = np.zeros_like(signed)
    for shift in range(min(int(np.abs(factors).max(initial=0)).bit_length(), n_slices)):
        mask = ((np.abs(factors) >> shift) & 1).astype(np.uint64) * all_ones
        _add_bit_sliced(products[shift:], signed[: n_slices - shift] & mask[:, None])
    return products


def _select_top_k(
    scores: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the top ``k`` rows, scanning from the most significant slice down.

    Rows still undecided after the last slice are exact ties, and fill the remaining slots in row order.
    """
    selected = np.zeros_like(candidates)
    undecided = candidates
    for bit_slice in [~scores[-1], *scores[-2::-1]]:
        higher = undecided & bit_slice
        within_k = np.bitwise_count(selected | higher).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, selected | higher, selected)
        undecided = np.where(within_k, undecided ^ higher, higher)
    n_remaining = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    tied = np.array(_find_set_bits(undecided))
    query_indices, row_indices = np.concatenate(
        [
            _find_set_bits(selected),
            tied[:, _rank_within_key(tied[0]) < n_remaining[tied[0]]],
        ],
        axis=1,
    )
    return query_indices, row_indices

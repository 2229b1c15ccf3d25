"""Builds word vectors by random indexing (Kanerva et al., 2000) and pools them into one vector per document.

Each word has a fixed, sparse, random *index vector* derived from its hash. Its *context vector* is the sum of
the index vectors of its neighbours across the corpus, so words that occur in similar contexts get similar vectors.
Case and punctuation are preserved. Words are hashed into a fixed number of buckets to bound the table size.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.llm.arrays import mix64, get_row_indices, run_starts
from glyphmill.llm.frames import slices
from glyphmill.llm.symbols import WordBatch

HASH_BUCKETS = 1 << 16
DIMENSIONS = 32
NONZEROS = 4
N_FEATURES = 3 * (DIMENSIONS + 1) + 2

# Each task splits its partial sums into _N_BLOCKS blocks, which are pre-aggregated in groups of _FAN_IN tasks.
_N_BLOCKS = 1024
_FAN_IN = 1024

_POOLED_WORDS = 1 << 16


def fit_context_vectors(docs: DataFrame) -> np.ndarray:
    """Compute the L2-normalised context vector of each hash bucket over the corpus. Unused buckets are zero.

    The sums are integers, so the result does not depend on how the documents are partitioned.
    """
    schema = "block int, part int, sums binary"
    sums = docs.select("text").mapInArrow(_sum_contexts, "block int, sums binary")
    sums = sums.withColumn(
        "part", F.floor(F.spark_partition_id() / _FAN_IN).cast("int")
    )
    sums = sums.groupBy("block", "part").applyInArrow(_sum_blocks, schema)
    table = np.zeros((_N_BLOCKS, HASH_BUCKETS * DIMENSIONS // _N_BLOCKS), np.float32)
    for row in sums.groupBy("block").applyInArrow(_sum_blocks, schema).collect():
        table[row.block] = np.frombuffer(row.sums, np.int64)
    table = table.reshape(HASH_BUCKETS, DIMENSIONS)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def pool_features(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Compute ``N_FEATURES`` features for each text by pooling over all of its words.

    The features are the mean context vector, mean index vector and mean word-shape index vector; the norm of
    each mean, which is high for repetitive text; the fraction of words with the same hash as the previous
    word; and the log-scaled word count.
    """
    words = WordBatch(texts)
    hashes = words.hashes()
    rows = get_row_indices(words.offsets)
    counts = np.diff(words.offsets)
    contexts = np.zeros((len(texts), DIMENSIONS))
    buckets = _hash_to_buckets(hashes)
    for row, (start, end) in enumerate(zip(words.offsets, words.offsets[1:])):
        for offset in range(start, end, _POOLED_WORDS):
            contexts[row] += context_vectors.take(
                buckets[offset : min(offset + _POOLED_WORDS, end)], axis=0
            ).sum(axis=0)
    sums = [contexts]
    for keys in (hashes, _word_shape_hashes(words)):
        totals = np.zeros(contexts.size, np.int64)
        for dimensions, signs in _index_vectors(keys):
            np.add.at(totals, rows * DIMENSIONS + dimensions, signs)
        sums.append(totals.reshape(contexts.shape) / np.sqrt(NONZEROS))
    means = [total / np.maximum(counts, 1)[:, None] for total in sums]
    norms = [np.linalg.norm(mean, axis=1) for mean in means]
    repeat_ratios = np.bincount(
        rows[~run_starts(rows, hashes)], minlength=len(texts)
    ) / np.maximum(counts, 1)
    return np.column_stack(
        [*means, *norms, repeat_ratios, np.log1p(counts) / 10]
    ).astype(np.float32)


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.int64) >> 40) & (HASH_BUCKETS - 1)


def _index_vectors(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimension and sign of each non-zero entry, using one byte of the hash per entry."""
    for entry in range(NONZEROS):
        bits = hashes.view(np.int64) >> 8 * entry
        yield (bits >> 1) & (DIMENSIONS - 1), (bits & 1) * 2 - 1


def _word_shape_hashes(words: WordBatch) -> np.ndarray:
    """Hash the character classes of each word's first, second and last bytes. This generalises to unseen words."""
    char_classes = np.arange(256)
    for alphabet in (string.digits, string.ascii_uppercase, string.ascii_lowercase):
        char_classes[list(alphabet.encode())] = ord(alphabet[0])
    char_classes[128:] = ord("a")
    data = np.frombuffer(words.data, np.uint8)
    first, second, last = (
        char_classes.take(data.take(pos))
        for pos in (words.starts, words.starts + 1, words.ends - 1)
    )
    return mix64(first << 16 | second << 8 | last)


def _sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(HASH_BUCKETS * DIMENSIONS, np.int64)
    for batch in slices(batches, "text"):
        words = WordBatch(batch["text"])
        hashes = words.hashes()
        rows = get_row_indices(words.offsets)
        bucket_offsets = _hash_to_buckets(hashes) * DIMENSIONS
        same_doc = rows[1:] == rows[:-1]
        for dimensions, signs in _index_vectors(hashes):
            np.add.at(
                table, bucket_offsets[1:] + dimensions[:-1], signs[:-1] * same_doc
            )
            np.add.at(table, bucket_offsets[:-1] + dimensions[1:], signs[1:] * same_doc)
    table = table.reshape(_N_BLOCKS, -1)
    nonzero_blocks = np.flatnonzero(table.any(axis=1)).astype(np.int32)
    yield pa.record_batch(
        {
            "block": nonzero_blocks,
            "sums": pa.array(
                [table[block].tobytes() for block in nonzero_blocks], pa.binary()
            ),
        }
    )


def _sum_blocks(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(sums.as_buffer(), np.int64) for sums in rows["sums"])
    return (
        rows.select(["block", "part"])
        .slice(0, 1)
        .append_column("sums", pa.array([total.tobytes()]))
    )

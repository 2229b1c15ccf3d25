"""Find and remove benchmark text in training documents, using a broadcast hash set of benchmark word n-grams."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.errors import SettingsError
from glyphmill.llm.arrays import (
    SPANS_TYPE,
    Cover,
    build_list_column,
    concat_ranges,
    get_row_indices,
    run_starts,
    window_hashes,
)
from glyphmill.llm.frames import annotate, slices, temp_column_name
from glyphmill.llm.symbols import BARE_WORDS, WordBatch, to_utf8_bytes
from glyphmill.session import PortableBroadcast, materialize

# Broadcast threshold for the benchmark text. Its hash set takes about ten times as much memory.
BROADCAST_BYTES = 8 << 20

# Maximum number of leading hash bits used to index the Bloom filter, which takes 32 MiB at this size.
_BLOOM_FILTER_BITS = 28

_HITS_SCHEMA = f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark n-gram.

    ``benchmark`` has ``item_id`` and ``text`` columns. An n-gram is ``window`` consecutive words of an item, or
    the whole item if it is shorter. Words are split on ASCII punctuation, control characters and whitespace,
    and A-Z is lowercased. Every hash match is verified against the actual words to rule out collisions.

    Adds ``n_words``, ``n_hit``, ``spans`` (maximal matched spans, as word offsets), ``item_ids`` (distinct, sorted
    as strings) and ``contaminated``. Null text has no words. Items with a null id still match but are not listed,
    and duplicate items count once. Each document row is evaluated independently.

    Benchmarks larger than ``broadcast_bytes`` fall back to a join, with the same result. In that case only a
    fixed-size Bloom filter is broadcast, and only the n-grams that pass it are shuffled.
    """
    if window < 1:
        raise SettingsError("a window must hold at least one word")
    items = benchmark.filter(F.col("text") != "").select(
        F.col("item_id").cast("string"), "text"
    )
    benchmark_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    if benchmark_bytes <= broadcast_bytes:
        index_broadcast = PortableBroadcast(
            docs.sparkSession, _NgramIndex(items.toArrow(), window)
        )
        annotated = annotate(
            docs, ["text"], _HITS_SCHEMA, lambda: index_broadcast.get().scan
        )
    else:
        annotated = _join_on_ngrams(docs, items, window)
    return annotated.withColumn("contaminated", F.col("n_hit") > 0)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, remove: str = "documents"
) -> DataFrame:
    """Remove the contamination detected by ``find_contamination``, returning only the input columns.

    ``remove="documents"`` drops contaminated documents. ``remove="spans"`` keeps all rows and deletes each matched
    span from ``text``, from its first word through its last. Uncontaminated and null texts are left unchanged.
    """
    if remove not in ("documents", "spans"):
        raise SettingsError(f"remove must be 'documents' or 'spans', not {remove!r}")
    annotated = find_contamination(
        docs.select(F.struct("*").alias("doc"), "text"), benchmark, window
    )
    if remove == "documents":
        return annotated.filter(~F.col("contaminated")).select("doc.*")
    cleaned = annotate(
        annotated, ["text", "spans"], "rest string", lambda: _remove_spans
    )
    text = F.when(F.col("contaminated"), F.col("rest")).otherwise(F.col("text"))
    return cleaned.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


class _BloomFilter:
    """Single-hash Bloom filter with one bit per hash prefix. It has no false negatives and few false positives."""

    def __init__(self, prefix_bits: int) -> None:
        self._shift = np.uint64(64 - prefix_bits)
        self._bits = np.zeros((1 << prefix_bits) // 64, np.int64)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit slot index and bit mask for each hash."""
        prefixes = (hashes >> self._shift).view(np.int64)
        return prefixes >> 6, 1 << (prefixes & 63)

    def add(self, slots: np.ndarray, masks: np.ndarray) -> None:
        np.bitwise_or.at(self._bits, slots, masks)

    def starts(self, words: WordBatch, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return the start positions of the n-grams that pass the filter and do not cross a text boundary.

        ``hashes`` must contain the hash of every ``width``-word n-gram in the batch.
        """
        slots, masks = self.places(hashes)
        starts = np.flatnonzero(self._bits.take(slots) & masks)
        return starts[
            starts + width <= words.offsets[get_row_indices(words.offsets, starts) + 1]
        ]


class _NgramIndex:
    """Index of a benchmark's distinct n-grams, sorted by hash, with a Bloom filter to prefilter lookups."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self._words = WordBatch(items["text"].combine_chunks(), BARE_WORDS)
        self._item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_indices = (
            pc.index_in(items["item_id"], self._item_ids).fill_null(-1).to_numpy()
        )
        hashes, starts, sizes = _extract_item_ngrams(self._words, window)
        ngram_ids = (
            self._words.excerpts(starts, sizes).dictionary_encode().indices.to_numpy()
        )
        order = np.lexsort((ngram_ids, hashes))
        group_starts = np.flatnonzero(run_starts(ngram_ids[order]))
        self._hashes, self._starts, self._sizes = (
            values[order[group_starts]] for values in (hashes, starts, sizes)
        )
        self._items = item_indices[get_row_indices(self._words.offsets, starts[order])]
        self._item_offsets = np.append(group_starts, len(order))
        self._widths = np.unique(sizes).tolist()
        self._sieve = _BloomFilter(
            min(len(group_starts).bit_length() + 8, _BLOOM_FILTER_BITS)
        )
        self._sieve.add(*self._sieve.places(self._hashes))

    def scan(self, texts: pa.Array) -> Sequence:
        """Compute the ``_HITS_SCHEMA`` columns for a batch of texts."""
        words = WordBatch(texts, BARE_WORDS)
        hashes = words.hashes()
        matches = [
            self._occurrences(words, window_hashes(hashes, width), width)
            for width in self._widths
        ]
        starts, ngrams = np.concatenate([np.zeros((2, 0), np.int64), *matches], axis=1)
        coverage = Cover(words.offsets, starts, starts + self._sizes[ngrams])

        rows, ngrams = _distinct_pairs(get_row_indices(words.offsets, starts), ngrams)
        counts = self._item_offsets[ngrams + 1] - self._item_offsets[ngrams]
        rows, items = _distinct_pairs(
            np.repeat(rows, counts),
            self._items[concat_ranges(self._item_offsets[ngrams], counts)],
        )
        item_ids = build_list_column(
            rows[items >= 0], self._item_ids.take(items[items >= 0]), len(texts)
        )
        return np.diff(words.offsets), coverage.sizes(), coverage.spans(), item_ids

    def _occurrences(
        self, words: WordBatch, hashes: np.ndarray, width: int
    ) -> np.ndarray:
        """Return the verified ``width``-word matches as two rows: start positions in ``words`` and n-gram indices."""
        starts = self._sieve.starts(words, hashes, width)
        lows, highs = (
            np.searchsorted(self._hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, ngrams = np.repeat(starts, highs - lows), concat_ranges(
            lows, highs - lows
        )
        candidates = words.excerpts(starts, np.full(len(starts), width))
        is_match = pc.equal(
            candidates, self._words.excerpts(self._starts[ngrams], self._sizes[ngrams])
        )
        return np.stack([starts, ngrams])[:, is_match.to_numpy(zero_copy_only=False)]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((right, left))
    order = order[run_starts(left[order], right[order])]
    return left[order], right[order]


def _extract_item_ngrams(
    words: WordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start position and word count of every n-gram in a batch of benchmark items."""
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - window + 1, lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    sizes = np.repeat(np.minimum(lengths, window), counts)
    word_hashes = words.hashes()
    hashes = np.zeros(len(starts), np.uint64)
    for width in np.unique(sizes).tolist():
        hashes[sizes == width] = window_hashes(word_hashes, width)[
            starts[sizes == width]
        ]
    return hashes, starts, sizes


def _build_ngram_table(items: DataFrame, window: int) -> DataFrame:
    """Build a table of each item's distinct n-grams and materialize it to shared storage."""

    def explode_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = WordBatch(batch["text"], BARE_WORDS)
            hashes, starts, sizes = _extract_item_ngrams(words, window)
            ngrams = {
                "gram": words.excerpts(starts, sizes),
                "hash": hashes.view(np.int64),
                "size": sizes,
            }
            yield pa.record_batch(
                {
                    **ngrams,
                    "item_id": batch["item_id"].take(
                        get_row_indices(words.offsets, starts)
                    ),
                }
            )

    return materialize(
        items.mapInArrow(
            explode_ngrams, "gram binary, hash long, size long, item_id string"
        ).distinct(),
        "windows",
    )


def _build_bloom_filter(ngrams: DataFrame) -> _BloomFilter:
    """Build a maximum-size Bloom filter with a Spark aggregation, collecting at most one row per 64-bit slot."""
    prefix = F.shiftrightunsigned("hash", 64 - _BLOOM_FILTER_BITS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (prefix % 64).cast("int")
    )
    slot_masks = ngrams.groupBy(F.shiftright(prefix, 6)).agg(F.bit_or(mask)).toArrow()
    bloom_filter = _BloomFilter(_BLOOM_FILTER_BITS)
    bloom_filter.add(*(column.to_numpy() for column in slot_masks.columns))
    return bloom_filter


def _join_on_ngrams(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Add the ``_HITS_SCHEMA`` columns by joining on n-gram text, for benchmarks too large to broadcast."""

    def extract_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom_filter = bloom_broadcast.get()
        for batch in slices(batches, "text"):
            words = WordBatch(batch["text"], BARE_WORDS)
            hashes = words.hashes()
            for width in widths:
                starts = bloom_filter.starts(words, window_hashes(hashes, width), width)
                rows = get_row_indices(words.offsets, starts)
                ngrams = words.excerpts(starts, np.full(len(starts), width))
                yield pa.record_batch(
                    {
                        key: batch[key].take(rows),
                        "gram": ngrams,
                        "start": starts - words.offsets[rows],
                    }
                )

    def summarise_hits(
        texts: pa.Array, spans: pa.Array, item_ids: pa.Array
    ) -> Sequence:
        words = WordBatch(texts, BARE_WORDS)
        coverage = Cover.of_column(words.offsets, spans)
        return (
            np.diff(words.offsets),
            coverage.sizes(),
            coverage.spans(),
            item_ids.fill_null([]),
        )

    key = temp_column_name()
    spans = temp_column_name()
    item_ids = temp_column_name()
    benchmark_ngrams = _build_ngram_table(items, window)
    bloom_broadcast = PortableBroadcast(
        docs.sparkSession, _build_bloom_filter(benchmark_ngrams)
    )
    widths = [
        row["size"] for row in benchmark_ngrams.select("size").distinct().collect()
    ]
    keyed = docs.withColumn(key, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    candidates = (
        keyed.select(key, "text")
        .distinct()
        .mapInArrow(extract_candidates, f"{key} binary, gram binary, start long")
    )
    hits = candidates.join(benchmark_ngrams, "gram").withColumn(
        "end", F.col("start") + F.col("size")
    )
    hits_by_text = hits.groupBy(key).agg(
        F.collect_set(F.struct("start", "end")).alias(spans),
        F.sort_array(F.collect_set("item_id")).alias(item_ids),
    )
    annotated = annotate(
        keyed.join(hits_by_text, key, "left"),
        ["text", spans, item_ids],
        _HITS_SCHEMA,
        lambda: summarise_hits,
    )
    return annotated.drop(key, spans, item_ids)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Sequence:
    words = WordBatch(texts, BARE_WORDS)
    coverage = Cover.of_column(words.offsets, spans)
    base = words.text_starts[coverage.rows]
    bounds_by_row = [[0] for _ in range(len(texts))]
    for row, start, end in zip(
        coverage.rows,
        words.starts[coverage.starts] - base,
        words.ends[coverage.ends - 1] - base,
    ):
        bounds_by_row[row] += [start, end]
    clean_ranges = (zip(bounds[::2], [*bounds[1::2], None]) for bounds in bounds_by_row)
    return [
        [
            b"".join(text[start:end] for start, end in ranges)
            for text, ranges in zip(to_utf8_bytes(texts), clean_ranges)
        ]
    ]

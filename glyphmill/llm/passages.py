"""Shard a corpus so that identical symbol windows are co-located, without shuffling one row per window.

A window's *anchor* is the minimum hash of its short n-grams (winnowing: Schleimer et al., 2003), so identical
windows share an anchor. Consecutive windows with the same anchor form a *passage*. Passages are first shuffled
as fingerprints. Only those whose anchor occurs more than once are joined to their text and sent to the anchor's
shard, where an index finds the matches. Two rules keep shards small however repetitive the corpus is:

* The index needs only two copies of a passage. Later copies are marked ``surplus``: like the second, they are
  full duplicates. Copies are identified by a 64-bit content hash together with the 64-bit anchor.
* Passages whose anchor is still a hot key (``crowded``) are split again using longer n-grams. In the final pass
  the n-gram spans the whole window, so all passages with the same anchor are duplicates.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from glyphmill.errors import SettingsError
from glyphmill.llm.arrays import (
    Cover,
    concat_ranges,
    get_row_indices,
    run_starts,
    window_hashes,
    window_minima,
)
from glyphmill.llm.frames import (
    annotate,
    blocks,
    slices,
    temp_column_name,
    union_all,
    with_group_totals,
)
from glyphmill.llm.symbols import ByteBatch, WordBatch
from glyphmill.session import get_shuffle_partitions, materialize

SHARD_SYMBOLS = 200_000
INDEXED_COPIES = 2

# An anchor is hot if its passages would fill more than this fraction of a shard.
_HOT_ANCHOR_FRACTION = 0.25

# Number of rows a task buffers to mark surplus copies map-side, before the shuffle.
_COMBINED_ROWS = 250_000

# The low bits of a position hold the offset within a text. The high bits distinguish texts that share an id.
_OFFSET_BITS = 31

_FINGERPRINTS_SCHEMA = "anchor long, content long, doc_id long, source long, start long, size long, recurs boolean"
_PASSAGES_SCHEMA = (
    "anchor long, doc_id long, start long, size long, crowded boolean, data binary"
)


@dataclass(frozen=True)
class WindowConfig:
    """Settings for matching windows of ``width`` consecutive symbols. Copies are ranked by ascending ``order``."""

    symbols: type[ByteBatch] | type[WordBatch]
    width: int
    order: tuple[str, ...]
    shard_symbols: int = SHARD_SYMBOLS

    def __post_init__(self) -> None:
        if self.width < 1 or self.shard_symbols < 1:
            raise SettingsError("windows and shards must hold at least one symbol")

    def grams(self) -> list[int]:
        """Return the n-gram sizes used to compute anchors, from the first pass to the last."""
        return sorted(
            {max(1, self.width // 6), self.width - self.width // 12, self.width}
        )


def documents_to_sources(docs: DataFrame) -> DataFrame:
    """Convert documents with a non-null id to *sources*: ``data`` starting at position ``source`` of ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        _hashed_start_position().alias("source"),
        F.col("text").cast("binary").alias("data"),
    )


def _hashed_start_position() -> Column:
    """Return the position of a text's first symbol, derived from the text's hash."""
    return F.shiftleft(F.hash("text").cast("long"), _OFFSET_BITS)


def find_spans(
    sources: DataFrame, config: WindowConfig, match_fn: Callable[..., np.ndarray]
) -> DataFrame:
    """Return the ``(doc_id, start, end)`` spans of matching windows and surplus passages. Spans may overlap.

    ``match_fn(symbols, doc_ids, starts)`` receives one shard's passages with their document ids and start
    positions. It returns the start positions of matching windows in ``symbols``.
    """

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in blocks(batches, "anchor", "size", config.shard_symbols):
            doc_ids = shard["doc_id"].to_numpy()
            starts = shard["start"].to_numpy()
            symbols = config.symbols(shard["data"])
            hits = match_fn(symbols, doc_ids, starts)
            cover = Cover(symbols.offsets, hits, hits + config.width)
            shift = starts[cover.rows] - symbols.offsets[cover.rows]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[cover.rows],
                    "start": cover.starts + shift,
                    "end": cover.ends + shift,
                }
            )

    passages, surplus = shard_passages(sources, config)
    shards = passages.repartition(
        get_shuffle_partitions(sources.sparkSession), "anchor"
    )
    shards = shards.sortWithinPartitions("anchor", "doc_id", "start")
    matched_spans = shards.mapInArrow(
        search_shards, "doc_id long, start long, end long"
    )
    return matched_spans.unionByName(
        surplus.select("doc_id", "start", (F.col("start") + F.col("size")).alias("end"))
    )


def apply_spans(
    docs: DataFrame,
    spans: DataFrame,
    config: WindowConfig,
    schema: str,
    apply_fn: Callable,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``apply_fn(symbols, cover)`` from each batch of texts and spans."""

    def annotate_batch(texts: pa.Array, span_lists: pa.Array) -> Sequence:
        symbols = config.symbols(texts)
        return apply_fn(symbols, Cover.of_column(symbols.offsets, span_lists))

    spans_col = temp_column_name()
    origin_col = temp_column_name()
    spans = spans.withColumn(
        origin_col, F.shiftleft(F.shiftright("start", _OFFSET_BITS), _OFFSET_BITS)
    )
    offsets = F.struct(
        *((F.col(bound) - F.col(origin_col)).alias(bound) for bound in ("start", "end"))
    )
    spans_by_text = spans.groupBy("doc_id", origin_col).agg(
        F.collect_list(offsets).alias(spans_col)
    )
    joined = docs.withColumn(origin_col, _hashed_start_position()).join(
        spans_by_text, ["doc_id", origin_col], "left"
    )
    return annotate(joined, ["text", spans_col], schema, lambda: annotate_batch).drop(
        spans_col, origin_col
    )


def shard_passages(
    sources: DataFrame, config: WindowConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the passages to index, with their anchor and text, and the locations of the surplus passages."""
    indexed, surplus = [], []
    for ngram_size in config.grams():
        shared = materialize(
            _shared_fingerprints(sources, config, ngram_size), "fingerprints"
        )
        candidates = with_group_totals(
            shared.filter(~F.col("surplus")), "anchor", F.sum("size").alias("load")
        )
        is_hot = (F.col("load") > _HOT_ANCHOR_FRACTION * config.shard_symbols) & F.lit(
            ngram_size < config.width
        )
        passages = materialize(
            _with_passage_text(
                candidates.withColumn("crowded", is_hot), sources, config
            ),
            "passages",
        )
        surplus.append(shared.filter("surplus"))
        indexed.append(passages.filter(~F.col("crowded")).drop("crowded"))
        sources = passages.filter("crowded").select(
            "doc_id", F.col("start").alias("source"), "data"
        )
        if sources.isEmpty():
            break
    return union_all(indexed), union_all(surplus)


def _shared_fingerprints(
    sources: DataFrame, config: WindowConfig, ngram_size: int
) -> DataFrame:
    """Return fingerprints of the passages whose anchor occurs more than once, with a ``surplus`` flag."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        passages = (
            _fingerprint_passages(batch, config, ngram_size)
            for batch in slices(batches, "data")
        )
        return _mark_surplus_copies(passages, ["anchor"], ["doc_id", "start"])

    dedup_keys = ["anchor", "content"]
    schema = f"{_FINGERPRINTS_SCHEMA}, surplus boolean"
    is_repeated = (
        F.col("surplus")
        | F.col("recurs")
        | (F.count("*").over(_candidate_window(["anchor"])) > 1)
    )
    shared = (
        sources.mapInArrow(fingerprint_batches, schema)
        .withColumn("repeated", is_repeated)
        .filter("repeated")
    )
    marked = shared.drop("surplus", "repeated").mapInArrow(
        lambda batches: _mark_surplus_copies(batches, dedup_keys, config.order), schema
    )
    copy_rank = F.dense_rank().over(
        _candidate_window(dedup_keys).orderBy(*config.order)
    )
    return marked.withColumn(
        "surplus", F.col("surplus") | (copy_rank > INDEXED_COPIES)
    ).drop("content", "recurs")


def _candidate_window(keys: Sequence[str]) -> WindowSpec:
    """Partition by ``keys``. Rows already marked surplus dominate hot keys, so they are salted to avoid skew."""
    return Window.partitionBy(
        *keys, F.when(F.col("surplus"), F.hash("doc_id", "start"))
    )


def _mark_surplus_copies(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], order_by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Within one task, drop duplicate rows and mark copies beyond each key's first ``INDEXED_COPIES`` as surplus."""

    def mark_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(buffer).sort_by(
            [(name, "ascending") for name in (*keys, *order_by)]
        )
        rows = rows.filter(
            run_starts(*(rows[name].to_numpy() for name in ("doc_id", "start")))
        )
        is_new_key = run_starts(*(rows[name].to_numpy() for name in keys))
        running_rank = np.cumsum(
            is_new_key | run_starts(*(rows[name].to_numpy() for name in order_by))
        )
        rank_in_key = running_rank - np.maximum.accumulate(running_rank * is_new_key)
        return rows.append_column("surplus", pa.array(rank_in_key >= INDEXED_COPIES))

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _COMBINED_ROWS:
            yield mark_buffer(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield mark_buffer(buffer)


def _fingerprint_passages(
    sources: pa.RecordBatch, config: WindowConfig, ngram_size: int
) -> pa.RecordBatch:
    """Split sources into passages and fingerprint them.

    ``recurs`` flags passages that contain their anchor twice and so may have internal repeats.
    """
    symbols = config.symbols(sources["data"])
    hashes = symbols.hashes()
    ngram_hashes = window_hashes(hashes, ngram_size)
    anchors = window_minima(ngram_hashes, config.width - ngram_size + 1)

    window_ends = np.maximum(
        symbols.offsets[1:] - config.width + 1, symbols.offsets[:-1]
    )
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(run_starts(anchors)), symbols.offsets, window_ends]
        )
    )
    in_bounds = (
        boundaries[:-1] < window_ends[get_row_indices(symbols.offsets, boundaries[:-1])]
    )
    starts, stops = _split_runs(
        boundaries[:-1][in_bounds], boundaries[1:][in_bounds], 2 * config.width
    )
    ends = stops + config.width - 1
    rows = get_row_indices(symbols.offsets, starts)

    # If a window's first n-gram equals the next window's anchor, that n-gram occurs twice.
    repeat_positions = np.flatnonzero(ngram_hashes[: len(anchors[1:])] == anchors[1:])
    view = memoryview(hashes)
    content_hashes = [
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    source_starts = sources["source"].to_numpy()[rows]
    return pa.record_batch(
        {
            "anchor": anchors[starts].view(np.int64),
            "content": np.array(content_hashes, np.uint64).view(np.int64),
            "doc_id": sources["doc_id"].to_numpy()[rows],
            "source": source_starts,
            "start": source_starts + starts - symbols.offsets[rows],
            "size": ends - starts,
            "recurs": np.searchsorted(repeat_positions, starts)
            < np.searchsorted(repeat_positions, stops - 1),
        }
    )


def _split_runs(
    starts: np.ndarray, stops: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``max_length``. Only periodic text produces longer runs."""
    n_chunks = -((starts - stops) // max_length)
    starts = np.repeat(starts, n_chunks) + max_length * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return starts, np.minimum(starts + max_length, np.repeat(stops, n_chunks))


def _with_passage_text(
    candidates: DataFrame, sources: DataFrame, config: WindowConfig
) -> DataFrame:
    """Extract each candidate passage's text from its source, once even if the source row is duplicated."""

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            symbols = config.symbols(batch["data"])
            locations = batch["places"].flatten()
            rows = pc.list_parent_indices(batch["places"]).to_numpy()
            starts = (
                symbols.offsets[rows]
                + locations.field("start").to_numpy()
                - batch["source"].to_numpy()[rows]
            )
            sizes = locations.field("size").to_numpy()
            in_bounds = starts + sizes <= symbols.offsets[rows + 1]
            passages = pa.RecordBatch.from_struct_array(locations).add_column(
                1, "doc_id", batch["doc_id"].take(rows)
            )
            yield passages.filter(in_bounds).append_column(
                "data", symbols.excerpts(starts[in_bounds], sizes[in_bounds])
            )

    locations = F.collect_set(F.struct("anchor", "start", "size", "crowded")).alias(
        "places"
    )
    keys = ["doc_id", "source"]
    return (
        sources.join(candidates.groupBy(keys).agg(locations), keys)
        .dropDuplicates(keys)
        .mapInArrow(extract_passages, _PASSAGES_SCHEMA)
    )

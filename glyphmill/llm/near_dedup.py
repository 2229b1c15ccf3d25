"""Cluster near-duplicate documents with a chosen-path set similarity join (Christiani et al., 2018).

1. Each document becomes a set of 64-bit word shingle hashes. Identical sets are deduplicated to one *member*.
2. In each of several independent trees, a node picks one MinHash function and partitions its documents by
   their MinHash value. Nodes that are still too large are split recursively.
3. Leaves with the same minimum member merge into a candidate *pool*, so a group found by many trees is compared
   once. Each pool is compared pairwise on the full sets and emits only a spanning forest of its edges.
4. A large pool, such as a big cluster of near duplicates, is compared in small overlapping *cells*, which connects
   most of it. Unmatched members (``stray``), those outside the largest component, are then compared with the pool
   block by block, so no edge is missed.
5. Templated pages produce pools of unmatched members that are similar but below the threshold. Counting the
   shingles unique to each member prunes most of these pairs without comparing them.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.errors import SettingsError
from glyphmill.functions.arrow import to_lists, unpack
from glyphmill.llm.arrays import mix64, sizes_to_offsets, run_starts, window_hashes
from glyphmill.llm.components import connected_components
from glyphmill.llm.frames import (
    annotate,
    blocks,
    explode_range,
    slices,
    temp_column_name,
    union_all,
    with_group_totals,
)
from glyphmill.llm.symbols import LOWER_WORDS, WordBatch
from glyphmill.session import get_shuffle_partitions, materialize

MINHASH_FUNCTIONS = 256

# Tree depths at which Spark computes node sizes. Intermediate levels are traversed without counting.
DEPTHS = (4, 6, 8)

# Approximate documents per block: (minimum, for long documents; maximum, for short ones).
_BLOCK_DOCUMENTS = (32, 512)

# Cells per block, and the approximate number of documents per cell that are replicated to a second cell.
_CELLS_PER_BLOCK = 4
_CELL_PROBES = 16

_MATRIX_ENTRIES = 1 << 22

# Added to overlap ratios before pruning, so rounding error never discards a valid pair.
_ROUNDING_TOLERANCE = 1e-6

_SHINGLE_MEMBERS_SCHEMA = "shingle long, component long, member long, n_shingles long"

_with_totals = partial(with_group_totals, salt_by="member")


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Match criteria and tuning parameters for the similarity join.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. A pair exactly at
    the threshold is found with probability ``recall`` even in the deepest nodes. Recall is much higher for more
    similar pairs and in nodes that stop at ``leaf_size`` documents. ``block_shingles`` bounds per-task memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 32
    block_shingles: int = 500_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise SettingsError("threshold must be in (0, 1] and recall in (0, 1)")
        if min(self.shingle_words, self.leaf_size, self.block_shingles) < 1:
            raise SettingsError(
                "shingle_words, leaf_size and block_shingles must be positive"
            )

    @property
    def n_trees(self) -> int:
        """Number of trees needed to reach ``recall``. A pair's collision probability per level is its similarity."""
        miss_probability = 1 - self.threshold ** DEPTHS[-1]
        return (
            math.ceil(math.log(1 - self.recall, miss_probability))
            if miss_probability
            else 1
        )


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Text is
    tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle; a null
    text or one with no words matches nothing. Rows with a null id are dropped. Rows sharing an id are treated as
    one document, with the edges of all its texts and their maximum shingle count.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    texts = texts.withColumn("member", F.xxhash64("doc_id", "text"))
    schema = "n_shingles long, fingerprint binary, tokens binary"
    sketches = annotate(
        texts,
        ["text"],
        schema,
        lambda: lambda batch: _compute_minhash_sketches(batch, config),
    )
    sketches = materialize(sketches.drop("text"), "sketches")

    distinct = sketches.filter("n_shingles > 0").groupBy("fingerprint", "n_shingles")
    representative = F.min(F.struct("doc_id", "member"))["member"]
    distinct = distinct.agg(
        representative.alias("member"), F.first("tokens").alias("tokens")
    )
    components = _cluster_pools(
        _build_candidate_pools(distinct, config), texts, config
    ).toDF("first_copy", "least")

    exact_groups = _with_totals(
        sketches.drop("tokens"), "fingerprint", F.min("doc_id").alias("first_copy")
    )
    component = F.when(
        F.col("n_shingles") > 0, F.coalesce("least", "first_copy")
    ).otherwise(F.col("doc_id"))
    clusters = exact_groups.join(components, "first_copy", "left").groupBy("doc_id")
    clusters = clusters.agg(
        F.max("n_shingles").alias("n_shingles"), F.min(component).alias("component_id")
    )
    return clusters.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the documents kept by ``cluster_near_duplicates`` and those with a null id, with their input columns.

    Rows sharing an id are deduplicated to the one whose text sorts first.
    """
    duplicates = cluster_near_duplicates(docs, config).filter(~F.col("kept"))
    rank_col = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy("text")
    deduped = docs.dropna(subset="doc_id").join(duplicates, "doc_id", "left_anti")
    deduped = (
        deduped.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduped)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordBatch(texts, LOWER_WORDS)
    hashes = words.hashes()
    shingles = mix64(window_hashes(hashes, shingle_words))
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_words:
            doc_shingles = np.sort(shingles[start : end - shingle_words + 1])
        else:
            doc_shingles = mix64(window_hashes(hashes[start:end], max(end - start, 1)))
        sets.append(doc_shingles[run_starts(doc_shingles)])
    return sets


def _compute_minhash_sketches(texts: pa.Array, config: NearDuplicateConfig) -> Sequence:
    """Return each shingle set's size, 128-bit fingerprint and MinHash signature (16 bits per hash function)."""
    sets = _shingle_sets(texts, config.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = mix64(
        np.arange(MINHASH_FUNCTIONS) + config.seed * MINHASH_FUNCTIONS
    ).astype(np.uint32) | np.uint32(1)
    signatures = np.zeros((len(sets), MINHASH_FUNCTIONS), "<u2")
    signatures[sizes > 0] = np.transpose(
        [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers]
    )
    return (
        sizes,
        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        [row.tobytes() for row in signatures],
    )


def _compute_tree_paths(
    sketches: pa.RecordBatch, config: NearDuplicateConfig
) -> pa.RecordBatch:
    """For each document and tree, compute the node at ``DEPTHS[0]`` and the branches at the remaining depths."""
    signatures = unpack(sketches["tokens"], MINHASH_FUNCTIONS, "<u2")
    rows = np.repeat(np.arange(len(sketches)), config.n_trees)
    path = [np.tile(mix64(np.arange(config.n_trees)), len(sketches))]
    for _ in range(DEPTHS[-1]):
        path.append(mix64(path[-1] + signatures[rows, path[-1] % MINHASH_FUNCTIONS]))
    branches = np.column_stack([path[depth] for depth in DEPTHS[1:]]).astype(np.int32)
    members = sketches.select(["member", "n_shingles"]).take(rows)
    return members.append_column(
        "node", pa.array(path[DEPTHS[0]].view(np.int64))
    ).append_column("branches", to_lists(branches))


def _build_candidate_pools(
    sketches: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Assign members to candidate pools, returning ``pool``, ``member``, ``weight`` and the pool's ``n_cells``."""
    members = sketches.select("member", "n_shingles", "tokens").mapInArrow(
        lambda batches: (
            _compute_tree_paths(batch, config) for batch in slices(batches, "tokens")
        ),
        "member long, n_shingles long, node long, branches array<int>",
    )
    totals = F.count("*").alias("size"), F.min("member").alias("pool")
    should_split = (F.col("size") > config.leaf_size) & (F.size("branches") > 0)
    child_cols = {
        "node": F.xxhash64("node", F.col("branches")[0]),
        "branches": F.slice("branches", 2, len(DEPTHS)),
    }
    leaves = []
    while not leaves or not members.isEmpty():
        nodes = materialize(
            _with_totals(members, "node", *totals, having=F.col("size") > 1), "nodes"
        )
        leaves.append(nodes.filter(~should_split))
        members = (
            nodes.filter(should_split).withColumns(child_cols).drop("size", "pool")
        )

    max_weight, min_weight = (
        F.lit(config.block_shingles // count + 1) for count in _BLOCK_DOCUMENTS
    )
    weight = F.least(F.greatest("n_shingles", min_weight), max_weight).alias("weight")
    pools = union_all(leaves).select("pool", "member", weight).distinct()
    n_cells = F.ceil(F.sum("weight") / config.block_shingles * _CELLS_PER_BLOCK)
    return materialize(_with_totals(pools, "pool", n_cells.alias("n_cells")), "pools")


def _seeded_random_int(seed: str, limit: Column | str) -> Column:
    """Return a deterministic pseudorandom integer in ``[0, limit)`` for each pool member."""
    return F.pmod(F.xxhash64(F.lit(seed), "pool", "member"), limit)


def _cluster_pools(
    pools: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Compute connected components over the matching pairs in all pools."""
    # Members scale with the corpus, so never broadcast them. Deduplication also reuses the merge join's sort order.
    candidates = pools.select("member").hint("merge")
    texts = materialize(
        texts.join(candidates, "member", "left_semi").dropDuplicates(
            ["member", "doc_id"]
        ),
        "candidates",
    )
    cell_weight = F.lit(config.block_shingles // _CELLS_PER_BLOCK + 1)
    primary_cell = _seeded_random_int("home", "n_cells")
    is_probe = _seeded_random_int("visitor", cell_weight) < _CELL_PROBES * F.col(
        "weight"
    )
    probe_cell = F.when(is_probe, _seeded_random_int("visited", "n_cells")).otherwise(
        primary_cell
    )
    cells = pools.withColumn(
        "cell_no", F.explode(F.array_distinct(F.array(primary_cell, probe_cell)))
    )
    components = connected_components(
        _link_within_cells(
            cells.withColumn("cell", F.xxhash64("pool", "cell_no")), texts, config
        )
    )

    labeled = texts.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("other", "doc_id")
    )
    members = materialize(
        _filter_unresolved_pools(
            pools.filter("n_cells > 1"), labeled.select("member", "component"), config
        ),
        "strays",
    )
    if members.isEmpty():
        return components
    return connected_components(
        components.union(
            _link_within_cells(
                _build_unmatched_cells(members, labeled, config), texts, config
            )
        )
    )


def _filter_unresolved_pools(
    pools: DataFrame, components: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return all members of pools that have unmatched members. A pool is ``crowded`` if those exceed one block."""
    members = pools.join(components, "member").withColumn(
        "cell_no", _seeded_random_int("home", "n_cells")
    )
    component_weights = members.groupBy("pool", "n_cells", "component").agg(
        F.sum("weight").alias("load")
    )
    pool_stats = component_weights.groupBy("pool", "n_cells").agg(
        F.max_by("component", F.struct("load", "component")).alias("bulk"),
        (F.sum("load") - F.max("load")).alias("stray_load"),
    )
    unresolved_cells = pool_stats.filter("stray_load > 0").withColumn(
        "cell_no", explode_range(F.col("n_cells"))
    )
    is_unmatched = F.col("component") != F.col("bulk")
    is_oversized = F.col("stray_load") > config.block_shingles
    members = members.join(unresolved_cells, ["pool", "cell_no"])
    return members.select(
        "pool",
        "member",
        "weight",
        is_unmatched.alias("stray"),
        is_oversized.alias("crowded"),
    )


def _build_unmatched_cells(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Build cells that pair each unmatched member with every member of its pool that it could match.

    If two sets have similarity ``t``, each shares at least a fraction ``t`` of its shingles with the other, and one
    shares at least ``2t / (1 + t)``. Only members that reach this higher bound need to be compared with the rest.
    """
    overlaps = _cross_component_overlap(
        texts.join(members.filter("crowded"), "member", "left_semi"), config
    )
    members = materialize(
        members.join(
            overlaps.withColumn("crowded", F.lit(True)), ["member", "crowded"], "left"
        ),
        "shares",
    )
    overlap = F.coalesce("share", F.lit(1.0)) + _ROUNDING_TOLERANCE
    is_unmatched = F.col("stray")
    high_overlap = overlap >= 2 * config.threshold / (1 + config.threshold)
    members = members.filter(overlap >= config.threshold)
    pairings = [
        (is_unmatched & high_overlap, F.lit(True)),
        (is_unmatched & ~high_overlap, ~is_unmatched & high_overlap),
    ]
    return union_all(
        _build_block_pairs(members, idx, *sides, config)
        for idx, sides in enumerate(pairings)
    )


def _cross_component_overlap(
    texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Compute ``share``, the fraction of each member's shingles that also occur in another ``component``.

    Members whose shingles are all shared are omitted.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the members containing each shingle. Two from different components suffice to mark it as shared."""
        for batch in slices(batches, "text"):
            batch = batch.sort_by("component")
            sets = _shingle_sets(batch["text"], config.shingle_words)
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            shingles = np.concatenate(sets).view(np.int64)
            order = np.argsort(shingles, kind="stable")
            rows = np.repeat(np.arange(len(sets)), sizes)[order]
            shingles = shingles[order]
            components = batch["component"].to_numpy()[rows]
            is_first = run_starts(shingles)
            is_last = np.roll(is_first, -1)
            keep_mask = (
                is_first
                | is_last
                | (components[is_first] == components[is_last])[np.cumsum(is_first) - 1]
            )
            columns = {
                "shingle": shingles,
                "component": components,
                "member": batch["member"].take(rows),
            }
            yield pa.record_batch({**columns, "n_shingles": sizes[rows]}).filter(
                keep_mask
            )

    postings = texts.select("member", "component", "text").mapInArrow(
        explode_shingles, _SHINGLE_MEMBERS_SCHEMA
    )
    is_unshared = (F.min("component") == F.max("component")).alias("unshared")
    unshared_postings = _with_totals(
        postings, "shingle", is_unshared, having=F.col("unshared")
    )
    return unshared_postings.groupBy("member").agg(
        (1 - F.count("*") / F.max("n_shingles")).alias("share")
    )


def _build_block_pairs(
    members: DataFrame,
    pairing_id: int,
    left: Column,
    right: Column,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Cross join each pool's blocks of ``left`` members with its blocks of ``right`` members, one cell per pair."""
    n_left, n_right = (
        F.ceil(F.sum(F.when(side, F.col("weight"))) / config.block_shingles)
        for side in (left, right)
    )
    has_both_sides = F.col("n_left").isNotNull() & F.col("n_right").isNotNull()
    members = _with_totals(
        members,
        "pool",
        n_left.alias("n_left"),
        n_right.alias("n_right"),
        having=has_both_sides,
    )
    left_members = members.filter(left).withColumn(
        "left", _seeded_random_int("block", "n_left")
    )
    right_members = members.filter(right).withColumn(
        "right", _seeded_random_int("block", "n_right")
    )
    cells = left_members.withColumn("right", explode_range(F.col("n_right")))
    cells = cells.unionByName(
        right_members.withColumn("left", explode_range(F.col("n_left")))
    )
    return cells.withColumn(
        "cell", F.xxhash64("pool", F.lit(pairing_id), "left", "right")
    )


def _link_within_cells(
    cells: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Link each document to the smallest ``doc_id`` reachable within its ``cell``."""

    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "cell", "weight", config.block_shingles // 4 + 1):
            sets, doc_ids = (
                _shingle_sets(block["text"], config.shingle_words),
                block["doc_id"].to_numpy(),
            )
            bounds = [*np.flatnonzero(run_starts(block["cell"].to_numpy())), len(block)]
            labels = [
                start + _label_components(sets[start:end], config.threshold)
                for start, end in pairwise(bounds)
            ]
            root_ids = doc_ids[np.concatenate(labels)]
            yield pa.record_batch({"doc_id": doc_ids, "other": root_ids}).filter(
                root_ids != doc_ids
            )

    members = cells.select("cell", "member", "weight").join(texts, "member")
    members = members.repartition(
        get_shuffle_partitions(cells.sparkSession), "cell"
    ).sortWithinPartitions("cell", "doc_id")
    return materialize(
        members.mapInArrow(emit_edges, "doc_id long, other long"), "links"
    )


def _label_components(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """Label each set with the lowest index in its connected component. Similarities are exact fractions."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets, sizes)
    cutoff = Fraction(threshold).limit_denominator(10**6)
    adjacency = (
        intersections * cutoff.denominator
        >= (sizes[:, None] + sizes - intersections) * cutoff.numerator
    )
    np.fill_diagonal(adjacency, True)
    labels = adjacency.argmax(axis=1)
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(sets)).min(axis=1)
    ):
        labels = next_labels[next_labels]
    return labels


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix times its transpose. Valid off the diagonal only."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = run_starts(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    chunk_size = _MATRIX_ENTRIES // len(sets) + 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections

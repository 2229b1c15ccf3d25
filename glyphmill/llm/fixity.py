"""Audit the replicas of WARC archives using Merkle trees.

The leaves of an archive's tree are its records. Each internal node covers a fixed offset range and hashes its
children in order. Replicas with equal root hashes hold identical bytes. When the roots differ, only the
mismatched subtrees are traversed, down to the records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.errors import SettingsError
from glyphmill.session import materialize

# Log2 of the range size at each internal level, from 64 KiB up to the root, which spans every offset.
RANGE_BITS = (16, 21, 26, 63)

_COPY_KEYS = ["replica", "archive"]


def build_merkle_trees(records: DataFrame) -> list[DataFrame]:
    """Build Merkle trees from the output of ``warc.read_records`` or ``warc.read_replicas``.

    Returns one DataFrame per level, leaves first. Each node has ``replica``, ``archive``, the start ``offset`` of its
    range, ``sha256``, and the total ``n_records`` and ``length`` of its subtree. Duplicate record rows count once.
    """
    levels = [
        materialize(
            records.withColumn("n_records", F.lit(1).cast("long")), "merkle-leaves"
        )
    ]
    child = F.struct("offset", "sha256", "n_records", "length")
    child_hashes = F.transform(
        "children", lambda node: F.concat_ws(":", node["offset"], F.hex(node["sha256"]))
    )
    sums = [
        F.aggregate(
            f"children.{name}",
            F.lit(0).cast("long"),
            lambda total, value: total + value,
        ).alias(name)
        for name in ("n_records", "length")
    ]
    for bits in RANGE_BITS:
        nodes = levels[-1].groupBy(
            *_COPY_KEYS, F.shiftleft(F.shiftright("offset", bits), bits).alias("offset")
        )
        nodes = nodes.agg(F.sort_array(F.collect_set(child)).alias("children"))
        digest = F.unhex(F.sha2(F.array_join(child_hashes, ","), 256)).alias("sha256")
        levels.append(
            materialize(
                nodes.select(*_COPY_KEYS, "offset", digest, *sums), "merkle-nodes"
            )
        )
    return levels


def audit_fixity(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare the given replicas and return, for each archive copy, one row per fault or a single ``intact`` row.

    Each row has the copy's ``root_sha256``, ``n_records`` and ``n_bytes``, null if the replica lacks the archive.
    Fault rows also have the ``offset``, the ``length``, ``record_id`` and ``target_uri`` of the expected record
    (falling back to the actual record), and a ``state``. A strict majority of the replicas determines what is expected:

    * ``altered``, ``missing``, ``extra``: the copy has different bytes, no record or an unexpected record there.
    * ``moved``: the copy has the record, but at ``found_at``, because earlier bytes were deleted or inserted.
    * ``disputed``: no version has a majority, for example when there are only two replicas.

    Records from unlisted replicas, or with a null archive name, are ignored.
    """
    replicas = sorted(set(replicas))
    if len(replicas) < 2:
        raise SettingsError("an audit needs at least two replicas")
    records = records.select(
        *_COPY_KEYS, "offset", "length", "sha256", "record_id", "target_uri"
    )
    *levels, roots = build_merkle_trees(
        records.filter(F.col("replica").isin(replicas) & F.col("archive").isNotNull())
    )

    candidates = roots
    for nodes, parent_bits in zip(reversed(levels), reversed(RANGE_BITS), strict=True):
        parents = _find_mismatches(candidates, len(replicas)).withColumnRenamed(
            "offset", "parent"
        )
        children = nodes.withColumn(
            "parent", F.shiftleft(F.shiftright("offset", parent_bits), parent_bits)
        )
        candidates = children.join(parents, ["archive", "parent"], "left_semi")

    copies = roots.select(*_COPY_KEYS, F.lower(F.hex("sha256")), "n_records", "length")
    copies = copies.toDF(*_COPY_KEYS, "root_sha256", "n_records", "n_bytes")
    return copies.join(
        _classify_faults(candidates, replicas), _COPY_KEYS, "full"
    ).fillna({"state": "intact"})


def _find_mismatches(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Return the ``(archive, offset)`` keys where the replicas' hashes differ or a replica has no node."""
    is_mismatch = (F.min("sha256") != F.max("sha256")) | (F.count("*") < n_replicas)
    return (
        nodes.groupBy("archive", "offset")
        .agg(is_mismatch.alias("differ"))
        .filter("differ")
        .drop("differ")
    )


def _classify_faults(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Take a majority vote at each offset and classify how each replica outside the majority differs from it."""
    record = F.struct("replica", "sha256", "length", "record_id", "target_uri")
    by_offset = leaves.groupBy("archive", "offset").agg(
        F.sort_array(F.collect_set(record)).alias("held")
    )
    majority = F.filter(
        "held",
        lambda rec: 2
        * F.size(F.filter("held", lambda other: other["sha256"] == rec["sha256"]))
        > len(replicas),
    )
    votes = by_offset.select(
        "*",
        F.get(majority, 0).alias("right"),
        F.explode(F.lit(list(replicas))).alias("replica"),
    )
    votes = votes.withColumns(
        {
            "own": F.get(
                F.filter("held", lambda rec: rec["replica"] == F.col("replica")), 0
            ),
            "decided": F.col("right").isNotNull()
            | (2 * F.size("held") < len(replicas)),
        }
    )
    diffs = materialize(
        votes.filter("NOT decided OR NOT own.sha256 <=> right.sha256").drop("held"),
        "fixity-faults",
    )

    # A moved record appears twice: as missing at its expected offset, and as unexpected at its actual offset.
    locations = diffs.groupBy(*_COPY_KEYS, F.col("own.sha256").alias("record")).agg(
        F.min("offset").alias("found_at")
    )
    moves = locations.join(
        diffs.withColumn("record", F.col("right.sha256")),
        [*_COPY_KEYS, "record"],
        "left_semi",
    )
    faults = diffs.withColumn("about", F.coalesce("right", "own")).withColumn(
        "record", F.col("about.sha256")
    )
    faults = faults.join(moves, [*_COPY_KEYS, "record"], "left").filter(
        "right IS NOT NULL OR found_at IS NULL"
    )
    state = (
        F.when(~F.col("decided"), "disputed")
        .when(F.col("found_at").isNotNull(), "moved")
        .when(F.col("right").isNull(), "extra")
        .when(F.col("own").isNull(), "missing")
        .otherwise("altered")
    )
    record_columns = [f"about.{name}" for name in ("length", "record_id", "target_uri")]
    return faults.select(
        *_COPY_KEYS, state.alias("state"), "offset", *record_columns, "found_at"
    )

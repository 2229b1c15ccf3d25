"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.llm.frames import with_group_totals
from glyphmill.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges ``(doc_id, other)`` to one edge from each document to the minimum id in its component.

    The document with the minimum id gets no row. Self-loops and edges with a null endpoint are ignored. The number
    of iterations is logarithmic in the longest path, and each iteration is materialized to shared storage.
    """
    doc_id = F.col("doc_id")
    other = F.col("other")
    min_neighbour = F.col("least")
    edges = edges.filter(doc_id != other)
    while True:
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
            other > doc_id
        )
        edges = larger_neighbours.select(other, F.least(min_neighbour, doc_id)).toDF(
            "doc_id", "other"
        )

        # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
        edges = _with_min_neighbour(edges).select(
            F.when(other == min_neighbour, doc_id).otherwise(other), min_neighbour
        )
        edges = materialize(edges.toDF("doc_id", "other").distinct(), "links")

        # Converged once every component is a star: any node with a smaller neighbour has degree 1.
        not_converged = ((F.min(other) < doc_id) & (F.count("*") > 1)).alias(
            "unsettled"
        )
        if (
            _symmetrize_edges(edges)
            .groupBy(doc_id)
            .agg(not_converged)
            .filter("unsettled")
            .isEmpty()
        ):
            return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("doc_id", "other").union(edges.select("other", "doc_id"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, "doc_id", F.min("other").alias("least"), salt_by="other"
    )

"""Validate bit-sliced top-k search against plain integer arithmetic."""

import math

import numpy as np
import pytest

from glyphmill.llm.topk import build_index, top_inner_products
from glyphmill.session import create_local_df
from tests.support import INF, NAN, assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>"


def expected_top_k(vectors, query_ids, k):
    quantized = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in vectors
    }
    for query_id in query_ids:
        scores = [
            (
                -sum(x * y for x, y in zip(quantized[query_id], quantized[vec_id])),
                vec_id,
            )
            for vec_id in quantized
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("spread", "block_rows"), [(0.3, 4096), (0.01, 70), (5e6, 70), (0.3, 6)]
)
def test_results_are_exact_with_ties_large_values_and_many_blocks(
    spark, spread, block_rows
):
    matrix = np.random.default_rng(0).normal(0, spread, (300, 5))
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist(), -100))
    vectors_df = create_local_df(spark, vectors, SCHEMA)
    top_k_df = top_inner_products(
        build_index(vectors_df, 64, block_rows),
        vectors_df.filter("vec_id % 20 = 0"),
        7,
        block_queries=4,
    )
    assert_rows_equal(top_k_df, expected_top_k(vectors, range(-100, 200, 20), 7))


def test_handles_invalid_vectors_duplicate_ids_and_empty_input(spark):
    valid_vectors = [(1, [1.0, -1.0]), (2, [0.5]), (3, []), (4, [-2.0, 0.0, 3.0])]
    invalid_vectors = [
        (5, None),
        (6, [1.0, None]),
        (7, [NAN, 1.0]),
        (8, [-INF, 1.0]),
        (9, [1e30, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_local_df(
        spark, [*valid_vectors, *valid_vectors, (2, [0.75]), *invalid_vectors], SCHEMA
    ).selectExpr("*", "0 AS x", "0 AS rank")
    index = build_index(vectors_df, block_rows=1)
    assert_rows_equal(
        top_inner_products(index, vectors_df, 20),
        expected_top_k(valid_vectors, [1, 2, 3, 4], 20),
    )
    assert top_inner_products(
        build_index(vectors_df.limit(0)), vectors_df, 20
    ).isEmpty()
    assert top_inner_products(index, vectors_df.limit(0), 20).isEmpty()


def test_empty_query_set_returns_no_rows_with_multi_block_stripes(spark):
    vectors_df = create_local_df(
        spark, [(vec_id, [1.0]) for vec_id in range(300)], SCHEMA
    )
    assert top_inner_products(
        build_index(vectors_df, block_rows=1), vectors_df.limit(0), 3
    ).isEmpty()


def test_query_block_larger_than_scoring_batch(spark):
    vectors = list(
        enumerate(np.random.default_rng(1).normal(0, 0.3, (1100, 2)).tolist())
    )
    vectors_df = create_local_df(spark, vectors, SCHEMA)
    assert_rows_equal(
        top_inner_products(build_index(vectors_df), vectors_df, 2),
        expected_top_k(vectors, range(1100), 2),
    )


def test_index_deduplicates_ids_and_uses_minimal_bit_width(spark):
    vectors_df = spark.range(30_000).selectExpr(
        "least(id, 63) AS vec_id", "array(0.9, -0.9) AS embedding"
    )
    [block] = build_index(vectors_df, block_rows=50_000).blocks.collect()
    assert (len(block.ids), len(block.slices)) == (64 * 8, 2 * 7 * 8)

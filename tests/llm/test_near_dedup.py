"""Tests for the Chosen Path similarity join and connected components."""

import random

import pytest
from pyspark.sql import functions as F

from glyphmill.errors import SettingsError
from glyphmill.llm import near_dedup
from glyphmill.llm.components import connected_components
from glyphmill.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from glyphmill.session import create_local_df
from tests.llm import brute_force
from tests.llm.brute_force import make_documents, replace_random_words, generate_text
from tests.support import assert_rows_equal

DEDUP_RULE = NearDuplicateConfig(shingle_words=3, threshold=0.85)


def test_clusters_match_brute_force(spark):
    texts = brute_force.make_repetitive_corpus() | {
        1: "ONE",
        2: "Two words",
        3: "two\tWORDS",
        4: "",
        5: None,
    }
    clusters_df = cluster_near_duplicates(make_documents(spark, texts), DEDUP_RULE)
    assert_rows_equal(clusters_df, brute_force.near_duplicate_classes(texts, 3, 85))


def test_pairs_match_at_threshold_but_not_below(spark):
    texts = {}
    for pair in range(400):
        words = [f"p{pair}w{position}" for position in range(102)]
        texts |= {
            2 * pair: " ".join(words),
            2 * pair + 1: " ".join(words[: 87 - pair % 2]),
        }
    dropped_df = cluster_near_duplicates(
        make_documents(spark, texts), DEDUP_RULE
    ).filter("NOT kept")
    assert_rows_equal(
        dropped_df, [(2 * pair + 1, 85, 2 * pair, False) for pair in range(0, 400, 2)]
    )


def test_multi_block_pool_finds_all_matches(spark):
    base_text, texts = generate_text(0, 150), {}
    for seed in range(150):
        texts[seed + 100] = replace_random_words(base_text, seed, 1 + seed % 4)
    for seed in range(10):
        outlier_text = replace_random_words(base_text, 1000 + seed, 5)
        texts |= {
            seed: outlier_text,
            seed + 10: replace_random_words(outlier_text, 2000 + seed, 1),
        }
    config = NearDuplicateConfig(
        shingle_words=3, threshold=0.85, leaf_size=4, block_shingles=3000
    )
    assert_rows_equal(
        cluster_near_duplicates(make_documents(spark, texts), config),
        brute_force.near_duplicate_classes(texts, 3, 85),
    )


def test_unmatched_cells_cover_similar_pairs_and_exclude_dissimilar_template_pages(
    spark,
):
    words = [f"w{position}" for position in range(102)]
    lengths = {0: (102, 0), 1: (87, 0), 2: (102, 17), 3: (102, 12)} | dict.fromkeys(
        range(10, 60), (102, 18)
    )
    suffixes = {
        doc_id: [f"p{doc_id}w{position}" for position in range(n_unique)]
        for doc_id, (_, n_unique) in lengths.items()
    }
    texts = {
        doc_id: " ".join(words[:n_shared] + suffixes[doc_id])
        for doc_id, (n_shared, _) in lengths.items()
    }
    components_df = make_documents(spark, texts).selectExpr(
        "doc_id AS member", "doc_id AS component", "text"
    )
    members_df = components_df.selectExpr(
        "0L AS pool",
        "member",
        "100 AS weight",
        "member > 0 AS stray",
        "true AS crowded",
    )
    config = NearDuplicateConfig(shingle_words=3, threshold=0.85, block_shingles=100)
    cells = (
        near_dedup._build_unmatched_cells(members_df, components_df, config)
        .groupBy("cell")
        .agg(F.collect_set("member"))
        .collect()
    )
    assert {member for _, cell_members in cells for member in cell_members} == {
        0,
        1,
        2,
        3,
    }
    assert all(
        any({0, other_id} <= set(cell_members) for _, cell_members in cells)
        for other_id in (1, 2, 3)
    )


def test_template_page_clusters_match_brute_force(spark):
    template = generate_text(0, 100)
    texts = {
        doc_id: f"{template} {generate_text(doc_id, 6 + doc_id % 18)}"
        for doc_id in range(1, 200)
        if doc_id % 18 > 3 or doc_id < 4
    }
    texts |= {doc_id + 1000: f"{texts[doc_id]} again" for doc_id in range(17, 200, 18)}
    config = NearDuplicateConfig(
        shingle_words=3, threshold=0.85, leaf_size=4, block_shingles=1000
    )
    assert_rows_equal(
        cluster_near_duplicates(make_documents(spark, texts), config),
        brute_force.near_duplicate_classes(texts, 3, 85),
    )


def test_skewed_doc_id_does_not_overload_cells(spark):
    base_text = generate_text(0, 60)
    text_col = F.when(F.col("id") % 2 == 0, F.lit(base_text)).otherwise(
        F.concat(F.lit("note "), "id")
    )
    skewed_df = spark.range(120_000).select(
        F.lit(1).cast("long").alias("doc_id"), text_col.alias("text")
    )
    clusters_df = cluster_near_duplicates(
        skewed_df.union(make_documents(spark, {2: f"{base_text} more"})), DEDUP_RULE
    )
    assert_rows_equal(clusters_df, [(1, 58, 1, True), (2, 59, 1, False)])


def test_keeps_one_row_per_cluster(spark):
    base_text = generate_text(0, 200)
    docs_df = make_documents(
        spark,
        [
            (5, base_text),
            (5, base_text),
            (7, replace_random_words(base_text, 1, 1)),
            (None, base_text),
            (8, None),
            (9, None),
        ],
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(5, base_text), (None, base_text), (8, None), (9, None)],
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
    ]
    root_by_node = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_local_df(spark, [*edges, (None, 3)], "doc_id long, other long")
    )
    assert_rows_equal(
        components_df,
        [(node, root) for node, root in root_by_node.items() if node != root],
    )


def test_tree_count_increases_with_lower_threshold_or_higher_recall():
    assert NearDuplicateConfig(threshold=1).n_trees == 1
    assert (
        DEDUP_RULE.n_trees
        < NearDuplicateConfig().n_trees
        < NearDuplicateConfig(recall=0.99999).n_trees
    )
    with pytest.raises(SettingsError):
        NearDuplicateConfig(recall=1)

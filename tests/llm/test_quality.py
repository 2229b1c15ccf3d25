"""Tests for random-indexing word vectors and the calibrated quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from glyphmill.llm.quality import fit_quality_model, fit_temperature, score_quality
from glyphmill.llm.word_vectors import DIMENSIONS, fit_context_vectors, pool_features
from glyphmill.session import create_local_df
from tests.llm.brute_force import EDGE_CASE_TEXTS, make_documents, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def sample(doc_id):
    """Generate synthetic prose, or low-quality text (all caps or one repeated word) for every third ID."""
    text = generate_text(doc_id, 60, vocabulary=300)
    return (
        text
        if doc_id % 3
        else (text.upper().replace(" ", "!! ") if doc_id % 2 else f"x{doc_id} " * 60)
    )


def test_similar_contexts_give_similar_vectors_regardless_of_partitioning(spark):
    docs_df = make_documents(
        spark, dict(enumerate(["the cat sleeps", "the dog sleeps", "seven taxes rose"]))
    )
    vectors = fit_context_vectors(docs_df)
    cat, dog, taxes = pool_features(pa.array(["cat", "dog", "taxes"]), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and cat @ taxes < 0.5
    assert np.array_equal(vectors, fit_context_vectors(docs_df.coalesce(1)))


def test_classifies_unseen_documents_despite_invalid_labels(spark):
    docs_df = make_documents(
        spark,
        {doc_id: sample(doc_id) for doc_id in range(600)}
        | dict(enumerate(EDGE_CASE_TEXTS, 1000)),
    )
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (-1, 0),
    ]
    scored_df = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, create_local_df(spark, labels, LABEL_SCHEMA), max_examples=250
        ),
    )
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert (
        np.mean(
            [
                rows_by_id[doc_id].predicted == (doc_id % 3 > 0)
                for doc_id in range(300, 600)
            ]
        )
        >= 0.97
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    assert rows_by_id[1000].score == pytest.approx(rows_by_id[1001].score)


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(1, 1)], 0.5, 1), ([(1, 0), (2, 0)], 0, 0.5)],
)
def test_scores_are_defined_for_empty_or_single_class_labels(spark, labels, low, high):
    docs_df = make_documents(spark, {1: sample(1), 2: sample(2)})
    model = fit_quality_model(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    assert all(
        low <= row.score <= high for row in score_quality(docs_df, model).collect()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)

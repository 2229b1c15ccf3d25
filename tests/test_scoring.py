"""Tests for scoring operators on edge cases and empty inputs."""

import json

import numpy as np
import pytest
from glyphmill.operators import evaluation, requests, scoring
from glyphmill.operators.images import normalize_images
from tests.support import assert_rows_equal, make_raw_images


@pytest.fixture(scope="module")
def images(spark):
    return normalize_images(make_raw_images(spark, 12, 0)).coalesce(2)


def test_predictor_without_class_means_returns_null(images):
    predictor = evaluation.make_nearest_mean_predictor(
        evaluation.compute_class_means(images.filter("label > 9"))
    )
    scored_df = scoring.score_with(images, predictor, evaluation.NEAREST_MEAN_SCHEMA)
    assert_rows_equal(scored_df.select("prediction", "distance"), [(None, None)] * 12)

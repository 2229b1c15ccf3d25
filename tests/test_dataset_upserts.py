"""Tests for upserting images into a dataset without caching them."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from glyphmill.sources import stored
from tests.support import assert_rows_equal


def images(spark, id_range, label):
    return spark.range(id_range.start, id_range.stop, numPartitions=1).selectExpr(
        "id AS image_id",
        "'train' AS split",
        f"{label}L AS label",
        "array_repeat(0.5F, 784) AS image",
    )


def test_upsert_does_not_cache_images(spark, workspace, monkeypatch):
    workspace.dataset.replace(images(spark, range(2), 1))
    monkeypatch.setattr(
        stored, "cached", lambda df: pytest.fail(f"cached {df.columns}")
    )
    workspace.dataset.upsert(images(spark, range(1, 3), 2))
    assert_rows_equal(
        workspace.dataset.read().select("image_id", "label"), [(0, 1), (1, 2), (2, 2)]
    )


def test_upsert_of_nondeterministic_source_fails_and_preserves_existing_rows(
    spark, workspace, tmp_path
):
    workspace.dataset.replace(images(spark, range(4095, 4097), 1))
    marker_path = tmp_path / "seen"

    @F.udf("long")
    def nondeterministic_id():
        already_called = marker_path.exists()
        marker_path.touch()
        return 5000 if already_called else 0

    with pytest.raises(SparkRuntimeException, match="changed while"):
        workspace.dataset.upsert(
            images(spark, range(1), 2).withColumn(
                "image_id", nondeterministic_id.asNondeterministic()()
            )
        )
    assert_rows_equal(
        workspace.dataset.read().select("image_id", "label"), [(4095, 1), (4096, 1)]
    )

"""Tests for dataset preparation and ingestion from tables and IDX files."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from glyphmill.operators import deliveries, images
from glyphmill.session import create_local_df
from glyphmill.sources import idx
from glyphmill.sources.trees import list_folder, read_folder
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    timestamp_at,
    encode_idx_images,
    encode_idx_labels,
    make_raw_images,
    collect_rows,
    table,
)

BLACK, GREY = [0] * 784, [0.5] * 784


def make_deliveries(spark, *rows):
    return table(
        spark,
        "delivery_rows",
        "image_id delivery_id received_at label image",
        *rows,
        height=28,
        width=28,
    )


def read_baseline(workspace):
    return json.loads(Path(workspace.dataset.baseline_path).read_text())


def test_stores_double_precision_images_without_ids(spark, workspace):
    schema = "split string, label int, image array<double>, height int, width int"
    workspace.dataset.replace(
        create_local_df(spark, [("train", 7, GREY, 28, 28)], schema)
    )
    assert_rows_equal(
        workspace.dataset.read("train").select("image_id", "label", "image"),
        [(None, 7, GREY)],
    )


def test_volume_estimates_ignore_duplicates_and_row_order(spark):
    images_df = spark.range(90_000, numPartitions=1).select(
        (F.col("id") % 70_000).alias("image_id"),
        (F.col("id") / 45_000).cast("int").alias("week"),
        F.lit(1).alias("label"),
    )
    estimates = sorted(
        collect_rows(
            deliveries.estimate_image_volume(images_df, [], "week").drop("n_rows")
        )
    )
    assert [row[1:] for row in estimates] == [
        pytest.approx(exact_counts, rel=0.03)
        for exact_counts in ((45_000, 45_000), (45_000, 70_000))
    ]
    assert_rows_equal(
        deliveries.estimate_image_volume(
            images_df.union(images_df).repartition(5), [], "week"
        ).drop("n_rows"),
        estimates,
    )


def test_reshaping_and_flattening(spark):
    values = [1.0, None, NAN, INF, 5.0, 6.0]
    shapes = [(2, 3), (3, 3), (-2, -3), (None, 6), (2**62, 4)]
    reshaped_df = images.reshape_images(
        table(spark, "delivery_rows", "height width", *shapes, image=values)
    )
    assert_rows_equal(
        reshaped_df.select("grid", "error"),
        [([values[:3], values[3:]], None)] + [(None, "size_mismatch")] * 4,
    )
    assert_rows_equal(
        images.flatten_images(reshaped_df.filter("error IS NULL").select("grid")),
        [(values, 2, 3)],
    )


@pytest.mark.parametrize("reader", [read_folder, list_folder])
def test_validates_and_reads_idx_pairs(spark, tmp_path, reader):
    n = 2 * idx.IMAGES_PER_BLOCK + 3
    pixels = [i % 251 for i in range(n * 6)]
    labels = [i % 256 for i in range(n)]
    image_bytes = encode_idx_images(1, 1, 1, [9])
    label_bytes = encode_idx_labels([4])
    # All pairs except the first two are intentionally invalid.
    pairs = {
        "large": (encode_idx_images(n, 2, 3, pixels), encode_idx_labels(labels), "ok"),
        "empty": (encode_idx_images(0, 28, 28, []), encode_idx_labels([]), "ok"),
        "a": (None, label_bytes, "no_images"),
        "b": (image_bytes, None, "no_labels"),
        "c": (encode_idx_images(1, 1, 1, [9], magic=2049), label_bytes, "bad_header"),
        "d": (image_bytes[:10], label_bytes, "bad_header"),
        "e": (image_bytes, b"", "bad_header"),
        "f": (image_bytes + b"x", label_bytes, "bad_length"),
        "g": (encode_idx_images(*[2**32 - 1] * 3, [9]), label_bytes, "bad_length"),
        "h": (image_bytes, encode_idx_labels([4, 5]), "count_mismatch"),
    }
    for name, (*contents, _) in pairs.items():
        (tmp_path / name).mkdir()
        for file_type, data in zip(("images", "labels"), contents):
            (
                tmp_path
                / name
                / f"test-{file_type}.idx{'.tmp' if data is None else ''}"
            ).write_bytes(data or b"")

    files_df = reader(spark, str(tmp_path))
    assert_rows_equal(
        idx.validate_pairs(files_df).select("set_name", "verdict"),
        [(name, pair[2]) for name, pair in pairs.items()],
    )
    expected = [
        ("large", "test", i, labels[i], pixels[6 * i : 6 * i + 6], 2, 3)
        for i in range(n)
    ]
    assert_rows_equal(idx.read_images(files_df), expected)

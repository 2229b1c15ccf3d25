"""Queries that prepare, incrementally load and profile the image dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators import deliveries, images
from glyphmill.plans import prepare
from glyphmill.queries.inputs import read_folder_files, read_raw_images
from glyphmill.session import repartition_if_small
from glyphmill.settings import Settings
from glyphmill.sources import idx
from glyphmill.sources.tables import read_table
from glyphmill.sources.trees import list_folder
from glyphmill.sources.workspace import Workspace


def _prepare_workspace(
    spark: SparkSession, data_dir: str, output: str | None, settings: Settings
) -> Workspace:
    workspace = Workspace(spark, output, settings)
    prepare.prepare_dataset(workspace, read_table(spark, data_dir, "digit_images"))
    return workspace


def _list_idx_files(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    return (
        list_folder(spark, folder)
        if folder
        else read_folder_files(spark, data_dir, "raw")
    )


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Store the normalised splits and the train baseline, and return each image with its label's baseline share."""
    dataset = _prepare_workspace(spark, data_dir, output, settings).dataset
    baseline = dataset.baseline().toDF("label", "baseline_share")
    stored = dataset.read().join(baseline, "label", "left")
    return stored.select(
        "image_id", "split", "label", "image", "height", "width", "baseline_share"
    )


def prepare_dataset_from_idx(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
    folder: str | None = None,
) -> DataFrame:
    """Store the images of all valid IDX pairs as a normalised dataset, and read it back."""
    workspace = Workspace(spark, output, settings)
    prepare.prepare_dataset_from_idx(
        workspace, _list_idx_files(spark, data_dir, folder)
    )
    return workspace.dataset.read().select(
        *idx.PAIR_KEY, "image_no", "label", "image", "height", "width"
    )


def idx_pair_audit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate each IDX pair, reporting the reason if it cannot be loaded."""
    return idx.validate_pairs(_list_idx_files(spark, data_dir, folder))


def validate_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each delivery's valid and invalid rows, and quarantine the malformed ones."""
    return prepare.validate_deliveries(
        Workspace(spark, output), read_table(spark, data_dir, "delivery_rows")
    )


def append_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Append valid delivery rows to the stored train split, and return the resulting counts per split and label."""
    workspace = _prepare_workspace(spark, data_dir, output, settings)
    prepare.append_deliveries(workspace, read_table(spark, data_dir, "delivery_rows"))
    return (
        workspace.dataset.read()
        .groupBy("split", "label")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("delivery_id").alias("n_appended"),
            F.count_distinct("image_id").alias("n_ids"),
        )
    )


def upsert_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert deliveries and corrections into the stored dataset, and read it back."""
    workspace = _prepare_workspace(spark, data_dir, output, settings)
    prepare.upsert_deliveries(workspace, read_table(spark, data_dir, "delivery_rows"))
    return workspace.dataset.read().select(
        "image_id", "split", "label", "image", "delivery_id", "outcome"
    )


def store_nested_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten request images sent as nested lists, and store each with its height and width."""
    return prepare.store_nested_images(
        Workspace(spark, output), read_table(spark, data_dir, "predict_requests")
    )


def reshape_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each delivered image into a 2D array using its height and width."""
    delivered_images = read_table(spark, data_dir, "delivery_rows").filter(
        F.col("image").isNotNull()
    )
    return images.reshape_images(delivered_images).select(
        "image_id", "delivery_id", "grid", "error"
    )


def pixel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each split's pixel statistics with the configured mean and standard deviation."""
    return images.compute_pixel_statistics(read_raw_images(spark, data_dir), ["split"])


def drawings_to_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each canvas drawing to a 28x28 greyscale image with light strokes on a black background."""
    drawings = repartition_if_small(read_table(spark, data_dir, "canvas_drawings"))
    return images.drawings_to_images(drawings).select("drawing_id", "image", "error")


def new_image_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's weekly and cumulative counts of distinct labelled images."""
    delivery_rows = deliveries.with_week(read_table(spark, data_dir, "delivery_rows"))
    volume = deliveries.estimate_image_volume(
        delivery_rows, ["site_code"], "week_start"
    )
    return volume.withColumnRenamed("images_in_period", "images_in_week")

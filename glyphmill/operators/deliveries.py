"""Validation, volume metrics and dataset upserts for labelled data delivered by sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.functions.common import first_failed_check, is_true
from glyphmill.functions.pixels import all_finite
from glyphmill.functions.times import utc_day, utc_week
from glyphmill.operators.images import (
    TRAIN,
    has_digit_label,
    has_model_shape,
    filter_by_checks,
)

NO_IMAGE = "no_image"

# Outcome for each row after deliveries are upserted into the prepared dataset.
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def _validation_checks() -> dict[str, Column]:
    return {
        "bad_label": has_digit_label(),
        NO_IMAGE: F.col("image").isNotNull(),
        "bad_shape": has_model_shape("image"),
        "bad_value": all_finite("image"),
    }


def with_week(rows: DataFrame) -> DataFrame:
    """Add ``week_start``, the Monday of the UTC week containing ``received_at``."""
    return rows.withColumn("week_start", utc_week("received_at"))


def with_capture_day(rows: DataFrame) -> DataFrame:
    """Add ``capture_day``, the UTC date of the site-reported ``captured_at``, falling back to ``received_at``."""
    return rows.withColumn(
        "capture_day", utc_day(F.coalesce("captured_at", "received_at"))
    )


def filter_valid_deliveries(rows: DataFrame) -> DataFrame:
    """Return rows that are valid for training: a digit label and 28x28 finite values."""
    return filter_by_checks(rows, _validation_checks())


def with_rejection_reason(rows: DataFrame) -> DataFrame:
    """Add ``reason``, the first failed validation check, or null for a valid row."""
    return rows.withColumn("reason", first_failed_check(_validation_checks()))


def filter_invalid_deliveries(rows: DataFrame) -> DataFrame:
    """Return rows with an invalid label, shape or value. A valid label without an image is not an error."""
    return with_rejection_reason(rows).filter(is_true(F.col("reason") != NO_IMAGE))


def summarize_delivery_quality(
    rows: DataFrame, by: Sequence[str] = ("delivery_id",)
) -> DataFrame:
    """Count total rows, distinct images, rows per rejection reason and valid rows for each group."""
    reason = F.col("reason")
    groups = with_rejection_reason(rows).groupBy(*by)
    return groups.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("image_id").alias("n_images"),
        *(
            F.count_if(reason == name).alias(f"n_{name}")
            for name in _validation_checks()
        ),
        F.count_if(reason.isNull()).alias("n_usable"),
    )


def to_training_rows(rows: DataFrame) -> DataFrame:
    """Convert valid deliveries to inserts for the train split, without deduplicating."""
    return filter_valid_deliveries(rows).withColumns(
        {"split": F.lit(TRAIN), "outcome": F.lit(INSERTED)}
    )


def get_latest_per_image(rows: DataFrame) -> DataFrame:
    """Deduplicate stored and delivered rows by ``image_id``, regardless of input order.

    Keep the greatest ``(received_at, delivery_id, label, image)``; deliveries take precedence over prepared rows.
    A prepared image keeps its split, so a correction never moves a test image into training.
    """
    sort_key = F.struct(
        "received_at", "delivery_id", "label", "image", "height", "width"
    )
    prepared_split = F.max(F.when(F.col("outcome") != INSERTED, F.col("split")))
    latest_df = rows.groupBy("image_id").agg(
        F.max(sort_key).alias("winner"), prepared_split.alias("home")
    )
    outcome = F.when(F.col("home").isNull(), INSERTED).when(
        F.col("winner.delivery_id").isNull(), KEPT
    )
    split = F.coalesce("home", F.lit(TRAIN))
    return latest_df.select(
        "image_id",
        split.alias("split"),
        "winner.*",
        outcome.otherwise(UPDATED).alias("outcome"),
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label for each image, treating a null ``received_at`` as oldest."""
    latest = F.max(F.struct("received_at", "delivery_id", "label")).alias("latest")
    latest_df = labels.dropna(subset="label").groupBy("image_id").agg(latest)
    return latest_df.select(
        "image_id", "latest.label", "latest.delivery_id", "latest.received_at"
    )


def estimate_image_volume(
    rows: DataFrame, by: Sequence[str], period_col: str
) -> DataFrame:
    """Count labelled rows and estimate distinct images per group and calendar period.

    Each period uses one fixed-size HyperLogLog sketch, and the cumulative count comes from their
    running union, so image IDs are never shuffled.
    """

    def estimate_distinct(sketch_col: str) -> Column:
        # Union the sketch with itself, because an unmerged sketch's estimate depends on insertion order.
        return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))

    sketches_df = (
        rows.dropna(subset="label")
        .groupBy(*by, period_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("image_id", _SKETCH_BITS).alias("own"),
        )
        .withColumn(
            "so_far",
            F.hll_union_agg("own").over(Window.partitionBy(*by).orderBy(period_col)),
        )
    )
    return sketches_df.select(
        *by,
        period_col,
        "n_rows",
        estimate_distinct("own").alias("images_in_period"),
        estimate_distinct("so_far").alias("images_so_far"),
    )

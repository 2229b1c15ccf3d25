"""Validating, normalising, reshaping and profiling tables of images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.functions import pixels
from glyphmill.functions.bitmaps import grayscale, invert, shrink_bitmap
from glyphmill.functions.common import first_failed_check, is_true
from glyphmill.network.model import N_CLASSES, N_PIXELS, IMAGE_SIDE
from glyphmill.settings import PIXEL_MEAN, PIXEL_STD

TRAIN, TEST = "train", "test"

CANVAS_SIDE = 280
INVALID_BITMAP = "Invalid bitmap"


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows whose split exactly matches ``split``."""
    return df.filter(F.col("split") == split)


def has_digit_label() -> Column:
    """Check that the label is one of the model's classes."""
    return F.col("label").between(0, N_CLASSES - 1)


def has_model_shape(col: str) -> Column:
    """Check that the declared shape and the array length match the model's input shape."""
    dimensions_match = (F.col("height") == IMAGE_SIDE) & (F.col("width") == IMAGE_SIDE)
    return dimensions_match & (F.array_size(col) == N_PIXELS)


def filter_by_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Return the rows that pass every check. Separate filters allow pushdown of simple predicates."""
    for check in checks.values():
        df = df.filter(check)
    return df


def _raw_image_checks() -> dict[str, Column]:
    return {
        "bad_split": F.col("split").isin(TRAIN, TEST),
        "bad_label": has_digit_label(),
        "bad_shape": has_model_shape("pixels"),
        "bad_value": pixels.all_bytes("pixels"),
    }


def filter_valid_images(raw_images: DataFrame) -> DataFrame:
    """Return the raw images that have a known split, a digit label and 28x28 byte pixels."""
    return filter_by_checks(raw_images, _raw_image_checks())


def filter_invalid_images(raw_images: DataFrame) -> DataFrame:
    """Return the raw images that fail validation, with the first failed check as ``reason``."""
    return raw_images.withColumn(
        "reason", first_failed_check(_raw_image_checks())
    ).dropna(subset="reason")


def normalize_images(
    raw_images: DataFrame,
    mean: float = PIXEL_MEAN,
    std: float = PIXEL_STD,
    element_type: str = "float",
) -> DataFrame:
    """Replace byte ``pixels`` with the standardised ``image``."""
    if std and raw_images.select("pixels").dtypes[0][1] == "array<int>":
        image = pixels.standardize_bytes("pixels", mean, std, element_type)
    else:
        image = pixels.standardize("pixels", mean, std, pixels.BYTE_MAX, element_type)
    return raw_images.withColumn("pixels", image).withColumnRenamed("pixels", "image")


def flatten_images(df: DataFrame, col: str = "grid") -> DataFrame:
    """Replace a nested array column with a flat ``image`` and its ``height`` and ``width``."""
    return df.withColumns(
        {
            "image": F.flatten(col),
            "height": F.array_size(col).cast("long"),
            "width": F.array_size(F.get(col, 0)).cast("long"),
        }
    ).drop(*({col} - {"image"}))


def reshape_images(df: DataFrame, col: str = "image") -> DataFrame:
    """Reshape each image into a ``height`` x ``width`` ``grid``, or set ``error`` on a size mismatch."""
    height, width = F.col("height"), F.col("width")
    size_matches = is_true(
        (height > 0)
        & (width > 0)
        & (F.try_multiply(height, width) == F.array_size(col))
    )
    grid = pixels.to_rows(col, height.cast("int"), width.cast("int"))
    return df.withColumns(
        {
            "grid": F.when(size_matches, grid),
            "error": F.when(~size_matches, "size_mismatch"),
        }
    )


def drawings_to_images(drawings: DataFrame) -> DataFrame:
    """Convert each RGBA canvas to a 28x28 ``image`` with values in [0, 1], or set ``error`` if invalid."""
    is_valid = is_true(
        (F.col("height") == CANVAS_SIDE)
        & (F.col("width") == CANVAS_SIDE)
        & (F.octet_length("rgba") == CANVAS_SIDE**2 * 4)
    )
    resized_bitmap = shrink_bitmap(
        F.when(is_valid, F.col("rgba")), CANVAS_SIDE, CANVAS_SIDE // IMAGE_SIDE
    )
    resized_df = drawings.withColumns(
        {"image": resized_bitmap, "error": F.when(~is_valid, INVALID_BITMAP)}
    )
    return resized_df.withColumn("image", invert(grayscale("image"))).drop(
        "rgba", "height", "width"
    )


def compute_brightness_histogram(
    images: DataFrame,
    by: Sequence[str] = (),
    bin_width: int = 1,
    mean: float = PIXEL_MEAN,
    std: float = PIXEL_STD,
) -> DataFrame:
    """Count pixels per group and brightness bin. Expects valid images, either raw or standardised.

    About 80% of pixels are background, so only pixels outside bin 0 are aggregated, along with one
    null sentinel per image. The count for bin 0 is derived by subtracting from the total pixel count.
    """
    is_raw = "pixels" in images.columns
    values = images.select(
        *by,
        F.explode(F.array_append("pixels" if is_raw else "image", None)).alias("value"),
    )
    brightness = F.col("value") if is_raw else pixels.to_byte(F.col("value"), mean, std)
    binned = values.withColumn(
        "bin", F.when(F.col("value").isNotNull(), (brightness / bin_width).cast("int"))
    )
    counts = binned.filter(~F.col("bin").eqNullSafe(0)).groupBy(*by, "bin").count()

    zero_bin = F.lit(0)
    n = F.col("count")
    is_sentinel = F.col("bin").isNull()
    bin_deltas = F.when(is_sentinel, F.create_map(zero_bin, n * N_PIXELS)).otherwise(
        F.create_map("bin", n, zero_bin, -n)
    )
    deltas_df = counts.select(*by, F.explode(bin_deltas).alias("bin", "n"))
    return (
        deltas_df.groupBy(*by, "bin").agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
    )


def compute_pixel_statistics(
    raw_images: DataFrame,
    by: Sequence[str] = (),
    mean: float = PIXEL_MEAN,
    std: float = PIXEL_STD,
) -> DataFrame:
    """Compute the pixel mean, standard deviation and non-zero pixel share of valid raw images.

    The mean and standard deviation are also reported after standardisation. All statistics are
    derived from the byte-value histogram, using exact arithmetic until the final division.
    """
    n = F.col("n").cast("decimal(19)")
    brightness = F.col("bin")
    sums = (
        compute_brightness_histogram(raw_images, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.sum(n * brightness).alias("first"),
            F.sum(n * (brightness * brightness)).alias("second"),
            F.sum(F.when(brightness > 0, F.col("n")).otherwise(0)).alias("inked"),
        )
    )
    scale = F.col("n") * float(pixels.BYTE_MAX)
    pixel_mean = F.col("first").cast("double") / scale
    pixel_std = F.sqrt(n * F.col("second") - F.col("first") * F.col("first")) / scale
    return sums.select(
        *by,
        (F.col("n") / N_PIXELS).cast("long").alias("n_images"),
        pixel_mean.alias("pixel_mean"),
        pixel_std.alias("pixel_std"),
        (F.col("inked") / F.col("n")).alias("ink_share"),
        ((pixel_mean - mean) / std).alias("standardised_mean"),
        (pixel_std / std).alias("standardised_std"),
    )

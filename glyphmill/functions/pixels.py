"""Scaling and validation of images stored as flat, row-major arrays."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphmill.functions.common import ColumnOrName
from glyphmill.settings import PIXEL_MEAN, PIXEL_STD

BYTE_MAX = 255

# An image whose maximum exceeds this is assumed to use the 0-255 range rather than 0-1.
BYTE_RANGE_CUTOFF = 1.5

# The smallest magnitude that overflows to infinity as float32.
_FLOAT32_OVERFLOW = 2.0**128 - 2.0**103


def scale_pixels(pixels: ColumnOrName) -> Column:
    """Scale byte values to floats in the 0-1 range."""
    return standardize(pixels, mean=0.0, std=1.0, divisor=BYTE_MAX)


def standardize(
    image: ColumnOrName,
    mean: float = PIXEL_MEAN,
    std: float = PIXEL_STD,
    divisor: float = 1,
    element_type: str = "float",
) -> Column:
    """Compute ``(x / divisor - mean) / std`` for each element in one pass, rounding only at the final cast."""
    return F.transform(
        image, lambda x: _standardize_value(x, mean, std, divisor, element_type)
    )


def standardize_bytes(
    pixels: ColumnOrName,
    mean: float = PIXEL_MEAN,
    std: float = PIXEL_STD,
    element_type: str = "float",
) -> Column:
    """Standardize an ``array<int>`` of pixels on the 0-255 scale.

    Uses a precomputed lookup table because Spark would evaluate the arithmetic in interpreted mode for each pixel.
    Values outside 0-255 fall back to direct computation.
    """
    lookup = F.lit((np.arange(BYTE_MAX + 1) / BYTE_MAX - mean) / std).cast(
        f"array<{element_type}>"
    )
    return F.transform(
        pixels,
        lambda x: F.coalesce(
            F.get(lookup, x), _standardize_value(x, mean, std, BYTE_MAX, element_type)
        ),
    )


def _standardize_value(
    x: Column, mean: float, std: float, divisor: float, element_type: str
) -> Column:
    return ((x / float(divisor) - mean) / std).cast(element_type)


def to_byte(value: Column, mean: float = PIXEL_MEAN, std: float = PIXEL_STD) -> Column:
    """Convert a standardized value back to the nearest byte value, clamped to 0-255."""
    intensity = (value.cast("double") * std + mean) * BYTE_MAX
    return (
        F.least(F.greatest(intensity, F.lit(0.0)), F.lit(float(BYTE_MAX))) + 0.5
    ).cast("int")


def in_byte_range(image: ColumnOrName, cutoff: float = BYTE_RANGE_CUTOFF) -> Column:
    """Check whether the image's maximum, cast to float32, is strictly greater than the cutoff."""
    return F.array_max(image).cast("float") > cutoff


def auto_scale(
    image: ColumnOrName,
    mean: float = 0.0,
    std: float = 1.0,
    cutoff: float = BYTE_RANGE_CUTOFF,
) -> Column:
    """Divide by 255 if the image appears to use the 0-255 range, then optionally standardize it.

    The heuristic misclassifies very dark byte images and already standardized ones; an infinite cutoff disables it.
    """
    return F.when(
        in_byte_range(image, cutoff), standardize(image, mean, std, BYTE_MAX)
    ).otherwise(standardize(image, mean, std))


def to_rows(image: ColumnOrName, height: Column, width: Column) -> Column:
    """Reshape a flat image into ``height`` arrays of ``width`` values. The caller must validate the dimensions."""
    row_indices = F.sequence(F.lit(0), height - 1)
    return F.transform(row_indices, lambda row: F.slice(image, row * width + 1, width))


def all_bytes(pixels: ColumnOrName) -> Column:
    """Return true if every value is in 0-255, and false or null otherwise."""
    in_range = (
        F.array_min(pixels).bitwiseOR(F.array_max(pixels)).bitwiseAND(~BYTE_MAX) == 0
    )
    # array_min and array_max skip null elements; array_contains detects them by returning null when nothing matches.
    return (F.array_size(pixels) == 0) | (in_range & ~F.array_contains(pixels, -1))


def all_finite(image: ColumnOrName) -> Column:
    """Return true if every value is finite as float32, and false or null otherwise."""
    return F.forall(image, lambda value: F.abs(value) < _FLOAT32_OVERFLOW)

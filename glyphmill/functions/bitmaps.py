"""From a colour canvas to a small grey image with bright ink on black."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphmill.functions.arrow import to_lists
from glyphmill.functions.common import ColumnOrName, bind
from glyphmill.functions.pixels import BYTE_MAX

# Weights of red, green and blue in a pixel's brightness.
LUMA_WEIGHTS = (0.299, 0.587, 0.114)

# Ink fainter than this is rounding noise on white paper.
_BLANK_THRESHOLD = 1e-9


def _index_array(count: Column | int) -> Column:
    return F.transform(
        F.array_repeat(F.lit(0), F.lit(count).cast("int")), lambda _, i: i
    )


def composite_on_white(rgba: ColumnOrName) -> Column:
    """Interleaved R, G, B, A bytes as the R, G, B values seen on white paper."""

    def blend(data: Column, pixel: Column) -> Column:
        alpha = data[pixel * 4 + 3]
        colours = F.slice(data, pixel * 4 + 1, 3)
        return F.transform(colours, lambda c: c * alpha / BYTE_MAX + (BYTE_MAX - alpha))

    return bind(
        rgba,
        lambda data: F.flatten(
            F.transform(_index_array(F.array_size(data) / 4), lambda p: blend(data, p))
        ),
    )


def downsample(
    image: ColumnOrName, height: int, width: int, factor: int = 10
) -> Column:
    """The mean of each ``factor`` by ``factor`` block of a one-channel image."""
    offsets = F.lit(
        [row * width + step for row in range(factor) for step in range(factor)]
    )

    def block_row(data: Column, row: Column) -> Column:
        def block_mean(block: Column) -> Column:
            corner = (row * width + block) * factor
            total = F.aggregate(
                offsets, F.lit(0.0), lambda sum_, at: sum_ + data[corner + at]
            )
            return total / factor**2

        return F.transform(_index_array(width // factor), block_mean)

    rows = _index_array(height // factor)
    return bind(
        image,
        lambda data: F.flatten(F.transform(rows, lambda row: block_row(data, row))),
    )


def shrink_bitmap(rgba: ColumnOrName, side: int, factor: int) -> Column:
    """``composite_on_white`` and ``downsample`` in one step, for a square bitmap held as binary.

    A canvas has over 300,000 bytes, too many for a lambda, so this runs vectorised. Every
    non-null value must have ``side * side * 4`` bytes.
    """
    small = side // factor

    def shrink_one(data: pa.Buffer) -> np.ndarray:
        planes = (
            np.frombuffer(data, np.uint8).reshape(-1, 4).T.astype(np.uint16, order="C")
        )
        ink = (BYTE_MAX - planes[:3]) * planes[3]
        strips = ink.reshape(3, small, factor, side).sum(axis=2, dtype=np.uint32)
        blocks = strips.reshape(3, small * small, factor).sum(axis=2)
        return (BYTE_MAX - blocks / (BYTE_MAX * factor**2)).T.ravel()

    @F.arrow_udf("array<double>")
    def shrink(bitmaps: pa.Array) -> pa.Array:
        images = [
            shrink_one(bitmap.as_buffer()) for bitmap in bitmaps if bitmap.is_valid
        ]
        return to_lists(np.reshape(images, (-1, 3 * small * small)), nulls_like=bitmaps)

    return shrink(rgba)


def grayscale(rgb: ColumnOrName) -> Column:
    """The unrounded brightness of interleaved R, G, B values."""

    def brightness(data: Column, pixel: Column) -> Column:
        return sum(
            data[pixel * 3 + i] * weight for i, weight in enumerate(LUMA_WEIGHTS)
        )

    return bind(
        rgb,
        lambda data: F.transform(
            _index_array(F.array_size(data) / 3), lambda p: brightness(data, p)
        ),
    )


def invert(gray: ColumnOrName) -> Column:
    """Dark ink on white, in 0-255, as bright ink on black, in 0-1."""
    ink = F.transform(gray, lambda value: (BYTE_MAX - value) / BYTE_MAX)
    return F.transform(
        ink,
        lambda value: F.when(F.abs(value) <= _BLANK_THRESHOLD, 0.0).otherwise(value),
    )

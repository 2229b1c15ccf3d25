"""Conversions between Arrow columns and NumPy matrices, and between arrays and packed bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphmill.errors import InvalidDataError
from glyphmill.functions.common import ColumnOrName


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null list."""
    if pc.any(pc.not_equal(pc.list_value_length(list_array), width)).as_py():
        raise InvalidDataError(f"every image must have {width} values")
    return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_lists(matrix: np.ndarray, nulls_like: pa.Array | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list array, inserting nulls wherever ``nulls_like`` is null."""
    null_mask = (
        pa.repeat(False, len(matrix)) if nulls_like is None else nulls_like.is_null()
    )
    sizes = np.where(null_mask.to_numpy(zero_copy_only=False), 0, matrix.shape[1])
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def pack(image: ColumnOrName, width: int, dtype: str) -> Column:
    """Serialize an array to a binary value, so caching, shuffling and transfer to Python only copy bytes."""

    @F.arrow_udf("binary")
    def pack_images(images: pa.Array) -> pa.Array:
        if images.null_count:
            raise InvalidDataError("an image is null")
        rows = to_matrix(images, width).astype(dtype, copy=False)
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return pack_images(image)


def unpack(packed: pa.Array | pa.ChunkedArray, width: int, dtype: str) -> np.ndarray:
    """Deserialize a binary column produced by ``pack`` into a matrix."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(-1, width)


def byte_values(data: ColumnOrName) -> Column:
    """Convert a non-null binary value to an array of unsigned bytes."""

    @F.arrow_udf("array<int>")
    def unsigned_bytes(values: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(values))]).astype(
            np.int32
        )
        flat_bytes = np.frombuffer(b"".join(values.to_pylist()), np.uint8)
        return pa.ListArray.from_arrays(offsets, flat_bytes.astype(np.int32))

    return unsigned_bytes(data)

"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
import struct
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from glyphmill.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")


def timestamp_at(hours):
    """Return the timestamp ``hours`` after midnight UTC on Monday, 2025-03-03."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(name, columns, *rows, **defaults):
    """Build an Arrow table with the named schema; columns not in ``columns`` use ``defaults`` or null."""
    records = [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark, name, columns, *rows, **defaults):
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, columns, *rows, **defaults))


def append_parquet_file(folder, name, columns, *rows, **defaults):
    """Write the result of ``make_arrow_table`` to a new Parquet file in ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, columns, *rows, **defaults),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def make_file_tree(spark, contents_by_path):
    """Build a ``workspace_files`` DataFrame with modification times increasing in insertion order."""
    encoded = [
        data.encode() if isinstance(data, str) else data
        for data in contents_by_path.values()
    ]
    rows = zip(
        contents_by_path, map(timestamp_at, range(len(contents_by_path))), encoded
    )
    return table(spark, "workspace_files", "file_path modified_at file_bytes", *rows)


def encode_idx_images(count, height, width, payload, magic=2051):
    return struct.pack(">4I", magic, count, height, width) + bytes(payload)


def encode_idx_labels(labels, count=None):
    return struct.pack(">2I", 2049, len(labels) if count is None else count) + bytes(
        labels
    )


def make_striped_pixels(label, seed):
    """Generate a noisy 8-bit image with a bright stripe whose position encodes the label."""
    pixels = np.random.default_rng(seed).integers(0, 40, (28, 28))
    pixels[
        2 + 6 * (label % 4) : 6 + 6 * (label % 4),
        2 + 8 * (label // 4) : 8 + 8 * (label // 4),
    ] += 200
    return pixels.ravel().tolist()


def standardise_pixels(pixels):
    return (np.asarray(pixels) / 255 - 0.1307) / 0.3081


def make_raw_images(spark, n_train, n_test):
    """Build a DataFrame of easily classified raw images, cycling through labels 0-9."""
    rows = [
        (i, "train" if i < n_train else "test", i % 10, make_striped_pixels(i % 10, i))
        for i in range(n_train + n_test)
    ]
    return table(
        spark, "digit_images", "image_id split label pixels", *rows, height=28, width=28
    )


def collect_rows(data):
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    if isinstance(data, DataFrame):
        data = data.toArrow()
    if isinstance(data, pa.Table):
        data = zip(*(column.to_pylist() for column in data.columns))
    return [tuple(map(_to_utc, row)) for row in data]


def _to_utc(value):
    return (
        value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, (int, float, np.number)) and not math.isnan(value):
        return 1, float(f"{value:.6g}") if isinstance(value, float) else value
    return 0, str(value)


def _is_close(left, right, tolerance):
    if left == right:
        return True
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return False


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicates; floats may differ by ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.400} is not {expected_row!r:.400}"
    assert len(actual) == len(expected)

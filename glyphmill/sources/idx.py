"""Readers for raw IDX file pairs: ``SET/SPLIT-images.idx`` and ``SET/SPLIT-labels.idx``.

A single file may contain most of the images. To avoid skew, files are split into blocks with a
fixed number of images, which are then repartitioned, joined and decoded.

The input is either a DataFrame with a ``file_bytes`` column or the output of ``list_folder``.
With the latter, each task reads only its own byte ranges, so there is no limit on file size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.arrow import byte_values
from glyphmill.functions.common import bind, first_failed_check, is_true, quotient
from glyphmill.session import get_shuffle_partitions
from glyphmill.sources.trees import extract_path_columns, read_range

# The header consists of big-endian 32-bit integers: magic number, item count and, for images,
# height and width. It is followed by one unsigned byte per pixel or label.
IMAGES_MAGIC, IMAGES_HEADER_BYTES = 2051, 16
LABELS_MAGIC, LABELS_HEADER_BYTES = 2049, 8

VERDICT_OK = "ok"
PAIR_KEY = ["set_name", "split"]

IMAGES_PER_BLOCK = 256


def select_idx_files(files_df: DataFrame) -> DataFrame:
    """Filter to IDX files and extract ``set_name``, ``split`` and ``part`` (images or labels) from the path."""
    return extract_path_columns(
        files_df, r"([^/]+)/(train|test)-(images|labels)\.idx", *PAIR_KEY, "part"
    )


def _with_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's parsed header fields, plus validity flags for its header and payload length."""
    idx_files_df = select_idx_files(files_df)
    if "file_bytes" in files_df.columns:
        header = F.substring("file_bytes", 1, IMAGES_HEADER_BYTES)
        idx_files_df = idx_files_df.withColumn("n_bytes", F.octet_length("file_bytes"))
    else:
        header = read_range(F.lit(0), F.lit(IMAGES_HEADER_BYTES))

    def read_uint32(index: int) -> Column:
        return F.conv(F.hex(F.substring("head", 4 * index + 1, 4)), 16, 10).cast("long")

    def choose_by_part(images_value: Column | int, labels_value: int) -> Column:
        return F.when(F.col("part") == "images", images_value).otherwise(labels_value)

    headers_df = idx_files_df.withColumn("head", header).withColumns(
        {
            "header_bytes": choose_by_part(IMAGES_HEADER_BYTES, LABELS_HEADER_BYTES),
            "count": read_uint32(1),
            "height": choose_by_part(read_uint32(2), 1),
            "width": choose_by_part(read_uint32(3), 1),
        }
    )
    payload_size = F.col("n_bytes") - F.col("header_bytes")
    return headers_df.withColumns(
        {
            "header_ok": (payload_size >= 0)
            & is_true(read_uint32(0) == choose_by_part(IMAGES_MAGIC, LABELS_MAGIC)),
            "length_ok": is_true(
                payload_size
                == F.try_multiply(F.try_multiply("count", "height"), "width")
            ),
        }
    )


def validate_pairs(files_df: DataFrame) -> DataFrame:
    """Return one row per file pair with its ``verdict`` and, if valid, its image count and shape."""
    header_fields = F.struct("header_ok", "length_ok", "count", "height", "width")
    pairs_df = (
        _with_headers(files_df)
        .groupBy(*PAIR_KEY)
        .agg(
            *(
                F.max(F.when(F.col("part") == part, header_fields)).alias(part)
                for part in ("images", "labels")
            )
        )
    )
    images, labels = F.col("images"), F.col("labels")
    checks = {
        "no_images": images.isNotNull(),
        "no_labels": labels.isNotNull(),
        "bad_header": images["header_ok"] & labels["header_ok"],
        "bad_length": images["length_ok"] & labels["length_ok"],
        "count_mismatch": images["count"] == labels["count"],
    }
    validated_df = pairs_df.withColumn(
        "verdict", F.coalesce(first_failed_check(checks), F.lit(VERDICT_OK))
    )
    valid_header = F.when(F.col("verdict") == VERDICT_OK, images)
    return validated_df.select(
        *PAIR_KEY,
        "verdict",
        valid_header["count"].alias("n_images"),
        valid_header["height"].alias("height"),
        valid_header["width"].alias("width"),
    )


def _split_into_blocks(headers_df: DataFrame, part: str) -> DataFrame:
    """Split the payload of each valid ``part`` file into one row per block, repartitioned by block."""
    count = F.col("count")
    item_bytes = F.col("height") * F.col("width")
    valid_df = headers_df.filter(
        (F.col("part") == part) & F.col("header_ok") & F.col("length_ok") & (count > 0)
    )
    block_ids = F.sequence(F.lit(0), quotient(count - 1, IMAGES_PER_BLOCK))

    def get_byte_range(block: Column) -> tuple[Column, Column]:
        start_index = block * IMAGES_PER_BLOCK
        n_items = F.least(count - start_index, F.lit(IMAGES_PER_BLOCK))
        return F.col("header_bytes") + start_index * item_bytes, n_items * item_bytes

    def slice_block(data: Column, block: Column) -> Column:
        start, length = get_byte_range(block)
        return F.substring(data, (start + 1).cast("int"), length.cast("int"))

    def repartition_blocks(*block_cols: Column | str) -> DataFrame:
        blocks_df = valid_df.select(*PAIR_KEY, "count", "height", "width", *block_cols)
        return blocks_df.repartition(
            get_shuffle_partitions(headers_df.sparkSession), *PAIR_KEY, "count", "block"
        )

    if "file_bytes" in headers_df.columns:
        payloads = bind(
            "file_bytes",
            lambda data: F.transform(block_ids, lambda block: slice_block(data, block)),
        )
        return repartition_blocks(F.posexplode(payloads).alias("block", part))
    block_refs_df = repartition_blocks(
        F.explode(block_ids).alias("block"), "root", "file_path", "header_bytes"
    )
    payloads_df = block_refs_df.withColumn(
        part, read_range(*get_byte_range(F.col("block")))
    )
    return payloads_df.drop("root", "file_path", "header_bytes")


def read_images(files_df: DataFrame) -> DataFrame:
    """Decode every valid file pair into one row per raw labelled image.

    The header count is part of the join key, so pairs with mismatched counts produce no rows.
    """
    headers_df = _with_headers(files_df)
    labels_df = _split_into_blocks(headers_df, "labels").drop("height", "width")
    joined_df = _split_into_blocks(headers_df, "images").join(
        labels_df.hint("shuffle_hash"), [*PAIR_KEY, "count", "block"]
    )
    image_size = (F.col("height") * F.col("width")).cast("int")

    def decode_image(data: Column, i: Column) -> Column:
        return F.struct(
            (F.col("block").cast("long") * IMAGES_PER_BLOCK + i).alias("image_no"),
            F.conv(F.hex(F.substring("labels", i + 1, 1)), 16, 10)
            .cast("long")
            .alias("label"),
            F.substring(data, i * image_size + 1, image_size).alias("pixels"),
        )

    indices = F.sequence(F.lit(0), F.octet_length("labels") - 1)
    images = bind(
        "images", lambda data: F.transform(indices, lambda i: decode_image(data, i))
    )
    images_df = joined_df.select(*PAIR_KEY, F.inline(images), "height", "width")
    return images_df.withColumn("pixels", byte_values("pixels"))

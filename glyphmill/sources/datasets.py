"""The prepared dataset: standardized images partitioned by split, and their label baseline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.functions.common import is_true
from glyphmill.operators.deliveries import KEPT, get_latest_per_image
from glyphmill.operators.drift import compute_distribution
from glyphmill.operators.images import TRAIN, filter_split
from glyphmill.settings import Settings
from glyphmill.sources.baselines import read_baseline, write_baseline
from glyphmill.sources.stored import Batch, BucketSpec, StoredTable, id_range_position

# An image is identified by its id, or by its IDX set and position. The last three columns record which
# delivery, if any, added or corrected it.
DATASET_SCHEMA = (
    "image_id long, set_name string, image_no long, split string, label long, "
    "image array<float>, height long, width long, delivery_id long, received_at timestamp, outcome string"
)


class Dataset:
    """A dataset stored under one folder, with each split bucketed by id. Columns omitted on write are null."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = Settings()
    ) -> None:
        self.spark = spark
        self.baseline_path = f"{path}/baseline.json"
        bucket_spec = BucketSpec(
            id_range_position("image_id"), settings.storage.buckets
        )
        rows_per_file = settings.dataset.rows_per_file
        self.images = StoredTable(
            spark,
            f"{path}/images",
            DATASET_SCHEMA,
            ["split"],
            bucket_spec,
            rows_per_file,
        )

    def read(
        self, split: str | None = None, received_before: datetime | None = None
    ) -> DataFrame:
        """Read images, optionally pruning to one split's partition and excluding any received at or after a cutoff."""
        images = (
            filter_split(self.images.read(), split) if split else self.images.read()
        )
        return (
            images.filter(~is_true(F.col("received_at") >= received_before))
            if received_before
            else images
        )

    def replace(self, images: DataFrame) -> None:
        """Overwrite the dataset with ``images``, even if empty, and recompute the baseline."""
        self.images.replace(_with_default_outcome(images))
        self.renew_baseline()

    def append(self, images: DataFrame, batch: Batch | None = None) -> None:
        """Append ``images`` without deduplicating or updating the baseline."""
        self.images.append(_with_default_outcome(images), batch)

    def upsert(self, images: DataFrame) -> None:
        """Upsert ``images`` and deduplicate by id. Only buckets with an incoming or duplicate id are rewritten."""
        duplicate_ids = (
            self.read()
            .dropna(subset="image_id")
            .groupBy("image_id")
            .count()
            .filter("count > 1")
        )
        # Skip caching: Spark caches arrays uncompressed, so each partition would grow to many times its size on disk.
        self.images.upsert(
            _with_default_outcome(images),
            get_latest_per_image,
            also_keys=duplicate_ids,
            cache=False,
        )

    def renew_baseline(self, received_before: datetime | None = None) -> None:
        """Recompute and save the baseline from the label distribution of the stored train split."""
        write_baseline(
            compute_distribution(self.read(TRAIN, received_before)), self.baseline_path
        )

    def baseline(self) -> DataFrame:
        """Read the saved baseline label distribution."""
        return read_baseline(self.spark, self.baseline_path)


def _with_default_outcome(images: DataFrame) -> DataFrame:
    return (
        images
        if "outcome" in images.columns
        else images.withColumn("outcome", F.lit(KEPT))
    )

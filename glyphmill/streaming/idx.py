"""Streaming ingestion of IDX image/label file pairs into the dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.operators.drift import with_shares
from glyphmill.operators.images import normalize_images
from glyphmill.session import cached
from glyphmill.sources import idx
from glyphmill.sources.stored import Batch, StoredTable
from glyphmill.sources.workspace import Workspace
from glyphmill.streaming.job import StreamJob

_PENDING_SCHEMA = (
    "set_name string, split string, file_path string, file_bytes binary, batch_no long"
)
_FILE_COLUMNS = ["file_path", "file_bytes"]


class IdxIngest(StreamJob):
    """Buffers each file until its pair is complete, then ingests or quarantines the pair exactly once.

    An unmatched file is written once, partitioned by batch, and its bytes are reread only when a file in that
    partition is matched. Each batch reads only the state written by earlier batches, so a replay sees the same files.
    """

    def __init__(self, workspace: Workspace, name: str = "idx") -> None:
        super().__init__(workspace, name)
        self._held = StoredTable(
            workspace.spark,
            self.path("held"),
            _PENDING_SCHEMA,
            partition_by=["batch_no"],
        )
        self._settled = self.table(
            "settled", "set_name string, split string, verdict string, batch_no long"
        )
        self._counts = self.table(
            "counts", "split string, label long, n long, pixel_sum long"
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        settings = self.workspace.settings.dataset
        processed, pending = (
            table.read().filter(F.col("batch_no") < batch.number)
            for table in (self._settled, self._held)
        )
        unprocessed = idx.select_idx_files(rows.select(*_FILE_COLUMNS)).join(
            processed, idx.PAIR_KEY, "left_anti"
        )
        with (
            cached(unprocessed.join(pending, "file_path", "left_anti")) as new_files,
            cached(
                new_files.select(*_FILE_COLUMNS).union(
                    _find_pending_matches(pending, new_files)
                )
            ) as files,
            cached(idx.read_images(files)) as raw_images,
        ):
            complete_pairs = idx.validate_pairs(files).filter(
                ~F.col("verdict").isin("no_images", "no_labels")
            )
            unmatched_files = new_files.join(complete_pairs, idx.PAIR_KEY, "left_anti")
            self._settled.append(
                complete_pairs.withColumn("batch_no", F.lit(batch.number)), batch
            )
            self._held.append(
                unmatched_files.withColumn("batch_no", F.lit(batch.number)), batch
            )
            self.workspace.dataset.append(
                normalize_images(raw_images, settings.mean, settings.std), batch
            )
            self._counts.replace(
                _accumulate_label_stats(raw_images, self._counts.read()), batch
            )

    def distribution(self) -> DataFrame:
        """Return the image count, share of the split and pixel sum for each ingested split and label."""
        shares = with_shares(self._counts.read(), ["split"])
        return shares.select(
            "split", "label", F.col("n").alias("n_images"), "share", "pixel_sum"
        )

    def waiting(self) -> DataFrame:
        """Return the paths of files that are still unmatched."""
        return (
            self._held.read()
            .join(self._settled.read(), idx.PAIR_KEY, "left_anti")
            .select("file_path")
        )

    def quarantined(self) -> DataFrame:
        """Return the complete pairs that failed validation, with their verdicts."""
        return (
            self._settled.read()
            .filter(F.col("verdict") != idx.VERDICT_OK)
            .drop("batch_no")
        )


def _find_pending_matches(pending: DataFrame, new_files: DataFrame) -> DataFrame:
    matches = pending.join(new_files.select(*idx.PAIR_KEY), idx.PAIR_KEY, "left_semi")
    batch_numbers = [
        row.batch_no for row in matches.select("batch_no").distinct().collect()
    ]
    return matches.filter(F.col("batch_no").isin(batch_numbers)).select(*_FILE_COLUMNS)


def _accumulate_label_stats(
    raw_images: DataFrame, previous_stats: DataFrame
) -> DataFrame:
    pixel_sum = F.aggregate(
        "pixels", F.lit(0).cast("long"), lambda acc, pixel: acc + pixel
    )
    counts = previous_stats.union(
        raw_images.select("split", "label", F.lit(1), pixel_sum)
    )
    return counts.groupBy("split", "label").agg(
        F.sum("n").alias("n"), F.sum("pixel_sum").alias("pixel_sum")
    )

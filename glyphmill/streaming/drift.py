"""Streaming label drift monitoring, grouped by delivery, day or any other key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.times import MICROS_PER_HOUR, micros_between
from glyphmill.operators.drift import (
    alert_text,
    count_bins,
    bin_map,
    build_drift_report_from_counts,
)
from glyphmill.sources.stored import Batch, id_range_position
from glyphmill.sources.workspace import Workspace
from glyphmill.streaming.job import StreamJob

# A row received more than this many hours after capture counts as late.
LATE_HOURS = 72

_REPORT_COLUMNS = (
    "counts map<long, long>, late_counts map<long, long>, n_labels long, n_late long, "
    "psi double, drifted boolean, alert string"
)


class DriftMonitor(StreamJob):
    """Maintains one drift report per value of ``key``, aggregated across all micro-batches.

    Label counts are kept in Spark's state store, and each micro-batch emits only the updated counts. Each report
    stores the full counts for its key. The alert is stored in the same row, so it is set and cleared together
    with the drift flag.
    """

    def __init__(
        self,
        workspace: Workspace,
        key: str,
        key_type: str,
        baseline: DataFrame | None = None,
    ) -> None:
        super().__init__(workspace, f"drift_by_{key}")
        self._key = key
        self._baseline = workspace.dataset.baseline() if baseline is None else baseline
        bucket_fn = {"long": id_range_position, "date": F.unix_date}.get(
            key_type, F.xxhash64
        )
        self._reports = self.table(
            "reports", f"{key} {key_type}, {_REPORT_COLUMNS}", bucket_fn(key)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_late = (
            micros_between("captured_at", "received_at") > LATE_HOURS * MICROS_PER_HOUR
        )
        return count_bins(
            stream, "label", [self._key], also=[F.count_if(is_late).alias("n_late")]
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        count_maps = {
            "counts": F.create_map("bin", "n"),
            "late_counts": F.create_map("bin", "n_late"),
        }
        labelled_maps = {
            name: F.when(F.col("bin").isNotNull(), map_col)
            for name, map_col in count_maps.items()
        }
        self._reports.upsert(rows.withColumns(labelled_maps), self._merge)

    def _merge(self, reports: DataFrame) -> DataFrame:
        """Keep the maximum (and therefore latest) count per key and label, then check each key for drift."""
        group_cols = [self._key]
        exploded = reports.select(
            *group_cols, "late_counts", F.explode_outer("counts").alias("bin", "n")
        )
        late_count = F.try_element_at("late_counts", "bin")
        counts = exploded.groupBy(*group_cols, "bin").agg(
            F.max("n").alias("n"), F.max(late_count).alias("late")
        )
        extra_aggs = [
            bin_map("late").alias("late_counts"),
            F.zeroifnull(F.sum("late")).alias("n_late"),
        ]
        merged = build_drift_report_from_counts(
            counts,
            self._baseline,
            group_cols,
            self.workspace.settings.drift.threshold,
            extra_aggs,
        )
        return merged.withColumns({"n_labels": F.col("n"), "alert": alert_text()})

    def reports(self) -> DataFrame:
        """Return the labelled and late row counts, population stability index (PSI) and drift flag per key."""
        return self._reports.read().drop("counts", "late_counts", "alert")

    def alerts(self) -> DataFrame:
        """Return a ``PSI=<value>`` alert for each key that is currently flagged as drifted."""
        return self._reports.read().select(self._key, "alert").dropna(subset="alert")

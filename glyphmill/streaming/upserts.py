"""Streaming upserts that maintain one row per key: labels, run progress and model stages.

Merges order rows by event time, never by arrival order, so a late row cannot overwrite a newer
one and replaying a batch is idempotent. The target table is the only state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.operators.deliveries import get_latest_labels
from glyphmill.operators.metrics import TEST_ACCURACY, value_step_struct, extract_step
from glyphmill.operators.registry import merge_version_states
from glyphmill.sources.stored import Batch, MergeFunction, id_range_position
from glyphmill.sources.workspace import Workspace
from glyphmill.streaming.job import StreamJob


class UpsertJob(StreamJob):
    """Upserts each batch into a keyed table, rewriting only the affected buckets."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        bucket_by: Column,
        merge_fn: MergeFunction,
    ) -> None:
        super().__init__(workspace, name)
        self.current = self.table("current", schema, bucket_by)
        self._merge = merge_fn

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.current.upsert(rows, self._merge)


class CurrentLabels(UpsertJob):
    """Tracks the latest label per image from deliveries and corrections. Any delivery overrides ``initial``."""

    def __init__(self, workspace: Workspace, initial: DataFrame) -> None:
        schema = "image_id long, label long, delivery_id long, received_at timestamp"
        super().__init__(
            workspace,
            "labels",
            schema,
            id_range_position("image_id"),
            get_latest_labels,
        )
        self.current.initialize(
            initial.select("image_id", "label").dropna(subset="label")
        )


def _merge_progress(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_step", "logged_at", "last_accuracy"))
    peak = F.max(value_step_struct("peak_accuracy", "peak_step"))
    merged = rows.groupBy("run_id").agg(
        latest.alias("last"),
        F.when(peak["value"].isNotNull(), extract_step(peak)).alias("peak_step"),
        peak["value"].alias("peak_accuracy"),
    )
    return merged.select("run_id", "last.*", "peak_step", "peak_accuracy")


class RunProgress(UpsertJob):
    """Tracks the latest and peak accuracy of each run as its metrics are logged."""

    def __init__(self, workspace: Workspace, key: str = TEST_ACCURACY) -> None:
        schema = (
            "run_id string, last_step long, logged_at timestamp, last_accuracy double, "
            "peak_step long, peak_accuracy double"
        )
        super().__init__(
            workspace, "run_progress", schema, F.xxhash64("run_id"), _merge_progress
        )
        self._key = key

    def transform(self, stream: DataFrame) -> DataFrame:
        step, value = F.col("step"), F.col("metric_value")
        return stream.filter(F.col("metric_key") == self._key).withColumns(
            {
                "last_step": step,
                "last_accuracy": value,
                "peak_step": step,
                "peak_accuracy": value,
            }
        )


class CurrentStages(UpsertJob):
    """Tracks the current state of each model version from the registry's change log."""

    def __init__(self, workspace: Workspace) -> None:
        schema = (
            "model_name string, version_no long, changed_at timestamp, event_id long, "
            "stage string, run_id string, model_id string, created_at timestamp"
        )
        super().__init__(
            workspace,
            "stages",
            schema,
            F.xxhash64("model_name", id_range_position("version_no")),
            merge_version_states,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("created_at", F.col("changed_at"))

"""The run history: experiments, runs, and their metrics, params, tags and artifacts.

Each record is stored with its effective timestamp and, if imported, its source file. Merges keep the record with the
greatest (timestamp, file path), so the history does not depend on the order in which folder snapshots are imported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators.runs import ACTIVE, is_active
from glyphmill.session import create_local_df
from glyphmill.settings import StorageSettings
from glyphmill.sources.stored import BucketSpec, StoredTable, merge_by_max
from glyphmill.sources.tables import SCHEMAS

EXPERIMENT_SCHEMA = (
    "experiment_id string, experiment_name string, lifecycle_stage string"
)
RUN_SCHEMA = (
    "run_id string, experiment_id string, run_name string, description string, "
    "start_time timestamp, end_time timestamp, run_status string, lifecycle_stage string"
)
ENTRY_SCHEMA = "run_id string, name string, val string"

_SOURCE_FILE_COLUMNS = ["modified_at", "file_path"]
_RUN_STATE_COLUMNS = [
    "experiment_id",
    "run_name",
    "start_time",
    "end_time",
    "run_status",
    "lifecycle_stage",
]


class HistoryStore:
    """The run history tables, stored under one folder."""

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int = StorageSettings.buckets
    ) -> None:
        def make_keyed_table(
            name: str, schema: str, key: str = "run_id", bucket_count: int = n_buckets
        ) -> StoredTable:
            full_schema = f"{schema}, modified_at timestamp, file_path string"
            return StoredTable(
                spark,
                f"{path}/{name}",
                full_schema,
                buckets=BucketSpec(F.xxhash64(key), bucket_count),
            )

        self.spark = spark
        self.experiments = make_keyed_table(
            "experiments", EXPERIMENT_SCHEMA, "experiment_id", 1
        )
        self.runs = make_keyed_table(
            "runs",
            f"{RUN_SCHEMA}, n_params long, described_at timestamp, sized_at timestamp",
        )
        self.metrics = StoredTable(spark, f"{path}/metrics", SCHEMAS["run_metrics"])
        self.params = make_keyed_table("params", ENTRY_SCHEMA)
        self.tags = make_keyed_table("tags", ENTRY_SCHEMA)
        self.artifacts = make_keyed_table("artifacts", ENTRY_SCHEMA)

    def open_experiment(self, name: str) -> str:
        """Get or create the active experiment with this name and return its id."""
        matches = self.experiments.read().filter(
            (F.col("experiment_name") == name) & is_active()
        )
        if existing := matches.orderBy("experiment_id").first():
            return existing.experiment_id
        experiment_id = str(uuid.uuid4().int % 10**18)
        self.record_experiments(
            create_local_df(
                self.spark, [(experiment_id, name, ACTIVE)], EXPERIMENT_SCHEMA
            )
        )
        return experiment_id

    def record_experiments(self, experiments: DataFrame) -> None:
        """Upsert experiment state as of ``modified_at``, which defaults to the current time."""
        merge = merge_by_max(
            ["experiment_id"],
            [*_SOURCE_FILE_COLUMNS, "experiment_name", "lifecycle_stage"],
        )
        self.experiments.upsert(
            _add_missing_timestamps(experiments, "modified_at"), merge
        )

    def record_runs(self, runs: DataFrame) -> None:
        """Upsert run state. Description and model size come from separate files and have their own timestamps."""
        column_groups = (
            [*_SOURCE_FILE_COLUMNS, *_RUN_STATE_COLUMNS],
            ["described_at", "description"],
            ["sized_at", "n_params"],
        )
        self.runs.upsert(
            _add_missing_timestamps(runs, *(group[0] for group in column_groups)),
            merge_by_max(["run_id"], *column_groups),
        )

    def log_entries(self, **tables: DataFrame) -> None:
        """Upsert rows into ``params``, ``tags`` or ``artifacts``, keyed by run id and name."""
        merge = merge_by_max(["run_id", "name"], [*_SOURCE_FILE_COLUMNS, "val"])
        for table_name, df in tables.items():
            getattr(self, table_name).upsert(
                _add_missing_timestamps(df, "modified_at"), merge
            )

    def log_metrics(self, metrics: DataFrame) -> None:
        """Append metric rows that are not already stored."""
        self.metrics.append_new(metrics)

    def entry_rows(self, entries: Mapping[str, Mapping[str, object]]) -> DataFrame:
        """Build a DataFrame for ``log_entries`` from a ``{run_id: {name: value}}`` mapping."""
        rows = [
            (run_id, name, str(val))
            for run_id, run_entries in entries.items()
            for name, val in run_entries.items()
        ]
        return create_local_df(self.spark, rows, ENTRY_SCHEMA).coalesce(1)

    def metric_rows(
        self, steps: Iterable[tuple[str, int, Mapping[str, float | None]]]
    ) -> DataFrame:
        """Build metric rows with the current timestamp from ``(run_id, step, {key: value})``, skipping None values."""
        now = datetime.now(UTC)
        rows = [
            (run_id, key, float(value), step, now)
            for run_id, step, values in steps
            for key, value in values.items()
            if value is not None
        ]
        return create_local_df(self.spark, rows, SCHEMAS["run_metrics"]).coalesce(1)


def _add_missing_timestamps(df: DataFrame, *timestamp_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.current_timestamp()
            for name in timestamp_columns
            if name not in df.columns
        }
    )

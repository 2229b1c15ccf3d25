"""Run history jobs: import runs from a tracking folder or a table, and compare them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.common import is_true
from glyphmill.operators.runs import (
    compare_runs,
    describe_runs,
    resolve_hyperparameters,
    summary_param_count,
)
from glyphmill.session import cached, checkpoint, run_concurrently
from glyphmill.sources import tracking
from glyphmill.sources.stored import StoredTable, overwrite_table
from glyphmill.sources.workspace import Workspace

COMPARISON_TABLE = "run_comparison"

_RUN_START_COLUMNS = ("experiment_id", "run_name", "start_time")
_RUN_END_COLUMNS = ("end_time", "run_status", "lifecycle_stage")


def import_tracking_store(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Import a tracking folder's files into the run history and model registry, and return the runs found.

    Each file is read once. Unreadable files and lines are quarantined. The import is idempotent,
    and importing an older copy of the folder does not revert newer data.
    """
    history = workspace.history
    registry = workspace.registry
    with (
        cached(
            tracking.drop_artifact_bytes(
                files, workspace.settings.tracking.summary_file
            )
        ) as file_tree,
        cached(
            tracking.read_entries(file_tree).withColumnsRenamed(
                {"entry_name": "name", "entry_value": "val"}
            )
        ) as entries,
    ):
        experiments = tracking.read_experiments(file_tree)
        runs = tracking.read_runs(file_tree)
        metrics = tracking.read_metrics(file_tree)
        versions = tracking.read_versions(file_tree)
        params, tags, artifacts = (
            entries.filter(F.col("kind") == kind)
            for kind in ("param", "tag", "artifact")
        )
        experiment_names = experiments.select("experiment_id", "experiment_name")
        imported_runs, *_ = run_concurrently(
            workspace.spark,
            lambda: checkpoint(
                tracking.count_run_files(runs.rows, file_tree).join(
                    experiment_names, "experiment_id", "left"
                )
            ),
            lambda: workspace.quarantine(
                "tracking",
                runs.rejected.union(metrics.rejected).union(versions.rejected),
            ),
            lambda: history.record_experiments(experiments),
            lambda: history.record_runs(
                _with_run_details(workspace, runs.rows, tags, file_tree)
            ),
            lambda: history.log_metrics(metrics.rows),
            lambda: history.log_entries(params=params, tags=tags, artifacts=artifacts),
            lambda: registry.take_over(tracking.get_current_versions(versions.rows)),
        )
    leading_columns = ["run_id", "experiment_id", "experiment_name"]
    return imported_runs.select(
        *leading_columns,
        *imported_runs.drop(*leading_columns, *tracking.SOURCE_FILE_COLUMNS).columns,
    )


def _with_run_details(
    workspace: Workspace, runs: DataFrame, tags: DataFrame, file_tree: DataFrame
) -> DataFrame:
    """Add each run's description and parameter count, with the modification times of their source files."""
    settings = workspace.settings.tracking
    modified_at = F.col("modified_at")
    descriptions = tags.filter(F.col("name") == settings.description_tag)
    descriptions = descriptions.select(
        "run_id", F.col("val").alias("description"), modified_at.alias("described_at")
    )
    param_counts = tracking.read_summaries(file_tree, settings.summary_file)
    param_counts = param_counts.select(
        "run_id", summary_param_count().alias("n_params"), modified_at.alias("sized_at")
    )
    return runs.join(descriptions, "run_id", "left").join(
        param_counts, "run_id", "left"
    )


def merge_imported_runs(table: StoredTable, files: DataFrame) -> DataFrame:
    """Upsert a tracking folder's runs into a stored runs table, and return each run's ``outcome``.

    An existing run is updated only if the file supplies its first end time or a later one, so
    completed runs are never reopened.
    """
    imported_runs = tracking.read_runs(files).rows.select(
        "run_id", F.struct(*_RUN_START_COLUMNS, *_RUN_END_COLUMNS).alias("file")
    )
    joined = (
        table.read()
        .withColumn("known", F.lit(True))
        .join(imported_runs, "run_id", "full")
    )
    is_new = F.col("known").isNull()
    imported_end_time = F.col("file.end_time")
    ends_later = imported_end_time.isNotNull() & ~is_true(
        F.col("end_time") >= imported_end_time
    )
    update_conditions = dict.fromkeys(_RUN_START_COLUMNS, is_new) | dict.fromkeys(
        _RUN_END_COLUMNS, is_new | ends_later
    )
    merged = joined.withColumns(
        {
            name: F.when(condition, F.col("file")[name]).otherwise(F.col(name))
            for name, condition in update_conditions.items()
        }
        | {
            "outcome": F.when(is_new, "inserted")
            .when(ends_later, "updated")
            .otherwise("kept")
        }
    )
    outcomes = checkpoint(merged.select("run_id", "outcome"))
    table.replace(merged)
    return outcomes


def log_runs(workspace: Workspace, runs: DataFrame) -> DataFrame:
    """Record runs with their description, ten hyperparameters and tags, and return the hyperparameters.

    Logging a run again adds no rows.
    """
    history = workspace.history
    params = resolve_hyperparameters(runs)
    value = F.coalesce("text_value", F.col("number_value").cast("string"))
    tags = (
        runs.select("run_id", F.posexplode("tags").alias("place", "tag"))
        .filter(F.col("tag.name").isNotNull())
        .groupBy("run_id", "tag.name")
        .agg(F.max_by("tag.val", "place").alias("val"))
    )
    history.record_runs(describe_runs(runs))
    history.log_entries(
        params=params.select(
            "run_id", F.col("param_name").alias("name"), value.alias("val")
        ),
        tags=tags,
    )
    return params


def compare_recorded_runs(workspace: Workspace) -> DataFrame:
    """Write the comparison table of all active runs in the history, and read it back.

    A run's parameter count is computed from its saved tensors, falling back to the recorded count.
    """
    history = workspace.history
    trainable_tensors = workspace.models.tensors().filter("trainable")
    param_counts = trainable_tensors.groupBy("run_id").agg(
        F.sum(F.array_size("tensor_values")).alias("n_saved")
    )
    runs = history.runs.read().join(param_counts, "run_id", "left")
    runs = runs.withColumn("n_params", F.coalesce("n_saved", "n_params"))
    comparison = compare_runs(runs, history.experiments.read(), history.metrics.read())
    return overwrite_table(comparison, workspace.path(COMPARISON_TABLE)).read()


def compare_imported_runs(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Import a tracking folder, and compare the runs by description, duration, model size, accuracy and losses."""
    import_tracking_store(workspace, files)
    return compare_recorded_runs(workspace).drop("experiment_name")

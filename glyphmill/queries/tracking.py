"""Queries that import runs from a tracking folder and log runs to the history store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphmill.operators.metrics import reports_to_metrics
from glyphmill.plans import history, promote
from glyphmill.queries.inputs import read_folder_files, with_full_path
from glyphmill.session import checkpoint
from glyphmill.settings import RegistrySettings, Settings
from glyphmill.sources import tracking
from glyphmill.sources.stored import StoredTable
from glyphmill.sources.tables import SCHEMAS, read_table
from glyphmill.sources.workspace import Workspace

_FOLDER = "tracking"


def import_tracking_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the tracking folder into the history tables and return its runs."""
    return history.import_tracking_store(
        Workspace(spark, output), read_folder_files(spark, data_dir, _FOLDER, folder)
    )


def promote_from_tracking_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    settings: RegistrySettings = RegistrySettings(model_name="field-digit-reader"),
) -> DataFrame:
    """Import the tracking folder and its registry, promote the best run, and return each version's serving status."""
    workspace = Workspace(spark, output, Settings(registry=settings))
    return promote.promote_from_tracking_folder(
        workspace, read_folder_files(spark, data_dir, _FOLDER, folder)
    )


def import_metric_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse all metric files into a long-format table and quarantine malformed lines."""
    metrics, rejected = tracking.read_metrics(
        read_folder_files(spark, data_dir, _FOLDER, folder)
    )
    Workspace(spark, output).quarantine(
        "metric_lines", with_full_path(rejected, folder or _FOLDER)
    )
    return metrics


def import_run_entries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each run's params, tags and artifacts, including model artifacts stored outside the run folder."""
    return tracking.read_entries(
        read_folder_files(spark, data_dir, _FOLDER, folder)
    ).drop(*tracking.SOURCE_FILE_COLUMNS)


def import_registry_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return the model versions in the tracking folder and quarantine files that cannot be parsed."""
    versions, rejected = tracking.read_versions(
        read_folder_files(spark, data_dir, _FOLDER, folder)
    )
    Workspace(spark, output).quarantine(
        "version_files", with_full_path(rejected, folder or _FOLDER)
    )
    return with_full_path(versions.drop("modified_at"), folder or _FOLDER)


def merge_imported_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Upsert the tracking folder's runs into a copy of the runs table and return each run with its merge outcome."""
    table = StoredTable(spark, Workspace(spark, output).path("runs"), SCHEMAS["runs"])
    table.initialize(read_table(spark, data_dir, "runs"))
    outcomes = history.merge_imported_runs(
        table, read_folder_files(spark, data_dir, _FOLDER, folder)
    )
    state_columns = (
        "experiment_id",
        "start_time",
        "end_time",
        "run_status",
        "lifecycle_stage",
    )
    return (
        table.read()
        .join(outcomes, "run_id")
        .select("run_id", *state_columns, "outcome")
    )


def log_run_params(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log each run to the history store and return its ten hyperparameters with defaults applied."""
    return history.log_runs(
        Workspace(spark, output), read_table(spark, data_dir, "runs")
    )


def log_epoch_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert raw epoch reports to metric rows and append the new ones to a copy of the metrics table."""
    history_store = Workspace(spark, output).history
    history_store.metrics.initialize(read_table(spark, data_dir, "run_metrics"))
    metrics = checkpoint(
        reports_to_metrics(read_table(spark, data_dir, "epoch_reports"))
    )
    history_store.log_metrics(metrics)
    return metrics

"""Shared helpers for reading and preparing query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.network.model import Model
from glyphmill.operators.deliveries import filter_valid_deliveries
from glyphmill.operators.drift import compute_distribution
from glyphmill.operators.images import (
    TRAIN,
    filter_split,
    normalize_images,
    filter_valid_images,
)
from glyphmill.session import repartition_if_small
from glyphmill.settings import PRODUCTION, RegistrySettings, Settings
from glyphmill.sources.baselines import write_baseline
from glyphmill.sources.models import resolve_model
from glyphmill.sources.tables import read_table, read_tables
from glyphmill.sources.trees import read_folder, select_subfolder
from glyphmill.sources.workspace import Workspace


def read_raw_images(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read valid labelled images with raw 0-255 pixel values, optionally filtered to one split."""
    raw_df = read_table(spark, data_dir, "digit_images")
    return filter_valid_images(filter_split(raw_df, split) if split else raw_df)


def read_normalized_images(
    spark: SparkSession,
    data_dir: str,
    split: str | None = None,
    element_type: str = "float",
) -> DataFrame:
    """Read and normalize valid images, repartitioning small inputs for parallelism."""
    return normalize_images(
        repartition_if_small(read_raw_images(spark, data_dir, split)),
        element_type=element_type,
    )


def read_delivered_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivery rows that are valid model inputs, including duplicates."""
    return repartition_if_small(
        filter_valid_deliveries(read_table(spark, data_dir, "delivery_rows"))
    )


def read_logged_requests(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read ``request_id``, ``body`` and any extra columns from the request log."""
    return repartition_if_small(
        read_table(spark, data_dir, "predict_requests").select(
            "request_id", *extra_cols, "body"
        )
    )


def compute_train_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution of the train split, including rows with invalid images."""
    return compute_distribution(
        filter_split(read_table(spark, data_dir, "digit_images"), TRAIN)
    )


def write_train_baseline(workspace: Workspace, data_dir: str) -> str:
    """Write the train label distribution to a JSON file in the workspace and return its path."""
    path = workspace.path("train_baseline.json")
    write_baseline(compute_train_baseline(workspace.spark, data_dir), path)
    return path


def read_folder_files(
    spark: SparkSession, data_dir: str, subfolder: str, folder: str | None = None
) -> DataFrame:
    """Read files from ``folder`` if given, otherwise from ``subfolder`` in the ``workspace_files`` table."""
    return (
        read_folder(spark, folder)
        if folder
        else select_subfolder(read_table(spark, data_dir, "workspace_files"), subfolder)
    )


def with_full_path(df: DataFrame, root_folder: str) -> DataFrame:
    """Prefix ``file_path`` with ``root_folder``."""
    return df.withColumn("file_path", F.concat(F.lit(f"{root_folder}/"), "file_path"))


def load_served_version(
    spark: SparkSession,
    data_dir: str,
    stage: str = PRODUCTION,
    model_name: str = RegistrySettings.model_name,
) -> tuple[int, Model]:
    """Resolve a model name and stage in the input registry and return ``(version, model)``."""
    return resolve_model(
        *read_tables(spark, data_dir, "registry_events", "stored_models"),
        model_name,
        stage,
    )


def served_model(spark: SparkSession, data_dir: str, stage: str = PRODUCTION) -> Model:
    """Load the model served in ``stage``, raising an error if it is missing or malformed."""
    return load_served_version(spark, data_dir, stage)[1]


def create_workspace_with_registry(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    settings: Settings = Settings(),
) -> Workspace:
    """Create a workspace and initialize its registry from the input ``registry_events`` table."""
    workspace = Workspace(spark, output, settings)
    workspace.registry.log.initialize(read_table(spark, data_dir, "registry_events"))
    return workspace

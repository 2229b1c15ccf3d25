"""Model registry queries: stage resolution, stage history and version lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators import registry
from glyphmill.operators.registry import VERSION_KEYS
from glyphmill.queries.inputs import create_workspace_with_registry
from glyphmill.settings import Settings
from glyphmill.sources.tables import read_table, read_tables


def resolve_stage_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model name and stage to the version that a scoring job would load."""
    events_df, models_df = read_tables(
        spark, data_dir, "registry_events", "stored_models"
    )
    resolved_df = registry.get_latest_version_per_stage(events_df)
    weight_flags_df = models_df.select("model_id", F.lit(True).alias("has_weights"))
    joined_df = resolved_df.join(weight_flags_df, "model_id", "left").fillna(
        False, "has_weights"
    )
    return joined_df.select(*resolved_df.columns, "has_weights")


def stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model version's stage history (SCD Type 2) from the registry change log."""
    return registry.build_stage_history(read_table(spark, data_dir, "registry_events"))


def version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Production versions to their runs and flag accuracy regressions from the previous version."""
    return registry.build_version_lineage(
        *read_tables(
            spark, data_dir, "registry_events", "runs", "experiments", "run_metrics"
        )
    )

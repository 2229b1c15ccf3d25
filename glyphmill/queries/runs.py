"""Reports on training runs and their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators import metrics, runs
from glyphmill.operators.registry import VERSION_KEYS
from glyphmill.settings import RegistrySettings
from glyphmill.sources.tables import read_table, read_tables


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric per run."""
    return metrics.get_latest_metrics(read_table(spark, data_dir, "run_metrics"))


def best_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running maximum of each run's test accuracy, ordered by step."""
    running_best_df = metrics.compute_running_best(
        read_table(spark, data_dir, "run_metrics")
    )
    return running_best_df.withColumnsRenamed(
        {"value": "accuracy", "best_value": "best_accuracy"}
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot losses and accuracy to one row per run and step to help detect overfitting."""
    return metrics.build_learning_curves(read_table(spark, data_dir, "run_metrics"))


def epoch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's epoch duration and training throughput from metric timestamps."""
    return metrics.compute_epoch_throughput(read_table(spark, data_dir, "run_metrics"))


def best_epoch_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best and last epochs from the raw evaluation reports."""
    return metrics.find_best_epochs(read_table(spark, data_dir, "epoch_reports"))


def epoch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mini-batch losses to one row per run and epoch."""
    return metrics.compute_epoch_stats(read_table(spark, data_dir, "batch_losses"))


def batch_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mini-batch loss quantiles per experiment and epoch."""
    return metrics.estimate_loss_quantiles(
        *read_tables(spark, data_dir, "batch_losses", "runs")
    )


def rank_runs(
    spark: SparkSession, data_dir: str, settings: RegistrySettings = RegistrySettings()
) -> DataFrame:
    """Return the top runs of the configured experiment, ranked by final metric value."""
    runs_df, experiments_df, metrics_df = read_tables(
        spark, data_dir, "runs", "experiments", "run_metrics"
    )
    experiment_runs_df = runs.get_experiment_runs(
        runs_df, experiments_df, settings.experiment
    )
    ranked_df = runs.rank_runs(
        experiment_runs_df, metrics_df, settings.metric_key, settings.run_limit
    )
    return ranked_df.select(
        "rank_no", "run_id", "run_name", "start_time", F.col("score").alias("accuracy")
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a comparison table of description, duration, parameter count, accuracy and losses per run."""
    runs_df, experiments_df, metrics_df = read_tables(
        spark, data_dir, "runs", "experiments", "run_metrics"
    )
    return runs.compare_runs(runs.describe_runs(runs_df), experiments_df, metrics_df)


def runs_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs that logged a model, and count the versions registered from each."""
    runs_df, events_df = read_tables(spark, data_dir, "runs", "registry_events")
    version_counts_df = events_df.groupBy("run_id").agg(
        F.count_distinct(*VERSION_KEYS).alias("n_versions")
    )
    runs_with_model_df = runs.filter_runs_with_model(runs_df).select(
        "run_id", "experiment_id", "model_uri"
    )
    return runs_with_model_df.join(version_counts_df, "run_id", "left").fillna(
        0, "n_versions"
    )


def experiment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each experiment with run counts by status and its best accuracy."""
    return runs.summarize_experiments(
        *read_tables(spark, data_dir, "runs", "experiments", "run_metrics")
    )


def hyperparameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run accuracy by optimizer, scheduler and learning rate."""
    return runs.summarize_hyperparameters(
        *read_tables(spark, data_dir, "runs", "run_metrics")
    )


def selection_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which run each ranking metric would select for registration."""
    return runs.audit_selection_rules(
        *read_tables(spark, data_dir, "runs", "run_metrics")
    )


def resolve_best_run_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ``best_run_id`` tags to the runs they reference."""
    return runs.resolve_best_run_tags(
        *read_tables(spark, data_dir, "runs", "run_metrics")
    )

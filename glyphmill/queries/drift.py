"""Queries that measure label, prediction and pixel drift, and manage drift baselines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphmill.network.model import N_PIXELS
from glyphmill.operators import drift, images
from glyphmill.operators.deliveries import (
    filter_valid_deliveries,
    with_capture_day,
    with_week,
)
from glyphmill.operators.ordering import join_as_of
from glyphmill.operators.requests import (
    filter_valid_requests,
    deduplicate_requests,
    predict,
)
from glyphmill.plans.drift_check import check_drift, read_reports
from glyphmill.queries import inputs
from glyphmill.session import checkpoint
from glyphmill.settings import Settings
from glyphmill.sources.baselines import SiteBaselines, parse_site_baseline_files
from glyphmill.sources.tables import read_table
from glyphmill.sources.workspace import Workspace

_BASELINES_FOLDER = "baselines"
_BRIGHTNESS_BIN_WIDTH = 32


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_rows")


def _read_baseline_files(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    files = parse_site_baseline_files(
        inputs.read_folder_files(spark, data_dir, _BASELINES_FOLDER, folder)
    )
    return inputs.with_full_path(files, folder or _BASELINES_FOLDER)


def _count_labels_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels per delivery and site, and add the delivery's earliest arrival time."""
    by = ["delivery_id", "site_code"]
    counts = drift.count_bins(
        _read_deliveries(spark, data_dir),
        "label",
        by,
        [F.min("received_at").alias("arrived_at")],
    )
    return counts.withColumn(
        "arrived_at", F.min("arrived_at").over(Window.partitionBy(*by))
    )


def drift_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Check the deliveries and the test split for drift against the stored train baseline."""
    workspace = Workspace(spark, output, settings)
    baseline_path = inputs.write_train_baseline(workspace, data_dir)
    datasets = {
        "deliveries": _read_deliveries(spark, data_dir),
        "test": images.filter_split(
            read_table(spark, data_dir, "digit_images"), images.TEST
        ),
    }
    checks = [
        check_drift(workspace, df, name, baseline_path) for name, df in datasets.items()
    ]
    return read_reports(spark, *checks)


def drift_by_site_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label drift per site and arrival week."""
    deliveries = with_week(_read_deliveries(spark, data_dir))
    baseline = inputs.compute_train_baseline(spark, data_dir)
    report = drift.measure_drift(deliveries, baseline, by=["site_code", "week_start"])
    return report.withColumnRenamed("n", "n_labels")


def drift_label_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's drift by label: baseline share, actual share and PSI contribution."""
    by = ["site_code"]
    actual = drift.with_shares(
        drift.count_bins(_read_deliveries(spark, data_dir), by=by), by
    )
    aligned = drift.align_distributions(
        inputs.compute_train_baseline(spark, data_dir), actual, by
    )
    return aligned.withColumnsRenamed({"bin": "label", "n": "n_rows"})


def drift_rolling_week(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Measure each site's daily drift over a trailing window of capture days."""
    by = ["site_code", "capture_day"]
    daily_counts = drift.count_non_null_bins(
        with_capture_day(_read_deliveries(spark, data_dir)), by=by
    )
    rolling_counts = drift.compute_rolling_counts(
        daily_counts, ["site_code"], "capture_day", days
    )
    report = drift.measure_drift_from_counts(
        rolling_counts, inputs.compute_train_baseline(spark, data_dir), by
    )
    return report.withColumnRenamed("n", "n_labels")


def drift_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden drift by comparing each week with the same site's previous week with labels."""
    weekly_counts = drift.count_non_null_bins(
        with_week(_read_deliveries(spark, data_dir)), by=["site_code", "week_start"]
    )
    report = drift.measure_drift_between_periods(
        checkpoint(weekly_counts), ["site_code"], "week_start"
    )
    return report.withColumnsRenamed(
        {"previous_period": "previous_week", "n": "n_labels"}
    )


def drift_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's consecutive drifted deliveries into alert episodes, and report when they cleared."""
    counts = _count_labels_per_delivery(spark, data_dir)
    baseline = inputs.compute_train_baseline(spark, data_dir)
    checks = drift.measure_drift_from_counts(
        counts, baseline, ["delivery_id", "site_code", "arrived_at"]
    )
    return drift.find_alert_episodes(checks, ["site_code"], "arrived_at", "delivery_id")


def drift_against_site_baselines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Measure each delivery's drift against its site's baseline file as of the arrival time."""
    files = _read_baseline_files(spark, data_dir, folder).withColumnRenamed(
        "file_path", "baseline_path"
    )
    valid_baselines = checkpoint(files.filter(F.array_size("entries") > 0))
    counts = checkpoint(_count_labels_per_delivery(spark, data_dir))
    report = drift.measure_drift_from_counts(
        join_as_of(
            counts,
            valid_baselines.drop("entries"),
            ["site_code"],
            "arrived_at",
            "modified_at",
        ),
        valid_baselines.select("baseline_path", F.inline("entries")),
        by=["delivery_id", "site_code", "baseline_path"],
        per=["baseline_path"],
    )
    return report.withColumnRenamed("n", "n_labels")


def drift_any_column(
    spark: SparkSession, data_dir: str, since: date = date(2024, 1, 16)
) -> DataFrame:
    """Measure drift on a non-label column: daily event types against a baseline of events before ``since``."""
    events = read_table(spark, data_dir, "events").withColumn(
        "event_day", F.to_date("ts")
    )
    cutoff = F.lit(since).cast("timestamp_ntz")
    baseline = drift.compute_distribution(
        events.filter(F.col("ts") < cutoff), "event_type"
    )
    daily_counts = drift.count_non_null_bins(
        events.filter(F.col("ts") >= cutoff), "event_type", ["event_day"]
    )
    return drift.measure_drift_from_counts(
        daily_counts, baseline, ["event_day"]
    ).withColumnRenamed("n", "n_rows")


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift without labels by comparing each week's predicted digits with the train baseline."""
    requests = inputs.read_logged_requests(spark, data_dir, "received_at")
    predictions = deduplicate_requests(
        filter_valid_requests(predict(requests, inputs.served_model(spark, data_dir)))
    )
    baseline = inputs.compute_train_baseline(spark, data_dir)
    report = drift.measure_drift(
        with_week(predictions), baseline, "prediction", ["week_start"]
    )
    return report.withColumnRenamed("n", "n_requests")


def pixel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each site's pixel brightness drift against the training images."""
    train_images = inputs.read_raw_images(spark, data_dir, images.TRAIN)
    baseline = checkpoint(
        images.compute_brightness_histogram(
            train_images, bin_width=_BRIGHTNESS_BIN_WIDTH
        )
    )
    valid_deliveries = filter_valid_deliveries(_read_deliveries(spark, data_dir))
    counts = images.compute_brightness_histogram(
        valid_deliveries, ["site_code"], _BRIGHTNESS_BIN_WIDTH
    )
    report = drift.measure_drift_from_counts(
        counts, drift.with_shares(baseline), ["site_code"]
    )
    n_images = (F.col("n") / N_PIXELS).cast("long").alias("n_images")
    return report.select("site_code", n_images, "psi", "drifted")


def write_site_baselines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each site's label distribution to its baseline file, and read it back."""
    distribution = checkpoint(
        drift.compute_distribution(_read_deliveries(spark, data_dir), by=["site_code"])
    )
    baselines = SiteBaselines(spark, Workspace(spark, output).path("site_baselines"))
    baselines.write(distribution)
    stored = baselines.read().join(distribution.drop("share"), ["site_code", "bin"])
    return stored.select(
        "site_code", F.col("bin").alias("label"), F.col("n").alias("n_rows"), "share"
    )


def read_baselines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load the sites' baseline files as rows, and quarantine the invalid files."""
    files = _read_baseline_files(spark, data_dir, folder)
    invalid_files = files.filter(F.col("entries").isNull()).select(
        "file_path", F.lit("invalid_baseline").alias("reason")
    )
    Workspace(spark, output).quarantine("baselines", invalid_files)
    entries = files.select("file_path", "site_code", F.inline("entries"))
    return entries.select(
        "file_path", F.col("bin").alias("label"), "site_code", "share"
    )

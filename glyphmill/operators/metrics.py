"""Aggregations over training logs: per-epoch metrics, raw trainer reports and mini-batch losses.

Logs contain duplicates, late-arriving rows and re-logged steps, and a run can be unbounded. Values
are therefore selected with aggregates rather than windows, since partial aggregation reduces a
skewed run before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.common import ColumnOrName, is_finite, nan_to_null
from glyphmill.functions.entries import extract_accuracy, metric_key
from glyphmill.functions.text import to_number
from glyphmill.functions.times import MICROS_PER_SECOND, micros_between
from glyphmill.operators.ordering import (
    counter_range_id,
    group_total,
    running_max,
    lag_value,
    running,
    total,
)

# Metric keys that a training run logs for each epoch.
TRAIN_SAMPLES = "train_num_samples"
TRAIN_EPOCH = "train_epoch"
TRAIN_BATCHES = "train_batch_count"
TRAIN_LOSS = "train_train_loss"
LAST_BATCH_LOSS = "train_last_train_loss"
TEST_SAMPLES = "test_num_samples"
TEST_ACCURACY = "test_accuracy"
TEST_LOSS = "test_val_loss"

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def _filter_by_keys(metrics: DataFrame, *keys: str) -> DataFrame:
    return metrics.filter(F.col("metric_key").isin(*keys))


def _last_value(key: str, *order_by: str) -> Column:
    entry = F.when(F.col("metric_key") == key, F.struct(*order_by, "metric_value"))
    return F.max(entry)["metric_value"]


def final_value(key: str) -> Column:
    """Return an aggregate for a metric's value at its last step, rather than its peak. NaN is preserved."""
    return _last_value(key, "step", "logged_at")


def peak_value(key: str) -> Column:
    """Return an aggregate for the maximum value logged for a metric, ignoring NaN."""
    return F.max(F.when(F.col("metric_key") == key, nan_to_null("metric_value")))


def aggregate_per_run(
    metrics: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Filter metrics to ``keys`` and compute the named aggregates for each run with matching rows."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return _filter_by_keys(metrics, *keys).groupBy("run_id").agg(*agg_exprs)


def get_final_scores(metrics: DataFrame, key: str = TEST_ACCURACY) -> DataFrame:
    """Return ``(run_id, score)`` with the final metric value used to rank runs. NaN becomes null."""
    return aggregate_per_run(metrics, [key], score=nan_to_null(final_value(key)))


def get_latest_per_step(metrics: DataFrame) -> DataFrame:
    """Deduplicate by run, key and step, keeping the most recently logged value."""
    latest = F.max(F.struct("logged_at", "metric_value")).alias("latest")
    keys = "run_id", "metric_key", "step"
    return metrics.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the final row and the distinct step count for each run and key.

    Steps are tracked in 64-bit bitmaps, so up to 64 steps are shuffled as a single row.
    """
    step_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("step").bitwiseAND(63).cast("int")
    )
    step_bitmaps = metrics.groupBy("run_id", "metric_key", F.shiftright("step", 6)).agg(
        F.max(F.struct("step", "logged_at", "metric_value")).alias("final"),
        F.bit_or(step_bit).alias("seen"),
    )
    latest_metrics = step_bitmaps.groupBy("run_id", "metric_key").agg(
        F.max("final").alias("final"), F.sum(F.bit_count("seen")).alias("n_steps")
    )
    return latest_metrics.select("run_id", "metric_key", "final.*", "n_steps")


def value_step_struct(value: ColumnOrName, step: ColumnOrName) -> Column:
    """Pack a value and its step into a struct whose maximum is the highest value at its earliest step."""
    return F.struct(
        F.nanvl(value, F.lit(None)).alias("value"), F.bitwise_not(step).alias("earlier")
    )


def extract_step(value_step: Column) -> Column:
    """Extract the step from a ``value_step_struct``."""
    return F.bitwise_not(value_step["earlier"])


def compute_running_best(metrics: DataFrame, key: str = TEST_ACCURACY) -> DataFrame:
    """Compute the running maximum per run and step. Only a strictly higher value counts as an improvement."""
    steps = get_latest_per_step(
        _filter_by_keys(metrics, key).filter(~F.isnan("metric_value"))
    )
    running_best = running_max(value_step_struct("metric_value", "step"))
    with_best = running(
        steps, ["run_id"], ["step"], counter_range_id("step"), best=running_best
    )
    best_step = extract_step(F.col("best"))
    return with_best.select(
        "run_id",
        "step",
        F.col("metric_value").alias("value"),
        F.col("best.value").alias("best_value"),
        best_step.alias("best_step"),
        (best_step == F.col("step")).alias("improved"),
    )


def build_learning_curves(metrics: DataFrame) -> DataFrame:
    """Pivot train loss, test loss and accuracy per run and step, and add the gap between the losses."""
    curve_keys = {
        "train_loss": TRAIN_LOSS,
        "test_loss": TEST_LOSS,
        "accuracy": TEST_ACCURACY,
    }
    pivoted = (
        _filter_by_keys(metrics, *curve_keys.values())
        .groupBy("run_id", "step")
        .agg(
            *(
                _last_value(key, "logged_at").alias(name)
                for name, key in curve_keys.items()
            )
        )
    )
    has_finite_losses = is_finite("train_loss") & is_finite("test_loss")
    return pivoted.withColumn(
        "loss_gap", F.when(has_finite_losses, F.col("test_loss") - F.col("train_loss"))
    )


def compute_epoch_throughput(metrics: DataFrame) -> DataFrame:
    """Compute each run's median and maximum epoch duration and images per second from log timestamps.

    The exact median is derived from cumulative counts of the durations, because Spark's built-in
    median would hold all of a run's durations in one task.
    """
    steps = get_latest_per_step(
        _filter_by_keys(metrics, TRAIN_SAMPLES).filter(is_finite("metric_value"))
    )
    with_previous = running(
        steps,
        ["run_id"],
        ["step"],
        counter_range_id("step"),
        before=lag_value(F.struct("step", "logged_at")),
    )
    durations = with_previous.withColumn(
        "micros", micros_between("before.logged_at", "logged_at")
    ).filter((F.col("before.step") + 1 == F.col("step")) & (F.col("micros") > 0))
    duration_counts = durations.groupBy("run_id", "micros").agg(
        F.count("*").alias("n"), F.sum("metric_value").alias("images")
    )
    cumulative_counts = running(
        duration_counts, ["run_id"], ["micros"], upto=total("n"), of=group_total("n")
    )
    seconds = F.col("micros") / MICROS_PER_SECOND
    n = F.col("n")
    midpoint = F.col("of") / 2
    is_median_row = (F.col("upto") >= midpoint) & (F.col("upto") - n <= midpoint)
    return cumulative_counts.groupBy("run_id").agg(
        F.sum(n).alias("n_timed"),
        F.avg(F.when(is_median_row, seconds)).alias("median_seconds"),
        F.max(seconds).alias("max_seconds"),
        (F.sum("images") / F.sum(n * seconds)).alias("images_per_second"),
    )


def extract_numeric_stats(reports: DataFrame, col: str = "stats") -> DataFrame:
    """Explode statistics into rows with ``name`` and ``value``, dropping unnamed or non-numeric entries."""
    entries = reports.select("*", F.inline(col)).withColumn(
        "value", to_number(F.trim("val"))
    )
    return entries.filter(F.col("name").isNotNull() & F.col("value").isNotNull()).drop(
        col, "val"
    )


def reports_to_metrics(reports: DataFrame) -> DataFrame:
    """Convert raw reports to metric rows, dropping exact duplicate reports. Steps start at 1."""
    return extract_numeric_stats(reports.distinct()).select(
        "run_id",
        metric_key("phase", "name").alias("metric_key"),
        F.col("value").alias("metric_value"),
        (F.col("epoch_no") + 1).alias("step"),
        F.col("reported_at").alias("logged_at"),
    )


def find_best_epochs(reports: DataFrame) -> DataFrame:
    """Return each run's best and last accuracy, and their steps, from its evaluation reports."""
    latest = F.max(F.struct("reported_at", extract_accuracy("stats").alias("accuracy")))
    epochs = (
        reports.filter(F.col("phase") == "test")
        .groupBy("run_id", (F.col("epoch_no") + 1).alias("step"))
        .agg(latest["accuracy"].alias("accuracy"))
    )
    best = F.max(value_step_struct("accuracy", "step"))
    return epochs.groupBy("run_id").agg(
        F.count("*").alias("n_epochs"),
        extract_step(best).alias("best_step"),
        best["value"].alias("best_accuracy"),
        F.max("step").alias("last_step"),
        F.max_by("accuracy", "step").alias("last_accuracy"),
    )


def compute_epoch_stats(batch_log: DataFrame) -> DataFrame:
    """Compute batch and sample counts, sample-weighted mean loss and last batch loss per run and epoch."""
    latest = F.max(F.struct("logged_at", "loss", "n_samples")).alias("latest")
    keys = "run_id", "epoch_no", "batch_no"
    non_null_losses = batch_log.filter(F.col("loss").isNotNull())
    batches = non_null_losses.groupBy(*keys).agg(latest).select(*keys, "latest.*")
    n_samples = F.sum("n_samples")
    return batches.groupBy("run_id", "epoch_no").agg(
        F.count("*").alias("n_batches"),
        n_samples.alias("n_samples"),
        F.try_divide(F.sum(F.col("loss") * F.col("n_samples")), n_samples).alias(
            "mean_loss"
        ),
        F.max_by("loss", "batch_no").alias("last_loss"),
        F.count_if(~is_finite("loss")).alias("n_not_finite"),
    )


def approx_quantiles(
    value: ColumnOrName, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return named quantile aggregates that share one mergeable sketch. Each estimate is an observed value."""
    estimates = F.percentile_approx(
        value, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[i].alias(name) for i, name in enumerate(probabilities)]


def estimate_loss_quantiles(batch_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate quantiles of finite mini-batch losses per experiment and epoch, ignoring exact duplicates.

    The join key includes the epoch to avoid skew, so a long run is not processed by a single task.
    """
    losses = batch_log.filter(is_finite("loss")).distinct()
    epochs = (
        batch_log.select("run_id", "epoch_no")
        .distinct()
        .join(runs.select("run_id", "experiment_id"), "run_id")
    )
    return (
        losses.join(epochs, ["run_id", "epoch_no"])
        .groupBy("experiment_id", "epoch_no")
        .agg(
            F.count("*").alias("n_batches"),
            F.max("loss").alias("max_loss"),
            *approx_quantiles("loss", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        )
    )

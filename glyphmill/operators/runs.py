"""Training run hyperparameters, ranking and best-run selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.errors import NotFoundError
from glyphmill.functions.common import is_finite, is_true, nan_to_null
from glyphmill.functions.entries import get_last_entry, get_setting
from glyphmill.functions.text import matches, to_decimal
from glyphmill.functions.times import MICROS_PER_MINUTE, micros_between
from glyphmill.operators import metrics as logged
from glyphmill.operators.metrics import (
    TEST_ACCURACY,
    final_value,
    peak_value,
    aggregate_per_run,
)
from glyphmill.operators.ordering import position, running
from glyphmill.settings import OPTIMIZERS, SCHEDULERS, RegistrySettings, TrainSettings

ACTIVE = "active"
RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"

# A run has a model if its "model" artifact directory directly contains an MLmodel descriptor.
MODEL_ARTIFACT = "model/MLmodel"
_MODEL_PATH = "model/[^/]*MLmodel"

NOTE_TAG, BEST_RUN_TAG = "note", "best_run_id"

# The ten hyperparameters recorded for each run, with their defaults.
HYPERPARAMETERS = {
    "lr": TrainSettings.lr,
    "optimizer": TrainSettings.optimizer,
    "momentum": TrainSettings.momentum,
    "weight_decay": TrainSettings.weight_decay,
    "scheduler": TrainSettings.scheduler,
    "step_size": TrainSettings.step_size,
    "gamma": TrainSettings.gamma,
    "batch_size": None,
    "epochs": None,
    "workers_per_node": 1,
}
_CHOICES = {"optimizer": OPTIMIZERS, "scheduler": SCHEDULERS}
_INTEGER_PARAMS = ("step_size", "batch_size", "epochs", "workers_per_node")


def is_active() -> Column:
    """Return whether a run or experiment is active (not deleted)."""
    return F.col("lifecycle_stage") == ACTIVE


def model_uri() -> Column:
    """Build the URI of a run's model."""
    return F.concat(F.lit("runs:/"), "run_id", F.lit("/model"))


def with_model_flag(runs: DataFrame, artifacts: DataFrame | None = None) -> DataFrame:
    """Add ``has_model``, using the ``artifacts`` column or a separate ``(run_id, name)`` table."""
    if artifacts is None:
        has_model = F.exists("artifacts", lambda path: matches(path, _MODEL_PATH))
        return runs.withColumn("has_model", is_true(has_model))
    model_run_ids = (
        artifacts.filter(matches("name", _MODEL_PATH)).select("run_id").distinct()
    )
    flagged = runs.join(
        model_run_ids.withColumn("has_model", F.lit(True)), "run_id", "left"
    )
    return flagged.fillna(False, "has_model")


def filter_runs_with_model(
    runs: DataFrame, artifacts: DataFrame | None = None
) -> DataFrame:
    """Return the active runs that logged a model, adding ``model_uri``."""
    flagged = with_model_flag(runs.filter(is_active()), artifacts)
    return (
        flagged.filter("has_model")
        .drop("has_model")
        .withColumn("model_uri", model_uri())
    )


def get_experiment_runs(
    runs: DataFrame, experiments: DataFrame, name: str
) -> DataFrame:
    """Return the active runs of experiments with this exact name, or raise ``NotFoundError`` if there are none."""
    matching_experiments = experiments.filter(F.col("experiment_name") == name)
    active_runs = runs.filter(is_active()).join(
        matching_experiments, "experiment_id", "left_semi"
    )
    if active_runs.isEmpty():
        reason = (
            "does not exist" if matching_experiments.isEmpty() else "has no active runs"
        )
        raise NotFoundError(f"experiment {name!r} {reason}")
    return active_runs


def select_top_runs(
    scored: DataFrame, by: Sequence[str] = (), limit: int = RegistrySettings.run_limit
) -> DataFrame:
    """Return the top ``limit`` runs per group with ``rank_no``, by descending ``score``, then newest first.

    Null scores sort last. Spark's window group limit optimisation applies the limit in each task
    before the shuffle. If the limit exceeds its threshold, ranks are computed by range with ``running``.
    """
    with_sort_keys = scored.withColumns(
        {
            "_unscored": F.col("score").isNull(),
            "_worse": -F.col("score"),
            "_older": -F.unix_micros("start_time"),
        }
    )
    sort_keys = ["_unscored", "_worse", "_older", "run_id"]
    if limit > int(
        scored.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = running(with_sort_keys, by, sort_keys, rank_no=position())
    else:
        ranked = with_sort_keys.withColumn(
            "rank_no", F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
        )
    top_runs = ranked.filter(F.col("rank_no") <= limit)
    return top_runs.select(F.col("rank_no").cast("int"), *scored.columns)


def rank_runs(
    runs: DataFrame,
    metrics: DataFrame,
    metric_key: str = TEST_ACCURACY,
    limit: int = RegistrySettings.run_limit,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank runs by a metric's final value with ``select_top_runs``. If no run logged it, the newest ranks first."""
    return select_top_runs(
        runs.join(logged.get_final_scores(metrics, metric_key), "run_id", "left"),
        by,
        limit,
    )


def select_best_run(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's top-ranked run that has a model, or nulls if none within the limit has one."""
    best = F.min(F.when(F.col("has_model"), F.struct("rank_no", "run_id", "score")))
    return ranked.groupBy(*by).agg(best.alias("best")).select(*by, "best.*")


def audit_selection_rules(
    runs: DataFrame, metrics: DataFrame, limit: int = RegistrySettings.run_limit
) -> DataFrame:
    """Return the run that each experiment would register under each of three ranking rules."""
    rules = {
        "accuracy": nan_to_null(final_value("accuracy")),
        TEST_ACCURACY: nan_to_null(final_value(TEST_ACCURACY)),
        "peak": peak_value(TEST_ACCURACY),
    }
    scores = aggregate_per_run(metrics, ["accuracy", TEST_ACCURACY], **rules)
    scored = (
        with_model_flag(runs.filter(is_active()))
        .join(scores, "run_id", "left")
        .unpivot(
            ["experiment_id", "run_id", "start_time", "has_model"],
            list(rules),
            "ranked_by",
            "score",
        )
    )
    by = ["experiment_id", "ranked_by"]
    best_runs = select_best_run(select_top_runs(scored, by, limit), by).dropna(
        subset="run_id"
    )
    return best_runs.select(*by, "run_id", "rank_no", "score")


def summary_param_count() -> Column:
    """Parse the total parameter count from the ``layer_summary`` text."""
    count_text = F.regexp_extract(
        "layer_summary", r"(?md)^Total params: ([0-9,]+)\r?$", 1
    )
    return F.replace(count_text, F.lit(",")).try_cast("long")


def describe_runs(runs: DataFrame) -> DataFrame:
    """Add ``description`` from a run's note tag and ``n_params`` from its layer summary."""
    return runs.withColumns(
        {
            "description": get_last_entry("tags", NOTE_TAG)["val"],
            "n_params": summary_param_count(),
        }
    )


def compare_runs(
    described_runs: DataFrame, experiments: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each active run's description, duration, model size, final accuracy and losses."""
    metric_keys = {
        "accuracy": TEST_ACCURACY,
        "train_loss": logged.TRAIN_LOSS,
        "last_batch_loss": logged.LAST_BATCH_LOSS,
        "test_loss": logged.TEST_LOSS,
    }
    final_metrics = aggregate_per_run(
        metrics,
        list(metric_keys.values()),
        **{name: final_value(key) for name, key in metric_keys.items()},
    )
    duration_micros = micros_between("start_time", "end_time")
    return (
        described_runs.filter(is_active())
        .withColumn(
            "duration_min",
            F.when(duration_micros >= 0, duration_micros / MICROS_PER_MINUTE),
        )
        .join(
            experiments.select("experiment_id", "experiment_name"),
            "experiment_id",
            "left",
        )
        .join(final_metrics, "run_id", "left")
        .select(
            "run_id",
            "experiment_name",
            "description",
            "duration_min",
            "n_params",
            *metric_keys,
        )
    )


def summarize_experiments(
    runs: DataFrame, experiments: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Aggregate run counts, the best final accuracy and the latest start time per experiment."""
    run_metrics = metrics.groupBy("run_id").agg(
        nan_to_null(final_value(TEST_ACCURACY)).alias("accuracy"),
        F.lit(True).alias("logged"),
    )
    active = is_active()
    counts = {
        "n_runs": F.count("*"),
        "n_active": F.count_if(active),
        "n_failed": F.count_if(active & (F.col("run_status") == FAILED)),
        "n_without_metrics": F.count_if(active & F.col("logged").isNull()),
        "n_with_model": F.count_if(active & F.col("has_model")),
    }
    totals = (
        with_model_flag(runs)
        .join(run_metrics, "run_id", "left")
        .groupBy("experiment_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(F.when(active, F.col("accuracy"))).alias("best_accuracy"),
            F.max(F.when(active, F.col("start_time"))).alias("last_start"),
        )
    )
    experiment_names = experiments.select("experiment_id", "experiment_name")
    return experiment_names.join(totals, "experiment_id", "left").fillna(
        0, list(counts)
    )


def resolve_hyperparameters(runs: DataFrame) -> DataFrame:
    """Return each hyperparameter's value and origin, as ten rows per run with logged params."""
    defaults = F.create_map(
        *(
            F.lit(part).cast("string")
            for item in HYPERPARAMETERS.items()
            for part in item
        )
    )
    param_values = F.transform_values(
        defaults,
        lambda name, default: F.struct(
            get_setting("params", name).alias("given"), default.alias("default")
        ),
    )
    exploded = runs.filter(F.array_size("params") > 0).select(
        "run_id", F.explode(param_values).alias("param_name", "value")
    )
    name = F.col("param_name")
    raw_value = F.coalesce("value.given", "value.default")
    choices = (
        F.when(
            (name == param) & F.lower(raw_value).isin(*allowed_values),
            F.lower(raw_value),
        )
        for param, allowed_values in _CHOICES.items()
    )
    is_number = ~name.isin(*_CHOICES) & (
        ~name.isin(*_INTEGER_PARAMS) | matches(raw_value, "[0-9]+")
    )
    parsed = exploded.withColumns(
        {
            "text_value": F.coalesce(*choices),
            "number_value": F.when(is_number, to_decimal(raw_value)),
        }
    )
    origin = (
        F.when(raw_value.isNull(), "missing")
        .when(F.col("text_value").isNull() & F.col("number_value").isNull(), "invalid")
        .when(F.col("value.given").isNull(), "default")
        .otherwise("given")
    )
    return parsed.withColumn("origin", origin).drop("value")


def summarize_hyperparameters(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Aggregate the final accuracy of finished runs by optimizer, scheduler and learning rate."""

    def get_param_or_default(name: str) -> Column:
        return F.coalesce(
            get_setting("params", name), F.lit(str(HYPERPARAMETERS[name]))
        )

    finished_runs = runs.filter(is_active() & (F.col("run_status") == FINISHED)).select(
        "run_id",
        "start_time",
        F.lower(get_param_or_default("optimizer")).alias("optimizer"),
        F.lower(get_param_or_default("scheduler")).alias("scheduler"),
        to_decimal(get_param_or_default("lr")).alias("lr"),
    )
    scores = logged.get_final_scores(metrics).filter(is_finite("score"))
    sort_key = F.struct(-F.col("score"), -F.unix_micros("start_time"), "run_id")
    summary = (
        finished_runs.join(scores, "run_id")
        .groupBy("optimizer", "scheduler", "lr")
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("score").alias("mean_accuracy"),
            F.stddev_samp("score").alias("std_accuracy"),
            F.max("score").alias("best_accuracy"),
            F.min_by("run_id", sort_key).alias("best_run_id"),
        )
    )
    return summary.filter(F.col("lr").isNotNull())


def resolve_best_run_tags(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Look up the status and peak accuracy of the run each best-run tag references (non-recursively)."""
    tags = runs.select("run_id", get_last_entry("tags", BEST_RUN_TAG).alias("tag"))
    references = tags.filter(F.col("tag").isNotNull()).select(
        "run_id", F.col("tag.val").alias("tagged_run_id")
    )
    peak_accuracies = aggregate_per_run(
        metrics, [TEST_ACCURACY], peak_accuracy=peak_value(TEST_ACCURACY)
    )
    target_runs = runs.join(peak_accuracies, "run_id", "left").select(
        F.col("run_id").alias("tagged_run_id"),
        F.lit(True).alias("is_known"),
        F.col("run_status").alias("tagged_status"),
        "peak_accuracy",
    )
    resolved = references.join(target_runs, "tagged_run_id", "left").fillna(
        False, "is_known"
    )
    return resolved.select("run_id", *target_runs.columns)

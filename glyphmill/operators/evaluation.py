"""Classification evaluation reports for models on labelled images."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphmill.functions import scores
from glyphmill.network.model import N_CLASSES, N_PIXELS, Model
from glyphmill.operators.batches import ordered_batches, sample_rows
from glyphmill.operators.images import has_digit_label
from glyphmill.operators.ordering import position, running
from glyphmill.operators.scoring import (
    FAST,
    evaluate,
    score,
    score_models,
    aggregate_metrics,
)
from glyphmill.session import checkpoint, create_local_df

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

NEAREST_MEAN_SCHEMA = "prediction int, distance double"


def compute_confusion_matrix(images: DataFrame, model: Model) -> DataFrame:
    """Return the count for each (label, prediction) pair, including zeros, and its share of the label total."""
    all_pairs = images.sparkSession.range(N_CLASSES**2, numPartitions=1).select(
        (F.col("id") / N_CLASSES).cast("long").alias("label"),
        (F.col("id") % N_CLASSES).cast("int").alias("prediction"),
    )
    observed_counts = evaluate(
        images, model, ["label", "prediction"], {"n_rows": F.count("*")}, FAST
    )
    counts = all_pairs.join(observed_counts, ["label", "prediction"], "left").fillna(
        0, "n_rows"
    )
    label_total = F.sum("n_rows").over(Window.partitionBy("label"))
    return counts.withColumn("label_share", F.try_divide("n_rows", label_total))


def class_metrics(top: int = 3) -> dict[str, Column]:
    """Return count, precision, recall, F1 and top-k recall aggregates for ``evaluate_per_class``."""
    label_matches = F.col("label") == F.col("digit")
    n_labelled = F.count_if(label_matches)
    n_correct = F.count_if(scores.is_correct())
    n_predicted = F.count_if(F.col("prediction") == F.col("digit"))
    n_top_k = F.count_if(label_matches & (scores.label_rank() <= top))
    return {
        "n_labelled": n_labelled,
        "n_predicted": n_predicted,
        "n_correct": n_correct,
        "precision_rate": F.try_divide(n_correct, n_predicted),
        "recall_rate": F.try_divide(n_correct, n_labelled),
        "f1": F.try_divide(2 * n_correct, n_labelled + n_predicted),
        f"top{top}_rate": F.try_divide(n_top_k, n_labelled),
    }


def evaluate_per_class(
    images: DataFrame, model: Model, metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute ``metrics`` for each ``digit`` over the rows labelled or predicted as that digit.

    A placeholder row of nulls is added per digit so that digits with no matching images still appear.
    """
    relevant_digits = F.array_distinct(
        F.array(F.col("label").cast("int"), "prediction")
    )
    scored = (
        score(images, model)
        .drop("image")
        .withColumn("digit", F.explode(relevant_digits))
    )
    all_digits = create_local_df(
        images.sparkSession, zip(range(N_CLASSES)), "digit int"
    )
    return aggregate_metrics(
        scored.unionByName(all_digits, allowMissingColumns=True), ["digit"], metrics
    )


def evaluate_in_batches(
    images: DataFrame, model: Model, by: list[str], batch_size: int = 128
) -> DataFrame:
    """Compute size, correct count and mean loss per mini-batch, batching each group in ``image_id`` order.

    Scores are independent of batching, so images are scored before the shuffle and only the narrow
    result rows are sorted.
    """
    results = score(images, model).select(
        *by,
        "image_id",
        scores.is_correct().alias("correct"),
        scores.label_loss().alias("loss"),
    )
    batches = ordered_batches(checkpoint(results), by, ["image_id"], batch_size)
    return batches.groupBy(*by, "batch_no").agg(
        F.min("image_id").alias("first_image_id"),
        F.count("*").alias("n_samples"),
        F.count_if("correct").alias("n_correct"),
        F.avg("loss").alias("loss"),
    )


def rank_models(
    images: DataFrame, model_groups: Iterable[Mapping[str, Model]]
) -> DataFrame:
    """Compute each model's accuracy and loss, and rank by highest accuracy, then fewest parameters.

    Model groups are processed sequentially, each with one broadcast and one pass over the images.
    """
    spark = images.sparkSession
    param_counts = []
    metric_dfs = []
    for group in model_groups:
        param_counts += [
            (model_id, model.weights.size) for model_id, model in group.items()
        ]
        metric_dfs.append(
            checkpoint(
                aggregate_metrics(score_models(images, group, FAST), ["model_id"]).drop(
                    "n_correct"
                )
            )
        )
    empty_df = create_local_df(
        spark, [], "model_id string, n_samples long, accuracy double, loss double"
    )
    models = create_local_df(spark, param_counts, "model_id string, n_params long")
    model_metrics = models.join(
        reduce(DataFrame.unionByName, metric_dfs, empty_df), "model_id", "left"
    )
    with_sort_key = model_metrics.fillna(0, "n_samples").withColumn(
        "_worse", -F.col("accuracy")
    )
    ranked = running(
        with_sort_key, [], ["_worse", "n_params", "model_id"], rank_no=position()
    )
    return ranked.select(*model_metrics.columns, F.col("rank_no").cast("int"))


def estimate_accuracy(
    images: DataFrame, model: Model, sample_size: int = 5000, seed: int = 42
) -> DataFrame:
    """Estimate accuracy from a random sample, with a 95% margin of error for sampling without replacement."""
    sample, population_size = sample_rows(
        images.select("label", "image"), sample_size, seed
    )
    n_correct = F.sum(F.when(scores.is_correct(), F.col("n_draws")).otherwise(0))
    estimate = score(sample, model, FAST).agg(
        F.zeroifnull(F.sum("n_draws")).alias("n_sampled"),
        (n_correct / F.sum("n_draws")).alias("accuracy"),
    )
    n = F.col("n_sampled")
    accuracy = F.col("accuracy")
    variance = F.try_divide(accuracy * (1 - accuracy), n) * (
        1 - F.try_divide(n, F.lit(population_size))
    )
    return estimate.select(
        F.lit(population_size).cast("long").alias("n_usable"),
        n,
        accuracy,
        (Z_95 * F.sqrt(variance)).alias("margin"),
    )


def compute_class_means(images: DataFrame) -> dict[int, np.ndarray]:
    """Return the pixel-wise mean image of each digit present. Collects at most 7,840 means to the driver."""
    pixel_values = images.filter(has_digit_label()).select(
        "label", F.posexplode("image")
    )
    table = (
        pixel_values.groupBy("label", "pos").agg(F.avg("col").alias("mean")).toArrow()
    )
    table = table.sort_by([("label", "ascending"), ("pos", "ascending")])
    means = table["mean"].to_numpy().reshape(-1, N_PIXELS)
    return dict(zip(table["label"].to_pylist()[::N_PIXELS], means))


def make_nearest_mean_predictor(means: Mapping[int, np.ndarray]) -> Callable:
    """Build a nearest-centroid predictor for ``score_with``. Ties resolve to the lowest label."""
    labels = np.array(sorted(means), np.int32)

    def predict(images: np.ndarray) -> dict[str, np.ndarray]:
        if not means:
            return dict.fromkeys(("prediction", "distance"), np.full(len(images), None))
        distances = np.stack(
            [np.linalg.norm(images - means[label], axis=1) for label in labels]
        )
        return {
            "prediction": labels[distances.argmin(axis=0)],
            "distance": distances.min(axis=0),
        }

    return lambda: predict

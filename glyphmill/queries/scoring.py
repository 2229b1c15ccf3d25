"""Scoring, evaluation and model inspection queries on labelled images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphmill.operators import evaluation, scoring
from glyphmill.operators.deliveries import filter_valid_deliveries, with_week
from glyphmill.operators.descent import compute_full_gradient
from glyphmill.operators.images import TEST, TRAIN
from glyphmill.queries.inputs import (
    read_delivered_images,
    read_normalized_images,
    served_model,
)
from glyphmill.sources.models import iter_model_groups
from glyphmill.sources.tables import read_table
from glyphmill.sources.workspace import Workspace


def score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted digit and ten class log-probabilities for each valid image."""
    scored_df = scoring.score(
        read_normalized_images(spark, data_dir), served_model(spark, data_dir)
    )
    return scored_df.select("image_id", "prediction", "log_probs")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Production model's accuracy and loss on each split."""
    images_df = read_normalized_images(spark, data_dir)
    model = served_model(spark, data_dir)
    return scoring.evaluate(images_df, model, ["split"], precision=scoring.FAST)


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored models on the same test images, regardless of architecture."""
    model_groups = iter_model_groups(read_table(spark, data_dir, "stored_models"))
    return evaluation.rank_models(
        read_normalized_images(spark, data_dir, TEST), model_groups
    )


def evaluate_own_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate custom metrics per digit: precision, recall, F1 and top-3 recall."""
    test_df = read_normalized_images(spark, data_dir, TEST)
    model = served_model(spark, data_dir)
    return evaluation.evaluate_per_class(
        test_df, model, evaluation.class_metrics(top=3)
    )


def evaluate_in_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 128
) -> DataFrame:
    """Report the loss and correct prediction count per split and mini-batch, batching in ID order."""
    images_df = read_normalized_images(spark, data_dir)
    model = served_model(spark, data_dir)
    return evaluation.evaluate_in_batches(images_df, model, ["split"], batch_size)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Production model's confusion matrix on delivered images."""
    return evaluation.compute_confusion_matrix(
        read_delivered_images(spark, data_dir), served_model(spark, data_dir)
    )


def accuracy_by_site_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Production model's accuracy and loss on deliveries, per site and week."""
    images_df = with_week(read_delivered_images(spark, data_dir))
    model = served_model(spark, data_dir)
    return scoring.evaluate(images_df, model, ["site_code", "week_start"]).drop(
        "n_correct"
    )


def accuracy_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accuracy from a random sample of 5,000 valid delivery rows."""
    valid_df = filter_valid_deliveries(read_table(spark, data_dir, "delivery_rows"))
    return evaluation.estimate_accuracy(valid_df, served_model(spark, data_dir))


def feature_maps(
    spark: SparkSession, data_dir: str, last_layer: int | None = None
) -> DataFrame:
    """Extract each image's activations at ``last_layer``, by default the first max pooling layer."""
    images_df = read_normalized_images(spark, data_dir, element_type="double").select(
        "image_id", "image"
    )
    feature_maps_df = scoring.extract_feature_maps(
        images_df, served_model(spark, data_dir), last_layer
    )
    return feature_maps_df.select(
        "image_id", "channel_no", "height", "width", "activations"
    )


def channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch norm layer's running statistics with those of the full train split."""
    train_df = read_normalized_images(spark, data_dir, TRAIN, "double")
    return scoring.compute_batchnorm_input_stats(
        train_df, served_model(spark, data_dir)
    )


def network_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss gradient for each trainable tensor over the full train split."""
    return compute_full_gradient(
        read_normalized_images(spark, data_dir, TRAIN, "double"),
        served_model(spark, data_dir),
    )


def score_with_own_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test images with a custom nearest-centroid predictor fitted on the train split."""
    class_means = evaluation.compute_class_means(
        read_normalized_images(spark, data_dir, TRAIN, "double")
    )
    scored_df = scoring.score_with(
        read_normalized_images(spark, data_dir, TEST, "double"),
        evaluation.make_nearest_mean_predictor(class_means),
        evaluation.NEAREST_MEAN_SCHEMA,
    )
    return scored_df.select("image_id", "label", "prediction", "distance")


def save_and_load_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save all stored models as named tensors with their layer definitions, then reload the tensors."""
    model_store = Workspace(spark, output).models
    model_store.save(read_table(spark, data_dir, "stored_models"))
    return model_store.tensors()

"""Synchronous full-batch gradient descent: each update uses the exact gradient, in double precision.

Each task sums the gradients for its partition and Spark aggregates the partial sums, so images are never shuffled.
Multiple models share each pass over the data. Dropout is disabled and running statistics are frozen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.arrow import pack, to_matrix, unpack
from glyphmill.functions.pixels import BYTE_MAX
from glyphmill.network.kernels import loss_and_gradient
from glyphmill.network.model import N_PIXELS, TRAINABLE_TENSORS, Model
from glyphmill.network.solvers import Learner
from glyphmill.operators.images import TEST, TRAIN
from glyphmill.operators.scoring import EXACT, compute_batch_metrics, slices
from glyphmill.operators.training import checked_label
from glyphmill.operators.vectors import sum_batches
from glyphmill.session import (
    IMAGE_BATCH_OPTIONS,
    PortableBroadcast,
    temporary_defaults,
    cached,
)
from glyphmill.settings import PIXEL_MEAN, PIXEL_STD, TrainSettings

# Offsets into a model's vector of sums for one pass: the metrics, followed by the gradient.
_N_TEST, _TEST_LOSS, _TEST_HITS, _N_TRAIN, _TRAIN_LOSS, _GRADIENT = range(6)


@dataclass(frozen=True)
class EpochMetrics:
    """Metrics after ``epoch`` updates; epoch 0 is the initial model. Test metrics are None without test rows."""

    epoch: int
    n_train: int
    train_loss: float
    weight_norm: float
    test_loss: float | None
    test_accuracy: float | None


def _sum_loss_and_gradient(
    model: Model, images: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    loss_sum = 0.0
    gradient_sum = np.zeros_like(model.weights)
    for batch_slice in slices(model, len(labels)):
        loss, gradient = loss_and_gradient(
            model, images[batch_slice], labels[batch_slice]
        )
        loss_sum += len(labels[batch_slice]) * loss
        gradient_sum += len(labels[batch_slice]) * gradient
    return loss_sum, gradient_sum


def _compute_batch_sums(
    levels: np.ndarray, models: Sequence[Model], batch: pa.RecordBatch
) -> np.ndarray:
    """Return one row of sums per model. ``levels`` is a lookup table from pixel byte to standardised value."""
    pixels = unpack(batch["pixels"], N_PIXELS, "uint8")
    labels = batch["label"].to_numpy()
    is_train = batch["training"].to_numpy(zero_copy_only=False)
    train, test = (
        (levels.take(pixels[mask].T).T, labels[mask]) for mask in (is_train, ~is_train)
    )
    return np.stack(
        [
            np.hstack(
                [
                    compute_batch_metrics(model, *test),
                    is_train.sum(),
                    *_sum_loss_and_gradient(model, *train),
                ]
            )
            for model in models
        ]
    )


def _build_epoch_metrics(epoch: int, model: Model, sums: np.ndarray) -> EpochMetrics:
    n_test, test_loss, n_correct, n_train, train_loss = sums[:_GRADIENT].tolist()
    test_metrics = (test_loss / n_test, n_correct / n_test) if n_test else (None, None)
    return EpochMetrics(
        epoch,
        int(n_train),
        train_loss / n_train,
        float(np.linalg.norm(model.weights)),
        *test_metrics,
    )


def run_gradient_descent(
    raw_df: DataFrame,
    initial_model: Model,
    candidates: Sequence[TrainSettings],
    mean: float = PIXEL_MEAN,
    std: float = PIXEL_STD,
) -> list[tuple[Model, list[EpochMetrics]]]:
    """Train one copy of ``initial_model`` per candidate on valid raw images, with one update per epoch.

    Gradients come from the train split, and the test split is evaluated in the same passes. Pixels are
    cached as bytes, an eighth of their size as doubles. Without training rows, no updates or metrics are produced.
    """
    compute_sums = partial(
        _compute_batch_sums, (np.arange(BYTE_MAX + 1) / BYTE_MAX - mean) / std
    )
    learners = [
        Learner.start(initial_model.astype(EXACT), settings) for settings in candidates
    ]
    histories: list[list[EpochMetrics]] = [[] for _ in candidates]
    packed_df = raw_df.filter(F.col("split").isin(TRAIN, TEST)).select(
        (F.col("split") == TRAIN).alias("training"),
        checked_label(),
        pack("pixels", N_PIXELS, "uint8").alias("pixels"),
    )
    with temporary_defaults(raw_df.sparkSession, IMAGE_BATCH_OPTIONS), cached(
        packed_df
    ) as cached_df:
        for epoch in range(max(settings.epochs for settings in candidates) + 1):
            active_indices = [
                i for i, settings in enumerate(candidates) if epoch <= settings.epochs
            ]
            shape = len(active_indices), _GRADIENT + initial_model.weights.size
            epoch_sums = sum_batches(
                cached_df,
                [learners[i].model for i in active_indices],
                compute_sums,
                shape,
            )
            if not epoch_sums[0, _N_TRAIN]:
                break
            for i, sums in zip(active_indices, epoch_sums):
                histories[i].append(
                    _build_epoch_metrics(epoch, learners[i].model, sums)
                )
                if epoch < candidates[i].epochs:
                    learners[i].update(
                        sums[_GRADIENT:] / sums[_N_TRAIN],
                        candidates[i].rate(epoch + 1),
                        candidates[i],
                    )
    return [(learner.model, history) for learner, history in zip(learners, histories)]


def compute_full_gradient(images_df: DataFrame, model: Model) -> DataFrame:
    """Compute the gradient of the mean loss over all rows, and its L2 norm, for each trainable tensor."""
    broadcast_model = PortableBroadcast(images_df.sparkSession, model.astype(EXACT))

    def sum_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.get()
        n = 0
        total = np.zeros_like(local_model.weights)
        for batch in batches:
            n += len(batch)
            total += _sum_loss_and_gradient(
                local_model,
                to_matrix(batch["image"], N_PIXELS),
                batch["label"].to_numpy(),
            )[1]
        for layer_no, tensors in enumerate(
            replace(local_model, weights=total).tensors() if n else []
        ):
            for name in tensors.keys() & TRAINABLE_TENSORS:
                row = {
                    "layer_no": layer_no,
                    "tensor_name": name,
                    "n": n,
                    "sums": tensors[name],
                }
                yield pa.RecordBatch.from_pylist([row])

    partial_sums_df = images_df.select(checked_label(), "image").mapInArrow(
        sum_partition_gradients,
        "layer_no long, tensor_name string, n long, sums array<double>",
    )
    tensor_keys = "layer_no", "tensor_name"
    exploded_df = partial_sums_df.select(
        F.col("layer_no").cast("int"), "tensor_name", "n", F.posexplode("sums")
    )
    means_df = exploded_df.groupBy(*tensor_keys, "pos").agg(
        (F.sum("col") / F.sum("n")).alias("value")
    )
    return means_df.groupBy(*tensor_keys).agg(
        F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias(
            "gradient"
        ),
        F.sqrt(F.sum(F.col("value") ** 2)).alias("gradient_norm"),
    )

"""Document quality classifier: a two-layer network over pooled random-indexing vectors, with temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.arrow import to_lists, to_matrix
from glyphmill.llm.frames import Annotator, annotate
from glyphmill.llm.word_vectors import N_FEATURES, fit_context_vectors, pool_features
from glyphmill.session import PortableBroadcast

HIDDEN_UNITS = 32

# Hyperparameters for mini-batch SGD with momentum. Every fifth example is held out for calibration.
_TRAINING_STEPS = 4000
_BATCH_SIZE = 128
_RATE, _MOMENTUM, _WEIGHT_DECAY = 0.1, 0.9, 1e-4
_CALIBRATION_DIVISOR = 5


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters needed for scoring. The size is fixed at about 8 MB, regardless of the training data."""

    context_vectors: np.ndarray
    centre: np.ndarray
    scale: float
    layers: tuple[np.ndarray, ...]
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        _, logits = _forward(
            self.layers,
            (pool_features(texts, self.context_vectors) - self.centre) / self.scale,
        )
        return _sigmoid(logits / self.temperature)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 42
) -> QualityModel:
    """Fit word vectors on all of ``docs``, then train the network on at most ``max_examples`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``quality`` (0 or 1). Other values, nulls and labels with no matching
    document are ignored, and multiple labels for a document are averaged. Examples are sampled by a hash of
    their id, and only the sample is collected to the driver. If there are no examples, every score is 0.5.
    """
    texts = docs.select("doc_id", "text")
    context_vectors = fit_context_vectors(texts)
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    sample_order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    sampled = (
        targets.join(texts, "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    with PortableBroadcast(docs.sparkSession, context_vectors) as broadcast_vectors:

        def make_pooler() -> Annotator:
            vectors = broadcast_vectors.get()
            return lambda batch: [to_lists(pool_features(batch, vectors))]

        examples = annotate(
            texts.join(F.broadcast(sampled), "doc_id"),
            ["text"],
            "pooled array<float>",
            make_pooler,
        )
        examples = (
            examples.drop("text")
            .orderBy(*sample_order, "pooled")
            .limit(max_examples)
            .toArrow()
        )
    features = to_matrix(examples["pooled"].combine_chunks(), N_FEATURES).astype(
        np.float64
    )
    return _fit(context_vectors, features, examples["target"].to_numpy(), seed)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on ``text``, which is used in full. Null text is scored as an empty string.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    def make_scorer() -> Annotator:
        local_model = broadcast_model.get()
        return lambda texts: [local_model.probabilities(texts)]

    scored = annotate(docs, ["text"], "score double", make_scorer)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises log loss (Guo et al., 2017), or 1 if there are no logits.

    Targets are smoothed towards 0.5 so that a small, perfectly classified sample does not cause overconfidence.
    """
    if not len(logits):
        return 1.0
    targets = (targets * len(targets) + 1) / (len(targets) + 2)
    temperatures = np.geomspace(0.1, 10, 201)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def _fit(
    context_vectors: np.ndarray, features: np.ndarray, targets: np.ndarray, seed: int
) -> QualityModel:
    centre = features.sum(axis=0) / max(len(features), 1)
    scale = (
        float(np.sqrt(np.square(features - centre).sum() / max(features.size, 1)))
        or 1.0
    )
    features = (features - centre) / scale
    is_calibration = (
        np.arange(len(targets)) % _CALIBRATION_DIVISOR == _CALIBRATION_DIVISOR - 1
    )
    layers = _train(
        features[~is_calibration], targets[~is_calibration], np.random.default_rng(seed)
    )
    _, logits = _forward(layers, features[is_calibration])
    return QualityModel(
        context_vectors,
        centre,
        scale,
        layers,
        fit_temperature(logits, targets[is_calibration]),
    )


def _train(
    features: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Fit the weights and biases of both layers by SGD on log loss, with linear learning rate decay."""
    first_weights = rng.normal(0, N_FEATURES**-0.5, (N_FEATURES, HIDDEN_UNITS))
    layers = (
        first_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    velocities = [np.zeros_like(tensor) for tensor in layers]
    for step in range(_TRAINING_STEPS if len(targets) else 0):
        batch = rng.integers(len(targets), size=_BATCH_SIZE)
        hidden, logits = _forward(layers, features[batch])
        errors = (_sigmoid(logits) - targets[batch]) / _BATCH_SIZE
        hidden_errors = np.outer(errors, layers[2]) * (hidden > 0)
        gradients = (
            features[batch].T @ hidden_errors,
            hidden_errors.sum(axis=0),
            hidden.T @ errors,
            errors.sum(),
        )
        for tensor, velocity, gradient in zip(
            layers, velocities, gradients, strict=True
        ):
            velocity *= _MOMENTUM
            velocity += gradient + _WEIGHT_DECAY * tensor
            tensor -= _RATE * (1 - step / _TRAINING_STEPS) * velocity
    return layers


def _forward(
    layers: tuple[np.ndarray, ...], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first_weights, first_biases, second_weights, second_bias = layers
    hidden = np.maximum(features @ first_weights + first_biases, 0)
    return hidden, hidden @ second_weights + second_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

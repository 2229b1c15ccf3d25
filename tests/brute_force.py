"""Brute-force reference implementations that share no code with the library."""

import json
import math
import re
from collections import Counter

import numpy as np


def layer_output(x, layer):
    """Apply one stored layer to feature maps of shape (image, channel, height, width)."""
    kind, shape = layer["kind"], layer["shape"]
    if kind == "conv":
        pad = layer["padding"]
        kernel = np.reshape(layer["weight"], shape)
        x = np.pad(x, [(0, 0), (0, 0), (pad, pad), (pad, pad)])
        height, width = x.shape[2] - shape[2] + 1, x.shape[3] - shape[3] + 1
        out = sum(
            np.tensordot(
                x[:, :, i : i + height, j : j + width], kernel[:, :, i, j], (1, 1)
            )
            for i, j in np.ndindex(*shape[2:])
        )
        return np.moveaxis(out + (layer["bias"] or 0), 3, 1)
    if kind == "batchnorm":
        weight, bias, mean, variance = (
            np.reshape(layer[name], (-1, 1, 1))
            for name in ("weight", "bias", "running_mean", "running_var")
        )
        return weight * (x - mean) / np.sqrt(variance + 1e-5) + bias
    if kind in ("maxpool", "avgpool"):
        height, width = x.shape[2] // shape[0], x.shape[3] // shape[1]
        cropped = x[:, :, : height * shape[0], : width * shape[1]]
        windows = cropped.reshape(*x.shape[:2], height, shape[0], width, shape[1])
        return windows.max((3, 5)) if kind == "maxpool" else windows.mean((3, 5))
    return np.maximum(x, 0) if kind == "relu" else x


def forward(layers, images):
    x = np.reshape(np.asarray(images, float), (-1, 1, 28, 28))
    for layer in layers:
        x = layer_output(x, layer)
    return x


def log_softmax(logits):
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def log_probs(layers, images):
    batch_logits = [
        forward(layers, images[i : i + 16]).reshape(-1, 10)
        for i in range(0, len(images), 16)
    ]
    return log_softmax(np.concatenate(batch_logits))


def losses(log_probabilities, labels):
    return -log_probabilities[np.arange(len(labels)), labels]


def _infer_shape(value):
    if isinstance(value, list):
        (inner_shape,) = set(map(_infer_shape, value)) or {()}
        return len(value), *inner_shape
    with np.errstate(over="ignore"):
        if type(value) not in (int, float) or not np.isfinite(np.float32(float(value))):
            raise ValueError(value)
    return ()


def _coerce_numeric(value):
    if isinstance(value, list):
        return [_coerce_numeric(item) for item in value]
    is_numeric_str = isinstance(value, str) and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
    )
    return float(value) if is_numeric_str or isinstance(value, bool) else value


def request_tensor(body, coerce=False):
    """Return a request body's image and shape. The shape is empty unless the image is a rectangular numeric array."""
    try:
        image = json.loads(body, parse_constant=int)["image"]
        image = _coerce_numeric(image) if coerce else image
        return image, _infer_shape(image)
    except (ValueError, TypeError, KeyError, OverflowError):
        return None, ()


def parse_request(body, coerce=False):
    """Parse a request body into ``(values, error)``."""
    image, shape = request_tensor(body, coerce)
    if shape in ((784,), (28, 28)):
        return np.ravel(image).astype(float).tolist(), None
    if len(shape) == 1:
        return None, f"Invalid flattened length {shape[0]}, expected 784"
    if len(shape) == 2:
        return None, f"Invalid image shape {shape}, expected (28, 28)"
    return None, "Invalid image shape" if shape else "Invalid request"


def request_image(values):
    return (np.array(values) / (255 if max(values) > 1.5 else 1) - 0.1307) / 0.3081


def drawing_image(drawing):
    """Convert a canvas row to 784 inverted grayscale values, or return None if its size is invalid."""
    if (drawing["height"], drawing["width"], len(drawing["rgba"] or b"")) != (
        280,
        280,
        313_600,
    ):
        return None
    rgba = np.frombuffer(drawing["rgba"], np.uint8).reshape(280, 280, 4).astype(float)
    composited = rgba[..., :3] * rgba[..., 3:] / 255 + 255 - rgba[..., 3:]
    return (
        (
            (
                255
                - composited.reshape(28, 10, 28, 10, 3).mean((1, 3))
                @ [0.299, 0.587, 0.114]
            )
            / 255
        )
        .ravel()
        .tolist()
    )


def psi(expected, actual):
    """Compute the population stability index (PSI) between two lists of labels."""
    counts = Counter(expected), Counter(actual)
    clipped_shares = (
        [max(c[label] / max(c.total(), 1), 1e-6) for c in counts]
        for label in counts[0] | counts[1]
    )
    return sum((a - e) * math.log(a / e) for e, a in clipped_shares)


def version_in_stage(events, model_name, stage, as_of=None):
    """Return the latest event of the highest version in ``stage`` at time ``as_of``, or None."""
    history = [
        e
        for e in events
        if e["model_name"] == model_name and (as_of is None or e["changed_at"] <= as_of)
    ]
    latest = {
        e["version_no"]: e
        for e in sorted(history, key=lambda e: (e["changed_at"], e["event_id"]))
    }
    return max(
        (e for e in latest.values() if e["stage"] == stage),
        key=lambda e: e["version_no"],
        default=None,
    )


def linear_descent(train, test, solver, learning_rates):
    """Train a linear model with full-batch gradient descent and return per-epoch metrics.

    Each entry holds the loss before the update, then the weight norm, train loss, test loss and accuracy after it.
    """
    weights = np.zeros((784, 10))
    moment1 = 0
    moment2 = 0
    history = []
    for step, lr in enumerate(learning_rates, 1):
        prev_log_probs = log_softmax(train[0] @ weights)
        gradient = (
            train[0].T @ (np.exp(prev_log_probs) - np.eye(10)[train[1]]) / len(train[1])
        )
        if solver == "sgd":
            moment1 = 0.9 * moment1 + gradient
            weights = weights - lr * moment1
        else:
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.999 * moment2 + 0.001 * gradient**2
            update = (
                moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
            )
            weights = weights * (1 - lr * 0.01 * (solver == "adamw")) - lr * update
        train_log_probs = log_softmax(train[0] @ weights)
        test_log_probs = log_softmax(test[0] @ weights)
        history.append(
            (
                losses(prev_log_probs, train[1]).mean(),
                np.linalg.norm(weights),
                losses(train_log_probs, train[1]).mean(),
                losses(test_log_probs, test[1]).mean(),
                (test_log_probs.argmax(axis=1) == test[1]).mean(),
            )
        )
    return history

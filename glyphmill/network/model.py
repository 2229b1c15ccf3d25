"""Model representation: a list of layers and two flat vectors that are cheap to broadcast and average."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from glyphmill.errors import MalformedModelError
from glyphmill.network.scratch import BufferPool

IMAGE_SIDE = 28
N_PIXELS = IMAGE_SIDE * IMAGE_SIDE
N_CLASSES = 10

TRAINABLE_TENSORS = ("weight", "bias")
RUNNING_TENSORS = ("running_mean", "running_var")

# Every task holds a full copy of the model, so its size is capped at 128 MiB of doubles.
MAX_MODEL_VALUES = 1 << 24

# Expected length of ``Layer.shape`` for each layer kind.
SHAPE_RANKS = {
    "conv": 4,
    "batchnorm": 1,
    "maxpool": 2,
    "avgpool": 2,
    "relu": 0,
    "dropout": 0,
}

MapShape = tuple[int, int, int]


@dataclass(frozen=True)
class Layer:
    """A layer specification, without parameter values.

    ``shape`` is (out, in, height, width) for a convolution, (channels,) for batch normalisation
    and the window size, which is also the stride, for pooling.
    """

    kind: str
    shape: tuple[int, ...] = ()
    padding: int = 0
    biased: bool = False

    def __post_init__(self) -> None:
        if self.kind not in SHAPE_RANKS:
            raise MalformedModelError(f"unknown layer kind {self.kind!r}")
        has_valid_sizes = all(size is not None and size > 0 for size in self.shape)
        if (
            len(self.shape) != SHAPE_RANKS[self.kind]
            or not has_valid_sizes
            or self.padding < 0
        ):
            raise MalformedModelError(f"impossible shape or padding in {self}")

    def tensor_sizes(self) -> dict[str, int]:
        """Return the element count of each of the layer's tensors, keyed by name."""
        if self.kind == "conv":
            bias = {"bias": self.shape[0]} if self.biased else {}
            return {"weight": math.prod(self.shape), **bias}
        if self.kind == "batchnorm":
            return dict.fromkeys(TRAINABLE_TENSORS + RUNNING_TENSORS, self.shape[0])
        return {}

    def output_shape(self, input_shape: MapShape) -> MapShape:
        """Return the output shape for ``input_shape``. Both are (channels, height, width)."""
        channels, height, width = input_shape
        expected_channels = channels
        if self.kind == "conv":
            channels, expected_channels, rows, columns = self.shape
            height += 2 * self.padding - rows + 1
            width += 2 * self.padding - columns + 1
        elif self.kind == "batchnorm":
            expected_channels = self.shape[0]
        elif self.kind in ("maxpool", "avgpool"):
            height = height // self.shape[0]
            width = width // self.shape[1]
        if expected_channels != input_shape[0] or min(height, width) < 1:
            raise MalformedModelError(
                f"{self} does not fit an input of shape {input_shape}"
            )
        return channels, height, width


def map_shapes(layers: Sequence[Layer]) -> list[MapShape]:
    """Return each layer's output shape. Raise unless the layers map one image to ten class scores."""
    shape, shapes = (1, IMAGE_SIDE, IMAGE_SIDE), []
    for layer in layers:
        shape = layer.output_shape(shape)
        shapes.append(shape)
    if math.prod(shape) != N_CLASSES:
        raise MalformedModelError(
            f"the last layer gives shape {shape}, not {N_CLASSES} scores"
        )
    return shapes


@dataclass(frozen=True, eq=False)
class Model:
    """Layers with their trainable parameters and running statistics, stored as two flat vectors."""

    layers: tuple[Layer, ...]
    weights: np.ndarray
    running: np.ndarray

    @classmethod
    def zeros(cls, layers: Sequence[Layer]) -> Model:
        """Validate the layers and create a model with zeroed convolutions and identity batch normalisation."""
        map_shapes(layers)
        sizes = [item for layer in layers for item in layer.tensor_sizes().items()]
        n_values = sum(size for _, size in sizes)
        if n_values > MAX_MODEL_VALUES:
            raise MalformedModelError(
                f"{n_values} values exceed the limit of {MAX_MODEL_VALUES}"
            )
        n_trainable = sum(size for name, size in sizes if name in TRAINABLE_TENSORS)
        model = cls(
            tuple(layers), np.zeros(n_trainable), np.zeros(n_values - n_trainable)
        )
        for layer, tensors in zip(layers, model.tensors()):
            if layer.kind == "batchnorm":
                tensors["weight"][:] = tensors["running_var"][:] = 1
        return model

    @classmethod
    def fresh(cls, layers: Sequence[Layer], seed: int) -> Model:
        """Create an untrained model with convolution parameters initialised uniformly in +/- 1/sqrt(fan-in)."""
        model = cls.zeros(layers)
        rng = np.random.default_rng(seed)
        for layer, tensors in zip(layers, model.tensors()):
            if layer.kind == "conv":
                bound = math.prod(layer.shape[1:]) ** -0.5
                for tensor in tensors.values():
                    tensor[:] = rng.uniform(-bound, bound, tensor.size)
        return model

    @cached_property
    def scratch(self) -> BufferPool:
        """The buffer pool shared by this instance's forward and backward passes, so they cannot run concurrently."""
        return BufferPool()

    def with_values(self, weights: np.ndarray, running_stats: np.ndarray) -> Model:
        """Return a model with the given weights and statistics that shares this one's layers and buffer pool."""
        model = Model(self.layers, weights, running_stats)
        object.__setattr__(model, "scratch", self.scratch)
        return model

    def tensors(self) -> list[dict[str, np.ndarray]]:
        """Return each layer's named tensors as writable views of the two flat vectors."""
        remaining = {True: self.weights, False: self.running}
        views = []
        for layer in self.layers:
            views.append({})
            for name, size in layer.tensor_sizes().items():
                trainable = name in TRAINABLE_TENSORS
                views[-1][name] = remaining[trainable][:size]
                remaining[trainable] = remaining[trainable][size:]
        return views

    def astype(self, dtype: str) -> Model:
        """Return a copy cast to ``float32`` or ``float64``."""
        return Model(
            self.layers, self.weights.astype(dtype), self.running.astype(dtype)
        )

"""Tests for layer definitions, mini-batch computations and settings."""

import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from glyphmill.errors import SettingsError
from glyphmill.network.kernels import loss_and_gradient
from glyphmill.network.model import Layer, Model
from glyphmill.settings import Settings, TrainSettings
from glyphmill.sources.models import TENSOR_NAMES

IMAGES = np.random.default_rng(0).normal(size=(5, 784))
LABELS = np.array([3, 0, 9, 3, 7])


def to_layer_records(model):
    return [
        {"kind": layer.kind, "shape": layer.shape, "padding": layer.padding}
        | {
            name: tensors[name].tolist() if name in tensors else None
            for name in TENSOR_NAMES
        }
        for layer, tensors in zip(model.layers, model.tensors())
    ]


def make_perturbed_model(layers):
    model = Model.fresh(layers, 1)
    rng = np.random.default_rng(2)
    weights = model.weights + rng.normal(0, 0.02, model.weights.size)
    return Model(
        model.layers, weights, model.running + rng.uniform(0, 0.2, model.running.size)
    )


def measure_step_peak_memory(model):
    rng = np.random.default_rng(0)
    batch = rng.normal(size=(128, 784)), rng.integers(10, size=128)
    tracemalloc.start()
    loss_and_gradient(model, *batch, rng)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return peak_bytes


def test_learning_rate_schedules():
    step_settings, cosine_settings = (
        TrainSettings(lr=0.01, scheduler=name, step_size=5)
        for name in ("Step", "cosine")
    )
    assert [*map(step_settings.rate, (1, 5, 6, 11))] == pytest.approx(
        [0.01, 0.01, 0.001, 0.0001]
    )
    assert [*map(cosine_settings.rate, (1, 6, 11, 16))] == pytest.approx(
        [0.01, 0.005, 0, 0.005]
    )


def test_loads_example_settings(request):
    settings = Settings.from_yaml(request.config.rootpath / "settings.example.yaml")
    assert (settings.training.optimizer, settings.training.lr) == ("sgd", 0.01)
    assert replace(settings, training=TrainSettings()) == Settings()


@pytest.mark.parametrize(
    "text",
    [
        "training: {optimizer: rmsprop}",
        "training: {scheduler: plateau}",
        "training: {epochs: 0}",
        "training: {epoch: 3}",
        "training: {lr: auto}",
        "registry: {promote: 'no'}",
        "drift: 0.2",
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "settings.yaml").write_text(text)
    with pytest.raises(SettingsError):
        Settings.from_yaml(tmp_path / "settings.yaml")

"""Job settings, validated on construction and loadable from a single YAML file."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Any

import yaml

from glyphmill.errors import SettingsError

# Mean and standard deviation of pixel values scaled to 0-1, shared by training and scoring.
PIXEL_MEAN = 0.1307
PIXEL_STD = 0.3081

# A Population Stability Index at or above this counts as drift.
DRIFT_THRESHOLD = 0.2

OPTIMIZERS = ("sgd", "adam", "adamw")
SCHEDULERS = ("none", "step", "cosine")

# Model version stages. The initial stage is the literal string "None".
CREATED = "None"
STAGING = "Staging"
PRODUCTION = "Production"


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        _require(getattr(settings, name) > 0, f"{name} must be positive")


@dataclass(frozen=True)
class DatasetSettings:
    """Image normalization and storage settings.

    ``partitions`` is the minimum number of write tasks; a larger input keeps its existing parallelism.
    """

    mean: float = PIXEL_MEAN
    std: float = PIXEL_STD
    partitions: int = 8
    rows_per_file: int = 2048

    def __post_init__(self) -> None:
        _require_positive(self, "std", "partitions", "rows_per_file")


@dataclass(frozen=True)
class TrainSettings:
    """Optimizer, learning rate schedule and data parallelism settings for a training run.

    ``momentum`` is used by SGD only and ``weight_decay`` by AdamW only. A shard is ``shard_batches``
    consecutive batches. Up to ``shards`` model replicas train in parallel, on one shard each, and
    are then averaged. On a cluster, raise ``shards`` towards the number of cores.
    """

    optimizer: str = "adam"
    lr: float = 0.001
    momentum: float = 0.9
    weight_decay: float = 0.0
    scheduler: str = "none"
    step_size: int = 10
    gamma: float = 0.1
    t_max: int = 10
    batch_size: int = 128
    epochs: int = 25
    seed: int = 42
    shards: int = 8
    shard_batches: int = 16
    description: str = ""

    def __post_init__(self) -> None:
        for name, choices in (("optimizer", OPTIMIZERS), ("scheduler", SCHEDULERS)):
            value = getattr(self, name).lower()
            _require(
                value in choices, f"unknown {name} {value!r}; choose one of {choices}"
            )
            object.__setattr__(self, name, value)
        _require_positive(
            self,
            "lr",
            "step_size",
            "t_max",
            "batch_size",
            "epochs",
            "shards",
            "shard_batches",
        )
        _require(self.seed >= 0, "seed must not be negative")

    @property
    def shard_rows(self) -> int:
        """The number of images in a full shard."""
        return self.shard_batches * self.batch_size

    def rate(self, epoch: int) -> float:
        """Return the learning rate for ``epoch`` (1-based)."""
        if self.scheduler == "step":
            return self.lr * self.gamma ** ((epoch - 1) // self.step_size)
        if self.scheduler == "cosine":
            return self.lr * (1 + math.cos(math.pi * (epoch - 1) / self.t_max)) / 2
        return self.lr


@dataclass(frozen=True)
class RegistrySettings:
    """Settings for run logging, best-run selection, and model registration and serving."""

    experiment: str = "digits-main"
    metric_key: str = "test_accuracy"
    run_limit: int = 200
    model_name: str = "digit-reader"
    register_stage: str = STAGING
    promote: bool = True
    serve_stage: str = PRODUCTION

    def __post_init__(self) -> None:
        _require_positive(self, "run_limit")


@dataclass(frozen=True)
class DriftSettings:
    """Settings for the drift threshold, automatic retraining and the monitoring period in days."""

    threshold: float = DRIFT_THRESHOLD
    auto_retrain: bool = False
    period_days: int = 14

    def __post_init__(self) -> None:
        _require_positive(self, "period_days")


@dataclass(frozen=True)
class TrackingSettings:
    """Names of an imported run's description tag and layer summary artifact."""

    description_tag: str = "note"
    summary_file: str = "summary.txt"


@dataclass(frozen=True)
class StorageSettings:
    """Bucket count for keyed tables. An upsert rewrites only the affected buckets.

    The count cannot be changed once a workspace contains tables.
    """

    buckets: int = 8

    def __post_init__(self) -> None:
        _require_positive(self, "buckets")


@dataclass(frozen=True)
class StreamSettings:
    """Maximum number of files per micro-batch."""

    files_per_batch: int = 64

    def __post_init__(self) -> None:
        _require_positive(self, "files_per_batch")


MOMENTUM_SGD = TrainSettings(
    optimizer="sgd", lr=0.01, step_size=5, description="Momentum SGD"
)
COSINE_ADAMW = TrainSettings(
    optimizer="adamw",
    lr=0.01,
    weight_decay=0.01,
    scheduler="cosine",
    epochs=10,
    description="AdamW, cosine rate",
)


@dataclass(frozen=True)
class Settings:
    """Top-level settings shared by all jobs."""

    dataset: DatasetSettings = DatasetSettings()
    training: TrainSettings = TrainSettings()
    registry: RegistrySettings = RegistrySettings()
    drift: DriftSettings = DriftSettings()
    tracking: TrackingSettings = TrackingSettings()
    storage: StorageSettings = StorageSettings()
    streams: StreamSettings = StreamSettings()

    @classmethod
    def from_yaml(cls, path: str) -> Settings:
        """Load a YAML file with one section per field. Unknown keys raise ``SettingsError``."""
        return _parse_setting(
            cls(), yaml.safe_load(Path(path).read_text(encoding="utf-8")), "settings"
        )


def _parse_setting(default: Any, value: Any, name: str) -> Any:
    """Parse ``value`` as the type of ``default``, or return ``default`` if ``value`` is None."""
    if value is None:
        return default
    if isinstance(default, (bool, int, str)):
        _require(
            type(value) is type(default),
            f"{name} must be of type {type(default).__name__}",
        )
        return value
    if isinstance(default, float):
        # YAML parses 1e-3 as a string, so strings are converted too.
        try:
            return float(value)
        except (TypeError, ValueError):
            raise SettingsError(f"{name} must be a number") from None
    _require(isinstance(value, Mapping), f"{name} must be a section")
    unknown_keys = value.keys() - {field.name for field in fields(default)}
    _require(
        not unknown_keys, f"unknown names in {name}: {sorted(map(str, unknown_keys))}"
    )
    return type(default)(
        **{key: _parse_setting(getattr(default, key), value[key], key) for key in value}
    )

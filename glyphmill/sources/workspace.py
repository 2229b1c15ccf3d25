"""Access to all data persisted by the jobs under a single root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from glyphmill.network.model import Model
from glyphmill.session import new_shared_path
from glyphmill.settings import Settings
from glyphmill.sources.datasets import Dataset
from glyphmill.sources.history import HistoryStore
from glyphmill.sources.models import ModelStore, resolve_model
from glyphmill.sources.registry import ModelRegistry
from glyphmill.sources.stored import overwrite_table


class Workspace:
    """A storage root and the settings for the jobs that use it.

    If ``root`` is omitted, a new path in the cluster's shared folder is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        settings: Settings = Settings(),
    ) -> None:
        self.spark, self.settings = spark, settings
        self.root = root or new_shared_path(spark, "workspace")

    def path(self, *parts: str) -> str:
        """Build a path under the workspace root."""
        return "/".join([self.root, *parts])

    @cached_property
    def dataset(self) -> Dataset:
        """The prepared images and their baseline."""
        return Dataset(self.spark, self.path("dataset"), self.settings)

    @cached_property
    def history(self) -> HistoryStore:
        """The store for experiment and run history."""
        return HistoryStore(
            self.spark, self.path("history"), self.settings.storage.buckets
        )

    @cached_property
    def models(self) -> ModelStore:
        """The store for model weights."""
        return ModelStore(
            self.spark, self.path("models"), self.settings.storage.buckets
        )

    @cached_property
    def registry(self) -> ModelRegistry:
        """The registry of model versions and their stages."""
        return ModelRegistry(self.spark, self.path("registry"))

    def served_model(self) -> tuple[int, Model]:
        """Return the current version number and model for the configured model name and serving stage."""
        config = self.settings.registry
        return resolve_model(
            self.registry.events(),
            self.models.models(),
            config.model_name,
            config.serve_stage,
        )

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Write a job's rejected rows to the quarantine table ``name``, overwriting those from its previous run."""
        overwrite_table(rejected_df, self.path("quarantine", name))

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows most recently quarantined under ``name``."""
        return self.spark.read.parquet(self.path("quarantine", name))

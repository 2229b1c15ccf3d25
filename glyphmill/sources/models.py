"""Model serialization and storage, as one row per model with nested layers or one row per named tensor."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphmill.errors import MalformedModelError, NotFoundError
from glyphmill.functions.common import is_true
from glyphmill.network.model import (
    MAX_MODEL_VALUES,
    RUNNING_TENSORS,
    SHAPE_RANKS,
    TRAINABLE_TENSORS,
    Layer,
    Model,
)
from glyphmill.operators.registry import resolve_version
from glyphmill.session import create_local_df
from glyphmill.settings import PRODUCTION, RegistrySettings, StorageSettings
from glyphmill.sources.stored import BucketSpec, StoredTable
from glyphmill.sources.tables import SCHEMAS

TENSOR_NAMES = TRAINABLE_TENSORS + RUNNING_TENSORS

TENSOR_SCHEMA = (
    "model_id string, layer_no int, tensor_name string, run_id string, kind string, "
    "trainable boolean, shape array<int>, tensor_values array<float>, padding int, saved_at timestamp"
)

# Limit the number of models per broadcast, since each adds ten scores to every row being processed.
MAX_MODELS_PER_GROUP = 256


def model_from_layers(records: Sequence[Mapping | None]) -> Model:
    """Build and validate a model from a row's nested ``layers`` column."""
    model = Model.zeros([_parse_layer(record) for record in records])
    for layer_no, (record, tensors) in enumerate(zip(records, model.tensors())):
        for name, tensor in tensors.items():
            values = np.array(record[name] or [], np.float64)
            if values.size != tensor.size:
                raise MalformedModelError(
                    f"{name} of layer {layer_no} has {values.size} values, not {tensor.size}"
                )
            if not np.isfinite(values).all() or (
                name == "running_var" and values.min() < 0
            ):
                raise MalformedModelError(
                    f"{name} of layer {layer_no} has impossible values"
                )
            tensor[:] = values
    return model


def _parse_layer(record: Mapping | None) -> Layer:
    kind = record and record["kind"]
    shape = tuple(record["shape"] or ()) if SHAPE_RANKS.get(kind) else ()
    if kind != "conv":
        return Layer(kind, shape)
    return Layer(kind, shape, record["padding"] or 0, biased=record["bias"] is not None)


def models_to_dataframe(
    spark: SparkSession, models: Mapping[tuple[str, str], Model]
) -> DataFrame:
    """Convert models keyed by ``(model_id, run_id)`` to a DataFrame with nested layers."""

    def serialize_layers(model: Model) -> list[dict]:
        return [
            {"kind": layer.kind, "shape": list(layer.shape) or None, **tensors}
            | ({"padding": layer.padding} if layer.kind == "conv" else {})
            for layer, tensors in zip(model.layers, model.astype("float32").tensors())
        ]

    rows = [(*ids, serialize_layers(model)) for ids, model in models.items()]
    return create_local_df(spark, rows, SCHEMAS["stored_models"])


def _parse_model(model_id: str, records: Sequence[Mapping | None]) -> Model:
    try:
        return model_from_layers(records)
    except MalformedModelError as error:
        raise MalformedModelError(f"model {model_id!r}: {error}") from None


def load_model(models_df: DataFrame, model_id: str | None) -> Model:
    """Load and validate a model by ID, raising an error if it is missing or malformed."""
    rows = (
        models_df.filter(F.col("model_id") == model_id)
        .select("layers")
        .toArrow()
        .to_pylist()
    )
    if not rows:
        raise NotFoundError(f"the weights of model {model_id!r} are not stored")
    return _parse_model(model_id, rows[0]["layers"])


def resolve_model(
    events_df: DataFrame,
    models_df: DataFrame,
    name: str = RegistrySettings.model_name,
    stage: str = PRODUCTION,
) -> tuple[int, Model]:
    """Return the highest version number of ``name`` currently in ``stage``, along with its model."""
    version_no, model_id = resolve_version(events_df, name, stage)
    return version_no, load_model(models_df, model_id)


def iter_model_groups(
    models_df: DataFrame, max_values: int = MAX_MODEL_VALUES
) -> Iterator[dict[str, Model]]:
    """Yield all models, keyed by ID, in groups small enough to broadcast."""
    group, n_values = {}, 0
    for row in models_df.select("model_id", "layers").toLocalIterator():
        model = _parse_model(
            row.model_id, [layer and layer.asDict() for layer in row.layers]
        )
        size = model.weights.size + model.running.size
        if group and (
            n_values + size > max_values or len(group) == MAX_MODELS_PER_GROUP
        ):
            yield group
            group, n_values = {}, 0
        group[row.model_id] = model
        n_values = n_values + size
    if group:
        yield group


def _filter_latest_save(rows: DataFrame) -> DataFrame:
    latest_saved_at = F.max("saved_at").over(Window.partitionBy("model_id"))
    return (
        rows.withColumn("_latest", latest_saved_at)
        .filter("saved_at = _latest")
        .drop("_latest")
    )


class ModelStore:
    """Model storage with one row per tensor. A layer without tensors gets one row with a null ``tensor_name``."""

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int = StorageSettings.buckets
    ) -> None:
        self.table = StoredTable(
            spark,
            path,
            TENSOR_SCHEMA,
            buckets=BucketSpec(F.xxhash64("model_id"), n_buckets),
        )

    def save(self, models_df: DataFrame) -> None:
        """Flatten nested layers into tensor rows and upsert them, replacing any model with the same ID."""
        layers_df = models_df.select(
            "model_id", "run_id", F.posexplode("layers").alias("layer_no", "layer")
        )
        tensor_map = F.create_map(
            *(part for n in TENSOR_NAMES for part in (F.lit(n), f"layer.{n}"))
        )
        non_null_map = F.map_filter(tensor_map, lambda _, values: values.isNotNull())
        metadata_cols = [
            "model_id",
            "run_id",
            "layer_no",
            "layer.kind",
            "layer.shape",
            "layer.padding",
        ]
        tensors_df = layers_df.select(
            *metadata_cols,
            F.explode_outer(non_null_map).alias("tensor_name", "tensor_values"),
        )
        derived_cols = {
            "trainable": F.col("tensor_name").isin(*TRAINABLE_TENSORS),
            "saved_at": F.current_timestamp(),
        }
        self.table.upsert(tensors_df.withColumns(derived_cols), _filter_latest_save)

    def tensors(self) -> DataFrame:
        """Return all saved tensors. Reading a tensor whose size does not match its layer's shape fails the job."""
        n_elements = F.aggregate(
            "shape", F.lit(1).cast("long"), lambda acc, dim: acc * dim
        )
        expected_size = F.when(F.col("tensor_name") == "weight", n_elements).otherwise(
            F.get("shape", 0)
        )
        error_message = F.format_string(
            "model %s: %s of layer %d does not fit its shape",
            "model_id",
            "tensor_name",
            "layer_no",
        )
        is_valid_tensor = F.when(F.col("tensor_name").isNull(), False).otherwise(
            F.assert_true(
                is_true(F.array_size("tensor_values") == expected_size), error_message
            ).isNull()
        )
        return self.table.read().filter(is_valid_tensor).drop("padding", "saved_at")

    def models(self) -> DataFrame:
        """Aggregate the saved tensors into one row per model with an ordered ``layers`` array."""
        tensor_aggs = (
            F.first(
                F.when(F.col("tensor_name") == name, F.col("tensor_values")), True
            ).alias(name)
            for name in TENSOR_NAMES
        )
        layer_cols = "kind", "shape", "padding"
        layers_df = (
            self.table.read()
            .groupBy("model_id", "run_id", "layer_no", *layer_cols)
            .agg(*tensor_aggs)
        )
        indexed_layer = F.struct(
            "layer_no", F.struct(*layer_cols, *TENSOR_NAMES).alias("layer")
        )
        sorted_layers = F.sort_array(F.collect_list(indexed_layer))["layer"]
        return layers_df.groupBy("model_id", "run_id").agg(
            sorted_layers.alias("layers")
        )

    def load(self, model_id: str) -> Model:
        """Load and validate a saved model by ID."""
        return load_model(self.models(), model_id)

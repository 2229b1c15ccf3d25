"""Batch inference on DataFrames of standardised images.

The model is broadcast, and only the image column is sent to Python workers, as Arrow batches.
Images are never shuffled, and all post-processing of the raw scores uses Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glyphmill.errors import SettingsError
from glyphmill.functions import pixels, scores
from glyphmill.functions.arrow import to_lists, to_matrix
from glyphmill.functions.common import with_column_once
from glyphmill.network.kernels import activations, layer_output
from glyphmill.network.model import N_CLASSES, N_PIXELS, Model, map_shapes
from glyphmill.session import PortableBroadcast

# Both precisions give the same predictions. FAST takes half the time, and its
# log-probabilities are accurate to about five digits.
EXACT, FAST = "float64", "float32"

# This margin between the top two scores, relative to score magnitude, far exceeds any float32 error.
_MIN_SCORE_MARGIN = 1e-4

# The forward pass runs in chunks whose largest feature map has about this many values.
_VALUES_PER_CHUNK = 1_200_000
_SLICE_STEP, _SLICE_MAX = 16, 256


def slices(model: Model, n_images: int) -> Iterator[slice]:
    """Split an Arrow batch into chunks, sized for the model to limit task memory usage."""
    max_map_size = max(map(math.prod, map_shapes(model.layers)))
    chunk_size = min(
        max(_VALUES_PER_CHUNK // max_map_size // _SLICE_STEP, 1) * _SLICE_STEP,
        _SLICE_MAX,
    )
    return (
        slice(start, start + chunk_size) for start in range(0, n_images, chunk_size)
    )


def _forward(model: Model, images: np.ndarray, last_layer: int = -1) -> np.ndarray:
    """Return the flattened output of ``last_layer``, one row per image."""
    layer_no = last_layer % len(model.layers)
    outputs = np.empty((len(images), *map_shapes(model.layers)[layer_no]))
    for chunk in slices(model, len(images)):
        outputs[chunk] = layer_output(model, images[chunk], layer_no)
    return outputs.reshape(len(images), math.prod(outputs.shape[1:]))


def compute_class_scores(
    model: Model, images: np.ndarray, precision: str = EXACT
) -> np.ndarray:
    """Compute the ten class scores per image, falling back from ``FAST`` to ``EXACT`` for near ties or overflow."""
    with np.errstate(over="ignore", invalid="ignore"):
        logits = _forward(model.astype(precision), images)
        if precision != EXACT:
            sorted_logits = np.sort(logits, axis=1)
            needs_exact = ~(
                sorted_logits[:, -1] - sorted_logits[:, -2]
                > _MIN_SCORE_MARGIN * (1 + np.abs(logits).max(axis=1))
            )
            logits[needs_exact] = _forward(model.astype(EXACT), images[needs_exact])
    return logits


def compute_batch_metrics(
    model: Model, images: np.ndarray, labels: np.ndarray, precision: str = EXACT
) -> np.ndarray:
    """Return the sample count, total loss and number of correct predictions, for use in a training pass."""
    logits = compute_class_scores(model, images, precision)
    losses = (
        np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
    )
    return np.array(
        [len(labels), losses.sum(), (logits.argmax(axis=1) == labels).sum()]
    )


def _scores_column(
    spark: SparkSession, models: Sequence[Model], precision: str
) -> Column:
    """Score the ``image`` column with each model and concatenate the scores into one array."""
    broadcast_models = PortableBroadcast(spark, models)

    @F.arrow_udf("array<double>")
    def forward(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_models = broadcast_models.get()
        for image_batch in batches:
            matrix = to_matrix(image_batch, N_PIXELS)
            yield to_lists(
                np.hstack(
                    [
                        compute_class_scores(model, matrix, precision)
                        for model in local_models
                    ]
                ),
                image_batch,
            )

    return forward("image")


def _with_predictions(scored: DataFrame) -> DataFrame:
    prediction_columns = {
        "prediction": scores.argmax("_scores"),
        "log_probs": scores.log_softmax("_scores"),
    }
    return scored.withColumns(prediction_columns).drop("_scores")


def score(images: DataFrame, model: Model, precision: str = EXACT) -> DataFrame:
    """Add ``prediction`` and the ten ``log_probs``; both are null for a null image."""
    return _with_predictions(
        with_column_once(
            images, "_scores", _scores_column(images.sparkSession, [model], precision)
        )
    )


def score_models(
    images: DataFrame, models: Mapping[str, Model], precision: str = EXACT
) -> DataFrame:
    """Score images with several models in one pass, returning one row per image and ``model_id``."""
    scored = with_column_once(
        images,
        "_all",
        _scores_column(images.sparkSession, list(models.values()), precision),
    )
    scores_per_model = F.transform(
        F.lit(list(models)),
        lambda model_id, i: F.struct(
            model_id.alias("model_id"),
            F.slice("_all", i * N_CLASSES + 1, N_CLASSES).alias("_scores"),
        ),
    )
    return _with_predictions(scored.select(*images.columns, F.inline(scores_per_model)))


def score_routed(
    images: DataFrame, models: Mapping[str, Model], precision: str = EXACT
) -> DataFrame:
    """Score each row with the model matching its ``model_id``; results are null if none matches."""
    broadcast_models = PortableBroadcast(images.sparkSession, dict(models))

    @F.arrow_udf("array<double>")
    def forward_routed(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        models_by_id = broadcast_models.get()
        for image_batch, model_ids in batches:
            matrix = to_matrix(image_batch, N_PIXELS)
            row_model_ids = model_ids.filter(image_batch.is_valid()).to_numpy(
                zero_copy_only=False
            )
            logits = np.empty((len(matrix), N_CLASSES))
            for model_id in set(row_model_ids):
                logits[row_model_ids == model_id] = compute_class_scores(
                    models_by_id[model_id], matrix[row_model_ids == model_id], precision
                )
            yield to_lists(logits, image_batch)

    image = F.when(F.col("model_id").isin(list(models)), F.col("image"))
    return _with_predictions(
        with_column_once(images, "_scores", forward_routed(image, "model_id"))
    )


def score_with(
    images: DataFrame,
    make_predictor: Callable[[], Callable[[np.ndarray], Mapping[str, np.ndarray]]],
    schema: str,
    batch_size: int = 1024,
) -> DataFrame:
    """Add the columns in ``schema``, computed by a custom predictor.

    ``make_predictor`` runs once per Python worker. It must return a function that takes a matrix
    with one image per row and returns one array per output column.
    """
    predict = predict_batch_udf(
        make_predictor,
        return_type=StructType.fromDDL(schema),
        batch_size=batch_size,
        input_tensor_shapes=[[N_PIXELS]],
    )
    return images.withColumn("_answer", predict("image")).select(
        *images.columns, "_answer.*"
    )


def default_metrics() -> dict[str, Column]:
    """Return aggregate expressions for sample count, correct predictions, accuracy and mean loss."""
    return {
        "n_samples": F.count("*"),
        "n_correct": F.count_if(scores.is_correct()),
        "accuracy": scores.accuracy(),
        "loss": scores.nll_loss(),
    }


def aggregate_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the named metrics for each group of scored rows."""
    return scored.groupBy(*by).agg(
        *(metric.alias(name) for name, metric in (metrics or default_metrics()).items())
    )


def evaluate(
    images: DataFrame,
    model: Model,
    by: Sequence[str] = (),
    metrics: Mapping[str, Column] | None = None,
    precision: str = EXACT,
) -> DataFrame:
    """Score labelled images and aggregate ``metrics``, which defaults to ``default_metrics()``."""
    return aggregate_metrics(score(images, model, precision), by, metrics)


def extract_feature_maps(
    images: DataFrame, model: Model, last_layer: int | None = None
) -> DataFrame:
    """Return the activations after ``last_layer`` (zero-based), one row per image and channel.

    Defaults to the first max pooling layer, or the final layer if there is none.
    """
    layer_kinds = [layer.kind for layer in model.layers]
    if last_layer is None:
        last_layer = (
            layer_kinds.index("maxpool")
            if "maxpool" in layer_kinds
            else len(layer_kinds) - 1
        )
    if not 0 <= last_layer < len(layer_kinds):
        raise SettingsError(f"the model has no layer {last_layer}")
    channels, height, width = map_shapes(model.layers)[last_layer]
    broadcast_model = PortableBroadcast(images.sparkSession, model.astype(EXACT))

    @F.arrow_udf("array<double>")
    def forward_to_layer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = broadcast_model.get()
        for image_batch in batches:
            yield to_lists(
                _forward(local_model, to_matrix(image_batch, N_PIXELS), last_layer),
                image_batch,
            )

    with_flat_maps = with_column_once(images, "_maps", forward_to_layer("image"))
    feature_maps = pixels.to_rows("_maps", F.lit(channels), F.lit(height * width))
    passthrough_columns = [name for name in images.columns if name != "image"]
    return with_flat_maps.select(
        *passthrough_columns,
        F.posexplode(feature_maps).alias("channel_no", "activations"),
    ).withColumns({"height": F.lit(height), "width": F.lit(width)})


def compute_channel_stats(
    feature_maps: DataFrame, by: Sequence[str] = ("channel_no",)
) -> DataFrame:
    """Compute the count, mean, population variance and sample variance of ``activations`` per group."""
    values = feature_maps.select(*by, F.explode("activations").alias("value"))
    return values.groupBy(*by).agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.var_pop("value").alias("var_biased"),
        F.var_samp("value").alias("var_unbiased"),
    )


def compute_batchnorm_input_stats(images: DataFrame, model: Model) -> DataFrame:
    """Return ``compute_channel_stats`` metrics for each batch norm layer's input, with its running statistics.

    Feature maps are forty times the size of the images, so they are pre-aggregated within the task:
    it emits the moments of each chunk, and Spark merges them.
    """
    broadcast_model = PortableBroadcast(images.sparkSession, model.astype(EXACT))

    def compute_chunk_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.get()
        for batch in batches:
            matrix = to_matrix(batch["image"], N_PIXELS)
            for chunk in slices(local_model, len(matrix)):
                layer_inputs = zip(
                    local_model.tensors(), activations(local_model, matrix[chunk])
                )
                for layer_no, (tensors, feature_maps) in enumerate(layer_inputs):
                    if "running_mean" in tensors:
                        yield _compute_channel_moments(layer_no, tensors, feature_maps)

    chunk_moments = images.select("image").mapInArrow(
        compute_chunk_moments,
        "layer_no int, channel_no int, running_mean double, running_var double, "
        "n long, mean double, scatter double",
    )
    n = F.sum("n")
    chunk_sum = F.col("n") * F.col("mean")
    between_sum_squares = F.sum(chunk_sum * F.col("mean")) - F.sum(chunk_sum) ** 2 / n
    total_sum_squares = F.sum("scatter") + F.greatest(between_sum_squares, F.lit(0.0))
    return chunk_moments.groupBy("layer_no", "channel_no").agg(
        n.alias("n_values"),
        (F.sum(chunk_sum) / n).alias("mean_value"),
        (total_sum_squares / n).alias("var_biased"),
        F.try_divide(total_sum_squares, n - 1).alias("var_unbiased"),
        F.first("running_mean").alias("running_mean"),
        F.first("running_var").alias("running_var"),
    )


def _compute_channel_moments(
    layer_no: int, tensors: dict[str, np.ndarray], feature_maps: np.ndarray
) -> pa.RecordBatch:
    channels = feature_maps.shape[1]
    mean = feature_maps.mean(axis=(2, 3)).mean(axis=0)
    centred = feature_maps - mean[:, None, None]
    return pa.record_batch(
        {
            "layer_no": np.full(channels, layer_no, np.int32),
            "channel_no": np.arange(channels, dtype=np.int32),
            "running_mean": tensors["running_mean"],
            "running_var": tensors["running_var"],
            "n": np.full(channels, feature_maps.size // channels),
            "mean": mean,
            "scatter": np.einsum("nchw,nchw->c", centred, centred),
        }
    )

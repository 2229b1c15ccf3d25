"""Parsing, prediction and auditing for scoring requests.

Rows with the same ``request_id`` are duplicates. Deduplication runs after the per-row processing,
when rows are narrow, so that request bodies are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.common import expand_struct_once, is_true, with_column_once
from glyphmill.functions.pixels import BYTE_RANGE_CUTOFF, auto_scale, in_byte_range
from glyphmill.functions.requests import INVALID_REQUEST, parse_request, read_grid
from glyphmill.network.model import IMAGE_SIDE, Model
from glyphmill.operators.scoring import FAST, score, score_routed
from glyphmill.session import materialize
from glyphmill.settings import PIXEL_MEAN, PIXEL_STD

NO_MODEL = "No model"


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Keep one row per ``request_id``. Each task drops its local duplicates before the shuffle."""
    return df.dropDuplicates(["request_id"])


def validate_requests(
    requests: DataFrame,
    height: int = IMAGE_SIDE,
    width: int = IMAGE_SIDE,
    coerce: bool = False,
) -> DataFrame:
    """Replace ``body`` with the raw ``values`` and ``nested``, or set ``error`` if it is invalid.

    With ``coerce``, quoted decimal numbers and booleans are accepted as numbers.
    """
    passthrough_cols = [name for name in requests.columns if name != "body"]
    return requests.select(
        *passthrough_cols,
        expand_struct_once(parse_request("body", height, width, coerce)),
    )


def parse_nested_images(requests: DataFrame) -> DataFrame:
    """Keep requests whose image is a nested array of any size, replacing ``body`` with the parsed ``grid``."""
    return (
        with_column_once(requests, "grid", read_grid("body"))
        .drop("body")
        .dropna(subset="grid")
    )


def normalize_requests(
    requests: DataFrame,
    mean: float = PIXEL_MEAN,
    std: float = PIXEL_STD,
    cutoff: float = BYTE_RANGE_CUTOFF,
    coerce: bool = False,
) -> DataFrame:
    """Replace ``body`` with ``nested``, ``rescaled`` and the standardised ``image``, or set ``error``."""
    normalized_cols = {
        "rescaled": in_byte_range("values", cutoff),
        "image": auto_scale("values", mean, std, cutoff),
    }
    return (
        validate_requests(requests, coerce=coerce)
        .withColumns(normalized_cols)
        .drop("values")
    )


def filter_valid_requests(parsed: DataFrame) -> DataFrame:
    """Return the parsed requests that have no error."""
    return parsed.filter(F.col("error").isNull()).drop("error")


def predict(
    requests: DataFrame,
    model: Model,
    mean: float = PIXEL_MEAN,
    std: float = PIXEL_STD,
    coerce: bool = False,
) -> DataFrame:
    """Replace ``body`` with a ``prediction`` or an ``error``. Stateless, so it also supports streaming."""
    passthrough_cols = [name for name in requests.columns if name != "body"]
    images = normalize_requests(requests, mean, std, coerce=coerce)
    return score(images, model, FAST).select(*passthrough_cols, "prediction", "error")


def predict_routed(
    requests: DataFrame, model_groups: Iterable[Mapping[str, Model]]
) -> DataFrame:
    """Like ``predict``, but route each request to the model named by its ``model_id``.

    Each model group takes one broadcast and one pass. Its predictions are materialised before the next pass
    so that broadcasts do not accumulate. The final pass also handles requests whose model is in no group.
    """
    passthrough_cols = [name for name in requests.columns if name != "body"]

    def has_model_in(model_ids: Iterable[str]) -> Column:
        return is_true(F.col("model_id").isin(list(model_ids)))

    def predict_group(df: DataFrame, group: Mapping[str, Model]) -> DataFrame:
        error = F.when(~has_model_in(group), NO_MODEL).when(
            F.col("error").isNotNull(), INVALID_REQUEST
        )
        return score_routed(normalize_requests(df), group, FAST).select(
            *passthrough_cols, "prediction", error.alias("error")
        )

    prediction_dfs = []
    processed_ids = []
    pending_group = {}
    for group in model_groups:
        if pending_group:
            prediction_dfs.append(
                materialize(
                    predict_group(
                        requests.filter(has_model_in(pending_group)), pending_group
                    ),
                    "answers",
                )
            )
            processed_ids += pending_group
        pending_group = group
    return reduce(
        DataFrame.unionByName,
        prediction_dfs,
        predict_group(requests.filter(~has_model_in(processed_ids)), pending_group),
    )


def audit_requests(requests: DataFrame) -> DataFrame:
    """Count each client's requests by pixel value range, using the ranges that auto-scaling treats differently."""
    min_value = F.array_min("values").cast("float")
    max_value = F.array_max("values").cast("float")
    categories = {
        "invalid": F.col("error").isNotNull(),
        "negative": min_value < 0,
        "blank": max_value == 0,
        "unit": max_value <= 1,
        "unscaled": max_value <= BYTE_RANGE_CUTOFF,
        "rescaled": F.lit(True),
    }
    first_match = F.coalesce(
        *(F.when(condition, i) for i, condition in enumerate(categories.values()))
    )
    classified = validate_requests(requests).select(
        "request_id", "client_id", first_match.alias("kind")
    )
    return (
        deduplicate_requests(classified)
        .groupBy("client_id")
        .agg(
            F.count("*").alias("n_requests"),
            *(
                F.count_if(F.col("kind") == i).alias(f"n_{name}")
                for i, name in enumerate(categories)
            ),
        )
    )

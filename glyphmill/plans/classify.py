"""Batch classification of logged requests and drawings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from glyphmill.functions.pixels import standardize
from glyphmill.network.model import Model
from glyphmill.operators.images import drawings_to_images
from glyphmill.operators.requests import deduplicate_requests, predict
from glyphmill.operators.scoring import FAST, score
from glyphmill.session import repartition_if_small
from glyphmill.settings import DatasetSettings
from glyphmill.sources.stored import overwrite_table
from glyphmill.sources.workspace import Workspace


def classify_requests(
    workspace: Workspace, requests: DataFrame, model: Model | None = None
) -> DataFrame:
    """Classify requests, by default with the served model, and store the deduplicated responses.

    Clients may send pixels as numeric strings or booleans.
    """
    settings = workspace.settings.dataset
    model = model or workspace.served_model()[1]
    responses = predict(
        repartition_if_small(requests.select("request_id", "body")),
        model,
        settings.mean,
        settings.std,
        coerce=True,
    )
    return overwrite_table(
        deduplicate_requests(responses), workspace.path("responses")
    ).read()


def classify_drawings(
    drawings: DataFrame, model: Model, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Return a predicted digit or an error for each canvas drawing."""
    images = drawings_to_images(repartition_if_small(drawings))
    inputs = images.withColumn(
        "image", standardize("image", settings.mean, settings.std)
    )
    return score(inputs, model, FAST).select("drawing_id", "prediction", "error")

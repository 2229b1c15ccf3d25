"""Classification, audit and replay queries for logged requests and drawings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.operators import requests
from glyphmill.operators.drift import with_shares
from glyphmill.operators.metrics import approx_quantiles
from glyphmill.operators.ordering import join_timeline_as_of
from glyphmill.operators.registry import build_serving_timeline
from glyphmill.operators.scoring import FAST, score
from glyphmill.plans import classify
from glyphmill.queries.inputs import (
    read_logged_requests,
    served_model,
    load_served_version,
)
from glyphmill.session import checkpoint
from glyphmill.settings import STAGING, RegistrySettings, Settings
from glyphmill.sources.models import iter_model_groups
from glyphmill.sources.tables import read_table, read_tables
from glyphmill.sources.workspace import Workspace


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.filter_valid_requests(
        requests.normalize_requests(read_logged_requests(spark, data_dir))
    )


def classify_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return a predicted digit or an error for each logged request, and store the responses."""
    _, model = load_served_version(
        spark, data_dir, settings.registry.serve_stage, settings.registry.model_name
    )
    requests_df = read_table(spark, data_dir, "predict_requests")
    return classify.classify_requests(
        Workspace(spark, output, settings), requests_df, model
    )


def classify_drawings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each canvas drawing with the Production model."""
    drawings_df = read_table(spark, data_dir, "canvas_drawings")
    return classify.classify_drawings(drawings_df, served_model(spark, data_dir))


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized input image per valid request."""
    return requests.deduplicate_requests(_read_valid_requests(spark, data_dir))


def request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's invalid requests and those whose pixel range may be scaled incorrectly."""
    return requests.audit_requests(read_logged_requests(spark, data_dir, "client_id"))


def staging_vs_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the Production and Staging models to show which predictions a promotion would change."""
    production_model = served_model(spark, data_dir)
    staging_model = served_model(spark, data_dir, STAGING)
    production_df = score(_read_valid_requests(spark, data_dir), production_model, FAST)
    scored_df = score(
        production_df.withColumnRenamed("prediction", "production_class"),
        staging_model,
        FAST,
    )
    predictions_df = scored_df.select(
        "request_id", "production_class", F.col("prediction").alias("staging_class")
    )
    by_class_pair = requests.deduplicate_requests(predictions_df).groupBy(
        "production_class", "staging_class"
    )
    counts_df = checkpoint(by_class_pair.agg(F.count("*").alias("n")))
    return with_shares(counts_df).withColumnRenamed("n", "n_requests")


def confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Production model's confidence quantiles per predicted digit."""
    scored_df = score(
        _read_valid_requests(spark, data_dir), served_model(spark, data_dir), FAST
    )
    predictions_df = scored_df.select(
        "request_id", "prediction", F.exp(F.array_max("log_probs")).alias("confidence")
    )
    return (
        requests.deduplicate_requests(predictions_df)
        .groupBy("prediction")
        .agg(
            F.count("*").alias("n_requests"),
            *approx_quantiles("confidence", {"p05": 0.05, "p50": 0.5, "p95": 0.95}),
        )
    )


def classify_requests_as_of(
    spark: SparkSession, data_dir: str, model_name: str = RegistrySettings.model_name
) -> DataFrame:
    """Replay each request with the version that was in Production when it arrived."""
    events_df, models_df = read_tables(
        spark, data_dir, "registry_events", "stored_models"
    )
    timeline_df = checkpoint(build_serving_timeline(events_df, model_name))
    routed_df = join_timeline_as_of(
        read_logged_requests(spark, data_dir, "received_at"),
        timeline_df,
        "received_at",
        "changed_at",
    )
    served_models_df = models_df.join(
        timeline_df.select("model_id").distinct(), "model_id", "left_semi"
    )
    predictions_df = requests.predict_routed(
        routed_df, iter_model_groups(served_models_df)
    )
    return requests.deduplicate_requests(
        predictions_df.select("request_id", "version_no", "prediction", "error")
    )

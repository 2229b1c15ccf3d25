"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in a single data folder."""

from pyspark.sql import DataFrame, SparkSession

ENTRIES_TYPE = "array<struct<name: string, val: string>>"
LAYERS_TYPE = (
    "array<struct<kind: string, shape: array<int>, padding: int, weight: array<float>, "
    "bias: array<float>, running_mean: array<float>, running_var: array<float>>>"
)

SCHEMAS = {
    "digit_images": (
        "image_id long, split string, label long, pixels array<int>, height long, width long"
    ),
    "delivery_rows": (
        "image_id long, delivery_id long, site_code string, captured_at timestamp, "
        "received_at timestamp, label long, image array<float>, height long, width long"
    ),
    "predict_requests": "request_id long, client_id long, received_at timestamp, body string",
    "canvas_drawings": (
        "drawing_id long, client_id long, drawn_at timestamp, height long, width long, rgba binary"
    ),
    "workspace_files": "file_path string, modified_at timestamp, file_bytes binary",
    "experiments": (
        "experiment_id string, experiment_name string, lifecycle_stage string, "
        "created_at timestamp, model_name string, register_stage string, promote boolean"
    ),
    "runs": (
        "run_id string, experiment_id string, run_name string, start_time timestamp, "
        f"end_time timestamp, run_status string, lifecycle_stage string, params {ENTRIES_TYPE}, "
        f"tags {ENTRIES_TYPE}, artifacts array<string>, layer_summary string"
    ),
    "run_metrics": (
        "run_id string, metric_key string, metric_value double, step long, logged_at timestamp"
    ),
    "epoch_reports": (
        f"run_id string, phase string, epoch_no long, reported_at timestamp, stats {ENTRIES_TYPE}"
    ),
    "batch_losses": (
        "run_id string, epoch_no long, batch_no long, n_samples long, loss double, "
        "logged_at timestamp"
    ),
    "registry_events": (
        "event_id long, model_name string, version_no long, run_id string, model_id string, "
        "stage string, changed_at timestamp"
    ),
    "stored_models": f"model_id string, run_id string, layers {LAYERS_TYPE}",
    "events": (
        "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, "
        "props string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables."""
    return [read_table(spark, data_dir, name) for name in names]

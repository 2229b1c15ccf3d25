"""Readers for an experiment tracking folder. Each takes a DataFrame of files with paths relative to the root:

    EXPERIMENT/meta.yaml
    EXPERIMENT/RUN/meta.yaml, metrics/KEY, params/NAME, tags/NAME, artifacts/PATH
    EXPERIMENT/models/MODEL/meta.yaml, artifacts/PATH
    models/NAME/version-N/meta.yaml

Readers that may encounter malformed input also return the rejected records for the caller to quarantine.
State records carry ``SOURCE_FILE_COLUMNS``, and deduplication keeps the record that sorts last by them.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.common import bind, expand_struct_once
from glyphmill.functions.text import (
    DECIMAL,
    matches,
    to_integer,
    decode_utf8,
    yaml_field,
)
from glyphmill.functions.times import from_epoch_millis
from glyphmill.session import get_shuffle_partitions
from glyphmill.sources.trees import extract_path_columns

SOURCE_FILE_COLUMNS = ["modified_at", "file_path"]

_EXPERIMENT_ID_PATTERN = "[0-9]+"
_RUN_ID_PATTERN = "[0-9a-f]{32}"
_LINES_PER_BLOCK = 4096

# Names for status codes 1 to 5 in a run's metadata file.
RUN_STATUSES = ("RUNNING", "SCHEDULED", "FINISHED", "FAILED", "KILLED")


class ParseResult(NamedTuple):
    """Successfully parsed rows, and rejected records as ``(file_path, reason, text)``."""

    rows: DataFrame
    rejected: DataFrame


def _with_fields(files_df: DataFrame, *keys: str) -> DataFrame:
    fields = F.struct(*(yaml_field("text", key).alias(key) for key in keys))
    text_df = files_df.withColumn("text", decode_utf8("file_bytes")).drop("file_bytes")
    return text_df.select("*", expand_struct_once(fields))


def _split_valid_and_rejected(
    df: DataFrame, required_cols: list[str], reason: str
) -> ParseResult:
    has_nulls = F.greatest(*(F.col(name).isNull() for name in required_cols))
    rejected_df = df.filter(has_nulls).select(
        "file_path", F.lit(reason).alias("reason"), "text"
    )
    return ParseResult(df.filter(~has_nulls).drop("text"), rejected_df)


def _get_latest_records(
    df: DataFrame, key_cols: list[str], value_cols: list[str]
) -> DataFrame:
    return (
        df.groupBy(*key_cols)
        .agg(F.max(F.struct(*SOURCE_FILE_COLUMNS, *value_cols)).alias("newest"))
        .select(*key_cols, "newest.*")
    )


def _summary_path_pattern(summary_file: str) -> str:
    return rf"{_EXPERIMENT_ID_PATTERN}/({_RUN_ID_PATTERN})/artifacts/{re.escape(summary_file)}"


def drop_artifact_bytes(files_df: DataFrame, summary_file: str) -> DataFrame:
    """Null out ``file_bytes`` for artifacts, which can be very large, except the layer summaries the readers need."""
    is_artifact = matches(
        "file_path",
        rf"(?s){_EXPERIMENT_ID_PATTERN}/({_RUN_ID_PATTERN}|models/[^/]+)/artifacts/.+",
    )
    is_artifact &= ~matches("file_path", _summary_path_pattern(summary_file))
    return files_df.filter(~is_artifact).unionByName(
        files_df.filter(is_artifact).drop("file_bytes"), allowMissingColumns=True
    )


def read_experiments(files_df: DataFrame) -> DataFrame:
    """Return one row per experiment folder that contains a ``meta.yaml``."""
    meta_files_df = extract_path_columns(
        files_df, rf"({_EXPERIMENT_ID_PATTERN})/meta\.yaml", "experiment_id"
    )
    return _with_fields(meta_files_df, "name", "lifecycle_stage").select(
        "experiment_id",
        F.col("name").alias("experiment_name"),
        "lifecycle_stage",
        *SOURCE_FILE_COLUMNS,
    )


def _status_name(status_code: Column) -> Column:
    name = F.element_at(F.lit(list(RUN_STATUSES)), status_code.cast("int"))
    return F.when(status_code.between(1, len(RUN_STATUSES)), name)


def read_runs(files_df: DataFrame) -> ParseResult:
    """Parse one row per run from its most recently modified valid metadata file, including that file's ``folder``."""
    meta_files_df = extract_path_columns(
        files_df,
        rf"(({_EXPERIMENT_ID_PATTERN})/[^/]+)/meta\.yaml",
        "folder",
        "experiment_id",
    )
    raw_df = _with_fields(
        meta_files_df,
        "run_id",
        "run_name",
        "start_time",
        "end_time",
        "status",
        "lifecycle_stage",
    )
    parsed_df = raw_df.withColumns(
        {
            "start_time": from_epoch_millis(to_integer(F.col("start_time"))),
            "end_time": from_epoch_millis(to_integer(F.col("end_time"))),
            "status": to_integer(F.col("status")),
        }
    )
    valid_df, rejected_df = _split_valid_and_rejected(
        parsed_df, ["run_id", "start_time", "status"], "unreadable_run"
    )
    value_cols = [
        "experiment_id",
        "run_name",
        "start_time",
        "end_time",
        "run_status",
        "lifecycle_stage",
    ]
    runs_df = valid_df.withColumn("run_status", _status_name(F.col("status")))
    return ParseResult(
        _get_latest_records(runs_df, ["run_id"], [*value_cols, "folder"]), rejected_df
    )


def read_summaries(files_df: DataFrame, summary_file: str) -> DataFrame:
    """Return the ``layer_summary`` of each run that has an artifact named ``summary_file``."""
    summaries_df = extract_path_columns(
        files_df, _summary_path_pattern(summary_file), "run_id"
    ).withColumn("layer_summary", decode_utf8("file_bytes"))
    return _get_latest_records(summaries_df, ["run_id"], ["layer_summary"])


def count_run_files(runs_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Replace the ``folder`` column from ``read_runs`` with counts of its param, tag and metric files."""
    kinds = "params", "tags", "metrics"
    pattern = rf"({_EXPERIMENT_ID_PATTERN}/[^/]+)/({'|'.join(kinds)})/.+"
    counts_df = (
        extract_path_columns(files_df, pattern, "folder", "kind")
        .groupBy("folder")
        .agg(*(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds))
    )
    return (
        runs_df.join(counts_df, "folder", "left")
        .fillna(0, counts_df.columns[1:])
        .drop("folder")
    )


def _explode_lines(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode files into one ``text`` row per line, repartitioning in blocks to avoid skew from a large file."""

    def chunk_lines(lines: Column) -> Column:
        starts = F.sequence(F.lit(1), F.array_size(lines), F.lit(_LINES_PER_BLOCK))
        return F.transform(
            starts, lambda start: F.slice(lines, start, _LINES_PER_BLOCK)
        )

    blocks_df = files_df.select(
        *keep_cols,
        F.explode(bind(F.split(decode_utf8("file_bytes"), "\n"), chunk_lines)).alias(
            "block"
        ),
    )
    return blocks_df.repartition(get_shuffle_partitions(files_df.sparkSession)).select(
        *keep_cols, F.explode("block").alias("text")
    )


def read_metrics(files_df: DataFrame) -> ParseResult:
    """Parse one metric row per ``timestamp value step`` line. Malformed lines are rejected individually."""
    metric_files_df = extract_path_columns(
        files_df,
        rf"{_EXPERIMENT_ID_PATTERN}/({_RUN_ID_PATTERN})/metrics/(.+)",
        "run_id",
        "metric_key",
    )
    lines_df = _explode_lines(metric_files_df, "file_path", "run_id", "metric_key")
    tokens = F.struct(F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words"))
    non_blank_df = lines_df.select("*", expand_struct_once(tokens)).filter(
        F.array_size("words") > 0
    )
    millis, value, step = (
        F.when(F.array_size("words") == 3, F.get("words", i)) for i in range(3)
    )
    fields = F.struct(
        F.when(matches(value, f"{DECIMAL}|nan|-?inf"), value.try_cast("double")).alias(
            "metric_value"
        ),
        to_integer(step).alias("step"),
        from_epoch_millis(to_integer(millis)).alias("logged_at"),
    )
    parsed_df = non_blank_df.select(*lines_df.columns, expand_struct_once(fields))
    valid_df, rejected_df = _split_valid_and_rejected(
        parsed_df, ["metric_value", "step", "logged_at"], "bad_metric_line"
    )
    return ParseResult(valid_df.drop("file_path"), rejected_df)


def read_entries(files_df: DataFrame) -> DataFrame:
    """Return ``(run_id, kind, entry_name, entry_value)`` for every param, tag and artifact.

    Artifacts of models stored outside the run folders are attributed to a run through ``source_run_id``.
    """
    key_cols = ["run_id", "kind", "entry_name"]
    param_tag_files_df = extract_path_columns(
        files_df,
        rf"{_EXPERIMENT_ID_PATTERN}/({_RUN_ID_PATTERN})/(param|tag)s/(.+)",
        *key_cols,
    )
    paths_df = files_df.drop("file_bytes")
    run_artifacts_df = extract_path_columns(
        paths_df,
        rf"{_EXPERIMENT_ID_PATTERN}/({_RUN_ID_PATTERN})/(artifact)s/(.+)",
        *key_cols,
    )

    model_pattern = rf"({_EXPERIMENT_ID_PATTERN}/models/[^/]+)"
    model_meta_df = _with_fields(
        extract_path_columns(files_df, rf"{model_pattern}/meta\.yaml", "folder"),
        "name",
        "source_run_id",
    )
    source_runs_df = model_meta_df.select(
        "folder", "name", F.col("source_run_id").alias("run_id")
    ).dropna()
    model_files_df = extract_path_columns(
        paths_df, f"{model_pattern}/(artifact)s/(.+)", "folder", "kind", "below"
    ).join(source_runs_df, "folder")
    model_artifacts_df = model_files_df.withColumn(
        "entry_name", F.concat_ws("/", "name", "below")
    ).select(run_artifacts_df.columns)

    params_and_tags_df = param_tag_files_df.withColumn(
        "entry_value", decode_utf8("file_bytes")
    ).drop("file_bytes")
    entries_df = params_and_tags_df.unionByName(
        run_artifacts_df.unionByName(model_artifacts_df), allowMissingColumns=True
    )
    return _get_latest_records(entries_df, key_cols, ["entry_value"])


def read_versions(files_df: DataFrame) -> ParseResult:
    """Parse one row per model version file, rejecting files without a stage or creation time."""
    pattern = r"models/([^/]+)/version-([0-9]+)/meta\.yaml"
    meta_files_df = extract_path_columns(files_df, pattern, "model_name", "version_no")
    versions_df = _with_fields(
        meta_files_df, "current_stage", "run_id", "model_id", "creation_timestamp"
    ).select(
        *SOURCE_FILE_COLUMNS,
        "model_name",
        F.col("version_no").try_cast("long").alias("version_no"),
        F.col("current_stage").alias("stage"),
        "run_id",
        "model_id",
        from_epoch_millis(to_integer(F.col("creation_timestamp"))).alias("created_at"),
        "text",
    )
    return _split_valid_and_rejected(
        versions_df, ["version_no", "stage", "created_at"], "unreadable_version"
    )


def get_current_versions(versions_df: DataFrame) -> DataFrame:
    """Deduplicate the rows from ``read_versions``, keeping the latest record for each version."""
    return _get_latest_records(
        versions_df, ["model_name", "version_no"], ["stage", "run_id", "model_id"]
    )

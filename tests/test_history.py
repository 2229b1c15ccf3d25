"""Unit tests for run history: imports, logging, metric series and ranking."""

import pytest
from pyspark.sql import functions as F

from glyphmill.errors import NotFoundError
from glyphmill.operators import metrics, runs
from glyphmill.operators.registry import get_current_stages
from glyphmill.plans import history
from glyphmill.settings import Settings, TrackingSettings
from glyphmill.sources import tracking
from glyphmill.sources.stored import StoredTable
from glyphmill.sources.tables import SCHEMAS
from glyphmill.sources.workspace import Workspace
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    timestamp_at,
    make_file_tree,
    table,
)

RUN, OTHER = "a" * 32, "b" * 32
MODEL_ARTIFACTS = ["model/MLmodel"]


def epoch_millis_at(hours):
    return int(timestamp_at(hours).timestamp() * 1000)


def make_run_yaml(run_id, status=3, end=None):
    time_fields = f"start_time: {epoch_millis_at(0)}\nend_time: {'null' if end is None else epoch_millis_at(end)}"
    return f"run_id: '{run_id}'\n{time_fields}\nstatus: {status}\nlifecycle_stage: active\n"


def make_run_metrics(spark, *rows, key="test_accuracy"):
    metric_rows = [
        (run_id, step, value, timestamp_at(hour)) for run_id, step, value, hour in rows
    ]
    return table(
        spark,
        "run_metrics",
        "run_id step metric_value logged_at",
        *metric_rows,
        metric_key=key,
    )


def make_active_runs(spark, *rows):
    return table(
        spark,
        "runs",
        "run_id start_time artifacts",
        *rows,
        experiment_id="1",
        lifecycle_stage="active",
    )


def test_import_tracking_store_is_idempotent(spark, workspace):
    # The truncated file and the malformed lines are synthetic test data.
    files_df = make_file_tree(
        spark,
        {
            "1/meta.yaml": "name: first\nlifecycle_stage: active\n",
            f"2/{RUN}/meta.yaml": make_run_yaml(RUN, status=1),
            f"2/{RUN}/params/lr": "0.5",
            f"1/{RUN}/meta.yaml": make_run_yaml(RUN, status=9, end=1),
            f"1/{RUN}/params/lr": " 0.1\n",
            f"1/{RUN}/tags/note": "",
            f"1/{RUN}/metrics/worker/loss": f"{epoch_millis_at(1)} -inf 1\r\n\n {epoch_millis_at(1)}\t-inf 1\n1 n/a 2\n1 2\n1 2 3 4",
            f"1/{RUN}/artifacts/metrics/loss": "1 2 3",
            f"1/{OTHER}/meta.yaml": make_run_yaml(OTHER)[:50],
            "1/models/m-1/meta.yaml": f"name: model\nsource_run_id: {RUN}\n",
            "1/models/m-1/artifacts/MLmodel": "x",
            "1/models/m-2/meta.yaml": "name: model\nsource_run_id: null\n",
            "1/models/m-2/artifacts/MLmodel": "x",
        },
    )
    for _ in range(2):
        imported_df = history.import_tracking_store(workspace, files_df)
    store = workspace.history
    assert_rows_equal(
        imported_df,
        [
            (
                RUN,
                "1",
                "first",
                None,
                timestamp_at(0),
                timestamp_at(1),
                None,
                "active",
                1,
                1,
                1,
            )
        ],
    )
    assert (store.experiments.read().count(), store.runs.read().count()) == (1, 1)
    assert_rows_equal(
        store.metrics.read(), [(RUN, "worker/loss", -INF, 1, timestamp_at(1))] * 2
    )
    entries_df = (
        store.params.read().union(store.tags.read()).select("run_id", "name", "val")
    )
    assert_rows_equal(entries_df, [(RUN, "lr", " 0.1\n"), (RUN, "note", "")])
    assert_rows_equal(
        store.artifacts.read().select("name"), [("metrics/loss",), ("model/MLmodel",)]
    )
    rejected_df = workspace.quarantined("tracking").groupBy("file_path").count()
    assert_rows_equal(
        rejected_df, [(f"1/{OTHER}/meta.yaml", 1), (f"1/{RUN}/metrics/worker/loss", 3)]
    )


def make_version_yaml(stage):
    return f"creation_timestamp: {epoch_millis_at(0)}\ncurrent_stage: {stage}\n"


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old")])
def test_import_keeps_latest_snapshot_regardless_of_order(spark, workspace, order):
    snapshots = {
        "old": ("active", make_run_yaml(RUN, status=1), "Staging", 1),
        "new": ("deleted", make_run_yaml(RUN, end=2), "Archived", 9),
    }
    for snapshot in order:
        lifecycle, run_yaml, stage, hour = snapshots[snapshot]
        contents = {
            "1/meta.yaml": f"name: e\nlifecycle_stage: {lifecycle}\n",
            f"1/{RUN}/meta.yaml": run_yaml,
        }
        contents |= {
            f"1/{RUN}/tags/note": snapshot,
            f"1/{RUN}/artifacts/summary.txt": f"Total params: {hour}",
        }
        files_df = make_file_tree(
            spark, contents | {"models/m/version-1/meta.yaml": make_version_yaml(stage)}
        )
        history.import_tracking_store(
            workspace, files_df.withColumn("modified_at", F.lit(timestamp_at(hour)))
        )
    store = workspace.history
    runs_df = store.runs.read().select(
        "run_status", "end_time", "description", "n_params"
    )
    assert_rows_equal(runs_df, [("FINISHED", timestamp_at(2), "new", 9)])
    assert_rows_equal(store.tags.read().select("val"), [("new",)])
    assert_rows_equal(
        store.experiments.read().select("lifecycle_stage"), [("deleted",)]
    )
    assert_rows_equal(
        get_current_stages(workspace.registry.events()).select("stage"), [("Archived",)]
    )


def test_compare_imported_runs_uses_configured_tag_and_summary_file(spark, tmp_path):
    contents = {
        f"1/{RUN}/meta.yaml": make_run_yaml(RUN, end=1.5),
        f"1/{OTHER}/meta.yaml": make_run_yaml(OTHER, end=-1),
    }
    contents |= {f"1/{RUN}/tags/about.text": " mine\n", f"1/{RUN}/tags/note": "other"}
    contents[f"1/{RUN}/artifacts/layers (1).txt"] = (
        "Total params: some\nTotal params: 13,808\nTotal params: 1"
    )
    contents[f"1/{RUN}/metrics/test_accuracy"] = "1 0.9 1\n2 nan 2\n2 0.5 2"
    workspace = Workspace(
        spark,
        str(tmp_path),
        Settings(tracking=TrackingSettings("about.text", "layers (1).txt")),
    )
    comparison_df = history.compare_imported_runs(
        workspace, make_file_tree(spark, contents)
    )
    assert_rows_equal(
        comparison_df,
        [(RUN, " mine\n", 90, 13_808, NAN, None, None, None), (OTHER, *[None] * 7)],
    )


def test_read_versions_ignores_nested_fields(spark):
    text = f"creation_timestamp: {epoch_millis_at(1)}\ncurrent_stage: None\nparams:\n  run_id: inner\n"
    files_df = make_file_tree(
        spark,
        {
            "models/m/version-07/meta.yaml": text,
            "models/m/version-8/meta.yaml": text[:34],
        },
    )
    versions_df, rejected_df = tracking.read_versions(files_df)
    assert_rows_equal(
        versions_df.drop(*tracking.SOURCE_FILE_COLUMNS),
        [("m", 7, "None", None, None, timestamp_at(1))],
    )
    assert rejected_df.first().file_path == "models/m/version-8/meta.yaml"


def test_merge_does_not_reopen_terminated_runs(spark, tmp_path):
    existing_rows = [
        ("open", None, "RUNNING"),
        ("ended", timestamp_at(5), "FAILED"),
        ("same", timestamp_at(5), "KILLED"),
    ]
    runs_table = StoredTable(spark, str(tmp_path / "runs"), SCHEMAS["runs"])
    runs_table.replace(
        table(
            spark,
            "runs",
            "run_id end_time run_status",
            *existing_rows,
            artifacts=MODEL_ARTIFACTS,
        )
    )
    run_yamls = (
        make_run_yaml("open", end=2),
        make_run_yaml("ended", status=1),
        make_run_yaml("same", end=5),
        make_run_yaml("new", status=1),
    )
    files_df = make_file_tree(
        spark, {f"1/{i}/meta.yaml": text for i, text in enumerate(run_yamls)}
    )
    outcomes_df = history.merge_imported_runs(runs_table, files_df)
    assert_rows_equal(
        outcomes_df,
        [("open", "updated"), ("ended", "kept"), ("same", "kept"), ("new", "inserted")],
    )
    assert_rows_equal(
        history.merge_imported_runs(runs_table, files_df).select("outcome"),
        [("kept",)] * 4,
    )
    assert_rows_equal(
        runs_table.read().select("run_id", "end_time", "run_status", "artifacts"),
        [
            ("open", timestamp_at(2), "FINISHED", MODEL_ARTIFACTS),
            *((*row, MODEL_ARTIFACTS) for row in existing_rows[1:]),
            ("new", None, "RUNNING", None),
        ],
    )


def test_log_runs_is_idempotent(spark, workspace):
    params = [
        ("lr", "1"),
        ("lr", " 3e-1 "),
        ("LR", "9"),
        ("optimizer", "SGD"),
        ("gamma", ""),
        ("epochs", "1.0"),
    ]
    tags = [("note", "old"), ("note", "new")]
    runs_df = table(
        spark, "runs", "run_id params tags", ("a", params, tags), ("b", [], None)
    )
    for _ in range(2):
        resolved_df = history.log_runs(workspace, runs_df)
    assert_rows_equal(
        resolved_df.filter("origin != 'default' OR param_name = 'gamma'").drop(
            "run_id"
        ),
        [
            ("lr", None, 0.3, "given"),
            ("optimizer", "sgd", None, "given"),
            ("gamma", None, 0.1, "default"),
            ("batch_size", None, None, "missing"),
            ("epochs", None, None, "invalid"),
        ],
    )
    assert_rows_equal(
        workspace.history.runs.read().select("run_id", "description"),
        [("a", "new"), ("b", None)],
    )
    assert (
        workspace.history.params.read().count(),
        workspace.history.tags.read().count(),
    ) == (10, 1)


def test_logging_epoch_reports_is_idempotent(spark, workspace):
    stats = [
        ("Val-Loss", "NaN"),
        ("val_loss", " nan"),
        ("eta", None),
        (None, "1"),
        ("scale", "1.5f"),
    ]
    common_fields = {
        "run_id": "a",
        "phase": "test",
        "epoch_no": 0,
        "reported_at": timestamp_at(0),
    }
    reports_df = table(
        spark, "epoch_reports", "stats", (stats,), (stats,), (None,), **common_fields
    )
    for _ in range(2):
        workspace.history.log_metrics(metrics.reports_to_metrics(reports_df))
    assert_rows_equal(
        workspace.history.metrics.read(),
        [("a", "test_val_loss", NAN, 1, timestamp_at(0))] * 2,
    )


def test_running_best_keeps_earliest_tie_and_latest_metric_uses_last_step(spark):
    rows = (
        ("a", 1, 0.99, 0),
        ("a", 1, 0.9, 9),
        ("a", 2, 0.95, 2),
        ("a", 9000, 0.95, 3),
        ("a", 9001, NAN, 4),
    )
    metrics_df = make_run_metrics(spark, *rows)
    assert_rows_equal(
        metrics.compute_running_best(metrics_df).drop("run_id"),
        [
            (1, 0.9, 0.9, 1, True),
            (2, 0.95, 0.95, 2, True),
            (9000, 0.95, 0.95, 2, False),
        ],
    )
    assert_rows_equal(
        metrics.get_latest_metrics(metrics_df),
        [("a", "test_accuracy", 9001, timestamp_at(4), NAN, 4)],
    )


def test_throughput_uses_only_consecutive_steps(spark):
    step_hours = {
        "even": {1: 0, 2: 1, 3: 3, 4: 6, 5: 16, 7: 20, 8: 20},
        "odd": {1: 0, 2: 1, 3: 2, 4: 9},
        "alone": {1: 0},
    }
    rows = [
        (run_id, step, 3600.0, hour)
        for run_id, steps in step_hours.items()
        for step, hour in steps.items()
    ]
    throughput_df = metrics.compute_epoch_throughput(
        make_run_metrics(spark, *rows, key="train_num_samples")
    )
    assert_rows_equal(
        throughput_df,
        [("even", 4, 2.5 * 3600, 36000, 4 / 16), ("odd", 3, 3600, 7 * 3600, 3 / 9)],
    )


def test_epoch_stats_deduplicate_replayed_batches(spark):
    rows = [
        (0, 0, 3, 9.0, timestamp_at(0)),
        (0, 0, 3, 1.0, timestamp_at(1)),
        (0, 0, 3, None, timestamp_at(2)),
        (0, 1, 1, 5.0, timestamp_at(0)),
    ]
    rows += [(1, 0, 0, INF, timestamp_at(3))]
    losses_df = table(
        spark,
        "batch_losses",
        "epoch_no batch_no n_samples loss logged_at",
        *rows,
        run_id="a",
    )
    assert_rows_equal(
        metrics.compute_epoch_stats(losses_df),
        [("a", 0, 2, 4, 2.0, 5.0, 0), ("a", 1, 1, 0, None, INF, 1)],
    )


@pytest.mark.parametrize(
    ("key", "limit", "chosen"),
    [
        ("test_accuracy", 200, (2, "older", 0.99)),
        ("test_accuracy", 5000, (2, "older", 0.99)),
        ("test_accuracy", 1, (None, None, None)),
        ("never_logged", 200, (1, "diverged", None)),
    ],
)
def test_selects_top_ranked_run_with_model_within_limit(spark, key, limit, chosen):
    non_model_artifacts = [
        "model/data/MLmodel",
        "backup/model/MLmodel",
        "model/mlmodel",
        None,
    ]
    rows = (
        ("top", timestamp_at(0), non_model_artifacts),
        ("older", timestamp_at(1), ["model/old.MLmodel"]),
        ("newer", timestamp_at(2), MODEL_ARTIFACTS),
    )
    candidates_df = runs.with_model_flag(
        make_active_runs(spark, *rows, ("diverged", timestamp_at(3), MODEL_ARTIFACTS))
    )
    metrics_df = make_run_metrics(
        spark,
        ("top", 1, 1.0, 0),
        ("older", 1, 0.99, 0),
        ("newer", 1, 0.98, 0),
        ("diverged", 1, NAN, 0),
    )
    assert_rows_equal(
        runs.select_best_run(runs.rank_runs(candidates_df, metrics_df, key, limit)),
        [chosen],
    )


@pytest.mark.parametrize(
    ("name", "message"), [("Main", "does not exist"), ("planned", "has no active runs")]
)
def test_missing_or_empty_experiment_raises_not_found(spark, name, message):
    experiments_df = table(
        spark,
        "experiments",
        "experiment_id experiment_name",
        ("1", "main"),
        ("2", "planned"),
    )
    with pytest.raises(NotFoundError, match=message):
        runs.get_experiment_runs(
            make_active_runs(spark, ("a", timestamp_at(0), None)), experiments_df, name
        )

"""End-to-end query tests on small tables with hand-computed expected results."""

import json
import math
from datetime import date, datetime

import pytest

from glyphmill.queries import datasets, drift, registry, requests, runs
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    timestamp_at,
    append_parquet_file,
    standardise_pixels,
)

MODEL_ARTIFACTS = ["model/MLmodel"]
IMAGE_SHAPE = {"height": 28, "width": 28}

# PSI of a single-label distribution against: an empty one; a different label; a 50/50 mix with a second label.
PSI_ONE_SIDED = (1 - 1e-6) * math.log(1e6)
PSI_DISJOINT = 2 * PSI_ONE_SIDED
PSI_HALVED = 0.5 * math.log(2) + (0.5 - 1e-6) * math.log(0.5e6)


@pytest.fixture
def given(tmp_path):
    """Return a function that appends rows to an input table."""
    return lambda name, *rows, **common_fields: append_parquet_file(
        tmp_path / f"{name}.parquet", name, *rows, **common_fields
    )


@pytest.fixture
def logged(given):
    """Return a function that appends ``(run_id, step, value, hour)`` rows to ``run_metrics``."""

    def append_metrics(*rows, key="test_accuracy"):
        metric_rows = [(*values, timestamp_at(hour)) for *values, hour in rows]
        given(
            "run_metrics",
            "run_id step metric_value logged_at",
            *metric_rows,
            metric_key=key,
        )

    return append_metrics


@pytest.fixture
def expect(spark, tmp_path):
    return lambda query, *rows: assert_rows_equal(query(spark, str(tmp_path)), rows)


def test_drift_week_over_week(given, expect):
    rows = [
        ("a", 0, 0),
        ("a", 167.9, 0),
        ("a", 168, None),
        ("a", 336, 0),
        ("a", 337, 99),
        ("a", 504, 99),
    ]
    rows += [("a", 505, 0), ("A", 504, 1), ("b", 0, None)]
    given(
        "delivery_rows",
        "site_code received_at label",
        *((site, timestamp_at(hour), label) for site, hour, label in rows),
    )
    expect(
        drift.drift_week_over_week,
        ("a", date(2025, 3, 3), None, 2, None, None),
        ("a", date(2025, 3, 17), date(2025, 3, 3), 2, PSI_HALVED, True),
        ("a", date(2025, 3, 24), date(2025, 3, 17), 2, 0, False),
        ("A", date(2025, 3, 24), None, 1, None, None),
    )


def test_drift_against_site_baselines(given, expect):
    files = [
        ("a/1", 1, '{"1": 1}'),
        ("a/2", 1, '{"0": "1"}'),
        ("a/3", 2, "{}"),
        ("a/4", 2, '{"0": 1, "00": 1}'),
    ]
    files += [("a/5", 5, '{"1": 1}'), ("B/1", 0, '{"0": 1}')]
    rows = [
        (f"baselines/{name}.json", timestamp_at(hour), text.encode())
        for name, hour, text in files
    ]
    given("workspace_files", "file_path modified_at file_bytes", *rows)
    rows = [
        (1, "a", timestamp_at(0), 0),
        (2, "a", timestamp_at(1), 0),
        (2, "a", timestamp_at(9), 0),
        (3, "a", timestamp_at(3), None),
        (4, "a", timestamp_at(5), 0),
    ]
    given(
        "delivery_rows",
        "delivery_id site_code received_at label",
        *rows,
        (4, "b", timestamp_at(5), 0),
    )
    expect(
        drift.drift_against_site_baselines,
        (1, "a", None, 1, None, None),
        (2, "a", "baselines/a/2.json", 2, 0, False),
        (3, "a", "baselines/a/2.json", 0, PSI_ONE_SIDED, True),
        (4, "a", "baselines/a/5.json", 1, PSI_DISJOINT, True),
        (4, "b", None, 1, None, None),
    )


@pytest.mark.parametrize(
    ("baseline", "indexes"),
    [("view", (0, PSI_DISJOINT)), (None, (PSI_ONE_SIDED, PSI_ONE_SIDED))],
)
def test_drift_any_column(given, expect, baseline, indexes):
    rows = [
        (datetime(2024, 1, day), event_type)
        for day, event_type in ((16, "view"), (16, "view"), (17, "View"), (18, None))
    ]
    given(
        "events",
        "ts event_type",
        (datetime(2024, 1, 15, 23, 59), baseline),
        (None, "click"),
        *rows,
    )
    first_psi, second_psi = indexes
    expect(
        drift.drift_any_column,
        (date(2024, 1, 16), 2, first_psi, first_psi > 0),
        (date(2024, 1, 17), 1, second_psi, True),
    )


def test_pixel_drift(given, expect):
    images = [
        ("train", 1, [31] * 784),
        ("test", 1, [255] * 784),
        ("train", None, [255] * 784),
    ]
    given("digit_images", "split label pixels", *images, **IMAGE_SHAPE)
    two_bin_image = [standardise_pixels(31.6)] * 392 + [standardise_pixels(31.4)] * 392
    rows = [("dark", [-99.0] * 784)] * 2 + [
        ("half", two_bin_image),
        ("bright", [99.0] * 784),
        ("broken", [NAN] * 784),
    ]
    given(
        "delivery_rows",
        "site_code image",
        *rows,
        ("dark", None),
        label=1,
        **IMAGE_SHAPE,
    )
    expect(
        drift.pixel_drift,
        ("dark", 2, 0, False),
        ("half", 1, PSI_HALVED, True),
        ("bright", 1, PSI_DISJOINT, True),
    )


def test_pixel_statistics(given, expect):
    images = [("train", [0] * 784)] * 3 + [
        ("train", [255] * 784),
        ("train", [256] * 784),
        ("test", [None] * 784),
    ]
    given(
        "digit_images",
        "split pixels",
        *images,
        ("Test", [1] * 784),
        label=1,
        **IMAGE_SHAPE,
    )
    stddev = math.sqrt(3) / 4
    expect(
        datasets.pixel_statistics,
        ("train", 4, 0.25, stddev, 0.25, (0.25 - 0.1307) / 0.3081, stddev / 0.3081),
    )


def test_request_audit(given, expect):
    leading_pixels = [
        (-1, 255),
        (0, 0),
        (0, 1),
        (0, 1.5),
        (0, 1.51),
        (0, "1"),
        (0, True),
    ]
    rows = [
        (i, 7, json.dumps({"image": [*pair] + [0] * 782}))
        for i, pair in enumerate(leading_pixels)
    ]
    given(
        "predict_requests",
        "request_id client_id body",
        *rows,
        rows[1],
        (8, None, None),
        (9, None, rows[1][2]),
    )
    expect(
        requests.request_audit, (7, 7, 2, 1, 1, 1, 1, 1), (None, 2, 1, 0, 1, 0, 0, 0)
    )


def test_learning_curves(logged, expect):
    logged(
        ("a", 1, 9.0, 0),
        ("a", 1, 0.25, 1),
        ("a", 1, 0.125, 1),
        ("a", 2, INF, 0),
        key="train_train_loss",
    )
    logged(("a", 1, 0.75, 0), ("a", 2, 0.5, 0), key="test_val_loss")
    logged(("a", 3, 0.9, 0), ("a", 3, NAN, 0))
    logged(("a", 4, 1.0, 0), ("b", 1, 1.0, 0), key="Test_Accuracy")
    expected = [
        ("a", 1, 0.25, 0.75, None, 0.5),
        ("a", 2, INF, 0.5, None, None),
        ("a", 3, None, None, NAN, None),
    ]
    expect(runs.learning_curves, *expected)


def test_best_epoch_from_reports(given, expect):
    reports = [
        ("a", "test", 0, timestamp_at(0), [("acc", "0.99")]),
        (
            "a",
            "test",
            0,
            timestamp_at(1),
            [
                ("acc", "0.9"),
                ("accuracy", "0.7"),
                ("accuracy", " 5e-1 "),
                ("Accuracy", "nan"),
            ],
        ),
        ("a", "test", 2, timestamp_at(2), [("top1_accuracy", "0.5")]),
        ("a", "test", 3, timestamp_at(3), [("ACC", "1"), ("acc", "0,9")]),
        ("a", "test", 3, timestamp_at(3), [("top1accuracy", "0.25")]),
        ("b", "test", 0, timestamp_at(0), None),
        ("c", "train", 0, timestamp_at(0), [("acc", "1")]),
    ]
    given("epoch_reports", "run_id phase epoch_no reported_at stats", *reports)
    expect(
        runs.best_epoch_from_reports, ("a", 3, 1, 0.5, 4, 0.25), ("b", 1, 1, 0, 1, 0)
    )


def test_compare_runs(given, logged, expect):
    given("experiments", "experiment_id experiment_name", ("1", "main"))
    summary = (
        "Non-Total params: 1\nTotal params: 2 k\nTotal params: 12,345\nTotal params: 3"
    )
    rows = [
        (
            "a",
            "1",
            timestamp_at(0.5),
            [("note", "x"), ("note", " y "), ("Note", "z")],
            summary,
            "active",
        )
    ]
    rows += [
        ("b", "9", timestamp_at(-1), None, None, "active"),
        ("c", "1", None, [], "", "deleted"),
    ]
    given(
        "runs",
        "run_id experiment_id end_time tags layer_summary lifecycle_stage",
        *rows,
        start_time=timestamp_at(0),
    )
    logged(("a", 1, 0.9, 9), ("a", 2, 0.8, 0), ("a", 2, NAN, 0))
    logged(("a", 1, 0.3, 0), key="test_val_loss")
    expect(
        runs.compare_runs,
        ("a", "main", " y ", 30, 12345, NAN, None, None, 0.3),
        ("b", *[None] * 8),
    )


def test_experiment_overview(given, logged, expect):
    given(
        "experiments",
        "experiment_id experiment_name",
        ("1", "main"),
        ("2", "idle"),
        lifecycle_stage="deleted",
    )
    rows = [
        ("a", "FAILED", "active", timestamp_at(1), MODEL_ARTIFACTS),
        ("b", "failed", "active", timestamp_at(2), ["model/x/MLmodel"]),
    ]
    rows += [
        ("c", "FAILED", "deleted", timestamp_at(9), MODEL_ARTIFACTS),
        ("d", "FINISHED", "active", timestamp_at(0), None),
    ]
    given(
        "runs",
        "run_id run_status lifecycle_stage start_time artifacts",
        *rows,
        experiment_id="1",
    )
    given("runs", "run_id experiment_id lifecycle_stage", ("e", "unknown", "active"))
    logged(
        ("a", 1, 0.9, 0),
        ("a", 2, 0.5, 0),
        ("b", 1, 0.8, 0),
        ("b", 2, NAN, 0),
        ("c", 1, 1.0, 0),
    )
    expect(
        runs.experiment_overview,
        ("1", "main", 4, 3, 1, 1, 1, 0.5, timestamp_at(2)),
        ("2", "idle", 0, 0, 0, 0, 0, None, None),
    )


def test_hyperparameter_summary(given, logged, expect):
    rows = [
        ("a", timestamp_at(0), None),
        ("c", timestamp_at(1), [("lr", "1e-03"), ("optimizer", " ADAM ")]),
        ("b", timestamp_at(1), [("lr", "")]),
    ]
    rows += [
        ("d", timestamp_at(9), []),
        ("e", timestamp_at(0), [("optimizer", "sgd"), ("optimizer", "Lion")]),
    ]
    rows += [("f", timestamp_at(0), [("lr", "fast")]), ("g", timestamp_at(0), None)]
    given(
        "runs",
        "run_id start_time params",
        *rows,
        run_status="FINISHED",
        lifecycle_stage="active",
    )
    given(
        "runs",
        "run_id run_status lifecycle_stage",
        ("h", "FAILED", "active"),
        ("i", "FINISHED", "deleted"),
    )
    logged(
        *(
            (run_id, 1, {"d": 0.5, "g": INF}.get(run_id, 0.9), 0)
            for run_id in "abcdefghi"
        )
    )
    expected = [
        ("adam", "none", 0.001, 4, 0.8, 0.2, 0.9, "b"),
        ("lion", "none", 0.001, 1, 0.9, None, 0.9, "e"),
    ]
    expect(runs.hyperparameter_summary, *expected)


def test_resolve_best_run_tags(given, logged, expect):
    tag_values = {"a": ["gone", "b"], "b": ["c"], "c": [None], "d": ["gone"], "e": []}
    rows = [
        (run_id, [("best_run_id", val) for val in vals], run_id.upper())
        for run_id, vals in tag_values.items()
    ]
    given(
        "runs",
        "run_id tags run_status",
        *rows,
        ("f", [("Best_run_id", "a")], "F"),
        lifecycle_stage="deleted",
    )
    logged(
        ("b", 1, 0.9, 0),
        ("b", 1, 0.5, 1),
        ("b", 2, NAN, 2),
        ("c", 1, NAN, 0),
        ("gone", 1, 1.0, 0),
    )
    resolved_rows = [("a", "b", True, "B", 0.9), ("b", "c", True, "C", None)]
    expect(
        runs.resolve_best_run_tags,
        *resolved_rows,
        ("c", None, False, None, None),
        ("d", "gone", False, None, None),
    )


def test_version_lineage(given, logged, expect):
    events = [
        (1, 1, "a", "Production"),
        (2, 2, "a", "Production"),
        (3, 2, "a", "Archived"),
        (4, 3, "b", "Production"),
    ]
    events += [(5, 4, "b", "Production")] * 2 + [
        (6, 5, None, "Production"),
        (7, 6, "c", "Production"),
    ]
    given(
        "registry_events",
        "event_id version_no run_id stage",
        *events,
        model_name="m",
        changed_at=timestamp_at(0),
    )
    given(
        "runs",
        "run_id experiment_id",
        ("a", "1"),
        ("c", "unknown"),
        lifecycle_stage="deleted",
    )
    given("experiments", "experiment_id experiment_name", ("1", "main"))
    logged(("a", 1, 0.75, 0), ("b", 1, 0.5, 0), ("c", 1, NAN, 0))
    expect(
        registry.version_lineage,
        ("m", 1, "a", "main", 0.75, None, None, None),
        ("m", 3, "b", None, 0.5, 1, -0.25, True),
        ("m", 4, "b", None, 0.5, 3, 0, False),
        ("m", 5, None, None, None, 4, None, None),
        ("m", 6, "c", None, None, 5, None, None),
    )


def test_resolve_stage_models(given, expect):
    events = [
        (9, 1, "Production", "kept", timestamp_at(9)),
        (2, 2, "Production", "lost", timestamp_at(1)),
    ]
    events += [
        (8, 3, "Production", "x", timestamp_at(1)),
        (3, 3, "Archived", "kept", timestamp_at(2)),
    ]
    events += [
        (4, 4, "Staging", "x", timestamp_at(2)),
        *[(5, 4, "None", None, timestamp_at(2))] * 2,
    ]
    given(
        "registry_events",
        "event_id version_no stage model_id changed_at",
        *events,
        model_name="m",
    )
    given("stored_models", "model_id", ("kept",))
    expect(
        registry.resolve_stage_models,
        ("m", "Production", 2, None, "lost", 2, False),
        ("m", "Archived", 3, None, "kept", 1, True),
        ("m", "None", 4, None, None, 1, False),
    )


def test_selection_rule_audit(given, logged, expect):
    rows = [
        ("b", "1", timestamp_at(0), MODEL_ARTIFACTS),
        ("a", "1", timestamp_at(0), MODEL_ARTIFACTS),
        ("c", "1", timestamp_at(1), MODEL_ARTIFACTS),
        ("d", "1", timestamp_at(2), None),
    ]
    rows += [
        ("late", "2", timestamp_at(0), MODEL_ARTIFACTS),
        *((f"bare{i}", "2", timestamp_at(1), []) for i in range(200)),
    ]
    given(
        "runs",
        "run_id experiment_id start_time artifacts",
        *rows,
        lifecycle_stage="active",
    )
    logged(
        ("a", 1, 0.5, 0),
        ("b", 1, 0.5, 0),
        ("c", 1, 0.8, 0),
        ("c", 2, NAN, 0),
        ("d", 1, 0.6, 0),
    )
    selections = [
        ("accuracy", "c", 2, None),
        ("test_accuracy", "a", 2, 0.5),
        ("peak", "c", 1, 0.8),
    ]
    expect(runs.selection_rule_audit, *(("1", *selection) for selection in selections))

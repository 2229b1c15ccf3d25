"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from glyphmill.operators import requests
from glyphmill.operators.ordering import join_timeline_as_of
from glyphmill.plans.history import import_tracking_store
from glyphmill.queries import datasets, drift, runs
from glyphmill.session import create_local_df
from glyphmill.sources.tables import read_table
from glyphmill.sources.trees import read_folder
from tests.support import assert_rows_equal, timestamp_at, make_raw_images


@pytest.fixture
def plan_of(capsys, session_conf):
    session_conf(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [drift.drift_by_site_week, drift.drift_rolling_week, datasets.new_image_volume],
)
def test_label_reports_scan_deliveries_once_and_prune_image_columns(
    spark, small_data_dir, plan_of, query
):
    plan = plan_of(query(spark, small_data_dir))
    assert plan.count("delivery_rows.parquet") == 1
    assert not any(
        "array" in schema for schema in re.findall(r"ReadSchema: (\S+)", plan)
    )


def test_small_timeline_join_does_not_shuffle_requests(spark, small_data_dir, plan_of):
    timeline_df = create_local_df(
        spark, [(timestamp_at(0), 1)], "since timestamp, version_no long"
    )
    joined_df = join_timeline_as_of(
        read_table(spark, small_data_dir, "predict_requests"),
        timeline_df,
        "received_at",
        "since",
    )
    assert "partitioning" not in plan_of(joined_df)


def test_run_limit_is_applied_before_shuffle(spark, small_data_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 200, Partial",
        plan_of(runs.selection_rule_audit(spark, small_data_dir)),
    )
    assert re.search(
        r"TakeOrderedAndProject\(limit=200|200, Partial",
        plan_of(runs.rank_runs(spark, small_data_dir)),
    )


def test_import_lists_artifacts_without_reading_contents(spark, tmp_path, workspace):
    run_dir = tmp_path / "tracking" / "1" / ("a" * 32)
    for name in ("params/lr", "artifacts/weights"):
        (run_dir / name).parent.mkdir(parents=True)
        (run_dir / name).write_text("0.1")
    files_df = read_folder(spark, str(tmp_path / "tracking"))
    (run_dir / "artifacts" / "weights").unlink()
    import_tracking_store(workspace, files_df)
    entries_df = workspace.history.params.read().union(
        workspace.history.artifacts.read()
    )
    assert_rows_equal(
        entries_df.select("name", "val"), [("lr", "0.1"), ("weights", None)]
    )

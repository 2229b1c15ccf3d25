"""Tests for the population stability index (PSI), drift reports and baseline files."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from glyphmill.errors import InvalidDataError, NotFoundError
from glyphmill.operators import drift
from glyphmill.session import create_local_df
from glyphmill.sources.baselines import SiteBaselines, read_baseline
from tests import brute_force
from tests.support import assert_rows_equal, collect_rows


def labels(spark, values):
    return create_local_df(spark, zip(values), "label long")


@pytest.mark.parametrize(
    ("expected", "actual", "index"),
    [
        ([0, 1], [0, 0, 0, 1, 1, None], 0.040547),
        ([0, 1], [0, 0, 0, 1], 0.274653),
        ([0, 1], [0], 6.907742),
        ([0], [1], 27.630993),
        (range(10), [], 11.512810),
        ([], range(10), 11.512810),
    ],
)
def test_psi_matches_known_values(spark, expected, actual, index):
    report_df = drift.measure_drift(
        labels(spark, actual), drift.compute_distribution(labels(spark, expected))
    )
    assert_rows_equal(report_df.drop("n"), [(index, index >= 0.2)], 1e-6)


@pytest.mark.parametrize("values", [[], [0, 1, 1, 2, 2, 2, 7]])
def test_psi_is_exactly_zero_for_identical_distributions(spark, values):
    assert (
        drift.measure_drift(
            labels(spark, values * 3), drift.compute_distribution(labels(spark, values))
        )
        .first()
        .psi
        == 0
    )


def test_drift_threshold_is_inclusive(spark):
    psi_df = create_local_df(spark, [(0.2,), (0.19999999,), (None,)], "psi double")
    assert_rows_equal(
        drift.flag_drift(psi_df).select("drifted"), [(True,), (False,), (None,)]
    )


def test_grouped_psi_handles_missing_and_extra_bins(spark):
    train_labels = [0, 0, 1, 2]
    labels_by_site = {
        "part": [1, 1, None],
        "new": [0, 1, 2, -1],
        "empty": [None],
        None: [2],
    }
    current_df = create_local_df(
        spark,
        [
            (site, label)
            for site, site_labels in labels_by_site.items()
            for label in site_labels
        ],
        "site string, label long",
    )
    baseline_df = drift.compute_distribution(labels(spark, train_labels))
    expected = [
        (site, brute_force.psi(train_labels, [x for x in site_labels if x is not None]))
        for site, site_labels in labels_by_site.items()
    ]

    report = drift.build_drift_report(current_df, baseline_df, by=["site"]).toArrow()
    assert_rows_equal(report.select(["site", "psi"]), expected)
    assert dict(collect_rows(report.select(["site", "current"])))["part"] == [(1, 1.0)]
    distribution_df = drift.with_shares(
        drift.count_bins(current_df, by=["site"]), ["site"]
    )
    assert_rows_equal(
        drift.align_distributions(baseline_df, distribution_df, ["site"])
        .groupBy("site")
        .sum("term"),
        expected,
    )


def test_aligns_distributions_without_grouping(spark):
    distributions = (
        drift.compute_distribution(labels(spark, values))
        for values in ([0, 1], [1, 2, 2, 2])
    )
    assert_rows_equal(
        drift.align_distributions(*distributions).drop("term"),
        [(0, 0, 0.5, 0), (1, 1, 0.5, 0.25), (2, 3, 0, 0.75)],
    )


def test_rolling_window_counts_calendar_days(spark):
    daily_df = create_local_df(
        spark,
        [(date(2025, 3, day), 0, day) for day in (1, 7, 8, 20)],
        "day date, bin int, n long",
    )
    rolling_df = drift.compute_rolling_counts(daily_df, [], "day")
    assert_rows_equal(
        rolling_df,
        [(date(2025, 3, day), 0, n) for day, n in ((1, 1), (7, 8), (8, 15), (20, 20))],
    )


def test_groups_consecutive_alerts_into_episodes(spark):
    psi_values = [0.1, 0.3, 0.5, 0.1, 0.0, 0.2]
    checks_df = create_local_df(
        spark,
        [(i // 2, i, psi) for i, psi in enumerate(psi_values)],
        "at int, id int, psi double",
    )
    episodes_df = drift.find_alert_episodes(drift.flag_drift(checks_df), [], "at", "id")
    assert_rows_equal(episodes_df, [(1, 0, 1, 2, 0.5, 1), (5, 2, 2, 1, 0.2, None)])


def test_missing_or_malformed_baseline_raises(spark, tmp_path):
    with pytest.raises(NotFoundError):
        read_baseline(spark, str(tmp_path / "baseline.json"))
    # Simulate a truncated file.
    (tmp_path / "baseline.json").write_text('{"0": 0.5, "1"')
    with pytest.raises(InvalidDataError):
        read_baseline(spark, str(tmp_path / "baseline.json"))


def test_writing_site_baselines_overwrites_all_partitions(spark, tmp_path):
    baselines = SiteBaselines(spark, str(tmp_path / "sites"))
    schema = "site_code string, bin long, share double"
    baselines.write(create_local_df(spark, [("gone", 0, 1.0)], schema))
    shares = [
        ("a", 10, 1 / 3),
        ("a", 2, 2 / 3),
        *((site, -1, 1.0) for site in ("A", "", "x/y=z %", "007")),
    ]
    baselines.write(create_local_df(spark, shares, schema))
    assert_rows_equal(baselines.read(), shares, tolerance=0)
    assert len(list((tmp_path / "sites").rglob("part-*"))) == 5
    [part_file] = (tmp_path / "sites").glob("site_code=a/part-*")
    assert list(json.loads(part_file.read_text())) == ["2", "10"]
    baselines.write(create_local_df(spark, [], schema))
    assert_rows_equal(baselines.read(), [])


@pytest.mark.parametrize("by", [[], ["site"]])
def test_report_exceeding_max_bins_raises_instead_of_truncating(spark, by):
    def build_report(n_labels):
        labels_df = spark.range(-1, n_labels).selectExpr(
            "nullif(id, -1) AS label", "'a' AS site"
        )
        return drift.build_drift_report(
            labels_df, drift.compute_distribution(labels(spark, [0])), by=by
        ).first()

    assert build_report(drift.MAX_BINS).n == drift.MAX_BINS
    with pytest.raises(PySparkException, match="categories"):
        build_report(3 * drift.MAX_BINS)

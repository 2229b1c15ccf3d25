"""Tests that ordered computations and batching are independent of how a group is partitioned."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from glyphmill.operators import ordering
from glyphmill.session import create_local_df
from tests.support import assert_rows_equal, timestamp_at, collect_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("spans", ["given", "from the data"])
def test_running_matches_native_window_functions(spark, session_conf, spans):
    session_conf(NO_COALESCE_CONF)
    choice = random.Random(1).choice
    keys = ["hot"] * 6 + ["a", "b", None]
    values = [None, *range(-5, 50)]
    rows = [(choice(keys), step * 1000, choice(values)) for step in range(-99, 200)]
    df = create_local_df(spark, rows, "key string, step long, value long")
    result_df = ordering.running(
        df,
        ["key"],
        ["step"],
        ordering.counter_range_id("step") if spans == "given" else None,
        place=ordering.position(),
        total=ordering.total("value"),
        peak=ordering.running_max("value"),
        before=ordering.lag_value("value"),
        after=ordering.lead_value("value"),
        whole=ordering.group_total("value"),
    )
    window = Window.partitionBy("key")
    native_exprs = (
        F.row_number(),
        F.sum(F.zeroifnull("value")),
        F.max("value"),
        F.lag("value"),
        F.lead("value"),
    )
    assert_rows_equal(
        result_df,
        df.select(
            "*",
            *(c.over(window.orderBy("step")) for c in native_exprs),
            F.sum("value").over(window)
        ),
    )


def test_skewed_group_is_split_into_balanced_ranges(spark, session_conf):
    session_conf(NO_COALESCE_CONF)
    skewed_df = spark.range(4000).withColumns({"key": F.lit("hot"), "time": F.lit(0)})
    range_sizes_df = (
        ordering.with_range_ids(skewed_df, ["key", "time", "id"])
        .groupBy(ordering.RANGE_ID)
        .count()
    )
    assert max(size for _, size in collect_rows(range_sizes_df)) < 1000


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, session_conf):
    session_conf(NO_COALESCE_CONF)
    left_rows = [
        ("a", 0),
        ("a", 1),
        ("a", 1),
        ("a", 4),
        ("a", 5),
        ("a", 9),
        ("a", None),
        ("b", 9),
    ]
    right_rows = [
        ("a", 1, "first"),
        ("a", 5, "tie 1"),
        ("a", 5, "tie 2"),
        ("a", 7, None),
        ("c", 0, "other"),
    ]
    joined_df = ordering.join_as_of(
        create_local_df(spark, left_rows, "key string, at long"),
        create_local_df(spark, right_rows, "key string, since long, value string"),
        ["key"],
        "at",
        "since",
    )
    expected = [None, "first", "first", "first", "tie 2", None, None, None]
    assert_rows_equal(
        joined_df, [(*row, value) for row, value in zip(left_rows, expected)]
    )


@pytest.mark.parametrize("limit", [2, 100])
def test_timeline_join_matches_with_and_without_broadcast(spark, limit):
    changes = [
        (timestamp_at(5), "tie 2"),
        (timestamp_at(1), "first"),
        (timestamp_at(5), "tie 1"),
        (timestamp_at(7), None),
        (None, "undated"),
    ]
    expected = [
        (timestamp_at(0), None),
        (timestamp_at(1), "first"),
        (timestamp_at(6), "tie 2"),
        (timestamp_at(8), None),
        (None, None),
    ]
    timeline_df = create_local_df(spark, changes, "since timestamp, value string")
    left_df = create_local_df(spark, expected, "at timestamp, value string").drop(
        "value"
    )
    assert_rows_equal(
        ordering.join_timeline_as_of(left_df, timeline_df, "at", "since", limit),
        expected,
    )
    assert (
        ordering.join_timeline_as_of(
            left_df, timeline_df.limit(0), "at", "since", limit
        )
        .dropna(subset="value")
        .isEmpty()
    )

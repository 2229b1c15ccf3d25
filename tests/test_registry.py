"""Tests for model registry versions, stages and saved models."""

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from glyphmill.errors import MalformedModelError, NotFoundError
from glyphmill.network.model import Model
from glyphmill.operators import registry
from glyphmill.sources.models import (
    iter_model_groups,
    models_to_dataframe,
    resolve_model,
)
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    timestamp_at,
    collect_rows,
    table,
)

EVENT_COLUMNS = "event_id version_no stage changed_at"


def test_stage_history_merges_only_consecutive_duplicate_stages(spark):
    rows = [
        (1, 1, "None", timestamp_at(0)),
        (2, 1, "Staging", timestamp_at(0)),
        (3, 1, "Staging", timestamp_at(1)),
        (5, 1, "None", timestamp_at(2)),
    ]
    history_df = registry.build_stage_history(
        table(spark, "registry_events", EVENT_COLUMNS, *rows, rows[0], model_name="m")
    )
    assert_rows_equal(
        history_df.drop("model_name", "version_no"),
        [
            (1, "None", timestamp_at(0), timestamp_at(0)),
            (2, "Staging", timestamp_at(0), timestamp_at(2)),
            (3, "None", timestamp_at(2), None),
        ],
    )


def test_serving_timeline_matches_event_log_replay(spark):
    choice = random.Random(5).choice
    stages = ["Production", "Staging", "Archived", "None"]
    timestamps = [timestamp_at(1.37**i - 500_000) for i in range(45)]
    rows = [
        (
            i,
            choice(range(6)),
            choice(stages),
            choice(timestamps),
            choice(["x", "y", None]),
            choice("mmM"),
        )
        for i in range(200)
    ]
    events = make_arrow_table(
        "registry_events", f"{EVENT_COLUMNS} model_id model_name", *rows, *rows[:20]
    )
    expected = []
    for changed_at in {row[3] for row in rows if row[5] == "m"}:
        serving_version = (
            brute_force.version_in_stage(
                events.to_pylist(), "m", "Production", changed_at
            )
            or {}
        )
        expected.append(
            (
                changed_at,
                serving_version.get("version_no"),
                serving_version.get("model_id"),
            )
        )
    assert_rows_equal(
        registry.build_serving_timeline(spark.createDataFrame(events), "m"), expected
    )

"""Model versions and their stages, derived from the registry's change log.

Each event is a full snapshot of a version after a change. The latest event by
``(changed_at, event_id)`` is the current state, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.errors import NotFoundError
from glyphmill.operators.metrics import get_final_scores
from glyphmill.operators.ordering import (
    RANGE_ID,
    counter_range_id,
    lead_value,
    position,
    lag_value,
    running,
    with_range_ids,
)
from glyphmill.operators.runs import is_active
from glyphmill.settings import PRODUCTION, STAGING

VERSION_KEYS = ["model_name", "version_no"]
EVENT_ORDER = ["changed_at", "event_id"]

# Microsecond timestamps fit well within _TIME_BITS. The low _STRETCH_BITS span a time bucket of about a minute.
_TIME_BITS, _STRETCH_BITS = 62, 26


def merge_version_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per version, keeping the latest state and the earliest ``created_at``."""
    latest = F.max(F.struct(*EVENT_ORDER, "stage", "run_id", "model_id")).alias("last")
    merged = states.groupBy(*VERSION_KEYS).agg(
        latest, F.min("created_at").alias("created_at")
    )
    return merged.select(*VERSION_KEYS, "last.*", "created_at")


def get_current_stages(events: DataFrame) -> DataFrame:
    """Return each version's latest event, with the timestamp of its first event as ``created_at``."""
    return merge_version_states(events.withColumn("created_at", F.col("changed_at")))


def get_latest_version_per_stage(events: DataFrame) -> DataFrame:
    """Return the highest version and the version count for each model name and current stage."""
    latest = F.max(F.struct("version_no", "run_id", "model_id")).alias("newest")
    by_stage = get_current_stages(events).groupBy("model_name", "stage")
    stage_summary = by_stage.agg(latest, F.count("*").alias("n_versions"))
    return stage_summary.select("model_name", "stage", "newest.*", "n_versions")


def resolve_version(
    events: DataFrame, name: str, stage: str = PRODUCTION
) -> tuple[int, str | None]:
    """Return the version number and model ID of the highest version of ``name`` currently in ``stage``."""
    versions = get_current_stages(events.filter(F.col("model_name") == name))
    latest = (
        versions.filter(F.col("stage") == stage).orderBy(F.desc("version_no")).first()
    )
    if latest is None:
        raise NotFoundError(f"no version of model {name!r} is in stage {stage!r}")
    return latest.version_no, latest.model_id


def assign_version_numbers(
    events: DataFrame, registrations: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add ``version_no`` to registrations, continuing from each model's highest version or starting at 1."""
    max_versions = events.groupBy("model_name").agg(
        F.max("version_no").alias("_highest")
    )
    numbered = running(registrations, ["model_name"], order_by, _nth=position())
    version_no = F.zeroifnull("_highest") + F.col("_nth")
    return numbered.join(max_versions, "model_name", "left").select(
        *registrations.columns, version_no.alias("version_no")
    )


def stage_transitions(register_stage: Column, promote: Column) -> Column:
    """Return a new version's stages: its initial stage, then Production if promoted and not already there."""
    initial_stage = F.coalesce(register_stage, F.lit(STAGING))
    return F.array_compact(
        F.array(
            initial_stage, F.when(promote & (initial_stage != PRODUCTION), PRODUCTION)
        )
    )


def find_versions_to_promote(
    events: DataFrame, runs: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Return the states of Staging versions from active runs in active experiments with ``promote`` enabled."""
    eligible_experiments = experiments.filter(is_active() & F.col("promote"))
    eligible_runs = runs.filter(is_active()).join(
        eligible_experiments, "experiment_id", "left_semi"
    )
    staged_versions = get_current_stages(events).filter(F.col("stage") == STAGING)
    return staged_versions.join(eligible_runs, "run_id", "left_semi")


def build_stage_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each version's stages. The current period has a null ``valid_to``."""
    distinct_events = events.select(*VERSION_KEYS, *EVENT_ORDER, "stage").distinct()
    ranged_events = with_range_ids(distinct_events, VERSION_KEYS + EVENT_ORDER)
    with_previous = running(
        ranged_events, VERSION_KEYS, EVENT_ORDER, RANGE_ID, before=lag_value("stage")
    )
    transitions = with_previous.filter(~F.col("stage").eqNullSafe(F.col("before")))
    periods = running(
        transitions,
        VERSION_KEYS,
        EVENT_ORDER,
        RANGE_ID,
        period_no=position(),
        valid_to=lead_value("changed_at"),
    )
    return periods.select(
        *VERSION_KEYS,
        F.col("period_no").cast("int"),
        "stage",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def build_serving_timeline(
    events: DataFrame, name: str, stage: str = PRODUCTION
) -> DataFrame:
    """Return the version serving ``name`` and ``stage`` after each change as ``(changed_at, version_no, model_id)``.

    Many versions can be in a stage at once, so joining every version to every timestamp would be quadratic.
    Instead, each validity interval is covered by dyadic blocks: the first and last aligned block of each
    power-of-two length that fits in it. A timestamp then looks up the one block of each length that contains
    it. Large blocks contain most timestamps, so to avoid skew they are looked up once per time bucket
    (the ``stretch`` column) rather than once per timestamp.
    """
    model_events = events.filter(F.col("model_name") == name)
    states = model_events.select(
        "version_no", *EVENT_ORDER, "stage", "model_id"
    ).distinct()
    intervals = running(
        states, ["version_no"], EVENT_ORDER, until=lead_value("changed_at")
    )

    start = F.unix_micros("changed_at")
    end = F.coalesce(F.unix_micros("until"), F.lit(1 << _TIME_BITS))

    def explode_levels(min_level: int, max_level: int) -> Column:
        return F.explode(F.sequence(F.lit(min_level), F.lit(max_level)))

    def get_block_index(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("level"))

    first_block = get_block_index(start - 1) + 1
    last_block = get_block_index(end) - 1
    blocks = (
        intervals.filter(F.col("stage") == stage)
        .withColumn("level", explode_levels(0, _TIME_BITS))
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy("level", "block")
        .agg(F.max(F.struct("version_no", "model_id")).alias("served"))
    )
    bucket_start = F.shiftleft(F.shiftright(start, _STRETCH_BITS), _STRETCH_BITS)
    change_times = model_events.select(
        "changed_at", start.alias("moment"), bucket_start.alias("stretch")
    ).distinct()

    def find_served_versions(
        time_col: str, min_level: int, max_level: int
    ) -> DataFrame:
        lookup_keys = (
            change_times.select(time_col)
            .distinct()
            .withColumn("level", explode_levels(min_level, max_level))
        )
        matches = lookup_keys.withColumn(
            "block", get_block_index(F.col(time_col))
        ).join(blocks, ["level", "block"])
        return matches.groupBy(time_col).agg(F.max("served").alias(f"by_{time_col}"))

    timeline = change_times.join(
        find_served_versions("moment", 0, _STRETCH_BITS - 1), "moment", "left"
    )
    timeline = timeline.join(
        find_served_versions("stretch", _STRETCH_BITS, _TIME_BITS), "stretch", "left"
    )
    return timeline.withColumn("served", F.greatest("by_moment", "by_stretch")).select(
        "changed_at", "served.*"
    )


def build_version_lineage(
    events: DataFrame, runs: DataFrame, experiments: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each Production version's run, experiment and accuracy, compared with the previous such version."""
    run_experiments = runs.join(experiments, "experiment_id").select(
        "run_id", "experiment_name"
    )
    versions = (
        get_current_stages(events)
        .filter(F.col("stage") == PRODUCTION)
        .join(run_experiments, "run_id", "left")
        .join(get_final_scores(metrics), "run_id", "left")
        .select(
            *VERSION_KEYS, "run_id", "experiment_name", F.col("score").alias("accuracy")
        )
    )
    previous_version = lag_value(F.struct("version_no", "accuracy"))
    with_previous = running(
        versions,
        ["model_name"],
        ["version_no"],
        counter_range_id("version_no"),
        before=previous_version,
    )
    accuracy_change = F.col("accuracy") - F.col("before.accuracy")
    return with_previous.select(
        *versions.columns,
        F.col("before.version_no").alias("previous_version"),
        accuracy_change.alias("accuracy_change"),
        (accuracy_change < 0).alias("regressed"),
    )

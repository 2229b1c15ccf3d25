"""Categorical distributions and drift detection using the Population Stability Index (PSI).

A distribution is a DataFrame with columns ``(*by, bin, n, share)``. Rows are counted per bin before
any shuffle, and all later steps operate on those counts. A window or map over a group therefore
holds one entry per category, regardless of the group's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from glyphmill.functions.common import ColumnOrName, column
from glyphmill.operators.ordering import running, total
from glyphmill.settings import DRIFT_THRESHOLD

# Smaller or missing shares are clamped to this value so that the logarithm stays finite.
SHARE_FLOOR = 1e-6

# Reports and baselines store a full distribution in one row. Exceeding this bin count fails the job.
MAX_BINS = 10_000

Keys = Sequence[str]


def count_bins(
    df: DataFrame,
    col: ColumnOrName = "label",
    by: Keys = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count rows per group and bin, and compute any extra aggregates in ``also``.

    Nulls form a bin with ``n = 0``, so groups with only null values are preserved.
    """
    return df.groupBy(*by, column(col).alias("bin")).agg(F.count(col).alias("n"), *also)


def count_non_null_bins(
    df: DataFrame, col: ColumnOrName = "label", by: Keys = ()
) -> DataFrame:
    """Count rows per group and non-null bin."""
    return count_bins(df.filter(column(col).isNotNull()), col, by)


def with_shares(counts_df: DataFrame, by: Keys = ()) -> DataFrame:
    """Add ``share``, each count as a fraction of its group total."""
    if by:
        group_total = F.sum("n").over(Window.partitionBy(*by))
    else:
        group_total = counts_df.agg(F.sum("n")).scalar()
    return counts_df.withColumn(
        "share", F.coalesce(F.try_divide("n", group_total), F.lit(0.0))
    )


def compute_distribution(
    df: DataFrame, col: ColumnOrName = "label", by: Keys = ()
) -> DataFrame:
    """Compute the share of each non-null bin. Unobserved bins are omitted."""
    return with_shares(count_non_null_bins(df, col, by), by)


def psi_term(
    expected: ColumnOrName, actual: ColumnOrName, floor: float = SHARE_FLOOR
) -> Column:
    """Return one bin's PSI contribution. Shares are clamped to ``floor``, not renormalised; null means missing."""
    e = F.greatest(expected, F.lit(floor))
    a = F.greatest(actual, F.lit(floor))
    return (a - e) * F.log(a / e)


def psi(
    expected_df: DataFrame,
    actual_df: DataFrame,
    by: Keys = (),
    per: Keys = (),
    floor: float = SHARE_FLOOR,
) -> DataFrame:
    """Return ``(*by, n, psi)``, comparing each group of ``actual_df`` with the baseline ``expected_df``.

    If ``per``, a subset of ``by``, is set, ``expected_df`` holds one baseline per value of those join keys,
    and groups with no matching baseline get a null PSI.

    To avoid cross joining groups with baseline bins, the contribution of a group's missing bins is
    computed as the penalty if all bins were missing, minus the penalty for the bins that are present.
    """
    share = F.col("share")
    penalty = F.when(share > floor, psi_term(share, F.lit(0.0), floor))
    baseline_df = expected_df.select(
        *per, "bin", share.alias("expected"), penalty.alias("penalty")
    )
    penalty_totals = F.struct(
        F.count("penalty").alias("bins"), F.sum("penalty").alias("amount")
    )
    groups_df = (
        actual_df.join(baseline_df, [*per, "bin"], "left")
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.sum("n")).alias("n"),
            F.zeroifnull(F.sum(psi_term("expected", share, floor))).alias("present"),
            penalty_totals.alias("avoided"),
        )
    )
    max_penalty_df = baseline_df.groupBy(*per).agg(penalty_totals.alias("possible"))
    if per:
        groups_df = groups_df.join(max_penalty_df, list(per), "left")
    else:
        groups_df = groups_df.withColumn("possible", max_penalty_df.scalar())
    missing_bins_penalty = F.when(
        F.col("avoided.bins") == F.col("possible.bins"), 0.0
    ).otherwise(F.abs(F.col("possible.amount") - F.zeroifnull("avoided.amount")))
    return groups_df.select(
        *by, "n", (F.col("present") + missing_bins_penalty).alias("psi")
    )


def flag_drift(df: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Add ``drifted``, true when the unrounded PSI is at or above the threshold."""
    return df.withColumn("drifted", F.col("psi") >= threshold)


def alert_text() -> Column:
    """Return ``PSI=<value>`` for a drifted row, otherwise null."""
    return F.when(
        F.col("drifted"), F.concat(F.lit("PSI="), F.col("psi").cast("string"))
    )


def measure_drift_from_counts(
    counts_df: DataFrame,
    baseline_df: DataFrame,
    by: Keys = (),
    per: Keys = (),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return ``(*by, n, psi, drifted)`` from pre-aggregated bin counts."""
    return flag_drift(psi(baseline_df, with_shares(counts_df, by), by, per), threshold)


def measure_drift(
    current_df: DataFrame,
    baseline_df: DataFrame,
    col: ColumnOrName = "label",
    by: Keys = (),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return ``(*by, n, psi, drifted)`` for every group of ``current_df``, including all-null groups."""
    return measure_drift_from_counts(
        count_bins(current_df, col, by), baseline_df, by, threshold=threshold
    )


def group_distributions(df: DataFrame, by: Keys = ()) -> GroupedData:
    """Group rows for ``bin_map``, limiting oversized groups to just enough rows to fail its size check."""
    row_limit = MAX_BINS + 2
    if not by:
        return df.limit(row_limit).groupBy()
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("bin"))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= row_limit)
        .groupBy(*by)
    )


def bin_map(value_col: str) -> Column:
    """Aggregate into a map from bin to ``value_col``, sorted by bin. Fail rather than truncate above ``MAX_BINS``."""
    entries = F.sort_array(
        F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", value_col)))
    )
    size_error = F.raise_error(f"a distribution has more than {MAX_BINS} categories")
    return F.when(F.count("bin") > MAX_BINS, size_error).otherwise(
        F.map_from_entries(entries)
    )


def build_drift_report_from_counts(
    counts_df: DataFrame,
    baseline_df: DataFrame,
    by: Keys = (),
    threshold: float = DRIFT_THRESHOLD,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the ``measure_drift_from_counts`` columns plus ``counts``, ``current`` and ``baseline`` maps keyed by bin.

    Each report row holds both distributions, so the PSI is computed directly from the maps.
    """
    shares = F.transform_values("counts", lambda _, n: n / F.col("n"))
    reports_df = (
        group_distributions(counts_df, by)
        .agg(F.zeroifnull(F.sum("n")).alias("n"), bin_map("n").alias("counts"), *also)
        .withColumns(
            {
                "baseline": group_distributions(baseline_df)
                .agg(bin_map("share"))
                .scalar(),
                "current": shares,
            }
        )
    )
    terms = F.map_values(
        F.map_zip_with("baseline", "current", lambda _, e, a: psi_term(e, a))
    )
    return flag_drift(
        reports_df.withColumn(
            "psi", F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        ),
        threshold,
    )


def build_drift_report(
    current_df: DataFrame,
    baseline_df: DataFrame,
    col: ColumnOrName = "label",
    by: Keys = (),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Return the ``measure_drift`` columns plus the current and baseline distributions."""
    return build_drift_report_from_counts(
        count_bins(current_df, col, by), baseline_df, by, threshold
    )


def align_distributions(
    expected_df: DataFrame, actual_df: DataFrame, by: Keys = ()
) -> DataFrame:
    """Return both shares (0 if missing) and the PSI term for each group and bin in either distribution.

    Every group needs every baseline bin, so the baseline is attached in its stored form, a single map.
    """
    if by:
        # Aggregating the counts lets Spark reuse them instead of rescanning the source for the groups.
        groups_df = actual_df.groupBy(*by).agg(F.sum("n").alias("n"))
        baselines_df = groups_df.withColumn(
            "baseline", group_distributions(expected_df).agg(bin_map("share")).scalar()
        )
        expected_df = baselines_df.select(
            *by,
            (F.col("n") * 0).alias("n"),
            F.explode("baseline").alias("bin", "share"),
        )
    else:
        expected_df = expected_df.withColumn("n", F.lit(0))
    combined_df = actual_df.select(
        *by, "bin", "n", F.col("share").alias("current_share")
    ).unionByName(
        expected_df.select(*by, "bin", "n", F.col("share").alias("baseline_share")),
        allowMissingColumns=True,
    )
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("n", "baseline_share", "current_share")
    )
    aligned_df = (
        combined_df.groupBy(*by, "bin").agg(*sums).filter(F.col("bin").isNotNull())
    )
    return aligned_df.withColumn("term", psi_term("baseline_share", "current_share"))


def compute_rolling_counts(
    daily_df: DataFrame, by: Keys, date_col: str, window_days: int = 7
) -> DataFrame:
    """Sum daily counts over a trailing window of ``window_days`` calendar days ending on each date with data."""
    exploded_df = daily_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    rolling_df = exploded_df.groupBy(
        *by, F.date_add(date_col, "age").alias(date_col), "bin"
    ).agg(F.sum("n").alias("n"), F.min("age").alias("age"))
    min_age = F.min("age").over(Window.partitionBy(*by, date_col))
    return rolling_df.withColumn("age", min_age).filter(F.col("age") == 0).drop("age")


def measure_drift_between_periods(
    counts_df: DataFrame, by: Keys, period_col: str, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Measure each calendar period's drift from ``previous_period``, the group's most recent earlier period."""
    periods_df = counts_df.select(*by, period_col).distinct()
    previous_period = F.lag(period_col).over(
        Window.partitionBy(*by).orderBy(period_col)
    )
    current_df = counts_df.join(
        periods_df.withColumn("previous_period", previous_period), [*by, period_col]
    )
    baselines_df = with_shares(counts_df, [*by, period_col]).withColumnRenamed(
        period_col, "previous_period"
    )
    join_keys = [*by, "previous_period"]
    return measure_drift_from_counts(
        current_df,
        baselines_df,
        [*by, period_col, "previous_period"],
        join_keys,
        threshold,
    )


def find_alert_episodes(
    checks_df: DataFrame, by: Keys, timestamp_col: str, check_id_col: str
) -> DataFrame:
    """Aggregate each run of consecutive drifted checks into one row, including the time it cleared.

    Uses gaps and islands: a run and the check that clears it have the same number of preceding non-drifted checks.
    """
    drifted = F.col("drifted")
    clear_flag = (~drifted).cast("long")
    cumulative_df = running(
        checks_df, by, [timestamp_col, check_id_col], n_clear=total(clear_flag)
    )
    episodes_df = cumulative_df.groupBy(
        *by, (F.col("n_clear") - clear_flag).alias("episode")
    ).agg(
        F.min(F.when(drifted, F.struct(timestamp_col, check_id_col))).alias("first"),
        F.max(F.when(drifted, F.col(timestamp_col))).alias("last_alert_at"),
        F.count_if(drifted).alias("n_alerts"),
        F.max(F.when(drifted, F.col("psi"))).alias("max_psi"),
        F.max(F.when(~drifted, F.col(timestamp_col))).alias("cleared_at"),
    )
    return episodes_df.filter(F.col("n_alerts") > 0).select(
        *by,
        F.col("first")[check_id_col].alias(f"first_{check_id_col}"),
        F.col("first")[timestamp_col].alias("opened_at"),
        "last_alert_at",
        "n_alerts",
        "max_psi",
        "cleared_at",
    )

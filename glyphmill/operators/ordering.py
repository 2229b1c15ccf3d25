"""Skew-resistant window computations and as-of joins.

A Spark window processes each group in a single task, which fails when one run, site or model name
holds a third of the rows. This module splits each group into contiguous ranges. Windows run within
each range, and state is carried between ranges through one summary row per range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from glyphmill.functions.common import (
    ColumnOrName,
    column,
    null_safe_key,
    with_column_once,
)
from glyphmill.session import checkpoint, get_shuffle_partitions

RANGE_ID = "_span"

_COUNTER_RANGE_BITS = 12
_RANGES_PER_TASK = 4
_COPIES_PER_TASK = 1024
_MAX_BROADCAST_TIMELINE_ROWS = 100_000


@dataclass(frozen=True)
class WindowComputation:
    """A window computation split into three phases.

    ``summary(sort_key)`` aggregates one range, ``carry(summary, range_window)`` combines a group's
    range summaries, and ``finish(carry, row_window)`` merges that with a window over the range's rows.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def total(value: ColumnOrName) -> WindowComputation:
    """Compute the cumulative sum up to and including the current row, treating nulls as 0."""
    amount = F.coalesce(value, F.lit(0))
    return WindowComputation(
        lambda _: F.sum(amount),
        lambda summary, range_window: F.coalesce(
            F.sum(summary).over(_preceding_frame(range_window)), F.lit(0)
        ),
        lambda carry, row_window: carry
        + F.sum(amount).over(_cumulative_frame(row_window)),
    )


def position() -> WindowComputation:
    """Compute the 1-based row number within the group."""
    return total(F.lit(1))


def group_total(value: ColumnOrName) -> WindowComputation:
    """Compute the sum over the whole group."""
    return WindowComputation(
        lambda _: F.sum(value),
        lambda summary, range_window: F.sum(summary).over(
            range_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
        lambda carry, _: carry,
    )


def running_max(value: ColumnOrName) -> WindowComputation:
    """Compute the cumulative maximum up to and including the current row."""
    return WindowComputation(
        lambda _: F.max(value),
        lambda summary, range_window: F.max(summary).over(
            _preceding_frame(range_window)
        ),
        lambda carry, row_window: F.greatest(
            carry, F.max(value).over(_cumulative_frame(row_window))
        ),
    )


def _offset_value(
    value: ColumnOrName, boundary_agg: Callable, offset_fn: Callable
) -> WindowComputation:
    return WindowComputation(
        lambda sort_key: boundary_agg(value, sort_key),
        lambda summary, range_window: offset_fn(summary).over(range_window),
        lambda carry, row_window: F.when(
            offset_fn(RANGE_ID).over(row_window).isNull(), carry
        ).otherwise(offset_fn(value).over(row_window)),
    )


def lag_value(value: ColumnOrName) -> WindowComputation:
    """Get the previous row's value, or null for the first row of the group."""
    return _offset_value(value, F.max_by, F.lag)


def lead_value(value: ColumnOrName) -> WindowComputation:
    """Get the next row's value, or null for the last row of the group."""
    return _offset_value(value, F.min_by, F.lead)


def counter_range_id(counter: ColumnOrName) -> Column:
    """Return a range ID for ordering by a counter, such as a step or version, that is unique in its group."""
    return F.shiftright(counter, _COUNTER_RANGE_BITS)


def hash_range_id(hash_col: ColumnOrName, n_tasks: int) -> Column:
    """Return a range ID for ordering by a 64-bit hash, with a few evenly sized ranges per task."""
    return F.shiftright(hash_col, 64 - (n_tasks * _RANGES_PER_TASK).bit_length())


def with_range_ids(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` and add ``RANGE_ID``. Ranges are of similar size for any distribution.

    Range boundaries are sampled, so the result is checkpointed to keep them stable downstream.
    """
    return checkpoint(
        df.repartitionByRange(*keys).withColumn(RANGE_ID, F.spark_partition_id())
    )


def running(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    range_id: ColumnOrName | None = None,
    **computations: WindowComputation,
) -> DataFrame:
    """Add window computations per group, sorted ascending by ``order_by``, which must have no ties.

    ``range_id`` buckets the sort key and must be non-decreasing in sort order. If omitted, ranges are
    derived from the data by ``with_range_ids``; pass ``RANGE_ID`` to reuse those of an earlier call to it.
    """
    ranged_df = (
        with_range_ids(df, [*by, *order_by])
        if range_id is None
        else df.withColumn(RANGE_ID, column(range_id))
    )
    summaries = ranged_df.groupBy(*by, RANGE_ID).agg(
        *(
            computation.summary(F.struct(*order_by)).alias(f"_{name}")
            for name, computation in computations.items()
        )
    )
    join_keys = null_safe_key(*by, RANGE_ID)
    # If `by` is empty, Spark warns about a single-partition window. This is safe: it holds only the summaries.
    range_window = Window.partitionBy(*by).orderBy(RANGE_ID)
    carry_df = summaries.select(
        *(value.alias(name) for name, value in join_keys.items()),
        *(
            computation.carry(F.col(f"_{name}"), range_window).alias(f"_{name}")
            for name, computation in computations.items()
        ),
    )
    row_window = Window.partitionBy(*join_keys).orderBy(*order_by)
    result_cols = (
        computation.finish(F.col(f"_{name}"), row_window).alias(name)
        for name, computation in computations.items()
    )
    return (
        ranged_df.withColumns(join_keys)
        .join(carry_df, list(join_keys))
        .select(*df.columns, *result_cols)
    )


def join_as_of(
    left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str
) -> DataFrame:
    """Join each left row to the value columns of the latest right row with ``right_on`` <= ``left_on``.

    Timestamp ties on the right are broken by the value columns, in order. Only distinct timestamps
    are sorted, so wide left rows and heavily repeated timestamps add no cost to that sort.
    """
    value_cols = [name for name in right.columns if name not in (*by, right_on)]
    changes = right.select(
        *by,
        F.col(right_on).alias(left_on),
        F.struct(right_on, *value_cols).alias("_change"),
    )
    timestamps = changes.unionByName(
        left.select(*by, left_on), allowMissingColumns=True
    ).dropna(subset=left_on)
    timeline = running(
        timestamps.groupBy(*by, left_on).agg(F.max("_change").alias("_change")),
        by,
        [left_on],
        _state=running_max("_change"),
    )
    effective_values = timeline.select(
        *by, left_on, *(F.col("_state")[name].alias(name) for name in value_cols)
    )
    return left.join(effective_values, [*by, left_on], "left")


def join_timeline_as_of(
    left: DataFrame,
    timeline: DataFrame,
    left_on: str,
    right_on: str,
    max_broadcast_rows: int = _MAX_BROADCAST_TIMELINE_ROWS,
) -> DataFrame:
    """Perform an as-of join against a single timeline of narrow rows. Both time columns must be timestamps.

    A timeline of at most ``max_broadcast_rows`` rows is broadcast and binary-searched to avoid
    shuffling the left side. Larger timelines fall back to ``join_as_of``.
    """
    if timeline.limit(max_broadcast_rows + 1).count() > max_broadcast_rows:
        return join_as_of(left, timeline, [], left_on, right_on)
    value_cols = timeline.drop(right_on).columns
    changes = (
        timeline.dropna(subset=right_on)
        .orderBy(right_on, *value_cols)
        .limit(max_broadcast_rows)
        .toArrow()
    )
    change_times = changes[right_on].to_numpy()

    @F.arrow_udf("long")
    def find_latest_change_index(timestamps: pa.Array) -> pa.Array:
        lookup_times = timestamps.to_numpy(zero_copy_only=False)
        return pa.array(
            np.searchsorted(change_times, lookup_times, side="right") - 1,
            mask=np.isnat(lookup_times),
        )

    indexed_changes = changes.select(value_cols).append_column(
        "_change", pa.array(np.arange(len(change_times)))
    )
    lookup = F.broadcast(left.sparkSession.createDataFrame(indexed_changes))
    return (
        with_column_once(left, "_change", find_latest_change_index(left_on))
        .join(lookup, "_change", "left")
        .drop("_change")
    )


def replicate_rows(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """Repeat each row ``count_col`` times, adding a 0-based ``copy_no``. Large counts are split across tasks."""
    block_start = F.col("_first")
    n = F.col(count_col)
    blocks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), n - 1, F.lit(_COPIES_PER_TASK)))
    )
    copy_numbers = F.sequence(
        block_start, F.least(block_start + _COPIES_PER_TASK, n) - 1
    )
    repartitioned = blocks.repartition(get_shuffle_partitions(df.sparkSession))
    return repartitioned.withColumn("copy_no", F.explode(copy_numbers)).drop("_first")

"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is referenced inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct once per row.

    Predicate pushdown inlines a plain projection into every downstream filter, but a generator blocks it.
    """
    return F.inline(F.array(struct))


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting Spark inline it into downstream expressions."""
    return df.select("*", expand_struct_once(F.struct(value.alias(name))))


def null_safe_key(*key_cols: str) -> dict[str, Column]:
    """Build null-safe join key columns. The hash provides a cheap sort prefix."""
    return {"_hash": F.xxhash64(*key_cols), "_key": F.struct(*key_cols)}


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that is false or null for a row, or null if all pass."""
    return F.coalesce(
        *(F.when(~is_true(check), name) for name, check in checks.items())
    )


def quotient(value: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. NaN also fails, since Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), column(value))

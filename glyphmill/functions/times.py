"""UTC date and time expressions, computed from epoch time so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphmill.functions.common import ColumnOrName, quotient

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The years 1 to 9999 in epoch milliseconds.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _units_since_epoch(timestamp: ColumnOrName, micros_per_unit: int) -> Column:
    micros = F.unix_micros(timestamp)
    return quotient(micros - F.pmod(micros, F.lit(micros_per_unit)), micros_per_unit)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        _units_since_epoch(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        _units_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return F.date_sub(F.next_day(utc_day(timestamp), "Mon"), 7)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(millis.between(*_MILLIS_RANGE), F.timestamp_millis(millis))

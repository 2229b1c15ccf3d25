"""Expressions on arrays of (name, val) entries: run settings, run tags and raw training metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphmill.functions.common import ColumnOrName, bind, is_finite
from glyphmill.functions.text import to_decimal

# Metric names that trainers use for accuracy, in order of preference.
ACCURACY_NAMES = ("Accuracy", "accuracy", "acc", "top1accuracy", "top1_accuracy")


def get_last_entry(entries: ColumnOrName, name: Column | str) -> Column:
    """Return the last entry whose name matches exactly, or null if there is none."""
    return F.try_element_at(
        F.filter(entries, lambda entry: entry["name"] == name), F.lit(-1)
    )


def get_setting(entries: ColumnOrName, name: Column | str) -> Column:
    """Return the trimmed value of the last entry with this name, or null if it is missing or empty."""
    return bind(
        F.trim(get_last_entry(entries, name)["val"]),
        lambda text: F.when(text != "", text),
    )


def metric_key(prefix: ColumnOrName, name: ColumnOrName) -> Column:
    """Build a ``prefix_name`` key, lowercasing the name and replacing its non-alphanumeric characters with ``_``."""
    cleaned = F.btrim(F.regexp_replace(name, r"[^\p{L}\p{N}]", "_"), F.lit("_"))
    # Match per-character lowercasing, where a capital sigma never maps to its word-final form.
    return F.concat(
        prefix, F.lit("_"), F.lower(F.replace(cleaned, F.lit("Σ"), F.lit("σ")))
    )


def extract_accuracy(stats: ColumnOrName) -> Column:
    """Return the first finite value among the ``ACCURACY_NAMES`` metrics, defaulting to 0."""
    candidates = F.transform(
        F.lit(list(ACCURACY_NAMES)),
        lambda name: bind(get_setting(stats, name), to_decimal),
    )
    return F.coalesce(F.get(F.filter(candidates, is_finite), 0), F.lit(0.0))

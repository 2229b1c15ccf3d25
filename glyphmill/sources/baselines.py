"""Read and write baseline files, each a JSON object mapping labels to their shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.errors import InvalidDataError, NotFoundError
from glyphmill.functions.common import (
    ColumnOrName,
    bind,
    expand_struct_once,
    is_finite,
    is_true,
)
from glyphmill.functions.text import (
    parse_strict_json,
    to_decimal,
    to_integer,
    decode_utf8,
)
from glyphmill.operators.drift import bin_map, group_distributions
from glyphmill.session import create_local_df
from glyphmill.sources.files import HadoopPath
from glyphmill.sources.stored import StoredTable
from glyphmill.sources.trees import extract_path_columns

BASELINE_SCHEMA = "bin long, share double"


def baseline_json() -> Column:
    """Aggregate a distribution into a JSON object with labels in ascending order."""
    return F.to_json(bin_map("share"))


def parse_baseline(text: ColumnOrName) -> Column:
    """Parse baseline JSON into ``(bin, share)`` entries, or null if any part is invalid.

    Keys must be distinct integers, and values must be finite numbers, optionally quoted.
    """

    def parse_entry(pair: Column) -> Column:
        return F.struct(
            to_integer(pair["key"]).alias("bin"),
            to_decimal(pair["value"]).alias("share"),
        )

    def validate_entries(entries: Column) -> Column:
        all_valid = F.forall(
            entries, lambda e: e["bin"].isNotNull() & is_true(is_finite(e["share"]))
        )
        return F.when(
            all_valid
            & (F.array_size(F.array_distinct(entries["bin"])) == F.array_size(entries)),
            entries,
        )

    return bind(
        F.transform(
            F.map_entries(parse_strict_json(text, "map<string, string>")), parse_entry
        ),
        validate_entries,
    )


def write_baseline(distribution: DataFrame, path: str) -> None:
    """Write the distribution to ``path`` as JSON, overwriting any existing file."""
    text = group_distributions(distribution).agg(baseline_json()).first()[0]
    HadoopPath(distribution.sparkSession, path).write(text.encode(), replace=True)


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Eagerly read the distribution in a baseline file. Raise if the file is missing or invalid."""
    file = HadoopPath(spark, path)
    if not file.exists():
        raise NotFoundError(f"there is no baseline at {path}")
    text_df = create_local_df(
        spark, [(file.read().decode(errors="replace"),)], "text string"
    )
    entries = text_df.select(parse_baseline("text")).first()[0]
    if entries is None:
        raise InvalidDataError(
            f"{path} is not a JSON object from integer labels to shares"
        )
    return create_local_df(spark, entries, BASELINE_SCHEMA)


def parse_site_baseline_files(files: DataFrame) -> DataFrame:
    """Parse files matching ``SITE/NAME.json`` into an ``entries`` column, which is null for invalid files."""
    entries = F.struct(parse_baseline(decode_utf8("file_bytes")).alias("entries"))
    site_files = extract_path_columns(files, r"([^/]+)/[^/]+\.json", "site_code")
    return site_files.select(
        "file_path", "site_code", "modified_at", expand_struct_once(entries)
    )


class SiteBaselines:
    """A store with one baseline file per site. All files are overwritten together."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.files = StoredTable(
            spark,
            path,
            "value string, site_code string",
            partition_by=["site_code"],
            file_format="text",
        )

    def write(self, distributions: DataFrame) -> None:
        """Overwrite all baselines with one distribution per ``site_code``."""
        self.files.replace(
            group_distributions(distributions, ["site_code"]).agg(
                baseline_json().alias("value")
            )
        )

    def read(self) -> DataFrame:
        """Read all baselines as ``(site_code, bin, share)`` rows."""
        # Spark reads an empty partition value back as null.
        site = F.coalesce("site_code", F.lit("")).alias("site_code")
        return self.files.read().select(site, F.inline(parse_baseline("value")))

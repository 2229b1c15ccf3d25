"""Strict parsers for numbers, JSON and flat YAML. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphmill.functions.common import ColumnOrName, bind, column

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regex pattern."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    return F.make_valid_utf8(column(data).cast("string"))


def to_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a long."""
    return F.when(matches(text, INTEGER), text.try_cast("long"))


def to_decimal(text: Column) -> Column:
    """Parse a decimal number as a double. Unlike a cast, this rejects ``1.5f``, ``0x1p3`` and ``nan``."""
    return F.when(matches(text, DECIMAL), text.try_cast("double"))


def to_number(text: Column) -> Column:
    """Parse like ``to_decimal``, but also accept nan, inf and infinity (case-insensitive, optionally signed)."""
    return F.when(
        matches(text, rf"{DECIMAL}|(?i)[+-]?inf(?:inity)?"), text.try_cast("double")
    ).when(matches(text, "(?i)[+-]?nan"), float("nan"))


def parse_strict_json(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON value matching ``schema``, or return null.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is wrapped in an
    envelope that ends with the text's checksum, which the parser reaches only if nothing follows the value.
    """
    checksum = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"doc":['), text, F.lit('],"seal":'), checksum.cast("string"), F.lit("}")
    )
    return bind(
        F.from_json(
            envelope, f"doc array<{schema}>, seal long, fault string", _STRICT_JSON
        ),
        lambda parsed: F.when(
            parsed["fault"].isNull()
            & (parsed["seal"] == checksum)
            & (F.array_size(parsed["doc"]) == 1),
            parsed["doc"][0],
        ),
    )


def yaml_field(text: ColumnOrName, key: str) -> Column:
    """Extract the value from the last top-level ``key: value`` line, unquoting it if single-quoted."""
    line_pattern = rf"(?md)^{key}:[ \t]+(.*?)[ \t\r]*$"
    return bind(
        F.try_element_at(F.regexp_extract_all(text, F.lit(line_pattern)), F.lit(-1)),
        lambda raw: F.when(
            matches(raw, "(?s)'.*'"),
            F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit("''"), F.lit("'")),
        ).when(~raw.isin("null", ""), raw),
    )

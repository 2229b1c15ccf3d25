"""Parsing and validation of a scoring request's JSON body, evaluated entirely in the JVM."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from glyphmill.functions.common import ColumnOrName, bind, column, is_true
from glyphmill.functions.pixels import all_finite
from glyphmill.functions.text import DECIMAL, parse_strict_json, to_decimal
from glyphmill.network.model import IMAGE_SIDE

# Error messages returned to clients.
INVALID_REQUEST = "Invalid request"
INVALID_LENGTH = "Invalid flattened length %d, expected {size}"
INVALID_GRID = "Invalid image shape (%d, %d), expected ({height}, {width})"
INVALID_RANK = "Invalid image shape"


class _ElementParser(NamedTuple):
    """Parser for a pixel array: the expected JSON element type and a function that converts it to numbers."""

    json_type: str
    to_numbers: Callable[[Column], Column]


def _normalize_json_numbers(json_text: Column) -> Column:
    """Unquote decimal numbers in JSON text, and replace true and false with 1 and 0."""
    unquoted = F.regexp_replace(json_text, f'" *+({DECIMAL}) *+"', "$1")
    return F.replace(
        F.replace(unquoted, F.lit("true"), F.lit("1")), F.lit("false"), F.lit("0")
    )


def _coerce_to_numbers(values: Column) -> Column:
    return F.transform(
        values, lambda value: to_decimal(_normalize_json_numbers(F.to_json(value)))
    )


_STRICT_PARSER = _ElementParser("double", lambda values: values)
_COERCING_PARSER = _ElementParser("variant", _coerce_to_numbers)


def _tensor_struct(shape: list[Column], values: Column) -> Column:
    return F.struct(F.array(*shape).alias("shape"), values.alias("values"))


def _is_grid(rows: Column) -> Column:
    width = F.array_size(F.get(rows, 0))
    return width.isNotNull() & F.forall(
        rows, lambda row: (F.array_size(row) == width) & all_finite(row)
    )


def _parse_flat_tensor(body: Column, parser: _ElementParser) -> Column:
    return bind(
        parser.to_numbers(
            parse_strict_json(body, f"struct<image: array<{parser.json_type}>>")[
                "image"
            ]
        ),
        lambda values: F.when(
            all_finite(values), _tensor_struct([F.array_size(values)], values)
        ),
    )


def _parse_nested_tensor(body: Column, parser: _ElementParser) -> Column:
    raw_rows = parse_strict_json(
        body, f"struct<image: array<array<{parser.json_type}>>>"
    )["image"]
    return bind(
        F.transform(raw_rows, parser.to_numbers),
        lambda rows: F.when(
            _is_grid(rows),
            _tensor_struct(
                [F.array_size(rows), F.array_size(rows[0])], F.flatten(rows)
            ),
        ),
    )


def _is_tensor_of_any_rank(body: Column, coerce: bool) -> Column:
    """Check whether the image is a rectangular array of finite numbers, at any nesting depth.

    Every number is replaced with 0. Then, starting at the innermost level, every occurrence of the first
    array of depth ``d`` is replaced with ``d``. Only a rectangular array reduces to its own rank.
    """

    def collapse_level(text: Column, depth: Column) -> Column:
        array_pattern = F.format_string(r"\[(?:%1$d(?:,%1$d)*+)?\]", depth - 1)
        first_match = F.get(F.regexp_extract_all(text, array_pattern, 0), 0)
        return F.replace(text, first_match, depth.cast("string"))

    def is_valid_tensor(text: Column) -> Column:
        rank = F.length(F.regexp_extract(text, r"\A\[*", 0))
        numbers = F.regexp_extract_all(text, F.lit(DECIMAL), 0).cast("array<double>")
        collapsed = F.aggregate(
            F.sequence(F.lit(1), rank),
            F.regexp_replace(text, DECIMAL, "0"),
            collapse_level,
        )
        return (rank > 0) & (collapsed == rank.cast("string")) & all_finite(numbers)

    image_json = F.to_json(parse_strict_json(body, "struct<image: variant>")["image"])
    return bind(
        _normalize_json_numbers(image_json) if coerce else image_json, is_valid_tensor
    )


def read_tensor(body: ColumnOrName, coerce: bool = False) -> Column:
    """Parse a request body's flat or 2D image into ``(shape, values)``, or null if it is missing or invalid.

    With ``coerce``, quoted decimal numbers and booleans are also accepted. That slower parser runs as a fallback.
    """
    text = column(body)
    is_nested = text.rlike(r"\[\s*\[")
    parsers = (_STRICT_PARSER, _COERCING_PARSER) if coerce else (_STRICT_PARSER,)
    return F.coalesce(
        *(
            F.coalesce(
                F.when(is_nested, _parse_nested_tensor(text, p)),
                _parse_flat_tensor(text, p),
            )
            for p in parsers
        )
    )


def read_grid(body: ColumnOrName) -> Column:
    """Parse a request body's HxW or 1xHxW image of any size into rows of floats, or null if missing or invalid."""
    image_2d = parse_strict_json(body, "struct<image: array<array<double>>>")["image"]
    image_3d = parse_strict_json(body, "struct<image: array<array<array<double>>>>")[
        "image"
    ]
    single_channel = bind(
        image_3d, lambda channels: F.when(F.array_size(channels) == 1, channels[0])
    )
    return bind(
        F.when(column(body).rlike(r"\[\s*\["), F.coalesce(image_2d, single_channel)),
        lambda rows: F.when(
            _is_grid(rows) & (F.array_size(F.get(rows, 0)) > 0),
            rows.cast("array<array<float>>"),
        ),
    )


def shape_error(
    shape: Column, height: int = IMAGE_SIDE, width: int = IMAGE_SIDE
) -> Column:
    """Return the error message for an invalid tensor shape, or null if it matches a single flat or 2D image."""
    rank = F.array_size(shape)
    n_rows = F.get(shape, 0)
    n_cols = F.get(shape, 1)
    length_error = F.format_string(INVALID_LENGTH.format(size=height * width), n_rows)
    grid_error = F.format_string(
        INVALID_GRID.format(height=height, width=width), n_rows, n_cols
    )
    return (
        F.when(rank == 1, F.when(n_rows != height * width, length_error))
        .when(rank == 2, F.when((n_rows != height) | (n_cols != width), grid_error))
        .otherwise(INVALID_RANK)
    )


def parse_request(
    body: ColumnOrName,
    height: int = IMAGE_SIDE,
    width: int = IMAGE_SIDE,
    coerce: bool = False,
) -> Column:
    """Parse a request into ``(values, nested, error)``. Exactly one of ``values`` and ``error`` is null."""
    text = column(body)
    exceeds_max_rank = is_true(
        text.rlike(r"\[\s*\[\s*\[") & _is_tensor_of_any_rank(text, coerce)
    )
    parse_error = F.when(exceeds_max_rank, INVALID_RANK).otherwise(INVALID_REQUEST)

    def build_result(tensor: Column) -> Column:
        return bind(
            F.when(tensor.isNull(), parse_error).otherwise(
                shape_error(tensor["shape"], height, width)
            ),
            lambda error: F.struct(
                F.when(error.isNull(), tensor["values"]).alias("values"),
                (F.array_size(tensor["shape"]) == 2).alias("nested"),
                error.alias("error"),
            ),
        )

    return bind(read_tensor(text, coerce), build_result)

"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

import json
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glyphmill.functions import bitmaps, entries, pixels, scores, text, times
from glyphmill.functions.common import is_true
from glyphmill.functions.requests import parse_request
from glyphmill.operators.images import normalize_images, filter_valid_images
from glyphmill.session import create_local_df
from glyphmill.sources.baselines import parse_baseline
from glyphmill.sources.tables import ENTRIES_TYPE
from tests import brute_force
from tests.support import INF, NAN, assert_rows_equal, timestamp_at, make_raw_images


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, session_conf, request):
    """Return a helper asserting that an expression on column ``x`` maps each input to its expected output."""
    session_conf({"spark.sql.ansi.enabled": request.param})

    def assert_expression(expression, input_type, cases, tolerance=1e-9):
        input_df = create_local_df(
            spark,
            [(i, case[0]) for i, case in enumerate(cases)],
            f"i int, x {input_type}",
        )
        assert_rows_equal(
            input_df.select("i", expression),
            [(i, case[1]) for i, case in enumerate(cases)],
            tolerance,
        )

    return assert_expression


def test_scaling_and_standardization(check):
    image = pixels.standardize(pixels.scale_pixels("x"))
    check(
        image,
        "array<int>",
        [([0, 128, 255], [-0.42421, 1.20500, 2.82149]), (None, None)],
        1e-5,
    )


def test_auto_scale_assumes_bytes_only_when_max_exceeds_cutoff(check):
    check(
        pixels.auto_scale("x", 0.1307, 0.3081),
        "array<double>",
        [([1.5], [4.44434]), ([2], [-0.39876])],
        1e-5,
    )
    check(pixels.auto_scale("x", cutoff=INF), "array<double>", [([200], [200])])


def test_pixel_validation_and_byte_conversion(check):
    cases = [
        ([0, 255], True),
        ([256], False),
        ([-1], False),
        ([1, None], False),
        (None, False),
    ]
    check(is_true(pixels.all_bytes("x")), "array<int>", cases)
    cases = [
        ([-3e38, 3e38], True),
        ([], True),
        ([1, NAN], False),
        ([-INF], False),
        ([1, None], False),
        (None, False),
    ]
    check(is_true(pixels.all_finite("x")), "array<float>", cases)
    check(
        pixels.to_byte(F.col("x")),
        "float",
        [(-0.42421, 0), (1.205, 128), (-3e38, 0), (3e38, 255)],
    )


@pytest.mark.parametrize("input_type", ["array<smallint>", "array<int>", "array<long>"])
def test_all_bytes_propagates_null_unless_a_pixel_is_out_of_range(check, input_type):
    cases = [
        ([], True),
        ([7], True),
        ([None], None),
        ([0, None], None),
        ([None, 256], False),
        ([-256, 0], False),
    ]
    check(pixels.all_bytes("x"), input_type, [*cases, (None, None)])


@pytest.mark.parametrize("element_type", ["float", "double"])
@pytest.mark.parametrize(
    ("input_type", "odd"), [("int", -(2**31)), ("long", 2**32 + 1), ("double", 0.5)]
)
def test_normalize_images_exactly_matches_standardize(
    spark, input_type, odd, element_type
):
    raw_df = create_local_df(
        spark,
        [([*range(-2, 258), None, odd],), ([],), (None,)],
        f"pixels array<{input_type}>",
    )
    expected_df = raw_df.select(
        pixels.standardize("pixels", 0.2, 0.7, 255, element_type).alias("image")
    )
    normalized_df = normalize_images(raw_df, 0.2, 0.7, element_type)
    assert (
        normalized_df.schema == expected_df.schema
        and normalized_df.collect() == expected_df.collect()
    )


def test_raw_pixel_plan_uses_min_max_validation_and_lookup_table(
    spark, tmp_path, capsys
):
    make_raw_images(spark, 1, 0).write.parquet(str(tmp_path / "raw"))
    normalize_images(
        filter_valid_images(spark.read.parquet(str(tmp_path / "raw")))
    ).explain()
    plan = capsys.readouterr().out
    assert "forall" not in plan and "[-0.42421293," in plan


def test_argmax_log_softmax_and_label_rank(check):
    check(
        scores.argmax("x"), "array<double>", [([1, 3, 3], 1), ([5, 1], 0), (None, None)]
    )
    expected = [-2.407606, -1.407606, -0.407606]
    check(
        scores.log_softmax("x"),
        "array<double>",
        [([1, 2, 3], expected), ([1001, 1002, 1003], expected)],
        1e-6,
    )
    check(
        scores.label_rank("x", F.lit(2)),
        "array<double>",
        [([0, 0, 0, 0], 3), ([0, 0, 1, 2], 2)],
    )


def test_converts_rgba_to_inverted_grayscale(check):
    inverted = bitmaps.invert(bitmaps.grayscale(bitmaps.composite_on_white("x")))
    check(
        inverted,
        "array<int>",
        [([0, 0, 0, 255, 255, 0, 0, 255], [1, 0.701]), ([0, 0, 0, 51], [0.2])],
    )
    check(
        inverted,
        "array<int>",
        [([0, 0, 0, 0, 255, 255, 255, 255], [0, 0]), ([], []), (None, None)],
        tolerance=0,
    )


def test_shrink_bitmap_matches_composite_then_downsample(spark):
    rgba = np.random.default_rng(0).integers(0, 256, 6 * 6 * 4).tolist()
    df = create_local_df(spark, [(rgba, bytes(rgba))], "values array<int>, data binary")
    expected_col = bitmaps.downsample(
        bitmaps.grayscale(bitmaps.composite_on_white("values")), 6, 6, 3
    )
    assert_rows_equal(
        df.select(bitmaps.grayscale(bitmaps.shrink_bitmap("data", 6, 3))),
        df.select(expected_col),
    )


def test_time_functions_use_utc(check):
    before_1970 = timestamp_at(0).replace(year=1969, hour=23)
    check(
        times.utc_day("x"),
        "timestamp",
        [(timestamp_at(23.9), date(2025, 3, 3)), (before_1970, date(1969, 3, 3))],
    )
    check(
        times.utc_week("x"),
        "timestamp",
        [(timestamp_at(0), date(2025, 3, 3)), (timestamp_at(-0.1), date(2025, 2, 24))],
    )
    check(
        times.utc_hour("x"),
        "timestamp",
        [(timestamp_at(5), timestamp_at(5)), (timestamp_at(5.99), timestamp_at(5))],
    )
    check(
        times.from_epoch_millis(F.col("x")),
        "long",
        [(1740960000000, timestamp_at(0)), (2**62, None)],
    )


def test_numeric_parsing_is_strict(check):
    invalid_cases = [
        (value, None)
        for value in ("1.5f", "0,93", "0x10", "", ".", "1\n", "n/a", "٣", None)
    ]
    decimal_cases = [(".25", 0.25), ("12.", 12), ("-1E-3", -0.001)]
    check(
        text.to_decimal(F.col("x")),
        "string",
        [*decimal_cases, ("nan", None), *invalid_cases],
    )
    check(
        text.to_number(F.col("x")),
        "string",
        [("-NaN", NAN), ("+INF", INF), ("-Infinity", -INF), *invalid_cases],
    )
    check(
        text.to_integer(F.col("x")),
        "string",
        [("-07", -7), ("1.0", None), ("9" * 20, None), *invalid_cases],
    )


def test_yaml_fields(check):
    cases = [
        ("params:\n  name: inner\nname: outer\r\n", "outer"),
        ("  name: inner\nrun_name: other", None),
        ("name: 'it''s: null'", "it's: null"),
        ("name: 'null'", "null"),
        ("name: null", None),
        ("name: ''", ""),
        ("name:\nstatus: 3", None),
    ]
    check(text.yaml_field("x", "name"), "string", cases)


def test_metric_keys(check):
    cases = [
        ("Accuracy", "test_accuracy"),
        ("Top-1 (Acc)", "test_top_1__acc"),
        ("%%", "test_"),
        ("ÄΣ 损", "test_äσ_损"),
    ]
    check(entries.metric_key(F.lit("test"), "x"), "string", cases)


def test_extract_accuracy_uses_first_usable_key(check):
    cases = [
        ([("acc", " 0.9 "), ("Accuracy", "n/a"), ("accuracy", "1e999")], 0.9),
        ([("acc", "0.1"), ("accuracy", "0.2"), ("accuracy", "0.3")], 0.3),
        ([("acc", "0.5"), ("acc", None), ("ACCURACY", "0.7"), (None, "1")], 0),
        ([], 0),
        (None, 0),
    ]
    check(entries.extract_accuracy("x"), ENTRIES_TYPE, cases)


def test_parse_baseline_returns_null_if_any_entry_is_invalid(check):
    invalid_inputs = [
        '{"1": 0.5, "01": 0.5}',
        '{"1": 1, "1": 1}',
        '{"a": 1}',
        '{"1": null}',
        '{"1": true}',
        '{"1": [1]}',
    ]
    invalid_inputs += [
        '{"1": NaN}',
        '{"1": 1e999}',
        "{'1': 1}",
        '{"1": 1} x',
        '{"1": 1},{"2": 1}',
    ]
    invalid_inputs += ['[{"1": 1}]', "{", "", None]
    valid_cases = [
        (
            '{\n "-1": "0.25",\n "2": 0}\n',
            [{"bin": -1, "share": 0.25}, {"bin": 2, "share": 0.0}],
        ),
        ("{}", []),
    ]
    check(
        parse_baseline("x"),
        "string",
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def assert_parsed_like_brute_force(spark, bodies):
    requests_df = create_local_df(spark, enumerate(bodies), "i int, body string")
    for coerce in (False, True):
        parsed_df = requests_df.select(
            "i", parse_request("body", coerce=coerce).alias("r")
        )
        expected = [
            (i, *reversed(brute_force.parse_request(body, coerce)))
            for i, body in enumerate(bodies)
        ]
        assert_rows_equal(parsed_df.select("i", "r.error", "r.values"), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_request_parsing_matches_brute_force(spark, session_conf, ansi):
    session_conf({"spark.sql.ansi.enabled": ansi})
    flat = json.dumps([0.5] * 784)
    grid = json.dumps([[7] * 28] * 28, indent=1)
    edge_case_pixels = [
        "1e999",
        "4e38",
        "-3e38",
        "NaN",
        "null",
        "true",
        '"1"',
        '"NaN"',
        '""',
        "01",
        "+1",
        ".5",
        "1.",
        "1E+2",
    ]
    edge_case_pixels += ["9" * 30, "{}", "[1]", "false"]
    edge_case_pixels += [
        '" -.5e1 "',
        '"+007."',
        '"true"',
        '"1e999"',
        '"1,2"',
        '"\\t1"',
        '"1f"',
    ]
    images = [
        flat,
        grid,
        f"[{flat}]",
        f"[{grid}]",
        json.dumps(flat),
        '"[[[1]]]"',
        "5",
        "0",
        "null",
        "{}",
        "[1,]",
    ]
    images += [
        "[]",
        "[[]]",
        "[[],[]]",
        "[[],[1]]",
        "[[1],2]",
        "[[1],null]",
        "[[[]]]",
        "[[[1]],[]]",
        "[[[1e999]]]",
    ]
    images += [
        "[[[4e38]]]",
        '[[["1"]]]',
        "[[[true]]]",
        "[[[1],[2,3]]]",
        "[" * 12 + "-1.5e-3" + "]" * 12,
    ]
    images += [flat.replace("0.5", pixel, 1) for pixel in edge_case_pixels] + [
        grid.replace("7", pixel, 1) for pixel in edge_case_pixels
    ]
    valid_body = f'{{"image": {flat}}}'
    body_templates = [
        " %s\n",
        "%s x",
        "%s}",
        "%s]",
        "%s,{}",
        "[%s]",
        "\ufeff%s",
        '%s],"seal":1}',
        "/**/%s",
        '{"a": %s}',
    ]
    extra_fields = [
        '"a": [[[1]]]',
        '"a": {"image": 1}',
        '"fault": "x"',
        '"a": NaN',
        "'a': 1",
        '"a": "\t"',
        '"Image": 1',
    ]
    bodies = [f'{{"image": {image}}}' for image in images] + [
        template % valid_body for template in body_templates
    ]
    bodies += [
        f'{{{field}, "image": {image}}}'
        for field in extra_fields
        for image in (flat, grid, "[]")
    ]
    bodies += [valid_body.replace("image", key) for key in ("Image", "\\u0069mage")] + [
        valid_body[:-1],
        "",
        "null",
        "{}",
        None,
    ]
    assert_parsed_like_brute_force(spark, bodies)


NESTED_LISTS_STRATEGY = st.recursive(
    st.sampled_from([0, 0, 0, -1.5, 2e30, None, "1"]),
    lambda inner: st.lists(inner, max_size=3)
    | st.tuples(inner, st.integers(1, 3)).map(lambda p: [p[0]] * p[1]),
    max_leaves=6,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(images=st.lists(NESTED_LISTS_STRATEGY, min_size=40, max_size=40))
def test_nested_array_parsing_matches_brute_force(spark, images):
    assert_parsed_like_brute_force(
        spark, [json.dumps({"image": image}) for image in images]
    )

"""Tests for column expressions, using Python's arithmetic and formatting as the reference."""

import sys
from math import erfc, sqrt
from random import Random

import pytest

from cytocohort.functions import fields, numeric, text
from cytocohort.functions.sql import literal
from cytocohort.operators.rows import create_local_df


def evaluate(spark, expression: str, data_type: str, values: list) -> list:
    df = create_local_df(spark, f"x {data_type}", zip(values))
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_numbers_are_truncated_toward_zero(spark):
    cases = {
        "12": 12,
        " +012 ": 12,
        "120E-1": 12,
        "12.7": 12,
        "-3.7": -3,
        ".5": 0,
        "5.": 5,
    }
    cases["999999999999999"] = 10**15 - 1
    assert evaluate(spark, fields.truncated_number("x"), "string", [*cases]) == [
        *cases.values()
    ]


def test_invalid_numbers_parse_to_null(spark):
    invalid = [
        None,
        "",
        ".",
        "1e",
        "7d",
        "0x1F",
        "8,215",
        "5\n",
        "\t5",
        "５",
        "NaN",
        "1e15",
        "1e999",
    ]
    assert set(evaluate(spark, fields.number("x"), "string", invalid)) == {None}


def test_multi_column_number_parsing_matches_per_field_parsing(spark):
    cases = {
        ("007", "12"): [7, 12],
        ("8,215", None): [None, None],
        ("8,215", "3"): [None, 3],
        ("", "3"): [None, 3],
        ("1", "2\n"): [1, None],
        ("1.5", "2"): [1.5, 2],
        (str(10**15), "2"): [None, 2],
    }
    df = create_local_df(spark, "x string, y string", cases).selectExpr(
        fields.numbers(["x", "y"])
    )
    assert [row[0] for row in df.collect()] == [*cases.values()]


def test_missing_markers_match_exactly(spark):
    values = ["NA", "na", " NA", "None", "none", "", None]
    actual = evaluate(spark, fields.text_or_null("x"), "string", values)
    assert actual == [None, "na", " NA", None, "none", None, None]


def test_strip_whitespace_handles_all_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    actual = evaluate(
        spark, text.strip_whitespace("x"), "string", [f"{c} a{c}b{c}" for c in spaces]
    )
    assert actual == [f"a{c}b" for c in spaces]


def test_strip_whitespace_trims_both_ends(spark):
    values = [" a", "a\N{NO-BREAK SPACE}", "~a", "a b", "é", " ", "", None]
    actual = evaluate(spark, text.strip_whitespace("x"), "string", values)
    assert actual == [value and value.strip() for value in values]


def test_format_two_decimals_matches_python_rounding(spark):
    rng = Random(1)
    values = [
        0.125,
        2.675,
        0.005,
        0.995,
        0.9951,
        -0.001,
        -2.5,
        1234567.891,
        1e15 + 0.125,
        0.0,
    ]
    values += [rng.randrange(-(10**6), 10**6) / 200 for _ in range(2000)]
    actual = evaluate(spark, text.format_two_decimals("x"), "double", [*values, None])
    assert actual == [*(f"{value:.2f}" for value in values), "nan"]


def test_literals_round_trip_quotes_and_backslashes(spark):
    values = ["it's", "a\\b", "\\'", "line\nbreak", 2**62, -1.5e-300]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_normal_p_value_is_accurate_in_extreme_tail(spark):
    z_scores = [0.0, 0.3, -1.96, 8.0, 30.0, 100.0]
    actual = evaluate(
        spark, numeric.two_sided_normal_p("x"), "double", [*z_scores, None]
    )
    expected = [erfc(abs(z) / sqrt(2)) for z in z_scores]
    assert actual == [*(pytest.approx(p, rel=1e-11, abs=0) for p in expected), None]

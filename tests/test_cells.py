"""Tests for cell parsing and numeric rounding functions."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from storepulse.functions import cells, contacts, figures
from storepulse.functions.literals import quoted
from storepulse.functions.months import MONTH_NAMES, month_number
from storepulse.functions.names import folded
from tests.support import by_hand


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"cell {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_parses(spark, function, expected):
    assert dict(zip(expected, evaluate(spark, function("cell"), expected))) == expected


def test_missing_tokens_match_exactly(spark):
    expected = dict.fromkeys([None, *cells.MISSING_TOKENS], False)
    expected |= dict.fromkeys([" ", "n/A", "NA ", "0", "none"], True)
    assert_parses(spark, cells.is_present, expected)


def test_number_accepts_only_plain_decimals(spark):
    inputs = ["".join(s) for size in range(6) for s in product("1.e-+ d", repeat=size)]
    inputs += [
        None,
        "inf",
        "Infinity",
        "NaN",
        "0x1p3",
        "1e999",
        "1e-999",
        "1_0",
        "٣",
        "\xa01",
    ]
    inputs += [
        "\t2.5\r\n",
        "\x0b1\x0c",
        "\x001",
        "9" * 400,
        "0." + "3" * 400,
        "-0",
        "007",
    ]
    assert_parses(spark, cells.number, {cell: by_hand.number(cell) for cell in inputs})


def test_percent(spark):
    expected = {"45%": 45, " 66.7 % ": 66.7, "\xa07\t%%": 7, "1%5": 15, "-3": -3}
    assert_parses(
        spark, cells.percent, expected | dict.fromkeys(["12,5%", "1 2%", "%", None], 0)
    )


def test_year_is_truncated_and_must_fit_a_bigint(spark):
    expected = {
        "2026": 2026,
        "2026.9": 2026,
        " 26 ": 26,
        "2.026e3": 2026,
        "9e18": 9 * 10**18,
    }
    invalid = ["0", "0.5", "-1", "s/a", "2026d", "9223372036854775808", "1e999", None]
    assert_parses(spark, cells.year, expected | dict.fromkeys(invalid))


def test_number_accepts_numeric_columns(spark):
    assert evaluate(spark, cells.number("cell"), [1.5, float("nan")], "double") == [
        1.5,
        None,
    ]


def test_choices(spark):
    expected = {
        " Maíz , Arroz,Maíz": ["Maíz", "Arroz"],
        "a,,N/A,\tb": ["a", "\tb"],
        " Otro: a": ["Otro: a"],
        "Otro: a, b": [],
        "nan": [],
        None: [],
    }
    assert_parses(spark, cells.choices, expected)


def test_unknown_months_sort_last(spark):
    expected = {"Enero": 1, "Setiembre": 9, "Diciembre": 12}
    assert_parses(
        spark, month_number, expected | dict.fromkeys(["Septiembre", "enero", None], 13)
    )


def test_month_names_are_configurable(spark):
    names = [name.replace("Setiembre", "Septiembre") for name in MONTH_NAMES]
    assert evaluate(
        spark, month_number("cell", names), ["Septiembre", "Setiembre"]
    ) == [9, 13]
    with pytest.raises(ValueError, match="twelve"):
        month_number("cell", names[1:])


def test_contacts(spark):
    # The phone numbers and email addresses are synthetic.
    phones = {"000-1 (2)": "00012", "000-000": None, "1.#IND": None, "٣": None}
    assert_parses(spark, contacts.phone, phones)
    assert_parses(
        spark, contacts.email, {" ÑA@Campo.example ": "Ña@campo.example", "a": None}
    )


def test_name_normalization(spark):
    expected = {
        " RÍO\xa0\t Ñandú ": "rio nandu",
        "İ": "i",
        "\N{COMBINING TILDE}": "",
        None: None,
    }
    assert_parses(spark, folded, expected)


def test_quoted_literal_round_trips_through_sql_parser(spark):
    text = "it's \\n ${spark.app.name} %_ \n😀"
    assert spark.range(1).select(F.expr(quoted(text))).first()[0] == text


def test_precise_sums_are_correctly_rounded(spark):
    rng = random.Random(0)
    groups = [[rng.randrange(-100, 9000) / 100 for _ in range(300)] for _ in range(50)]
    groups += [[0.1] * 120, [1e300, 0.1], [1e-300] * 2]
    rows = [(n, value) for n, group in enumerate(groups) for value in group]
    shuffled_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "n int, value double"
    )
    sums_df = (
        shuffled_df.groupBy("n").agg(F.expr(figures.precise_sum("value"))).orderBy("n")
    )
    assert [total for _, total in sums_df.collect()] == [
        math.fsum(group) for group in groups
    ]


def test_percentage_rounds_half_to_even(spark):
    expected = {(1, 16): 6.2, (3, 16): 18.8, (1, 2000): 0.0, (5, 2): 250.0, (3, 0): 0.0}
    rate = figures.percentage("cell.a", "cell.b")
    assert evaluate(spark, rate, expected, "struct<a: long, b: long>") == list(
        expected.values()
    )


def test_round_to_tenth_uses_exact_binary_value(spark):
    rng = random.Random(0)
    pairs = [
        (rng.randrange(-50, 1000) / 1000, rng.randrange(1000) / 1000)
        for _ in range(20_000)
    ]
    means = [(a + b) / 2 * 100 for a, b in pairs] + [
        0.05,
        0.25,
        0.35,
        1e300,
        float("-inf"),
    ]
    actual = evaluate(spark, figures.round_to_tenth("cell"), means, "double")
    assert actual == [round(mean, 1) for mean in means]


def test_numbers_format_without_separators_or_negative_zero(spark):
    values = [62.5, 63.5, -0.4, 1234567.9, -12.7, 1e20]
    rounded = ["62", "64", "0", "1234568", "-13", "1" + "0" * 20]
    truncated = ["62", "63", "0", "1234567", "-12", "1" + "0" * 20]
    assert (
        evaluate(spark, F.expr(figures.format_rounded("cell")), values, "double")
        == rounded
    )
    assert (
        evaluate(spark, F.expr(figures.format_truncated("cell")), values, "double")
        == truncated
    )

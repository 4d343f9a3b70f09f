"""Tests that compare column expressions with plain Python equivalents."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product

from pyspark.sql.functions import expr

from tallystar.functions.customers import customer_type
from tallystar.functions.dates import (
    ends_in_year,
    is_day_first,
    parse_month_first_date,
    extract_year,
)
from tallystar.functions.numbers import rounded_ratio
from tallystar.functions.text import WHITE_SPACE, literal, trim_whitespace
from tests.samples import make_df


def apply(spark, expression, texts):
    return dict(
        make_df(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def test_trim_whitespace_matches_python_strip(spark):
    edge_chars = [
        "",
        *WHITE_SPACE,
        "\x00",
        "!",
        "~",
        "\x7f",
        "é",
        "à",
        "​",
        "﻿",
        "\U0001f3ea",
    ]
    texts = {
        left + middle + right
        for left, middle, right in product(edge_chars, ["", "a b"], edge_chars)
    }
    assert apply(spark, trim_whitespace("text"), [*texts, None]) == {
        text: text.strip() for text in texts
    } | {None: None}


def test_parses_only_valid_month_first_dates(spark):
    def try_make_date(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    expected = {
        template.format(month, day, year): try_make_date(year, month, day)
        for year, month, day in product(
            [0, 1900, 2000, 2008, 2009], range(14), range(33)
        )
        for template in ("{}/{}/{:04d}", "{:02d}/{:02d}/{:04d}")
    }
    expected |= dict.fromkeys(
        [
            "1/5/09",
            "001/5/2009",
            "1/5/2009\n",
            "+1/5/2009",
            "1/5/20099",
            "2009-01-05",
            "",
            None,
        ]
    )
    assert apply(spark, parse_month_first_date("text"), expected) == expected


def test_is_day_first_detects_leading_number_above_twelve(spark):
    expected = {
        f"{number:0{width}d}/x": number > 12
        for number in range(130)
        for width in (1, 4)
    }
    expected |= {"9" * 30 + "/": True, "13": False, "x13/1/2009": False}
    assert apply(spark, is_day_first("text"), expected) == expected


def test_extracts_year_without_parsing_date(spark):
    expected_years = {
        "31/31/2009": 2009,
        "1/5/ 2009\xa0": 2009,
        "1/5/09": None,
        "2009": None,
        "1/5/2009 0:00": None,
    }
    assert apply(spark, extract_year("text"), expected_years) == expected_years
    expected_matches = {"31/31/2009\r\n": True, "1/5/ 2009": False, "1/5/12009": False}
    assert (
        apply(spark, ends_in_year("text", 2009), expected_matches) == expected_matches
    )


def test_malformed_business_codes_are_classified_as_individual(spark):
    expected = dict.fromkeys(["CS1", "cs007", "Cs12"], "Business Account") | {
        None: "Unclassified"
    }
    expected |= dict.fromkeys(
        ["CS", "CS-12", "CS12B", "XCS1", "CS1\n", "CS١", "Cſ1", "", "12"], "Individual"
    )
    assert apply(spark, customer_type("text"), expected) == expected


def test_ratios_are_rounded_half_to_even_exactly(spark):
    numerators = [*range(-30, 30), Decimal("0.0003"), Decimal("99999999999999.9999")]
    pairs = [
        (Decimal(a), Decimal(b))
        for a, b in product(numerators, [-8, 0, 3, 20, 200, "0.002"])
    ]
    df = make_df(spark, pairs, "a decimal(18,4), b decimal(18,4)")
    for a, b, *actual in df.select(
        "a", "b", *(rounded_ratio("a", "b", scale) for scale in (0, 1))
    ).collect():
        assert actual == [
            float(round(Fraction(a) / Fraction(b), scale)) if b else None
            for scale in (0, 1)
        ]


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ 'test' \\n"
    assert spark.range(1).select(expr(literal(text))).first()[0] == text

"""Tests for strict parsers and numeric expression helpers."""

import math

import pytest

from tests.support import collect_column, day
from tickloom.functions import numeric, parsing
from tickloom.functions.frames import create_small_df


def evaluate_expression(spark, build_expr, values, data_type="string"):
    return collect_column(
        create_small_df(spark, enumerate(values), f"place int, value {data_type}"),
        build_expr("value"),
        "place",
    )


# The malformed strings in these tests are synthetic.
@pytest.mark.parametrize(
    "parse, readable, unreadable",
    [
        (
            parsing.parse_decimal,
            {" -0.004 ": -0.004, "+1.25E-02": 0.0125, "3.": 3.0, ".5": 0.5},
            [
                "",
                ".",
                "nan",
                "Infinity",
                "1e999",
                "1d",
                "0x1p3",
                "0,01",
                "1\n",
                "１",
                "9" * 100_000 + "x",
            ],
        ),
        (
            parsing.parse_percent,
            {"1.5%": 0.015, " +2%% ": 0.02, "-3": -0.03},
            ["-", "%", "%1"],
        ),
        (
            parsing.parse_iso_date,
            {"2024-02-29": day("2024-02-29")},
            [
                "2023-02-29",
                "2024-1-05",
                " 2024-01-05",
                "2024-01-05T00",
                "2024",
                "0000-00-00",
            ],
        ),
        (
            parsing.parse_day_first_date,
            {"5/1/2024": day("2024-01-05"), "05/01/2024": day("2024-01-05")},
            ["12/25/2023", "31/02/2024", "5/1/24", "2024-01-05", "45296", "5/1/2024 "],
        ),
    ],
)
def test_parsers_accept_only_their_format(spark, parse, readable, unreadable):
    assert evaluate_expression(spark, parse, [*readable, *unreadable, None]) == [
        *readable.values()
    ] + [None] * (len(unreadable) + 1)


def test_non_finite_numbers_become_null(spark):
    assert evaluate_expression(
        spark, numeric.finite, [1.0, math.nan, math.inf, -math.inf], "double"
    ) == [1.0, None, None, None]


def test_sigmoid_and_softplus_do_not_overflow_on_large_logits(spark):
    assert evaluate_expression(
        spark, numeric.sigmoid, [-2000.0, 0.0, 2000.0], "double"
    ) == [0, 0.5, 1]
    assert evaluate_expression(
        spark, numeric.softplus, [-2000.0, 2000.0], "double"
    ) == [0, 2000]


def test_significance_stars(spark):
    def format_one_sided(value):
        return numeric.format_with_stars(
            value, numeric.stars_by_tstat(value, one_sided=True)
        )

    assert evaluate_expression(
        spark, numeric.stars_by_tstat, [-3.0, 2.0, 1.96, 1.645, None], "double"
    ) == ["***", "**", "*", "", None]
    assert evaluate_expression(
        spark, numeric.stars_by_pvalue, [0.001, 0.01, 0.07, 0.1], "double"
    ) == ["***", "**", "*", ""]
    assert evaluate_expression(
        spark, format_one_sided, [-3.0, 0.125, 1.3, None], "double"
    ) == ["-3.00", "0.12", "1.30*", None]

"""Tests for column expressions against hand-checked values and plain Python equivalents."""

import math
import re
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies

from halfstar.functions import dates, numerals, stars, text
from halfstar.functions.student import t_critical_value
from tests import helpers

NUMBER_PATTERN = re.compile(
    r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?[ \t]*"
)


def evaluate(spark, column_fn, values, data_type="STRING") -> list:
    df = helpers.make_df(
        spark, [(value,) for value in values], f"`odd name` {data_type}"
    )
    return [result for (result,) in df.select(column_fn("odd name")).collect()]


def assert_maps(spark, column_fn, cases: dict, data_type="STRING") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_read_long_truncates_without_precision_loss(spark):
    cases = {
        " 0012\t": 12,
        "7.9": 7,
        "-7.9": -7,
        "-.5": 0,
        "5.": 5,
        "1e3": 1000,
        "0.00120e4": 12,
        "1200e-2": 12,
        "0." + "9" * 60: 0,
        "0" * 5000 + "7": 7,
        "9007199254740993.5": 9007199254740993,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "9223372036854775808": None,
        "1e19": None,
        "1e99999999999999999999": None,
        "0e99999999999999999999": 0,
        "1e-99999999999999999999": 0,
    }
    assert_maps(spark, numerals.read_long, cases)


@pytest.mark.parametrize("read", [numerals.read_long, numerals.read_double])
def test_invalid_numbers_parse_to_null(spark, read):
    # Synthetic values, deliberately malformed.
    invalid_values = [
        "",
        " ",
        ".",
        "+",
        "e5",
        "1e",
        "NA",
        "NaN",
        "inf",
        "3,5",
        "1d",
        "0x10",
        "1 2",
    ]
    invalid_values += [
        "١٢",
        "\f1",
        "1\N{LINE SEPARATOR}",
        '"1"',
        "1e999",
        "1" * 5000 + "x",
        None,
    ]
    assert_maps(spark, read, dict.fromkeys(invalid_values))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.from_regex(NUMBER_PATTERN, fullmatch=True), min_size=20, max_size=40
    )
)
def test_numeric_parsing_matches_exact_arithmetic(spark, numbers):
    integers = [int(Fraction(number)) for number in numbers]
    assert evaluate(spark, numerals.read_long, numbers) == [
        integer if -(2**63) <= integer < 2**63 else None for integer in integers
    ]
    assert evaluate(spark, numerals.read_double, numbers) == [
        value if math.isfinite(value) else None for value in map(float, numbers)
    ]


def test_trimming_removes_only_unicode_whitespace(spark):
    cases = {f"{space}a  b (1){space}": "a  b (1)" for space in text.WHITE_SPACE}
    unchanged = ["\N{ZERO WIDTH SPACE}a", "\x1fa", "Éa (1)", "a (1)", "", None]
    assert_maps(
        spark,
        text.trimmed,
        {**cases, " a (1)": "a (1)", **dict(zip(unchanged, unchanged))},
    )


def test_release_year_requires_single_integer_in_trailing_parentheses(spark):
    cases = {
        " Beta (Le Beta) (2001) ": 2001,
        "Beta ( 2001 )\N{NO-BREAK SPACE}": 2001,
        "Ancient (-44)": -44,
        "Gamma": None,
        "Zeta(1990)": None,
        " (1990)": None,
        "Delta (1995-1999)": None,
        "Split (19 95)": None,
        "Eps ()": None,
        "Eta (1990) cut": None,
        "Vast (99999999999)": None,
        None: None,
    }
    assert_maps(spark, text.release_year, cases)


def test_genre_tokens_are_deduplicated_without_normalization(spark):
    cases = {"A||B|A| a": ["A", "B", " a"], "": [], "|": [], None: None}
    assert_maps(spark, text.genre_tokens, cases)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_dates_round_half_up_in_any_time_zone(spark, zone):
    cases = {
        0: (date(1970, 1, 1), date(1970, 1, 4)),
        946468799: (date(1999, 12, 29), date(1999, 12, 26)),
        946468800: (date(1999, 12, 30), date(2000, 1, 2)),
        946641599: (date(1999, 12, 31), date(2000, 1, 2)),
        946641600: (date(2000, 1, 1), date(2000, 1, 2)),
        978350400: (date(2001, 1, 2), date(2000, 12, 31)),
        4102401600: (date(2100, 1, 1), date(2100, 1, 3)),
        2**63 - 1: (None, None),
        None: (None, None),
    }
    with helpers.settings(spark, {"spark.sql.session.timeZone": zone}):
        days = evaluate(spark, dates.nearest_day, cases, "BIGINT")
        weeks = evaluate(spark, dates.nearest_week, cases, "BIGINT")
    assert list(zip(days, weeks)) == list(cases.values())


def test_off_scale_flags_invalid_half_star_ratings(spark):
    cases = {
        0.0: True,
        0.5: False,
        3.7: True,
        4.25: True,
        5.0: False,
        5.5: True,
        None: None,
    }
    assert_maps(spark, stars.off_scale, cases, "DOUBLE")


@pytest.mark.parametrize(
    "level, degrees, expected",
    [
        (0.95, 1, math.tan(0.475 * math.pi)),
        (0.95, 2, 0.95 * math.sqrt(2 / (1 - 0.95**2))),
        (0.95, 10, 2.228138852),
        (0.99, 30, 2.749995654),
        (0.95, 1000, 1.962339081),
    ],
)
def test_t_critical_value_matches_known_values(level, degrees, expected):
    assert t_critical_value(level, degrees) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("degrees", [1.01, 1.5, 7.3, 47_000.5])
def test_t_critical_value_coverage_with_fractional_degrees_of_freedom(degrees):
    t_crit = t_critical_value(0.95, degrees)
    n_steps = 20_000
    gamma_ratio = math.exp(math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2))
    midpoints = ((step + 0.5) * t_crit / n_steps for step in range(n_steps))
    area = (
        sum((1 + t * t / degrees) ** (-(degrees + 1) / 2) for t in midpoints)
        * t_crit
        / n_steps
    )
    assert 2 * area * gamma_ratio / math.sqrt(degrees * math.pi) == pytest.approx(
        0.95, abs=1e-8
    )


def test_years_since_returns_null_on_int32_overflow(spark):
    rows = [(year, date(2000, 1, 1)) for year in (-(2**31), 2001 - 2**31, 2**31 - 1)]
    delays = helpers.make_df(spark, rows, "y INT, d DATE").select(
        dates.years_since("y", "d")
    )
    helpers.assert_same_rows(delays, [(None,), (2**31 - 1,), (2001 - 2**31,)])

"""Edge-case tests for scalar column expressions."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from percase.config import YEAR_STARTS
from percase.functions import arrays, dates, fiscal, numbers, text

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def assert_evaluates_to(evaluate, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate(expression, data_type, expected), strict=True))
        == expected
    )


def test_normalize_code_trims_all_whitespace_types(evaluate):
    expected = {
        " ja\t": "JA",
        f"{NO_BREAK_SPACE}m l\r\n": "M L",
        " \t": None,
        "": None,
        None: None,
    }
    assert_evaluates_to(evaluate, text.normalize_code, "string", expected)


def test_recode_keeps_unmapped_codes_and_map_lookup_returns_null(evaluate):
    aliases = {"SP": "HA"}
    assert_evaluates_to(
        evaluate,
        lambda col: text.recode(col, aliases),
        "string",
        {"SP": "HA", "sp": "sp"},
    )
    assert_evaluates_to(
        evaluate, lambda col: text.recode(col, {}), "string", {"SP": "SP", None: None}
    )
    assert_evaluates_to(
        evaluate,
        lambda col: text.map_lookup(col, aliases),
        "string",
        {"SP": "HA", "ZZ": None},
    )


@pytest.mark.parametrize("excluded", [(), ("X",)])
def test_not_null_and_not_in_rejects_null_even_without_exclusions(evaluate, excluded):
    expected = {None: False, "Y": True, "X": not excluded}
    assert_evaluates_to(
        evaluate,
        lambda col: text.not_null_and_not_in(col, excluded),
        "string",
        expected,
    )


def test_parse_decimal_accepts_only_decimal_strings(evaluate):
    valid = {".87": 0.87, "12.": 12.0, f"{NO_BREAK_SPACE}-3.5e2\n": -350.0, "+7": 7.0}
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1,200",
        "$5",
        "1 2",
        "1.2.3",
        None,
    ]
    assert_evaluates_to(
        evaluate, numbers.parse_decimal, "string", valid | dict.fromkeys(invalid)
    )
    with_commas = {"1,104.25": 1104.25, ",": None}
    assert_evaluates_to(
        evaluate,
        lambda col: numbers.parse_decimal(col, thousands=True),
        "string",
        with_commas,
    )


def test_nan_and_infinities_become_null(evaluate):
    values = [1.5, math.nan, math.inf, -math.inf, None, -1.7e308]
    assert evaluate(numbers.finite, "double", values) == [
        1.5,
        None,
        None,
        None,
        None,
        -1.7e308,
    ]


def test_division_by_zero_or_null_is_null(evaluate):
    expected = {4.0: 0.25, 0.0: None, None: None}
    assert_evaluates_to(
        evaluate, lambda col: numbers.safe_divide(F.lit(1.0), col), "double", expected
    )


def test_round_even_matches_numpy_on_ties_and_avoids_negative_zero(evaluate):
    values = [n / 1000 for n in range(-2995, 3000, 10)] + [-1e-14]
    rounded = evaluate(lambda col: numbers.round_even(col, 2), "double", values)
    assert rounded == np.round(values, 2).tolist()
    assert math.copysign(1, rounded[-1]) == 1


def test_weighted_mean_ignores_null_values(frame):
    df = frame(
        "site string, goal double, cases double",
        [
            ("A", 1.0, 1.0),
            ("A", 3.0, 3.0),
            ("A", None, 99.0),
            ("B", 2.0, 0.0),
            ("C", None, 1.0),
        ],
    )
    means_df = df.groupBy("site").agg(numbers.weighted_mean("goal", "cases"))
    assert dict(means_df.collect()) == {"A": 2.5, "B": None, "C": None}


def test_parse_date_accepts_only_valid_iso_and_us_dates(evaluate):
    day = date(2025, 3, 9)
    padded = f"\t3/9/2025{NO_BREAK_SPACE}"
    valid = dict.fromkeys(["2025-03-09", "3/9/2025", "03/09/2025", padded], day)
    invalid = [
        "2025",
        "2025-03",
        "2025-3-9",
        "2025-02-30",
        "13/1/2025",
        "3/9/25",
        "0000-01-01",
        "",
    ]
    assert_evaluates_to(
        evaluate,
        dates.parse_date,
        "string",
        valid | dict.fromkeys([*invalid, "2025-03-09 10:00"]),
    )
    with_time = {
        "2025-03-09T23:59:59": day,
        "3/9/2025 7:05 PM": day,
        "2025-03-09 soon": None,
    }
    assert_evaluates_to(
        evaluate,
        lambda col: dates.parse_date(col, allow_time=True),
        "string",
        with_time,
    )


def test_weeks_start_on_sunday_and_date_keys_are_yyyymmdd(evaluate):
    days = [date(2024, 12, 22) + timedelta(n) for n in range(15)]
    assert evaluate(dates.week_start, "date", days) == [
        days[n - n % 7] for n in range(15)
    ]
    keys = [int(day.strftime("%Y%m%d")) for day in days]
    assert (
        evaluate(dates.date_key, "date", days)
        == keys
        == list(map(dates.date_key_of, days))
    )


def test_period_horizon_is_first_sunday_of_month_after_next(evaluate):
    expected = {
        date(2025, 11, 30): date(2026, 1, 4),
        date(2025, 6, 1): date(2025, 8, 3),
        date(2025, 4, 5): date(2025, 6, 1),
        date(2025, 1, 31): date(2025, 3, 2),
    }
    assert_evaluates_to(evaluate, dates.period_horizon, "date", expected)


def test_fiscal_year_ends_at_next_year_start_or_after_366_days(evaluate):
    expected = {
        date(2024, 12, 28): None,
        date(2024, 12, 29): 2025,
        date(2025, 12, 27): 2025,
        date(2025, 12, 28): 2026,
        date(2027, 12, 27): 2027,
        date(2027, 12, 28): None,
    }
    assert_evaluates_to(
        evaluate, lambda col: fiscal.fiscal_year(col, YEAR_STARTS), "date", expected
    )


def test_week_numbers_have_no_upper_limit(evaluate):
    expected = {date(2024, 12, 29): 1, date(2025, 12, 21): 52, date(2026, 1, 4): 54}
    assert_evaluates_to(
        evaluate,
        lambda col: fiscal.week_number(F.lit(2025), col, YEAR_STARTS),
        "date",
        expected,
    )


@pytest.mark.parametrize(
    ("year", "day", "problem"),
    [
        (2025, date(2024, 12, 22), "before_start"),
        (2025, date(2024, 12, 30), "off_boundary"),
        (2025, None, "no_date"),
        (1999, date(2025, 1, 5), "unknown_year"),
    ],
)
def test_strict_week_number_raises_with_reason(evaluate, year, day, problem):
    def make_week_number_expr(strict):
        return lambda col: fiscal.week_number(
            F.lit(year), col, YEAR_STARTS, strict=strict
        )

    assert evaluate(make_week_number_expr(strict=False), "date", [day]) == [None]
    with pytest.raises(SparkRuntimeException, match=problem):
        evaluate(make_week_number_expr(strict=True), "date", [day])


def test_array_helpers_match_python_reference(evaluate):
    rng = random.Random(1)
    inputs = [
        rng.choices([None, None, *range(12)], k=rng.randrange(9)) for _ in range(200)
    ]

    def deduplicate(items):
        keys = [None if item is None else item % 3 for item in items]
        return [item for i, item in enumerate(items) if keys[i] not in keys[i + 1 :]]

    def forward_fill(items):
        non_null_prefixes = [
            [item for item in items[: i + 1] if item is not None]
            for i in range(len(items))
        ]
        return [prefix[-1] if prefix else None for prefix in non_null_prefixes]

    deduplicated = evaluate(
        lambda col: arrays.deduplicate_keep_last(col, lambda item: item % 3),
        "array<int>",
        inputs,
    )
    assert deduplicated == list(map(deduplicate, inputs))
    assert evaluate(arrays.carry_forward, "array<int>", inputs) == list(
        map(forward_fill, inputs)
    )

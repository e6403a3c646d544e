"""Tests for typed parsing, rounding and date/time arithmetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from haulbook.functions.money import clip_lower, mean_rating, round_to_scale
from haulbook.functions.parsing import (
    unrounded_value,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from haulbook.functions.periods import (
    in_time_range,
    previous_month_window,
    seconds_between,
    time_bucket,
    wall_clock,
)
from tests.support import make_df, settings


def assert_parses(spark, parser, expected):
    parsed_df = make_df(spark, {"text": "string"}, zip(expected)).select(
        "text", parser(F.col("text"))
    )
    assert dict(parsed_df.collect()) == expected


def evaluate_columns(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_parse_timestamp_requires_valid_zero_padded_input(spark):
    invalid_inputs = [
        "",
        "2023-01-01",
        "2023-1-01 10:00:00",
        "2023-02-29 10:00:00",
        "2023-01-01 24:00:00",
        None,
    ]
    invalid_inputs += [
        "2023-01-01T10:00:00",
        " 2023-01-01 10:00:00",
        "2023-01-01 10:00:60",
        "0000-01-01 00:00:00",
    ]
    valid_cases = {
        "2022-10-05 10:11:12.987000": datetime(2022, 10, 5, 10, 11, 12),
        "2024-02-29 23:59:59+03:00": datetime(2024, 2, 29, 23, 59, 59),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    assert_parses(spark, parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_integer_requires_ascii_digits_in_int32_range(spark):
    valid_cases = {
        "5": 5,
        " +4 ": 4,
        "-0": 0,
        "000000000005": 5,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        "",
        " ",
        "4.5",
        "4.0",
        "4.",
        "1e1",
        "2147483648",
        "five",
        "٥",
        "5\n",
        None,
    ]
    assert_parses(spark, parse_integer, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_decimal_rounds_once_half_away_from_zero(spark):
    valid_cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " .5 ": "0.5",
        "7.": "7",
        "+1E3": "1000",
        "5e-3": "0.01",
    }
    valid_cases |= {
        "0.00499999999999999999999999999999": "0",
        "999999999999.994": "999999999999.99",
        "1e-400": "0",
    }
    valid_cases |= dict.fromkeys(
        ["1e-10000", "0e10000", "1e-99999999", "-9e-" + "9" * 400, "0.0E+" + "9" * 50],
        "0",
    )
    valid_cases |= {
        "0." + "0" * 20000 + "125e20001": "1.25",
        "-" + "9" * 20000 + "e-19998": "-100",
    }
    valid_cases |= {"9.99e11": "9.99e11"}
    invalid_inputs = [
        "",
        ".",
        "1,5",
        "1 000",
        "1e12",
        "999999999999.995",
        "1e400",
        "NaN",
        "1d",
        "0x10",
        "1e" + "9" * 50,
    ]
    invalid_inputs += ["e5", "1e", "9" * 30, "0.999999999999995e12"]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert_parses(spark, parse_decimal, expected)


def test_unrounded_value_is_null_unless_rounding_loses_precision(spark):
    expected = {
        "100.001": "0.100001e3",
        " +010.000100e1": "0.100001e3",
        "1e-3": "0.1e-2",
        "-1e-10000": "-0.1e-9999",
    }
    expected |= {
        f"1.{'0' * 26}{digit}": f"0.1{'0' * 26}{digit}e1" for digit in "12"
    } | {"0e-10000": None}
    expected |= dict.fromkeys(["100.000", "1e2", "100", "x.001", "1000000000000.001"])
    assert_parses(
        spark, lambda text: unrounded_value(text, parse_decimal(text)), expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_regardless_of_ansi_mode(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="too large"
    ):
        evaluate_columns(spark, round_to_scale(F.lit(Decimal("999999999999.995"))))


def test_clip_lower_returns_lower_bound_for_null(spark):
    assert evaluate_columns(
        spark, clip_lower(F.lit(None), 100), clip_lower(F.lit(101), 100)
    ) == (100, 101)


def test_mean_rating_avoids_double_rounding(spark):
    totals_and_counts = [
        (5 + 4 * 2000, 2001),
        (8001, 2000),
        (-8001, 2000),
        (0, 3),
        (14, 3),
        (5 * 10**12 - 1, 10**12),
    ]
    df = make_df(
        spark, {"total": "bigint", "ratings": "bigint"}, [*totals_and_counts, (None, 0)]
    )
    actual = [
        row[0]
        for row in df.select(mean_rating(F.col("total"), F.col("ratings"))).collect()
    ]
    expected = [
        (Decimal(total) / count).quantize(Decimal("0.001"), ROUND_HALF_UP)
        for total, count in totals_and_counts
    ]
    assert actual == [*expected, None]


@pytest.mark.parametrize(
    ("as_of", "full_month", "window"),
    [
        (date(2024, 3, 31), False, (datetime(2024, 2, 1), datetime(2024, 2, 29))),
        (date(2023, 1, 10), False, (datetime(2022, 12, 1), datetime(2022, 12, 31))),
        (
            datetime(2024, 2, 29, 23, 59, 59),
            False,
            (datetime(2024, 1, 1), datetime(2024, 1, 31)),
        ),
        (date(2023, 1, 1), True, (datetime(2022, 12, 1), datetime(2023, 1, 1))),
    ],
)
def test_previous_month_window(spark, as_of, full_month, window):
    assert (
        evaluate_columns(spark, *previous_month_window(wall_clock(as_of), full_month))
        == window
    )


@pytest.mark.parametrize(
    ("closed", "inside"),
    [
        ("neither", (False, False)),
        ("left", (True, False)),
        ("right", (False, True)),
        ("both", (True, True)),
    ],
)
def test_time_range_includes_only_closed_bounds(spark, closed, inside):
    bounds = wall_clock(date(2024, 1, 1)), wall_clock(date(2024, 1, 31))
    assert (
        evaluate_columns(
            spark, *(in_time_range(bound, *bounds, closed) for bound in bounds)
        )
        == inside
    )


def test_daylight_saving_does_not_change_durations(spark):
    before = wall_clock(datetime(2023, 3, 12, 1, 30))
    after = wall_clock(datetime(2023, 3, 12, 3, 30))
    bucket_diff = time_bucket(after, timedelta(hours=1)) - time_bucket(
        before, timedelta(hours=1)
    )
    assert evaluate_columns(spark, seconds_between(before, after), bucket_diff) == (
        7200,
        2,
    )

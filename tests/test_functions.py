import random
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar.functions.calendar import Calendar, seconds_since_year_one, week_of_year
from tillstar.functions.money import sum_stored_amount, truncated_mean, unit_price
from tillstar.functions.parsing import read_amount, read_date, read_integer
from tillstar.functions.text import (
    comparable_email,
    comparable_phone,
    fold,
    full_name,
    strip,
)
from tillstar.operators.frames import local_frame


def assert_maps(spark, function, expected: dict, schema: str = "a string"):
    """Assert that `function` maps each key of `expected` (one argument or a tuple) to its value."""
    input_df = local_frame(
        spark, [args if type(args) is tuple else (args,) for args in expected], schema
    )
    results = input_df.select(function(*map(F.col, input_df.columns))).collect()
    assert dict(zip(expected, (row[0] for row in results))) == expected


def test_read_integer_accepts_only_plain_formats(spark):
    valid = {"007": 7, "+7": 7, "7.00": 7, "\t-7 \r\n": -7, str(-(2**63)): -(2**63)}
    invalid = [
        None,
        "",
        "7.",
        "7.5",
        ".0",
        "1e3",
        "1_000",
        "７",
        "7\x85",
        "\xa07",
        str(2**63),
    ]
    assert_maps(spark, read_integer, valid | dict.fromkeys(invalid))


def test_read_integer_applies_same_rules_to_plain_looking_input(spark):
    valid = {"0": 0, "7": 7, "7 ": 7, str(2**63 - 1): 2**63 - 1}
    invalid = ["7\x00", "7\x7f", "\x1f7", "7L", "7 7", ":"]
    assert_maps(spark, read_integer, valid | dict.fromkeys(invalid))


def test_read_amount_rounds_half_up_without_double_rounding(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.004" + "9" * 60: "1.00",
        " +3 ": "3.00",
        "9" * 16 + ".994": "9" * 16 + ".99",
    }
    invalid = [
        None,
        "",
        "1,50",
        "$3",
        "inf",
        "NaN",
        ".5",
        "5.",
        "1e2",
        "9" * 16 + ".995",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()}
    assert_maps(spark, read_amount, expected | dict.fromkeys(invalid))


def test_read_date_requires_valid_date_in_supported_format(spark):
    leap_day = dict.fromkeys(
        ["2024-02-29", " 20240229\t", "2/29/2024"], date(2024, 2, 29)
    )
    malformed = [None, "", "2026-2-1", "2026-09", "1/1/26"]
    nonexistent = ["2026-02-29", "13/1/2026", "0000-01-01"]
    assert_maps(spark, read_date, leap_day | dict.fromkeys(malformed + nonexistent))


def test_unit_price_matches_integer_arithmetic(spark):
    rng = random.Random(1)
    cases = [(201, 2), (10**18 - 1, 2 * 10**18 - 1), (10**18 - 1, 2 * 10**18 - 2)]
    cases += [(rng.randrange(10**18), rng.randrange(1, 10**n)) for n in range(1, 19)]
    expected = {
        (Decimal(cents) / 100, units): Decimal((2 * cents + units) // (2 * units)) / 100
        for cents, units in cases
    }
    no_quantity = {(Decimal(5), 0): 0, (Decimal(5), None): 0}
    assert_maps(spark, unit_price, expected | no_quantity, "a decimal(18,2), b bigint")


def test_sum_stored_amount_is_exact(spark):
    rng = random.Random(2)
    cents = [10**12 - 1] * 500 + [-99, -100, -101, 1 - 10**12]
    amounts = [
        Decimal(value) / 100 for value in cents + rng.sample(range(-9999, 9999), 500)
    ]
    df = local_frame(spark, zip([*amounts, None]), "amount decimal(12,2)")
    assert df.agg(sum_stored_amount("amount")).first()[0] == sum(amounts)
    assert df.limit(0).agg(sum_stored_amount("amount")).first()[0] == 0


def test_truncated_mean_rounds_toward_zero(spark):
    expected = {
        (Decimal("0.02"), 3): Decimal("0.006666"),
        (Decimal("-0.02"), 3): Decimal("-0.006666"),
        (Decimal("2e19"), 3 * 10**12): Decimal("6666666.666666"),
        (None, 0): 0,
    }
    assert_maps(spark, truncated_mean, expected, "a decimal(22,2), b bigint")


def test_text_functions_do_not_over_normalize(spark):
    assert_maps(spark, fold, {" Música  ": " música", "A\t": "a\t", None: None})
    assert_maps(spark, strip, {"\xa0\ta  b\u3000\n": "a  b", "  ": ""})
    assert_maps(
        spark,
        full_name,
        {(" a ", "b\t"): "a b\t", (" ", "b"): " b"},
        "a string, b string",
    )
    assert_maps(spark, comparable_email, {" A@b ": "a@b", "none": None})
    assert_maps(spark, comparable_phone, {"+9 (99) 00-01": "9990001", "999000７": None})


def test_weeks_start_on_sunday_and_reset_on_january_first(spark):
    first_weeks = {date(2023, 1, 1): 1, date(2022, 1, 2): 2}
    last_weeks = {date(2024, 12, 30): 53, date(2000, 12, 31): 54}
    assert_maps(spark, week_of_year, first_weeks | last_weeks, "a date")


def test_default_calendar(spark):
    days = Calendar().days(spark).collect()
    assert [day.date_key for day in days] == list(range(1, 1462))
    assert sum(day.is_weekend for day in days) == 417
    assert days[0][1:] == (
        date(2023, 1, 1),
        2023,
        1,
        1,
        "January",
        1,
        1,
        "Sunday",
        1,
        True,
    )


def test_wall_clock_seconds_ignore_daylight_saving(spark):
    timestamps = (datetime(2026, 3, 8, hour, 30) for hour in (1, 2, 3))
    expected = {ts: (ts - datetime.min).total_seconds() for ts in timestamps}
    assert_maps(spark, seconds_since_year_one, expected, "a timestamp_ntz")

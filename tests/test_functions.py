"""Tests for column expressions and sampling calendars."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, parse_json, timestamp_seconds

from evenkeel.calendars import (
    EPOCH_CONVERTER,
    REWARD_CALENDAR,
    STAKE_CALENDAR,
    Calendar,
)
from evenkeel.constants import GENESIS_TIME, FAR_FUTURE_EPOCH
from evenkeel.functions import dates, json_values, numbers, valuation
from tests.support.frames import DAY, frame, utc_timestamp, collect_sorted_rows


def evaluate(spark, *expressions):
    columns = (expression.alias(f"c{i}") for i, expression in enumerate(expressions))
    return collect_sorted_rows(spark.range(1).select(*columns))[0]


def read_field(spark, reader, literals):
    """Map each JSON literal to its value when read as field ``x``; ``absent`` omits the key."""
    records = [
        (text, "{}" if text == "absent" else f'{{"x": {text}}}') for text in literals
    ]
    df = frame(spark, "spelling string, record string", records)
    return dict(
        collect_sorted_rows(df.select("spelling", reader(parse_json("record"), "x")))
    )


def test_number_parses_decimals_and_defaults_only_for_missing_key(spark):
    expected = {
        "1.5": 1.5,
        '" -2e-1 "': -0.2,
        '"+.5"': 0.5,
        '"7."': 7.0,
        "1e3": 1e3,
        "absent": 9.0,
    }
    rejected = [
        "null",
        '""',
        '"NaN"',
        '"Infinity"',
        '"1d"',
        '"0x10"',
        '"1,5"',
        "true",
        "[1]",
    ]
    expected |= dict.fromkeys(rejected)
    assert (
        read_field(spark, lambda *args: json_values.number(*args, 9.0), expected)
        == expected
    )


def test_whole_number_accepts_only_int64_values(spark):
    expected = {"7": 7, '"-7"': -7, "7.0": 7, "9223372036854775807": 2**63 - 1}
    expected |= dict.fromkeys(
        ["1.5", '"1.5"', "9223372036854775808", "true", "null", "absent"]
    )
    assert read_field(spark, json_values.whole_number, expected) == expected


def test_epochs_are_uint64_and_default_to_far_future(spark):
    far_future = Decimal(FAR_FUTURE_EPOCH)
    expected = {
        '"0"': 0,
        "12": 12,
        f"{far_future}": far_future,
        f'"{far_future}"': far_future,
        "absent": far_future,
    }
    expected |= dict.fromkeys(
        [f"{far_future + 1}", "-1", '"1.5"', '""', '"soon"', "null"]
    )
    assert read_field(spark, json_values.epoch, expected) == expected


@pytest.mark.parametrize("reader", [json_values.whole_number, json_values.epoch])
def test_ids_and_epochs_accept_integers_in_decimal_or_scientific_notation(
    spark, reader
):
    expected = {
        "1e3": 1000,
        "1e7": 10**7,
        "5.0": 5,
        "5e0": 5,
        "1.25E2": 125,
        "50e-1": 5,
    }
    expected |= dict.fromkeys(["1e-30", "15e-1", "1e40", "1e999"])
    expected |= {f'"{literal}"': value for literal, value in expected.items()}
    assert read_field(spark, reader, expected) == expected


def test_string_accepts_only_json_strings(spark):
    expected = {'"k"': "k", '""': ""} | dict.fromkeys(
        ['{"a": 1}', "false", "7", "null", "absent"]
    )
    assert read_field(spark, json_values.string, expected) == expected


def test_boolean_accepts_only_json_booleans(spark):
    expected = {"true": True, "false": False, '"true"': None, "1": None, "absent": None}
    assert read_field(spark, json_values.boolean, expected) == expected


def test_is_object_rejects_stringified_objects(spark):
    expected = {"{}": True, '{"a": 1}': True, '"{}"': False, "[]": False, "null": False}
    assert read_field(spark, json_values.is_object, expected) == expected


def test_blank_values(spark):
    expected = dict.fromkeys(["absent", "null", '""', "false"], True)
    expected |= dict.fromkeys(['"false"', '" "', "true", '"high"'], False)
    assert read_field(spark, json_values.is_blank, expected) == expected


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    day = lit(DAY)
    assert evaluate(
        spark,
        dates.utc_date(lit(utc_timestamp("2025-02-13T00:00:00"))),
        dates.utc_date(lit(utc_timestamp("1969-12-31T23:59:59.5"))),
        dates.utc_midnight(day),
        *dates.unix_bounds(day),
        dates.format_iso_date(day),
        dates.parse_iso_date(lit("2025-02-13")),
    ) == (
        DAY,
        date(1969, 12, 31),
        utc_timestamp("2025-02-13"),
        1739404800,
        1739491200,
        "2025-02-13",
        DAY,
    )


def test_default_calendars():
    assert (REWARD_CALENDAR.size, REWARD_CALENDAR.dates[-1]) == (26, date(2025, 8, 7))
    assert (STAKE_CALENDAR.size, STAKE_CALENDAR.dates[-1]) == (27, date(2025, 2, 22))


def test_calendar_supports_inclusive_and_exclusive_end_dates(spark):
    end = date(2025, 2, 20)
    assert collect_sorted_rows(Calendar.through(DAY, end).frame(spark)) == [
        (0, DAY),
        (1, end),
    ]
    assert Calendar.before(DAY, end).dates == [DAY]
    assert Calendar.before(DAY, DAY).dates == Calendar.through(end, DAY).dates == []
    with pytest.raises(ValueError, match="step_days"):
        Calendar.through(DAY, end, step_days=0)


def test_epochs_are_floored_before_and_after_genesis(spark):
    timestamps = (
        timestamp_seconds(lit(GENESIS_TIME + offset)) for offset in (-1, 0, 383, 384)
    )
    assert evaluate(spark, *map(EPOCH_CONVERTER.epoch_of, timestamps)) == (-1, 0, 0, 1)
    assert EPOCH_CONVERTER.epoch_on(date(2024, 8, 24)) == 306337


def test_valuation_does_not_overflow(spark):
    price = lit(0.25)
    assert evaluate(
        spark,
        valuation.stake_value(lit(4_000_000_000), price),
        valuation.daily_emission(lit(2_000_000), price),
        valuation.daily_emission(lit(2**62), price),
    ) == (1.0, 3.6, 2.0**62 * 7200 / 1e9 * 0.25)


def test_log_buckets_are_monotonic(spark):
    ascending = [-1.7e308, -2.0, -1.0, -5e-324, 0.0, 5e-324, 1e-9, 1.0, 1.03, 1.7e308]
    buckets = evaluate(
        spark, *(numbers.log_bucket(lit(value), 32) for value in ascending)
    )
    assert list(buckets) == sorted(set(buckets))


def test_format_metric(spark):
    assert evaluate(
        spark,
        numbers.format_metric(lit(12345.678), 2),
        numbers.format_metric(lit(0.5), 4),
        numbers.format_metric(lit(None).cast("double"), 2),
    ) == ("12345.68", "0.5000", None)

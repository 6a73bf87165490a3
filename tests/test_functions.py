"""Boundary tests for column expressions. The malformed strings are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from snapweave.functions.bitmaps import BitmapLayout, longest_streak
from snapweave.functions.numbers import (
    ratio_zero_as_one,
    rounded_divide,
    integer_divide,
)
from snapweave.functions.text import (
    duration_seconds,
    parse_id,
    parse_timestamp,
    format_timestamp,
)
from snapweave.functions.tiers import Tiers, classify_tier
from snapweave.functions.times import epoch_micros, weekday_from_sunday
from tests.tables import make_df


def assert_expression_results(spark, schema: str, expression, cases: dict) -> None:
    inputs = [value if isinstance(value, tuple) else (value,) for value in cases]
    outputs = [
        row[0] for row in make_df(spark, schema, inputs).select(expression).collect()
    ]
    assert dict(zip(cases, outputs)) == cases


def test_tier_thresholds_are_exclusive(spark):
    tiers = Tiers({"mid": 10, "top": 20}, otherwise="low")
    cases = {20.1: "top", 20.0: "mid", 10.0: "low", -1.0: "low", None: None}
    assert_expression_results(spark, "x double", classify_tier("x", tiers), cases)
    assert tiers.labels == ("mid", "top", "low")


def test_rounded_divide_rounds_half_up_without_precision_loss(spark):
    cases = {
        (1005, 1000): 1.01,
        (-1005, 1000): -1.01,
        (1005, -1000): -1.01,
        (1, 201): 0.0,
        (1005 * 10**15 - 1, 10**18): 1.0,
        (1, 0): None,
        (None, 1): None,
    }
    assert_expression_results(
        spark, "a bigint, b bigint", rounded_divide("a", "b"), cases
    )


def test_integer_divide_and_ratio_edge_cases(spark):
    assert_expression_results(
        spark, "a int, b int", integer_divide("a", "b"), {(-7, 2): -3, (7, 0): None}
    )
    assert_expression_results(
        spark,
        "a int, b int",
        ratio_zero_as_one("a", "b"),
        {(21, 0): 21, (1, None): None},
    )


def test_parse_id_accepts_only_ascii_integers_in_bigint_range(spark):
    valid = {" 007 ": 7, "-9223372036854775808": -(2**63)}
    invalid = dict.fromkeys(
        ["9223372036854775808", "+1", "1.0", "1\n", "1 2", "١", "", None]
    )
    assert_expression_results(spark, "x string", parse_id("x"), valid | invalid)


def test_parse_timestamp_accepts_only_valid_datetimes(strained_spark):
    valid = {
        "2024-02-29T23:59:59.25 ": datetime(2024, 2, 29, 23, 59, 59, 250_000),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00",
        "0000-01-01 00:00:00",
    ]
    assert_expression_results(
        strained_spark, "x string", parse_timestamp("x"), valid | dict.fromkeys(invalid)
    )


def test_duration_parsing(spark):
    valid = {
        "34": 2040,
        "34:12": 2052,
        "34.000000:12": 2052,
        "0.5:0.25": Decimal("30.25"),
    }
    valid |= {f"1:{10**15}": 10**15 + 60, f"{10**20}": 60 * 10**20, "0" * 50 + "1": 60}
    invalid = dict.fromkeys(["", "DNP", "12:xx", "12:", ":12", "1:2:3", " 1", "-1"])
    assert_expression_results(spark, "x string", duration_seconds("x"), valid | invalid)


def test_duration_raises_on_decimal_overflow(spark):
    with pytest.raises(ArithmeticException):
        make_df(spark, "x string", [(f"1:{10**30}",)]).select(
            duration_seconds("x")
        ).collect()


def test_time_functions_ignore_session_timezone(strained_spark):
    dst_gap = datetime(2023, 3, 12, 2, 30)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    micros_cases = {
        t: (t - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for t in (dst_gap, pre_epoch)
    }
    assert_expression_results(
        strained_spark, "x timestamp_ntz", epoch_micros("x"), micros_cases
    )
    format_cases = {dst_gap: "2023-03-12 02:30:00.000000", None: None}
    assert_expression_results(
        strained_spark, "x timestamp_ntz", format_timestamp("x"), format_cases
    )


def test_weeks_start_on_sunday(spark):
    cases = {date(2023, 1, 1): 0, date(2023, 1, 7): 6}
    assert_expression_results(spark, "x date", weekday_from_sunday("x"), cases)


def test_bitmap_masks():
    assert BitmapLayout(32, 30).mask(1, 7) == 0xFE000000
    assert BitmapLayout(32, 30).mask(30, 30) == 0x4
    assert BitmapLayout(62, 62, recent_high=False).mask(1, 62) == 2**63 - 2
    with pytest.raises(ValueError):
        BitmapLayout(32, 30).mask(0, 7)
    with pytest.raises(ValueError):
        BitmapLayout(63, 63)


def test_longest_streak(spark):
    assert_expression_results(
        spark, "x bigint", longest_streak("x"), {0: 0, 0b1011101100: 3, 2**62 - 1: 62}
    )

"""Test money, calendar and CSV expressions against exact arithmetic and Python's CSV writer."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyhouse.functions import money
from tallyhouse.functions.calendar import (
    EMPTY_DATE_RANGE,
    DateRange,
    date_key,
    date_from_key,
    month_from_key,
)
from tallyhouse.functions.csv_text import split_record
from tallyhouse.operators.relational import constant_rows
from tests.support import settings


def test_equal_fractions_give_equal_ratios(spark):
    pairs = [
        {"a": a, "b": b}
        for a, b in [("0.1", "0.3"), ("1", "3"), ("0.0007", "0.0021"), ("-1.1", "-3.3")]
    ]
    ratios_df = constant_rows(
        spark, pairs, "a decimal(28,4), b decimal(28,4)"
    ).selectExpr(money.ratio("a", "b", 100))
    assert {row[0] for row in ratios_df.collect()} == {100 / 3}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_returns_null_for_zero_divisor_and_avoids_negative_zero(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        divided_by_zero, zero_ratio = (
            spark.range(1)
            .selectExpr(money.ratio("1", "0"), money.ratio("0", "-5"))
            .first()
        )
    assert divided_by_zero is None
    assert math.copysign(1, zero_ratio) == 1


def test_rounded_quotient_rounds_once_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [
        ("0.0049996", "1"),
        ("0.005", "1"),
        ("-0.005", "1"),
        ("1", "200.0001"),
        ("0", "3"),
    ]
    pairs += [
        (f"{rng.uniform(-1e9, 1e9):.7f}", f"{rng.uniform(0.01, 1e4):.4f}")
        for _ in range(300)
    ]
    df = constant_rows(
        spark, ({"a": a, "b": b} for a, b in pairs), "a decimal(30,7), b decimal(18,4)"
    )
    for a, b, actual in df.selectExpr(
        "a", "b", money.rounded_quotient("a", "b", 2)
    ).collect():
        exact = Fraction(a) / Fraction(b)
        assert actual == Decimal(math.floor(abs(exact) * 100 + Fraction(1, 2))).scaleb(
            -2
        ).copy_sign(a)


def test_exceeds_is_false_when_difference_equals_threshold(spark):
    ratios_df = spark.range(1, 300).selectExpr(
        f"{money.ratio('id + 15', '300', 100)} AS higher",
        f"{money.ratio('id', '300', 100)} AS lower",
    )
    assert ratios_df.where("higher - lower > 5").count() > 0
    assert ratios_df.where(money.exceeds("higher", "lower", 5)).count() == 0
    assert ratios_df.where(money.exceeds("higher", "lower", 4.999999)).count() == 299


def test_date_keys_round_trip(spark):
    dates_df = constant_rows(
        spark,
        [{"day": day} for day in ("0001-01-01", "2024-02-29", "9999-12-31")],
        "day date",
    )
    key = date_key("day")
    for day, decoded_day, month in dates_df.selectExpr(
        "day", date_from_key(key), month_from_key(key)
    ).collect():
        assert (decoded_day, month) == (day, day.isoformat()[:7])


@pytest.mark.parametrize(
    ("latest", "first", "last"),
    [
        (date(2025, 10, 14), date(2024, 10, 1), date(2025, 9, 30)),
        (date(2025, 10, 31), date(2024, 11, 1), date(2025, 10, 31)),
        (date(2024, 2, 28), date(2023, 2, 1), date(2024, 1, 31)),
        (date(2025, 2, 28), date(2024, 3, 1), date(2025, 2, 28)),
    ],
)
def test_default_period_ends_with_last_complete_month(latest, first, last):
    assert DateRange.twelve_complete_months(latest) == DateRange(first, last)


@hypothesis_settings(database=None, deadline=None)
@given(st.dates(date(1990, 1, 1), date(2110, 1, 1)))
def test_consecutive_years_are_contiguous(latest):
    period = DateRange.twelve_complete_months(latest)
    assert len(period.month_starts()) == len(period.prior_year().month_starts()) == 12
    assert period.prior_year().last + timedelta(days=1) == period.first
    assert (
        DateRange.trailing_year(latest, 1).last + timedelta(days=1)
        == DateRange.trailing_year(latest).first
    )


def test_ranges_without_anchor_date_are_empty():
    assert (
        DateRange.twelve_complete_months(None)
        == DateRange.trailing_days(90, None)
        == EMPTY_DATE_RANGE
    )
    assert EMPTY_DATE_RANGE.prior_year().is_empty
    assert EMPTY_DATE_RANGE.month_starts() == []


def test_trailing_range_is_clamped_to_min_date():
    assert DateRange.trailing_days(90, date(1, 1, 5)) == DateRange(
        date.min, date(1, 1, 5)
    )


def test_ranges_overlap_if_they_share_a_day():
    january = DateRange(date(1970, 1, 1), date(1970, 1, 31))
    assert january.overlaps(DateRange(date(1970, 1, 31), date(1970, 2, 5)))
    assert not january.overlaps(DateRange(date(1970, 2, 1), date(1970, 2, 5)))
    assert not january.overlaps(EMPTY_DATE_RANGE)


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('ab ,"\n\r\\é😀', k=rng.randint(0, 6)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(500)
    ]
    records.append(['"' * 50_000, "x," * 50_000])

    def serialize_record(fields: list[str]) -> dict:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return {"text": buffer.getvalue().removesuffix("\r\n")}

    parsed_df = constant_rows(
        spark, map(serialize_record, records), "text string"
    ).selectExpr(split_record("text"))
    assert [row[0] for row in parsed_df.collect()] == records


def test_split_record_returns_null_for_malformed_records(spark):
    # Synthetic malformed records.
    texts = [None, 'a,"open', 'a,b"c', '"a"b,c', "a,b\nc,d", "a,b\n", ' "a",b']
    parsed_df = constant_rows(
        spark, ({"text": text} for text in texts), "text string"
    ).selectExpr(split_record("text"))
    assert [row[0] for row in parsed_df.collect()] == [None] * len(texts)

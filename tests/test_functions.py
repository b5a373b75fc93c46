"""Test exact decimal arithmetic for money and timezone-independent date and time functions."""

import datetime as dt
import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketbook import CostPolicy, DateRange, Tariff
from basketbook.functions import chance, clock, money
from tests.support import at, parse_date, collect_rows, settings

CENTS = st.integers(-(10**13), 10**13)
# Generate operands whose quotient is on or very close to a half-cent rounding boundary.
NEAR_TIES = st.builds(
    lambda cents, divisor, offset: ((2 * cents + 1) * divisor + offset, 200 * divisor),
    st.integers(-(10**4), 10**4),
    st.integers(1, 10**9),
    st.integers(-1, 1),
)


def round_to_cents(quotient):
    cents = math.floor(abs(quotient) * 100 + Fraction(1, 2))
    return Decimal(cents if quotient >= 0 else -cents) / 100


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(CENTS, CENTS.filter(bool)) | NEAR_TIES, min_size=50, max_size=200
    )
)
@example(
    [(201, 200), (-201, 200), (87, 600), (4_999_999, 10**9), (10**18 - 1, 10**18 - 2)]
)
def test_ratio_and_percent_match_rounded_exact_fractions(spark, operands):
    amounts = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in operands]
    df = spark.createDataFrame(amounts, "a decimal(18,2), b decimal(18,2)")
    expected = [
        (round_to_cents(Fraction(a, b)), round_to_cents(Fraction(100 * a, b)))
        for a, b in operands
    ]
    assert (
        collect_rows(df.select(money.ratio("a", "b"), money.percent("a", "b")))
        == expected
    )


def test_ratio_is_null_for_null_operand_or_zero_divisor(spark):
    df = spark.createDataFrame([(1, 0), (None, 1), (1, None)], "a int, b int")
    assert collect_rows(df.select(money.ratio("a", "b"))) == [(None,)] * 3


def test_cents_round_trip_is_lossless(spark):
    amounts = [(Decimal(text),) for text in ("9999999999999999.99", "-0.01", "0.00")]
    df = spark.createDataFrame(amounts, "amount decimal(18,2)")
    assert (
        collect_rows(df.select(money.from_cents(money.to_cents("amount")))) == amounts
    )


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Santiago", "Europe/Berlin", "Asia/Kathmandu"]
)
def test_time_functions_ignore_session_timezone(spark, zone):
    times = [
        at("09-11 00:30:00.25"),
        at("03-27 02:30"),
        at("10-30 02:30"),
        dt.datetime(1969, 1, 5),
    ]
    time_col = F.col("time")
    date_col = clock.day("time")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.createDataFrame([(t,) for t in times], "time timestamp_ntz").select(
            clock.hour_start(clock.hour_number(time_col)),
            clock.seconds_between(clock.midnight(date_col), time_col),
            clock.week_start(date_col),
            clock.weekday_number(date_col),
        )
        assert collect_rows(df) == [
            (
                t.replace(minute=0, microsecond=0),
                t.hour * 3600 + t.minute * 60,
                t.date() - dt.timedelta(days=t.weekday()),
                t.isoweekday(),
            )
            for t in times
        ]


def test_poisson_draws_have_mean_and_variance_one(spark):
    draws = chance.poisson_from_uniform(chance.hash_uniform("id"))
    moments = spark.range(200_000).agg(F.mean(draws), F.variance(draws)).first()
    assert tuple(moments) == pytest.approx((1, 1), abs=0.02)


def test_invalid_policies_raise_value_error():
    with pytest.raises(ValueError, match="holds no date"):
        DateRange(parse_date("09-01"), parse_date("09-01"))
    with pytest.raises(ValueError, match="at least one delivery"):
        CostPolicy(bonus_deliveries=0)
    with pytest.raises(ValueError, match="1 to 12"):
        CostPolicy(by_month={13: Tariff()})

"""Tests for bonus effect estimation on synthetic courier data with a known true effect."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from basketbook.models.bonus_effect import (
    _estimate_bonus_increase_effects,
    bonus_effect_estimate,
    response,
)
from tests.support import at, parse_date, write_tables

# Fraction of couriers one delivery below the bonus threshold who make a fifth delivery, by month.
BONUS_RESPONSE_RATES = {7: 0.0, 8: 0.3, 9: 0.7}


def test_response_detects_only_bunching_despite_shared_account_outliers():
    workload = np.array([*range(16), 150, 10**9])
    day_counts = np.array(
        [0] + [1e6 * 4.5**n / math.factorial(n) for n in range(1, 16)] + [1e6, 30]
    )
    assert response(workload, day_counts, needed=5, bandwidth=5) == pytest.approx(
        (0, 0), abs=1e-3
    )
    day_counts[3:6] += [-1_000, -4_000, 5_000]
    assert response(workload, day_counts, needed=5, bandwidth=5) == pytest.approx(
        (5_000, 6_000)
    )


def test_increase_cost_includes_full_bonus_for_newly_qualifying_days(spark):
    monthly_df = spark.createDataFrame(
        [
            (parse_date("08-01"), 400, 100, 40, 4.0, 5.0, 1.0),
            (parse_date("09-01"), 500, 200, 90, 18.0, 22.0, 1.0),
        ],
        "month_start date, bonus long, courier_days long, bonus_days long,"
        "extra_bonus_days double, extra_deliveries double, standard_error double",
    )
    (increase,) = _estimate_bonus_increase_effects(monthly_df).collect()
    # August's rate explains 8 of the 18 extra days. The other 10 cost the full 500 each,
    # and the remaining 80 bonus days each cost the increase of 100.
    assert (increase.extra_bonus_days, increase.extra_deliveries, increase.cost) == (
        10,
        12,
        13_000,
    )


def test_recovers_simulated_effects_of_bonus_and_bonus_increase(spark, tmp_path):
    rng = np.random.default_rng(1)
    deliveries, injected_counts = [], Counter()
    for month, response_rate in BONUS_RESPONSE_RATES.items():
        for courier_id in range(6_000):
            workload = rng.poisson(rng.gamma(12, 0.38))
            if workload == 4 and rng.random() < response_rate:
                workload += 1
                injected_counts[month] += 1
            timestamp = at(f"0{month}-01 12:00") + dt.timedelta(days=courier_id % 28)
            deliveries += [(courier_id, timestamp)] * workload
    orders = list(enumerate(deliveries))
    tables = {
        "products": [(1, "hamper", Decimal(6_000))],
        "grocery_orders": [
            (order_id, timestamp, [1]) for order_id, (_, timestamp) in orders
        ],
        "user_actions": [
            (1, order_id, "create_order", t, t) for order_id, (_, t) in orders
        ],
        "courier_actions": [
            (c, order_id, "deliver_order", t, t) for order_id, (c, t) in orders
        ],
    }
    rows = bonus_effect_estimate(spark, write_tables(tmp_path, tables)).collect()
    estimates = {(row.effect, row.month_start.month): row for row in rows}

    true_effects = {
        ("bonus", month): injected_counts[month] for month in BONUS_RESPONSE_RATES
    }
    true_effects["rise", 9] = injected_counts[9] - injected_counts[8]
    assert estimates.keys() == true_effects.keys()
    for key, expected in true_effects.items():
        assert estimates[key].standard_error < 100
        assert (
            abs(estimates[key].extra_deliveries - expected)
            <= 3 * estimates[key].standard_error
        )
    assert estimates["bonus", 7].verdict == "did_not_cover_its_cost"
    assert estimates["bonus", 9].verdict == "covered_its_cost"
    assert estimates["bonus", 9].margin_per_delivery == 5_000 - 115 - 150
    increase = estimates["rise", 9]
    true_cost = 500 * increase.bonus_days - 400 * (
        increase.bonus_days - true_effects["rise", 9]
    )
    assert abs(increase.cost - true_cost) <= 400 * 3 * increase.standard_error


def test_returns_no_estimate_with_too_few_courier_days(
    spark, small_source, empty_source
):
    rows = bonus_effect_estimate(spark, small_source).collect()
    assert {row.month_start for row in rows} == {
        parse_date("08-01"),
        parse_date("09-01"),
    }
    assert {(row.extra_deliveries, row.verdict) for row in rows} == {(None, "unclear")}
    assert bonus_effect_estimate(spark, empty_source).isEmpty()

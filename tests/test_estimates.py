"""Test sketch- and sample-based estimates against exact results."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
import pytest

from basketbook.plain_sql import load_sql
from basketbook.plans import estimates
from basketbook.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    at,
    query,
    collect_rows,
    settings,
    write_tables,
)


@pytest.fixture(scope="module")
def crowd_source(tmp_path_factory):
    """Write a source whose user cardinality exceeds sketch capacity, forcing approximation."""
    actions = []
    for week in range(3):
        time = at("08-01 10:00") + dt.timedelta(weeks=week)
        users = [*range(week * 30_000, week * 30_000 + 50_000), *[7] * 600, *[8] * 400]
        actions += [(user, None, "look", time, time) for user in users]
    return write_tables(tmp_path_factory.mktemp("crowd"), {"user_actions": actions})


@pytest.fixture(params=["sample_source", "odd_source", "crowd_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def run_reference_query(source, query_name):
    return query(source, load_sql("basketbook.plans", query_name))[1]


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(0.03 * exact, 2)


def test_audience_estimates(spark, source):
    days = sorted(estimates.approx_unit_economics(spark, source).collect())
    exact_rows = run_reference_query(source, "exact_audiences")
    running_revenue = 0
    for day, (date, revenue, active_users, total_users) in zip(
        days, exact_rows, strict=True
    ):
        running_revenue += revenue
        assert day[:3] == (date, revenue, running_revenue)
        assert is_near(day.active_users, active_users) and is_near(
            day.total_users, total_users
        )
        arpu = active_users and (revenue / day.active_users).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert day.arpu == (arpu if active_users else None)


def test_overlap_estimates(spark, source):
    audiences = defaultdict(set)
    for user, week in run_reference_query(source, "weekly_audiences"):
        audiences[week].add(user)
    overlaps = sorted(estimates.approx_audience_overlap(spark, source).collect())
    assert [row[:2] for row in overlaps] == list(combinations(sorted(audiences), 2))
    for row in overlaps:
        earlier = audiences[row.earlier_week]
        later = audiences[row.later_week]
        assert is_near(row.earlier_users, len(earlier)) and is_near(
            row.later_users, len(later)
        )
        assert abs(row.shared_users - len(earlier & later)) <= 0.03 * len(
            earlier | later
        )


def test_quantile_estimates(spark, source):
    order_values = defaultdict(list)
    for week, revenue in run_reference_query(source, "weekly_order_values"):
        order_values[week].append(revenue)
        order_values[None].append(revenue)
    rows = estimates.approx_order_value_quantiles(spark, source).collect()
    assert {row.week_start: row.paid_orders for row in rows} == {
        week: len(amounts) for week, amounts in order_values.items()
    }
    for week, order_count, *quantiles in rows:
        for percentile, value in zip((25, 50, 90, 99), quantiles, strict=True):
            assert value in order_values[week]
            assert (
                100 * bisect_left(order_values[week], value)
                <= (percentile + 0.5) * order_count
            )
            assert (
                100 * bisect_right(order_values[week], value)
                >= (percentile - 0.5) * order_count
            )


def test_detects_heavy_hitters_in_high_cardinality_data(spark, crowd_source):
    job = estimates.approx_heavy_accounts
    assert assert_matches_sql(job(spark, crowd_source), job, crowd_source) == 1


def test_panel_samples_ten_percent_of_users_with_full_histories(spark, source, target):
    histories = run_reference_query(source, "user_histories")
    panel = collect_rows(estimates.user_panel_sample(spark, source, target))
    assert set(panel) <= set(histories)
    assert abs(len(panel) - len(histories) / 10) <= 1.2 * math.sqrt(len(histories))
    stored_df = StoredTable(spark, f"{target}/user_panel").read()
    assert stored_df.count() == sum(action_count for _, action_count, _, _ in panel)


def test_panel_membership_depends_only_on_user_id(spark, odd_source, crowd_source):
    members, users = [], []
    for path in (odd_source, crowd_source):
        members.append(
            {row.user_id for row in estimates.user_panel_sample(spark, path).collect()}
        )
        users.append({user for user, *_ in run_reference_query(path, "user_histories")})
    assert members[0] & users[1] == members[1] & users[0] != set()


def test_confidence_intervals_match_user_level_bootstrap(spark, source):
    buyers = defaultdict(list)
    for month, revenue, orders in run_reference_query(source, "monthly_user_spend"):
        buyers[month].append((revenue, orders))
    intervals = estimates.aov_confidence_intervals(spark, source).collect()
    assert sorted(row.month_start for row in intervals) == sorted(buyers)
    for row in intervals:
        revenue, orders = np.array(buyers[row.month_start]).T
        assert (row.paying_users, row.paid_orders) == (len(orders), orders.sum())
        assert row.aov == pytest.approx(revenue.sum() / orders.sum())
        assert row.aov_low <= row.aov_high
        if len(orders) >= 50:
            indices = np.random.default_rng(0).integers(
                len(orders), size=(5_000, len(orders))
            )
            bootstrap_aov = revenue[indices].sum(axis=1) / orders[indices].sum(axis=1)
            assert 0.005 <= (bootstrap_aov < row.aov_low).mean() <= 0.06
            assert 0.94 <= (bootstrap_aov < row.aov_high).mean() <= 0.995


def test_large_sample_confidence_interval_matches_normal_approximation(spark, tmp_path):
    time, buyers = at("08-01 10:00"), range(10_000)
    tables = {
        "products": [(1, "tea", Decimal(100))],
        "grocery_orders": [(user, time, [1] * (1 + 2 * (user % 2))) for user in buyers],
        "user_actions": [(user, user, "create_order", time, time) for user in buyers],
    }
    (row,) = estimates.aov_confidence_intervals(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert (row.aov_low, row.aov_high) == pytest.approx(
        (200 - 1.96, 200 + 1.96), abs=0.25
    )


def test_confidence_intervals_are_deterministic(spark, odd_source):
    first_run = estimates.aov_confidence_intervals(spark, odd_source).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        second_run = estimates.aov_confidence_intervals(spark, odd_source).collect()
    assert sorted(first_run) == sorted(second_run)

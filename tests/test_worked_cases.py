"""Test boundary cases against hand-calculated results, and check output sort order."""

import datetime as dt
from decimal import Decimal

import pytest

from basketbook.drilldowns import orders as drilldowns
from basketbook.plans import (
    audience,
    customers,
    finance,
    fulfilment,
    prices,
    profitability,
    quality,
    revenue,
)
from tests.small_shop import event
from tests.support import (
    at,
    parse_table,
    parse_date,
    collect_rows,
    settings,
    write_tables,
)

# Prices include a VAT amount of 10 for bread and 100 for coffee.
BREAD, COFFEE, UNPRICED = 1, 2, 3
PRODUCTS = [
    (BREAD, "bread", Decimal(110)),
    (COFFEE, "coffee", Decimal(600)),
    (UNPRICED, "gift", None),
]


@pytest.fixture
def shop(tmp_path):
    """Return a writer for (user, time, basket) orders with IDs from 1, plus extra rows by table."""

    def write_source(orders, **extra_rows):
        numbered = list(enumerate(orders, start=1))
        tables = {
            "products": PRODUCTS,
            "reduced_vat_names": [("bread",)],
            "grocery_orders": [
                (n, time and at(time), basket) for n, (_, time, basket) in numbered
            ],
            "user_actions": [
                event(u, n, "create_order", t) for n, (u, t, _) in numbered if u
            ],
        }
        return write_tables(
            tmp_path,
            tables | {t: tables.get(t, []) + extra_rows[t] for t in extra_rows},
        )

    return write_source


def delivered(courier_id, time, *order_ids):
    return [
        event(courier_id, order_id, "deliver_order", time, "10-01 00:00")
        for order_id in order_ids
    ]


def cancelled(user_id, time, order_id):
    return [event(user_id, order_id, "cancel_order", time)]


@pytest.fixture
def margins_source(shop):
    """Write six bonus-eligible paid September deliveries (null courier) and four ineligible ones."""
    baskets = [[COFFEE]] * 7 + [[UNPRICED]]
    return shop(
        [
            *((1, "08-31 23:00", basket) for basket in baskets),
            (1, "09-01 00:00", [BREAD, BREAD]),
        ],
        user_actions=cancelled(1, "08-31 23:05", 7),
        courier_actions=delivered(None, "09-01 00:10", 1, 2, 3, 4, 4, 7, 8)
        + delivered(5, "08-31 23:30", 5, 5, 5, 5, 7)
        + delivered(5, None, 6),
    )


def test_order_margin(spark, margins_source):
    assert sorted(
        collect_rows(finance.order_margin(spark, margins_source))
    ) == parse_table(
        """
        1 | 08-31 | 600 | 100 | 140 | 150 |  83.33 |  126.67
        2 | 08-31 | 600 | 100 | 140 | 150 |  83.33 |  126.67
        3 | 08-31 | 600 | 100 | 140 | 150 |  83.33 |  126.67
        4 | 08-31 | 600 | 100 | 140 | 300 | 166.66 | -106.66
        5 | 08-31 | 600 | 100 | 140 | 600 |   0    | -240
        6 | 08-31 | 600 | 100 | 140 |   0 |   0    |  360
        9 | 09-01 | 220 |  20 | 115 |   0 |   0    |   85
    """
    )


def test_minimum_order_value_is_inclusive(spark, margins_source):
    scenarios_df = profitability.minimum_order_scenarios(
        spark, margins_source, (220, 600, 601)
    )
    assert sorted(collect_rows(scenarios_df)) == parse_table("""
        08-01 | 220 | 6 | 0 |    0 |    0
        08-01 | 600 | 6 | 0 |    0 |    0
        08-01 | 601 | 6 | 6 | 3600 | -393.35
        09-01 | 220 | 1 | 0 |    0 |    0
        09-01 | 600 | 1 | 1 |  220 |  -85
        09-01 | 601 | 1 | 1 |  220 |  -85
    """)


def test_profit_bridge(spark, shop):
    source = shop(
        [(1, "08-31 10:00", [COFFEE])] * 2 + [(1, "09-01 10:00", [COFFEE, BREAD])] * 3,
        courier_actions=delivered(1, "08-31 11:00", 1, 2)
        + delivered(1, "09-01 11:00", 3, 4),
    )
    assert collect_rows(profitability.profit_bridge(spark, source)) == parse_table("""
        09-01 | -148845 | -29265 | 210 | 330 | -30 | 75 | 150 | -30000
    """)


def test_cohort_contribution_counts_users_who_never_paid(spark, shop):
    source = shop(
        [
            (2, "08-22 00:00", [COFFEE]),
            (1, "08-28 23:59", [COFFEE]),
            (1, "08-29 00:00", [BREAD]),
            (3, "09-05 10:00", [COFFEE]),
        ],
        user_actions=cancelled(2, "08-22 00:05", 1),
    )
    assert sorted(
        collect_rows(profitability.cohort_contribution(spark, source))
    ) == parse_table(
        """
        08-22 | 0 | 2 | 360 | 360 | 180
        08-22 | 1 | 2 | -40 | 320 | 160
        08-22 | 2 | 2 |   0 | 320 | 160
        09-05 | 0 | 1 | 385 | 385 | 385
    """
    )


def test_open_orders_at_hour_boundaries(spark, shop):
    far_future = dt.datetime(9999, 12, 31, 22)
    source = shop(
        [
            (1, f"08-01 {time}", [BREAD])
            for time in ("10:00", "10:30", "10:45", "11:00", "12:00")
        ],
        grocery_orders=[(9, far_future, [BREAD])],
        user_actions=cancelled(1, "08-01 13:00", 2),
        courier_actions=delivered(1, "08-01 10:30", 1)
        + delivered(1, "08-01 11:00", 1, 3, 4)
        + [(1, 9, "deliver_order", far_future.replace(minute=20), at("10-01 00:00"))],
    )
    assert sorted(collect_rows(fulfilment.open_orders_by_hour(spark, source))) == [
        (at("08-01 10:00"), 3, 2, at("08-01 10:45")),
        (at("08-01 11:00"), 1, 1, at("08-01 11:00")),
        (at("08-01 12:00"), 1, 1, at("08-01 12:00")),
        (far_future, 1, 1, far_future),
    ]


def test_rolling_windows_span_exactly_7_and_28_days(spark, shop):
    source = shop(
        [
            (1, "08-01 00:00", [COFFEE]),
            (1, "08-07 23:59", [BREAD]),
            (2, "08-08 00:00", [COFFEE]),
            (3, "08-29 00:00", [UNPRICED]),
        ],
        user_actions=cancelled(2, "08-08 00:05", 3),
    )
    assert sorted(collect_rows(audience.rolling_unit_economics(spark, source)))[
        2:
    ] == parse_table(
        """
        08-07 |  7 |  710 | 1 | 1 | 2 | 710    |  710 |  355
        08-07 | 28 |  710 | 1 | 1 | 2 | 710    |  710 |  355
        08-08 |  7 |  110 | 2 | 1 | 1 |  55    |  110 |  110
        08-08 | 28 |  710 | 2 | 1 | 2 | 355    |  710 |  355
        08-29 |  7 | null | 1 | 1 | 1 | null   | null | null
        08-29 | 28 |  110 | 3 | 2 | 2 |  36.67 |   55 |   55
    """
    )


def test_row_loaded_at_midnight_is_included_in_daily_close(spark, shop):
    source = shop(
        [
            (None, "08-01 23:00", [COFFEE]),
            (None, "08-01 23:00", [BREAD]),
            (1, "08-01 10:00", [COFFEE, COFFEE]),
            (1, "08-01 10:00", [BREAD]),
        ],
        user_actions=[
            event(1, 1, "create_order", "08-01 23:00", loaded="08-02 00:00:00"),
            event(1, 2, "create_order", "08-01 23:00", loaded="08-02 00:00:01"),
            *cancelled(1, "08-02 09:00", 3),
            *cancelled(1, "08-01 11:00", 4),
        ],
    )
    assert collect_rows(revenue.revenue_restatements(spark, source)) == parse_table("""
        08-01 | 1800 | 710 | 110 | 1200 | 2
    """)


def test_price_change_effective_time_is_inclusive(spark, shop):
    source = shop(
        [
            (1, "08-01 10:00", [BREAD, 9]),
            (1, "08-02 10:00", [BREAD, BREAD, 9]),
            (1, "08-03 00:00", [BREAD, COFFEE]),
        ],
        product_changes=[
            (1, BREAD, "delete", None, None, at("08-03 00:00")),
            (2, BREAD, "upsert", "bread", Decimal(140), at("08-02 10:00")),
            (3, BREAD, "upsert", "bread", Decimal(130), at("08-02 10:00")),
            (4, 9, "upsert", "gum", Decimal(7), at("08-02 00:00")),
        ],
    )
    assert sorted(
        collect_rows(prices.revenue_at_historic_prices(spark, source))
    ) == parse_table(
        """
        08-01 | 110 | 110 |   7
        08-02 | 220 | 267 |   7
        08-03 | 710 | 600 | 600
    """
    )


def test_double_submission_two_minute_window_is_inclusive(spark, shop):
    basket = [BREAD, COFFEE, None]
    source = shop(
        [
            (1, "08-01 10:00:00", basket),
            (1, "08-01 10:02:00", basket[::-1]),
            (1, "08-01 10:04:00.5", basket),
            (1, "08-01 10:04:00.5", basket),
            (1, "08-01 10:04:02", [BREAD, *basket]),
            (2, "08-01 10:04:03", basket),
        ],
        user_actions=cancelled(9, "08-01 10:30", 4),
    )
    actual = sorted(collect_rows(quality.double_submitted_orders(spark, source)))
    assert actual == [(2, 1, 1, 120, True), (4, 1, 3, 0, False)]


def test_tied_metrics_get_equal_rfm_scores(spark, shop):
    sales = [(1, 1, BREAD), (2, 1, BREAD), (3, 3, COFFEE), (4, 2, BREAD), (4, 5, BREAD)]
    sales.append((5, 9, UNPRICED))
    source = shop([(user, f"08-0{day} 10:00", [item]) for user, day, item in sales])
    assert sorted(
        collect_rows(customers.user_rfm_scores(spark, source))
    ) == parse_table(
        """
        1 | 4 | 1 | 110 | 1 | 1 | 1
        2 | 4 | 1 | 110 | 1 | 1 | 1
        3 | 2 | 1 | 600 | 3 | 1 | 4
        4 | 0 | 2 | 220 | 4 | 4 | 3
    """
    )


def test_censored_users_are_at_risk_through_their_last_day(spark, shop):
    sales = [(1, 1), (1, 1), (2, 1), (2, 3), (2, 5), (3, 3), (4, 1)]
    source = shop([(user, f"08-0{day} 10:00", [BREAD]) for user, day in sales])
    expected_curve = [(0, 4, 1, 0, 0.75), (2, 3, 1, 1, 0.5), (4, 1, 0, 1, 0.5)]
    actual = sorted(collect_rows(customers.second_order_survival(spark, source)))
    assert actual == [pytest.approx(row) for row in expected_curve]


def test_drilldowns_return_rows_in_expected_sort_order(spark, shop):
    source = shop(
        [
            (None, None, [BREAD]),
            (1, "08-07 09:00", [COFFEE]),
            (1, "08-08 23:00", [BREAD]),
            (1, "08-01 10:00", [BREAD]),
            (1, "08-08 09:00", [7]),
            (1, "08-02 00:00", [5]),
        ],
        products=[(7, "tea", Decimal(220)), (5, "wine", Decimal(900))],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        dates = [
            row.date for row in drilldowns.daily_order_counts(spark, source).collect()
        ]
        weekday_hours = [
            row[:2] for row in drilldowns.weekly_order_rhythm(spark, source).collect()
        ]
        product_ids = [
            row.product_id for row in drilldowns.best_sellers(spark, source).collect()
        ]
    assert dates == [
        parse_date("08-01"),
        parse_date("08-02"),
        parse_date("08-07"),
        parse_date("08-08"),
        None,
    ]
    assert weekday_hours == [(1, 9), (1, 10), (1, 23), (2, 0), (7, 9)]
    assert product_ids == [5, COFFEE, BREAD, 7, UNPRICED]

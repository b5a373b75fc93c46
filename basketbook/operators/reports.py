"""Dashboard reports computed from shared intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.functions.clock import weekday_name, weekday_number
from basketbook.functions.columns import known
from basketbook.functions.money import percent, ratio, total
from basketbook.operators import costs as costing
from basketbook.operators.audience import (
    compute_audience_measures,
    compute_daily_growth,
    flag_new_users,
    with_unit_ratios,
)
from basketbook.operators.baskets import filter_assembled_orders, daily_revenue
from basketbook.operators.series import (
    collapse_long_tail,
    running_sum,
    with_series_growth,
    with_share_of_total,
)
from basketbook.policy import CostPolicy, DateRange, TailPolicy

_RATIOS = ("arpu", "arppu", "aov")


def revenue_dynamics(order_facts: DataFrame) -> DataFrame:
    """Compute revenue by creation date, its running total and growth over the prior sales day."""
    return with_series_growth(daily_revenue(order_facts), "revenue")


def daily_unit_economics(audience: DataFrame) -> DataFrame:
    """Compute ARPU, ARPPU and AOV by user action date."""
    return with_unit_ratios(compute_audience_measures(audience, "date")).select(
        "date", *_RATIOS
    )


def weekday_unit_economics(audience: DataFrame, period: DateRange) -> DataFrame:
    """Compute ARPU, ARPPU and AOV by weekday, counting each user once per weekday."""
    weekday_columns = {
        "weekday": weekday_name("date"),
        "weekday_number": weekday_number("date"),
    }
    # Map each date to the period's first week so weekday names are computed for only seven rows.
    start = F.lit(period.start)
    normalized = audience.filter(period.holds(F.col("date"))).withColumn(
        "date", F.date_add(start, F.datediff("date", start) % 7)
    )
    measures = compute_audience_measures(normalized, "date").withColumns(
        weekday_columns
    )
    return with_unit_ratios(measures).select(*weekday_columns, *_RATIOS)


def running_unit_economics(user_days: DataFrame) -> DataFrame:
    """Compute cumulative ARPU, ARPPU and AOV over active dates with a first-time payer.

    Other dates are filtered out first, so the running totals exclude their revenue and users.
    """
    return _compute_running_ratios(
        compute_daily_growth(user_days).filter("in_ledger AND has_first_payer")
    )


def running_unit_economics_all_days(user_days: DataFrame) -> DataFrame:
    """Compute cumulative ARPU, ARPPU and AOV for all active dates, treating null measures as 0."""
    return _compute_running_ratios(compute_daily_growth(user_days).fillna(0))


def new_user_revenue_share(
    order_facts: DataFrame, first_seen: DataFrame, user_days: DataFrame | None = None
) -> DataFrame:
    """Split daily revenue between users first seen that day and all other users.

    On a day without new-user revenue, that amount and both shares are null. Pass a materialized
    `user_days` to avoid re-aggregating by user; `order_facts` may then be the output of
    `aggregate_order_facts_by_day`.
    """
    revenue = F.col("revenue")
    new_revenue = F.col("new_users_revenue")
    assembled = filter_assembled_orders(order_facts)
    if user_days is None:
        user_revenue = assembled.groupBy("user_id", "date").agg(
            total(revenue).alias("revenue")
        )
    else:
        # Union the order dates to retain days on which no sold product has a price.
        user_revenue = user_days.filter(known("revenue")).unionByName(
            assembled.select("date"), allowMissingColumns=True
        )
    daily_totals = (
        flag_new_users(user_revenue, first_seen)
        .groupBy("date")
        .agg(
            total(revenue).alias("revenue"),
            total(F.when(F.col("is_new"), revenue)).alias("new_users_revenue"),
        )
    )
    return daily_totals.withColumns(
        {
            "new_users_revenue_share": percent(new_revenue, revenue),
            "old_users_revenue_share": percent(revenue - new_revenue, revenue),
        }
    )


def product_revenue_mix(product_revenue: DataFrame, tail: TailPolicy) -> DataFrame:
    """Compute revenue and revenue share by product name, collapsing the long tail into one row."""
    collapsed = collapse_long_tail(
        with_share_of_total(product_revenue, "revenue"), "name", "revenue", tail
    )
    return collapsed.withColumnsRenamed(
        {"name": "product_name", "share": "share_in_revenue"}
    )


def gross_profit_statement(
    daily_sales: DataFrame, daily_deliveries: DataFrame, costs: CostPolicy
) -> DataFrame:
    """Build the profit statement for dates with both sales and deliveries.

    Revenue and VAT accumulate over all sales days, but costs and profit only over the reported
    dates. The totals therefore stop reconciling after a sales day without a delivery.
    """
    cumulative_sales = costing.with_running_totals(daily_sales, "revenue", "tax")
    return costing.compute_profit_and_margin(
        cumulative_sales.join(daily_deliveries, "date"), costs
    )


def gross_profit_all_days(
    daily_sales: DataFrame, daily_deliveries: DataFrame, costs: CostPolicy
) -> DataFrame:
    """Build the profit statement for all dates with sales or deliveries, so totals reconcile."""
    daily_totals = costing.trading_days(daily_sales, daily_deliveries)
    return costing.compute_profit_and_margin(
        costing.with_running_totals(daily_totals, "revenue", "tax"), costs
    )


def _compute_running_ratios(daily_growth: DataFrame) -> DataFrame:
    running_revenue = running_sum("revenue")
    return daily_growth.select(
        "date",
        ratio(running_revenue, running_sum("new_users")).alias("running_arpu"),
        ratio(running_revenue, running_sum("new_paying_users")).alias("running_arppu"),
        ratio(running_revenue, running_sum("paid_orders")).alias("running_aov"),
    )

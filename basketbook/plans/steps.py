"""Jobs that expose the dashboard's intermediate tables, for tracing how a metric is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.operators import audience, baskets, payments, reports, series
from basketbook.operators import costs as costing
from basketbook.policy import CostPolicy, TailPolicy, TaxPolicy


def paid_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the IDs of paid orders, defined as orders with exactly one user action."""
    return BusinessDataset(spark, source).paid_orders.select("order_id")


def uncancelled_actions(spark: SparkSession, source: str) -> DataFrame:
    """Return user actions for orders that were not cancelled."""
    return payments.filter_uncancelled_actions(
        BusinessDataset(spark, source).user_actions
    )


def order_items(
    spark: SparkSession, source: str, keep_unknown: bool = False
) -> DataFrame:
    """Return one priced row per unit ordered; `keep_unknown` keeps units not in the catalogue."""
    business = BusinessDataset(spark, source)
    join_type = "left" if keep_unknown else "inner"
    items = baskets.build_order_items(business.orders, business.products, join_type)
    return items.select("order_id", "creation_time", "product_id", "name", "price")


def order_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue per non-empty order; revenue is null if none of its items has a price."""
    non_empty_orders = BusinessDataset(spark, source).order_values.filter(
        F.col("units") > 0
    )
    return non_empty_orders.select("order_id", "revenue")


def daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute paid revenue by order creation date."""
    return baskets.daily_revenue(BusinessDataset(spark, source).book)


def paid_order_growth(spark: SparkSession, source: str) -> DataFrame:
    """Count daily paid orders, with a running total and growth over the previous date with any."""
    daily_orders = (
        BusinessDataset(spark, source)
        .paid_orders.groupBy("date")
        .agg(F.count("*").alias("orders"))
    )
    return series.with_series_growth(daily_orders, "orders")


def daily_audience_measures(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily paid revenue, active users, paying users and paid orders."""
    return audience.compute_audience_measures(
        BusinessDataset(spark, source).audience, "date"
    )


def daily_unit_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily ARPU, ARPPU and AOV along with their underlying measures."""
    return audience.with_unit_ratios(daily_audience_measures(spark, source))


def user_first_seen(spark: SparkSession, source: str) -> DataFrame:
    """Return the date of each user's first action of any type."""
    return BusinessDataset(spark, source).first_seen.withColumnRenamed(
        "first_date", "date"
    )


def daily_new_users(spark: SparkSession, source: str) -> DataFrame:
    """Count new users per active date, with 0 for dates that have none."""
    business = BusinessDataset(spark, source)
    new_users = audience.count_daily_new_users(business.first_seen)
    return (
        audience.get_active_dates(business.user_actions)
        .join(new_users, "date", "left")
        .fillna(0)
    )


def daily_new_paying_users(spark: SparkSession, source: str) -> DataFrame:
    """Count users by the date of their first uncancelled order, omitting dates that have none."""
    return audience.count_daily_new_paying_users(
        BusinessDataset(spark, source).user_actions
    )


def first_action_payers(spark: SparkSession, source: str) -> DataFrame:
    """Count new users whose first action was a paid order, for every active date."""
    actions = BusinessDataset(spark, source).user_actions
    payers = audience.count_daily_first_actions(actions).drop("new_users")
    return audience.get_active_dates(actions).join(payers, "date", "left").fillna(0)


def new_user_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return paid orders with revenue, flagging those placed on the user's first-seen date."""
    business = BusinessDataset(spark, source)
    flagged_orders = audience.flag_new_users(
        baskets.filter_assembled_orders(business.book), business.first_seen
    )
    return flagged_orders.select("date", "user_id", "order_id", "revenue", "is_new")


def product_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Compute paid revenue per product name."""
    business = BusinessDataset(spark, source)
    return baskets.compute_product_revenue(business.paid_baskets, business.products)


def product_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product name's rounded percentage of total paid revenue."""
    return series.with_share_of_total(product_revenue(spark, source), "revenue")


def folded_product_shares(
    spark: SparkSession, source: str, tail: TailPolicy = TailPolicy()
) -> DataFrame:
    """Return product revenue shares with long-tail products grouped under one label."""
    return series.collapse_long_tail(
        product_shares(spark, source), "name", "revenue", tail
    )


def item_vat(
    spark: SparkSession, source: str, tax: TaxPolicy = TaxPolicy()
) -> DataFrame:
    """Return each paid unit with the VAT included in its price."""
    business = BusinessDataset(spark, source, tax)
    items = baskets.build_order_items(business.paid_baskets, business.taxed_products)
    return items.select("order_id", "product_id", "name", "price", "tax")


def order_tax(
    spark: SparkSession, source: str, tax: TaxPolicy = TaxPolicy()
) -> DataFrame:
    """Return revenue and VAT per paid order."""
    assembled_orders = baskets.filter_assembled_orders(
        BusinessDataset(spark, source, tax).taxed_book
    )
    return assembled_orders.select("order_id", "revenue", "tax")


def daily_sales(
    spark: SparkSession, source: str, tax: TaxPolicy = TaxPolicy()
) -> DataFrame:
    """Compute revenue, VAT and order count by payment date, with running revenue and VAT totals."""
    daily_totals = costing.compute_daily_sales(
        BusinessDataset(spark, source, tax).taxed_book
    )
    return costing.with_running_totals(daily_totals, "revenue", "tax")


def assembly_cost(
    spark: SparkSession, source: str, costs: CostPolicy = CostPolicy()
) -> DataFrame:
    """Compute the daily assembly cost of paid orders."""
    return operating_costs(spark, source, costs).select(
        "date", "paid_orders", "assembly_cost"
    )


def operating_costs(
    spark: SparkSession, source: str, costs: CostPolicy = CostPolicy()
) -> DataFrame:
    """Compute fixed cost, assembly cost and their total for each date with sales."""
    daily_totals = costing.compute_daily_sales(
        BusinessDataset(spark, source).book
    ).drop("revenue")
    return costing.with_operating_costs(daily_totals, costs)


def paid_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Return deliveries of paid orders with their delivery dates."""
    return BusinessDataset(spark, source).deliveries


def delivery_pay(
    spark: SparkSession, source: str, costs: CostPolicy = CostPolicy()
) -> DataFrame:
    """Compute daily courier pay for deliveries."""
    return courier_costs(spark, source, costs).select("date", "delivery_pay")


def courier_bonus(
    spark: SparkSession, source: str, costs: CostPolicy = CostPolicy()
) -> DataFrame:
    """Compute total bonuses for each date on which at least one courier earned a bonus."""
    daily_costs = courier_costs(spark, source, costs)
    return daily_costs.filter(F.col("bonus_couriers") > 0).select("date", "bonus")


def courier_costs(
    spark: SparkSession, source: str, costs: CostPolicy = CostPolicy()
) -> DataFrame:
    """Compute courier pay, bonuses and their total for each date with deliveries."""
    daily_deliveries = costing.count_daily_deliveries(
        BusinessDataset(spark, source).courier_days, costs
    )
    return costing.with_courier_costs(daily_deliveries, costs)


def profit_and_margin(
    spark: SparkSession,
    source: str,
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Build the profit statement without publishing, for what-if analysis of rates and tariffs."""
    business = BusinessDataset(spark, source, tax)
    daily_totals = costing.compute_daily_sales(business.taxed_book)
    daily_deliveries = costing.count_daily_deliveries(business.courier_days, costs)
    return reports.gross_profit_statement(daily_totals, daily_deliveries, costs)

"""Drill-down queries on the courier action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.actions import is_delivery
from basketbook.functions.clock import day
from basketbook.functions.columns import known
from basketbook.functions.money import ratio
from basketbook.operators.audience import with_action_sequence
from basketbook.operators.costs import get_first_deliveries
from basketbook.operators.ordered import with_row_number
from basketbook.operators.payments import cancelled_orders, flag_paid
from basketbook.operators.series import chronological_window
from basketbook.policy import REPORTING_WEEKS, CostPolicy, DateRange


def deliveries_in_period(
    spark: SparkSession, source: str, period: DateRange = REPORTING_WEEKS
) -> DataFrame:
    """Return deliveries within `period`, regardless of the order's payment status."""
    return BusinessDataset(spark, source).courier_actions.filter(
        is_delivery() & period.holds(day("time"))
    )


def order_delivery_times(spark: SparkSession, source: str) -> DataFrame:
    """Return each order with its first delivery time, which is null if never delivered."""
    dataset = BusinessDataset(spark, source)
    first_deliveries = get_first_deliveries(dataset.courier_actions)
    return dataset.orders.drop("product_ids").join(first_deliveries, "order_id", "left")


def cancelled_but_delivered(spark: SparkSession, source: str) -> DataFrame:
    """Return orders in the orders table that were both cancelled and delivered."""
    cancelled = cancelled_orders(BusinessDataset(spark, source).user_actions)
    delivered = order_delivery_times(spark, source).filter(known("delivered_at"))
    return delivered.join(cancelled, "order_id")


def orders_delivered_twice(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with multiple delivery rows, each of which would count toward courier pay."""
    return (
        BusinessDataset(spark, source)
        .courier_actions.filter(is_delivery() & known("order_id"))
        .groupBy("order_id")
        .agg(F.count("*").alias("deliveries"))
        .filter(F.col("deliveries") > 1)
    )


def courier_actions_with_payment(spark: SparkSession, source: str) -> DataFrame:
    """Return all courier actions with a flag for whether the order is paid."""
    dataset = BusinessDataset(spark, source)
    return flag_paid(dataset.courier_actions, dataset.user_actions)


def courier_start_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the date of each courier's first action."""
    by_courier = BusinessDataset(spark, source).courier_actions.groupBy("courier_id")
    return by_courier.agg(day(F.min("time")).alias("first_date"))


def daily_active_couriers(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact distinct count of active couriers per day."""
    by_date = BusinessDataset(spark, source).courier_actions.groupBy(
        day("time").alias("date")
    )
    return by_date.agg(F.count_distinct("courier_id").alias("couriers"))


def courier_daily_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Count payable deliveries per courier and date."""
    return BusinessDataset(spark, source).courier_days


def bonus_courier_days(
    spark: SparkSession, source: str, costs: CostPolicy = CostPolicy()
) -> DataFrame:
    """Return courier-days that meet the delivery threshold for a bonus."""
    return BusinessDataset(spark, source).courier_days.filter(costs.earns_bonus())


def courier_workloads(spark: SparkSession, source: str) -> DataFrame:
    """Count courier-days by number of payable deliveries."""
    by_delivery_count = BusinessDataset(spark, source).courier_days.groupBy(
        "deliveries"
    )
    return by_delivery_count.agg(F.count("*").alias("courier_days"))


def courier_productivity(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily mean payable deliveries per delivering courier, as an exact decimal."""
    by_date = BusinessDataset(spark, source).courier_days.groupBy("date")
    return by_date.agg(
        ratio(F.sum("deliveries"), F.count("*")).alias("deliveries_per_courier")
    )


def daily_delivery_change(spark: SparkSession, source: str) -> DataFrame:
    """Return daily payable delivery counts with the previous delivery day's count."""
    daily_counts = (
        BusinessDataset(spark, source)
        .deliveries.groupBy("date")
        .agg(F.count("*").alias("deliveries"))
    )
    return daily_counts.withColumn(
        "previous_deliveries", F.lag("deliveries").over(chronological_window())
    )


def courier_action_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Number each courier's actions chronologically and add the time since the previous one."""
    return with_action_sequence(
        BusinessDataset(spark, source).courier_actions.drop("loaded_at"), "courier_id"
    )


def delivery_runs(spark: SparkSession, source: str) -> DataFrame:
    """Number deliveries per courier and date; `paid_number` is null for unpaid orders."""
    dataset = BusinessDataset(spark, source)
    deliveries = dataset.courier_actions.filter(is_delivery() & known("time")).select(
        "courier_id", day("time").alias("date"), "order_id", "time"
    )
    order_by = [F.asc("time"), F.asc_nulls_last("order_id")]
    numbered = with_row_number(
        deliveries, "delivery_number", order_by, ["courier_id", "date"]
    )
    flagged = flag_paid(numbered, dataset.user_actions)
    paid_number = F.when(F.col("is_paid"), F.col("delivery_number"))
    return flagged.withColumn("paid_number", paid_number).drop("is_paid")

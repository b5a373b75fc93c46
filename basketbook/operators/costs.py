"""Daily operating and courier costs, gross profit and order margins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.functions.actions import is_delivery
from basketbook.functions.clock import day
from basketbook.functions.columns import known
from basketbook.functions.money import to_money, percent, ratio, total
from basketbook.operators.baskets import filter_assembled_orders, sales
from basketbook.operators.joins import lookup, lookup_group
from basketbook.operators.series import running_sum
from basketbook.policy import CostPolicy


def compute_daily_sales(order_facts: DataFrame) -> DataFrame:
    """Aggregate `revenue`, `tax` (if present) and assembled `paid_orders` by payment `date`.

    Accepts either one row per order or the output of `aggregate_order_facts_by_day`.
    """
    amount_sums = [
        total(name).alias(name)
        for name in ("revenue", "tax")
        if name in order_facts.columns
    ]
    order_count = (
        F.sum("order_count") if "order_count" in order_facts.columns else F.count("*")
    )
    dated_orders = filter_assembled_orders(order_facts).filter(known("date"))
    return dated_orders.groupBy("date").agg(
        *amount_sums, order_count.alias("paid_orders")
    )


def get_first_deliveries(courier_actions: DataFrame) -> DataFrame:
    """Return the earliest delivery time of each order, paid or not, as `delivered_at`."""
    deliveries = courier_actions.filter(is_delivery() & known("order_id", "time"))
    return deliveries.groupBy("order_id").agg(F.min("time").alias("delivered_at"))


def get_dated_deliveries(courier_actions: DataFrame) -> DataFrame:
    """Return `courier_id`, `order_id` and `date` of timestamped deliveries, keeping duplicates."""
    return courier_actions.filter(is_delivery() & known("time")).select(
        "courier_id", "order_id", day("time").alias("date")
    )


def get_paid_deliveries(
    courier_actions: DataFrame, paid_orders: DataFrame
) -> DataFrame:
    """Return the rows of `get_dated_deliveries` whose order is in `paid_orders`."""
    deliveries = get_dated_deliveries(courier_actions)
    return lookup(deliveries, paid_orders.select("order_id"), "order_id", "left_semi")


def courier_days(courier_actions: DataFrame, paid_orders: DataFrame) -> DataFrame:
    """Count `deliveries` of paid orders per `courier_id` and `date`. Null couriers form one group.

    Rows are pre-aggregated so that a heavily duplicated delivery enters the join as a single row.
    """
    delivery_counts = (
        get_dated_deliveries(courier_actions)
        .groupBy("courier_id", "order_id", "date")
        .count()
    )
    return (
        lookup(delivery_counts, paid_orders.select("order_id"), "order_id", "left_semi")
        .groupBy("courier_id", "date")
        .agg(F.sum("count").alias("deliveries"))
    )


def count_daily_deliveries(
    courier_day_counts: DataFrame, costs: CostPolicy
) -> DataFrame:
    """Aggregate the output of `courier_days` into `deliveries` and `bonus_couriers` per `date`."""
    return courier_day_counts.groupBy("date").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count_if(costs.earns_bonus()).alias("bonus_couriers"),
    )


def trading_days(daily_sales: DataFrame, daily_deliveries: DataFrame) -> DataFrame:
    """Full outer join daily sales and deliveries on `date`, filling missing values with 0."""
    return daily_sales.join(daily_deliveries, "date", "full").fillna(0)


def with_operating_costs(daily_totals: DataFrame, costs: CostPolicy) -> DataFrame:
    """Add `fixed_cost`, the `assembly_cost` of `paid_orders`, and their sum `operating_cost`."""
    fixed = costs.rate("fixed_per_day")
    assembly = to_money(F.col("paid_orders") * costs.rate("assembly_per_order"))
    return daily_totals.withColumns(
        {
            "fixed_cost": fixed,
            "assembly_cost": assembly,
            "operating_cost": to_money(fixed + assembly),
        }
    )


def with_courier_costs(daily_totals: DataFrame, costs: CostPolicy) -> DataFrame:
    """Add `delivery_pay`, `bonus` and their sum `courier_cost` to `count_daily_deliveries` rows."""
    pay = to_money(F.col("deliveries") * costs.rate("pay_per_delivery"))
    bonus = to_money(F.col("bonus_couriers") * costs.rate("bonus_per_day"))
    return daily_totals.withColumns(
        {"delivery_pay": pay, "bonus": bonus, "courier_cost": to_money(pay + bonus)}
    )


def with_costs(daily_totals: DataFrame, costs: CostPolicy) -> DataFrame:
    """Add the operating and courier cost columns, and their sum `costs`."""
    daily_costs = with_courier_costs(with_operating_costs(daily_totals, costs), costs)
    return daily_costs.withColumn(
        "costs", to_money(F.col("operating_cost") + F.col("courier_cost"))
    )


def with_profit(daily_totals: DataFrame, costs: CostPolicy) -> DataFrame:
    """Add the cost columns and `gross_profit`, which is revenue less VAT and costs."""
    profit = F.col("revenue") - F.col("tax") - F.col("costs")
    return with_costs(daily_totals, costs).withColumn("gross_profit", to_money(profit))


def with_running_totals(daily_totals: DataFrame, *amount_cols: str) -> DataFrame:
    """Add a running total `total_<name>` for each column in `amount_cols`."""
    return daily_totals.withColumns(
        {f"total_{name}": to_money(running_sum(name)) for name in amount_cols}
    )


def compute_profit_and_margin(daily_totals: DataFrame, costs: CostPolicy) -> DataFrame:
    """Build the daily profit statement. The input must have `total_revenue` and `total_tax`."""
    amount_cols = ["revenue", "costs", "tax", "gross_profit"]
    return with_running_totals(
        with_profit(daily_totals, costs), "costs", "gross_profit"
    ).select(
        "date",
        *amount_cols,
        *(f"total_{name}" for name in amount_cols),
        percent("gross_profit", "revenue").alias("gross_profit_ratio"),
        percent("total_gross_profit", "total_revenue").alias(
            "total_gross_profit_ratio"
        ),
    )


def compute_order_margins(
    taxed_order_facts: DataFrame, deliveries: DataFrame, costs: CostPolicy
) -> DataFrame:
    """Return each dated sale with its `assembly_cost`, `delivery_pay`, `bonus_share` and `margin`.

    A courier's bonus is split equally over that day's deliveries, each share rounded to cents.
    """
    courier_day_keys = ["courier_id", "date"]
    trips = deliveries.groupBy("order_id", *courier_day_keys).agg(
        F.count("*").alias("trips")
    )
    bonus_shares = (
        trips.groupBy(*courier_day_keys)
        .agg(F.sum("trips").alias("deliveries"))
        .filter(costs.earns_bonus())
        .select(
            *courier_day_keys,
            ratio(costs.rate("bonus_per_day"), "deliveries").alias("share"),
        )
    )
    delivery_costs = (
        lookup_group(trips, bonus_shares, courier_day_keys)
        .groupBy("order_id")
        .agg(
            total(F.col("trips") * costs.rate("pay_per_delivery")).alias(
                "delivery_pay"
            ),
            total(F.col("trips") * F.col("share")).alias("bonus_share"),
        )
    )
    total_cost = (
        F.col("tax")
        + F.col("assembly_cost")
        + F.col("delivery_pay")
        + F.col("bonus_share")
    )
    return (
        sales(taxed_order_facts)
        .filter(known("date"))
        .join(delivery_costs, "order_id", "left")
        .fillna(0, ["delivery_pay", "bonus_share"])
        .withColumn("assembly_cost", costs.rate("assembly_per_order"))
        .withColumn("margin", to_money(F.col("revenue") - total_cost))
    )

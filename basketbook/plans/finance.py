"""Detailed cost, margin and tax reports that supplement the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.clock import month_start
from basketbook.functions.columns import known
from basketbook.functions.money import to_money, ratio, total
from basketbook.operators import costs as costing
from basketbook.operators.baskets import explode_baskets
from basketbook.policy import CostPolicy, TaxPolicy
from basketbook.sources.stored import publish


def courier_payroll(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Publish each courier's daily delivery pay, bonus and month-to-date earnings."""
    courier_days = BusinessDataset(spark, source).courier_days
    courier_days = courier_days.withColumn(
        "bonus_couriers", costs.earns_bonus().cast("int")
    )
    month_to_date_window = Window.partitionBy(
        "courier_id", month_start("date")
    ).orderBy("date")
    payroll = costing.with_courier_costs(courier_days, costs).select(
        "courier_id",
        "date",
        "deliveries",
        "delivery_pay",
        "bonus",
        F.col("courier_cost").alias("total_pay"),
        to_money(F.sum("courier_cost").over(month_to_date_window)).alias(
            "month_to_date_pay"
        ),
    )
    return publish(payroll, target, "courier_payroll")


def daily_cost_breakdown(
    spark: SparkSession, source: str, costs: CostPolicy = CostPolicy()
) -> DataFrame:
    """Compute daily fixed, assembly, delivery and bonus costs, and the total cost per order."""
    dataset = BusinessDataset(spark, source)
    daily_totals = costing.trading_days(
        costing.compute_daily_sales(dataset.book),
        costing.count_daily_deliveries(dataset.courier_days, costs),
    )
    return costing.with_costs(daily_totals, costs).select(
        "date",
        "paid_orders",
        "deliveries",
        "bonus_couriers",
        "fixed_cost",
        "assembly_cost",
        "delivery_pay",
        "bonus",
        "costs",
        ratio("costs", "paid_orders").alias("cost_per_order"),
    )


def order_margin(
    spark: SparkSession,
    source: str,
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Compute each paid order's margin after VAT, assembly, delivery pay and allocated bonuses."""
    dataset = BusinessDataset(spark, source, tax)
    cost_columns = ["tax", "assembly_cost", "delivery_pay", "bonus_share"]
    margins = costing.compute_order_margins(
        dataset.taxed_book, dataset.deliveries, costs
    )
    return margins.select("order_id", "date", "revenue", *cost_columns, "margin")


def vat_by_rate(
    spark: SparkSession, source: str, tax: TaxPolicy = TaxPolicy()
) -> DataFrame:
    """Compute gross sales, VAT and net sales by month and rate. A null key marks a subtotal."""
    dataset = BusinessDataset(spark, source, tax)
    baskets = dataset.paid_baskets.filter(known("date")).select(
        month_start("date").alias("month_start"), "product_ids"
    )
    units = F.col("count")
    return (
        explode_baskets(baskets)
        .groupBy("month_start", "product_id")
        .count()
        .join(dataset.taxed_products.filter(known("price")), "product_id")
        .cube("month_start", "vat_rate")
        .agg(
            F.sum(units).alias("units"),
            total(units * F.col("price")).alias("gross_revenue"),
            total(units * F.col("tax")).alias("tax"),
        )
        .withColumn("net_revenue", to_money(F.col("gross_revenue") - F.col("tax")))
    )


def courier_tariff_scenarios(
    spark: SparkSession,
    source: str,
    pay_rates: tuple[int, ...] = (130, 150, 170),
    thresholds: tuple[int, ...] = (3, 4, 5, 6, 7, 8),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Compare monthly courier costs under alternative pay rates and bonus thresholds to actuals.

    Scenarios are computed from a histogram of courier-days by delivery count, so they need no
    additional scans of the logs.
    """
    workloads = (
        BusinessDataset(spark, source)
        .courier_days.groupBy(month_start("date").alias("month_start"), "deliveries")
        .count()
        .withColumn("min_deliveries", F.explode(F.lit(sorted(set(thresholds)))))
    )
    deliveries = F.col("deliveries")
    courier_day_count = F.col("count")
    is_bonus_eligible = deliveries >= F.col("min_deliveries")
    monthly_totals = workloads.groupBy("month_start", "min_deliveries").agg(
        F.sum(deliveries * courier_day_count).alias("deliveries"),
        F.sum(courier_day_count * is_bonus_eligible.cast("int")).alias("bonus_days"),
        F.sum(courier_day_count * costs.earns_bonus().cast("int")).alias(
            "actual_bonus_days"
        ),
    )
    bonus_rate = costs.rate("bonus_per_day", "month_start")
    actual_pay = deliveries * costs.rate("pay_per_delivery", "month_start")
    actual_cost = to_money(actual_pay) + to_money(
        F.col("actual_bonus_days") * bonus_rate
    )
    scenario_cost = to_money(deliveries * F.col("pay_rate")) + to_money(
        F.col("bonus_days") * bonus_rate
    )
    return monthly_totals.withColumn(
        "pay_rate", F.explode(F.lit(sorted(set(pay_rates))))
    ).select(
        "month_start",
        "pay_rate",
        "min_deliveries",
        "deliveries",
        "bonus_days",
        to_money(scenario_cost).alias("courier_cost"),
        to_money(scenario_cost - actual_cost).alias("cost_change"),
    )

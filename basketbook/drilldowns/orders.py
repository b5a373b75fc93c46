"""Drill-down queries on orders and their baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.clock import day, month_start, weekday_name, weekday_number
from basketbook.functions.columns import known, coalesce_zero
from basketbook.functions.money import to_money, percent, ratio, total
from basketbook.operators.baskets import explode_baskets, compute_product_sales, sales
from basketbook.operators.payments import cancelled_orders, with_activity
from basketbook.operators.series import sort_by_date, running_sum
from basketbook.policy import CostPolicy, TaxPolicy


def order_headers(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's date, hour and unit count, without the basket items."""
    return BusinessDataset(spark, source).orders.select(
        "order_id",
        day("creation_time").alias("date"),
        F.hour("creation_time").alias("hour_of_day"),
        coalesce_zero(F.array_size("product_ids")).alias("units"),
    )


def basket_elements(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per raw basket item, without joining the product catalogue."""
    return explode_baskets(BusinessDataset(spark, source).orders).select(
        "order_id", "product_id"
    )


def paid_order_baskets(spark: SparkSession, source: str) -> DataFrame:
    """Return the orders that count toward revenue."""
    dataset = BusinessDataset(spark, source)
    return dataset.orders.join(dataset.paid_orders, "order_id", "left_semi")


def uncancelled_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with no cancellation, ignoring cancellations with a null `order_id`."""
    dataset = BusinessDataset(spark, source)
    cancelled = cancelled_orders(dataset.user_actions)
    return dataset.orders.drop("product_ids").join(cancelled, "order_id", "left_anti")


def daily_order_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count orders per day regardless of payment status, sorted by date."""
    return sort_by_date(
        order_headers(spark, source).groupBy("date").agg(F.count("*").alias("orders"))
    )


def cumulative_orders(spark: SparkSession, source: str) -> DataFrame:
    """Compute the running total of orders by date."""
    daily_counts = order_headers(spark, source).groupBy("date").count()
    return daily_counts.select("date", running_sum("count").alias("total_orders"))


def monthly_order_share(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly order counts with the overall total and each month's percentage of it."""
    return (
        order_headers(spark, source)
        .groupBy(month_start("date").alias("month_start"))
        .agg(F.count("*").alias("orders"))
        .withColumn("all_orders", F.sum("orders").over(Window.partitionBy()))
        .withColumn("share", percent("orders", "all_orders"))
    )


def weekly_order_rhythm(spark: SparkSession, source: str) -> DataFrame:
    """Count orders by weekday and hour, sorted from Monday 00:00."""
    return (
        order_headers(spark, source)
        .filter(known("date"))
        .groupBy(weekday_number("date").alias("weekday_number"), "hour_of_day")
        .agg(F.count("*").alias("orders"))
        .orderBy("weekday_number", "hour_of_day")
    )


def orders_by_weekday(spark: SparkSession, source: str) -> DataFrame:
    """Count orders and trading days per weekday, using the dashboard's weekday labels."""
    daily_counts = (
        order_headers(spark, source).filter(known("date")).groupBy("date").count()
    )
    return daily_counts.groupBy(weekday_name("date").alias("weekday")).agg(
        F.count("*").alias("trading_days"), F.sum("count").alias("orders")
    )


def basket_size_by_weekday(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean units per order by weekday (Monday = 1)."""
    dated_orders = order_headers(spark, source).filter(known("date"))
    by_weekday = dated_orders.groupBy(weekday_number("date").alias("weekday_number"))
    return by_weekday.agg(ratio(F.sum("units"), F.count("*")).alias("units_per_order"))


def basket_size_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count orders by number of units."""
    return (
        order_headers(spark, source).groupBy("units").agg(F.count("*").alias("orders"))
    )


def order_size_classes(
    spark: SparkSession, source: str, top_up_units: int = 2, bulk_units: int = 20
) -> DataFrame:
    """Classify each order as `top_up`, `regular` or `bulk`; null for an empty basket."""
    units = F.col("units")
    size_class = (
        F.when(units >= bulk_units, "bulk")
        .when(units > top_up_units, "regular")
        .when(units > 0, "top_up")
    )
    return order_headers(spark, source).select(
        "order_id", units, size_class.alias("size_class")
    )


def orders_by_tariff_month(
    spark: SparkSession, source: str, costs: CostPolicy = CostPolicy()
) -> DataFrame:
    """Count orders by month of the year, with the applicable assembly rate."""
    dated_orders = order_headers(spark, source).filter(known("date"))
    by_month = dated_orders.groupBy(
        F.month("date").alias("month_number"),
        costs.rate("assembly_per_order").alias("rate"),
    )
    return by_month.agg(F.count("*").alias("orders"))


def order_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's total regardless of payment status; 0 if no item has a price."""
    order_values = BusinessDataset(spark, source).order_values
    return order_values.select("order_id", coalesce_zero("revenue").alias("amount"))


def average_unit_prices(spark: SparkSession, source: str) -> DataFrame:
    """Compute each priced order's mean unit price over catalogue items, rounded to cents."""
    priced_orders = BusinessDataset(spark, source).order_values.filter(known("revenue"))
    return priced_orders.select(
        "order_id", ratio("revenue", "known_units").alias("unit_price")
    )


def net_order_revenue(
    spark: SparkSession,
    source: str,
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Compute revenue net of VAT, before and after assembly cost, for each sale with a date."""
    net_revenue = F.col("revenue") - F.col("tax")
    return (
        sales(BusinessDataset(spark, source, tax).taxed_book)
        .filter(known("date"))
        .select(
            "order_id",
            to_money(net_revenue).alias("net_revenue"),
            to_money(net_revenue - costs.rate("assembly_per_order")).alias(
                "after_assembly"
            ),
        )
    )


def daily_placed_value(spark: SparkSession, source: str) -> DataFrame:
    """Sum the value of all orders placed each day, before cancellations."""
    by_date = BusinessDataset(spark, source).order_values.groupBy(
        day("creation_time").alias("date")
    )
    return by_date.agg(total("revenue").alias("placed_value"))


def daily_value_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Sum daily order value by status: paid, cancelled, or unpaid without a cancellation."""
    is_paid = F.col("is_paid")
    is_cancelled = F.col("cancel_rows") > 0
    filters = {
        "paid_value": is_paid,
        "cancelled_value": ~is_paid & is_cancelled,
        "unexplained_value": ~is_paid & ~is_cancelled,
    }
    by_date = BusinessDataset(spark, source).book.groupBy(
        day("creation_time").alias("date")
    )
    return by_date.agg(
        *(
            total(F.when(cond, F.col("revenue"))).alias(name)
            for name, cond in filters.items()
        )
    )


def daily_paid_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the percentage of each day's orders that are paid."""
    dataset = BusinessDataset(spark, source)
    orders = with_activity(dataset.orders, dataset.user_actions)
    paid_share = percent(F.count_if("is_paid"), F.count("*"))
    return orders.groupBy(day("creation_time").alias("date")).agg(
        paid_share.alias("paid_share")
    )


def best_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Return paid sales per product, sorted by revenue descending."""
    dataset = BusinessDataset(spark, source)
    product_sales = compute_product_sales(dataset.paid_baskets, dataset.products)
    return product_sales.orderBy(F.desc_nulls_first("revenue"), "product_id")


def reduced_rate_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return paid sales for products whose name is on the reduced VAT list."""
    dataset = BusinessDataset(spark, source)
    reduced_vat_products = dataset.products.filter(
        F.col("name").isin(dataset.reduced_vat_names)
    )
    return compute_product_sales(dataset.paid_baskets, reduced_vat_products)

"""Jobs for revenue reconciliation, restatements, anomalies and cancellation losses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.clock import day, hour_number, hour_start, weekday_number
from basketbook.functions.columns import known, coalesce_zero
from basketbook.functions.money import to_money, percent, ratio, total, sum_or_zero
from basketbook.operators.costs import get_first_deliveries
from basketbook.operators.series import fill_gaps, chronological_window, running_sum

_HOURS_PER_WEEK = 7 * 24


def revenue_by_clock(spark: SparkSession, source: str) -> DataFrame:
    """Compare daily revenue by order creation date, user action date and delivery date."""
    business = BusinessDataset(spark, source)
    date_bases = {
        "by_creation": day("creation_time"),
        "by_action": F.col("date"),
        "by_delivery": day("delivered_at"),
    }
    amounts = {
        basis: F.when(F.col("clock") == basis, F.col("revenue")) for basis in date_bases
    }
    daily_revenue = (
        business.sales.join(
            get_first_deliveries(business.courier_actions), "order_id", "left"
        )
        .groupBy(*(date.alias(basis) for basis, date in date_bases.items()))
        .agg(total("revenue").alias("revenue"))
        .unpivot("revenue", list(date_bases), "clock", "date")
        .groupBy("date")
        .agg(*(sum_or_zero(amount).alias(basis) for basis, amount in amounts.items()))
    )
    balance = to_money(running_sum(F.col("by_creation") - F.col("by_delivery")))
    return daily_revenue.withColumn(
        "undelivered_balance", F.when(known("date"), balance)
    )


def revenue_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue changes after each day's close due to late actions and cancellations."""
    business = BusinessDataset(spark, source)
    # A row loaded exactly at midnight belongs to the previous day.
    closing_date = day(F.col("loaded_at") - F.lit(dt.timedelta(microseconds=1)))
    action_counts = (
        business.user_actions.filter(known("order_id"))
        .groupBy("order_id", closing_date.alias("known_on"))
        .count()
    )
    on_time_count = F.when(F.col("known_on") <= F.col("date"), F.col("count"))
    orders = (
        business.order_values.filter(known("creation_time"))
        .select("order_id", day("creation_time").alias("date"), "revenue")
        .join(action_counts, "order_id", "left")
        .groupBy("order_id", "date", "revenue")
        .agg(
            (coalesce_zero(F.sum(on_time_count)) == 1).alias("paid_at_close"),
            (coalesce_zero(F.sum("count")) == 1).alias("paid_finally"),
        )
    )
    is_paid_at_close = F.col("paid_at_close")
    is_paid_final = F.col("paid_finally")
    conditions = {
        "closing_revenue": is_paid_at_close,
        "final_revenue": is_paid_final,
        "gained": is_paid_final & ~is_paid_at_close,
        "lost": is_paid_at_close & ~is_paid_final,
    }
    return orders.groupBy("date").agg(
        *(
            sum_or_zero(F.when(condition, F.col("revenue"))).alias(name)
            for name, condition in conditions.items()
        ),
        F.count_if(is_paid_at_close != is_paid_final).alias("changed_orders"),
    )


def hourly_revenue_anomalies(
    spark: SparkSession, source: str, factor: int = 2
) -> DataFrame:
    """Flag hours whose revenue is above `baseline * factor` or below `baseline / factor`.

    The baseline is the median of the same hour in the previous four weeks. Empty hours count as 0.
    """
    hourly_revenue = (
        BusinessDataset(spark, source)
        .sales.filter(known("time"))
        .groupBy(hour_number("time").alias("hour"))
        .agg(total("revenue").alias("revenue"))
    )
    hour_window = chronological_window("hour")
    weekly_lags = [
        F.lag("revenue", weeks * _HOURS_PER_WEEK).over(hour_window)
        for weeks in (1, 2, 3, 4)
    ]
    sorted_lags = F.sort_array("earlier")
    revenue = F.col("revenue")
    baseline = F.col("baseline")
    anomaly_label = (
        F.when(baseline <= 0, "no_baseline")
        .when(revenue > baseline * factor, "spike")
        .when(revenue * factor < baseline, "drop")
        .otherwise("normal")
    )
    return (
        fill_gaps(hourly_revenue, "hour")
        .fillna({"revenue": 0})
        .withColumn("earlier", F.array(*weekly_lags))
        .filter(F.col("earlier")[3].isNotNull())
        .withColumn("baseline", ratio(sorted_lags[1] + sorted_lags[2], F.lit(2)))
        .select(
            hour_start("hour").alias("hour_start"),
            revenue,
            baseline,
            anomaly_label.alias("verdict"),
        )
    )


def cancellation_losses(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cancellation rate and lost order value by weekday and hour of order creation."""
    is_cancelled = F.col("cancel_rows") > 0
    return (
        BusinessDataset(spark, source)
        .book.filter(known("creation_time"))
        .groupBy(
            weekday_number(day("creation_time")).alias("weekday_number"),
            F.hour("creation_time").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("placed_orders"),
            F.count_if(is_cancelled).alias("cancelled_orders"),
            sum_or_zero("revenue").alias("placed_value"),
            sum_or_zero(F.when(is_cancelled, F.col("revenue"))).alias("lost_value"),
        )
        .withColumn("cancel_rate", percent("cancelled_orders", "placed_orders"))
        .withColumn("lost_share", percent("lost_value", "placed_value"))
    )

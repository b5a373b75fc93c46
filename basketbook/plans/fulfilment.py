"""Delivery time and order concurrency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.clock import day, seconds_between
from basketbook.functions.columns import known
from basketbook.operators.costs import get_first_deliveries
from basketbook.operators.fulfilment import (
    compute_hourly_concurrency,
    build_open_intervals,
    compute_wait_percentiles,
)


def delivery_time_percentiles(
    spark: SparkSession, source: str, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute delivery counts and exact wait time percentiles for paid orders by creation date."""
    dataset = BusinessDataset(spark, source)
    is_delivered = F.col("delivered_at") >= F.col("creation_time")
    wait_times = (
        dataset.paid_baskets.filter(known("creation_time"))
        .join(get_first_deliveries(dataset.courier_actions), "order_id", "left")
        .select(
            day("creation_time").alias("date"),
            F.when(
                is_delivered, seconds_between("creation_time", "delivered_at")
            ).alias("wait"),
        )
    )
    return compute_wait_percentiles(wait_times, percentiles)


def open_orders_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Compute peak concurrent open orders per hour for courier capacity planning."""
    dataset = BusinessDataset(spark, source)
    open_intervals = build_open_intervals(
        dataset.orders, dataset.user_actions, dataset.courier_actions
    )
    return compute_hourly_concurrency(open_intervals)

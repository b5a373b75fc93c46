"""Drill-down queries on the user action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.actions import is_cancellation
from basketbook.functions.clock import day, seconds_between
from basketbook.functions.money import total
from basketbook.operators.audience import flag_new_users
from basketbook.operators.joins import lookup
from basketbook.operators.series import count_running_distinct
from basketbook.policy import REPORTING_WEEKS, DateRange


def cancellation_log(spark: SparkSession, source: str) -> DataFrame:
    """Return the user actions that reports treat as cancellations."""
    return BusinessDataset(spark, source).user_actions.filter(is_cancellation())


def actions_in_period(
    spark: SparkSession, source: str, period: DateRange = REPORTING_WEEKS
) -> DataFrame:
    """Return user actions within `period`."""
    return BusinessDataset(spark, source).user_actions.filter(period.holds(day("time")))


def action_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Count rows per `action` value. Useful for finding misspelt cancellations."""
    return (
        BusinessDataset(spark, source)
        .user_actions.groupBy("action")
        .agg(F.count("*").alias("actions"))
    )


def action_delays(spark: SparkSession, source: str) -> DataFrame:
    """Return each action that has a matching order, with the seconds since order creation."""
    dataset = BusinessDataset(spark, source)
    delay = seconds_between("creation_time", "time").alias("seconds_after_creation")
    joined = lookup(dataset.user_actions, dataset.orders, "order_id", "inner")
    return joined.select("order_id", "user_id", "action", "time", delay)


def arrival_lag(spark: SparkSession, source: str) -> DataFrame:
    """Count actions by event date and warehouse load date."""
    date_cols = (day("time").alias("date"), day("loaded_at").alias("loaded_on"))
    return (
        BusinessDataset(spark, source)
        .user_actions.groupBy(*date_cols)
        .agg(F.count("*").alias("actions"))
    )


def daily_log_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Return daily row counts and non-null counts for `user_id`, `order_id` and `action`."""
    counts = (
        F.count(name).alias(f"with_{name}")
        for name in ("user_id", "order_id", "action")
    )
    by_date = BusinessDataset(spark, source).user_actions.groupBy(
        day("time").alias("date")
    )
    return by_date.agg(F.count("*").alias("actions"), *counts)


def daily_cancellations(spark: SparkSession, source: str) -> DataFrame:
    """Count cancellations for each day with user activity; 0 when there are none."""
    by_date = BusinessDataset(spark, source).user_actions.groupBy(
        day("time").alias("date")
    )
    return by_date.agg(F.count_if(is_cancellation()).alias("cancellations"))


def daily_cancelling_users(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct cancelling users and distinct cancelled orders per day."""
    by_date = BusinessDataset(spark, source).user_actions.groupBy(
        day("time").alias("date")
    )
    return by_date.agg(
        F.count_distinct(F.when(is_cancellation(), F.col("user_id"))).alias(
            "cancelling_users"
        ),
        F.count_distinct(F.when(is_cancellation(), F.col("order_id"))).alias(
            "cancelled_orders"
        ),
    )


def first_day_actions(spark: SparkSession, source: str) -> DataFrame:
    """Return all user actions, flagging those on the user's first-seen date."""
    dataset = BusinessDataset(spark, source)
    actions = dataset.user_actions.select(
        "user_id", "order_id", day("time").alias("date")
    )
    return flag_new_users(actions, dataset.first_seen).withColumnRenamed(
        "is_new", "is_first_day"
    )


def first_day_spend(spark: SparkSession, source: str) -> DataFrame:
    """Return first-day paid orders and revenue for users who bought on their first-seen date."""
    dataset = BusinessDataset(spark, source)
    return (
        flag_new_users(dataset.customer_sales, dataset.first_seen)
        .filter("is_new")
        .groupBy("user_id", "date")
        .agg(F.count("*").alias("paid_orders"), total("revenue").alias("revenue"))
    )


def cumulative_users(spark: SparkSession, source: str) -> DataFrame:
    """Return the cumulative distinct user count for each date with a new user."""
    running_counts = count_running_distinct(
        BusinessDataset(spark, source).visits, "user_id"
    )
    return running_counts.withColumnRenamed("total", "total_users")

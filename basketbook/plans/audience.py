"""User acquisition, and unit economics over calendar periods and rolling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.clock import month_start, week_start
from basketbook.functions.columns import known
from basketbook.operators import audience
from basketbook.operators.series import running_sum


def daily_user_acquisition(spark: SparkSession, source: str) -> DataFrame:
    """Count daily new users, first-action payers and first-time payers, with running totals."""
    actions = BusinessDataset(spark, source).user_actions
    return (
        audience.get_active_dates(actions)
        .join(audience.count_daily_first_actions(actions), "date", "left")
        .join(audience.count_daily_new_paying_users(actions), "date", "left")
        .fillna(0)
        .withColumn("total_users", running_sum("new_users"))
        .withColumn("total_paying_users", running_sum("new_paying_users"))
    )


def period_unit_economics(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly, monthly and overall ARPU, ARPPU and AOV, counting users once per period."""
    period_starts = {
        "week": week_start("date"),
        "month": month_start("date"),
        "all": F.lit(None).cast("date"),
    }
    activity = (
        BusinessDataset(spark, source)
        .audience.filter(known("date"))
        .withColumns(period_starts)
    )
    user_periods = audience.aggregate_per_user(activity, *period_starts).unpivot(
        ["user_id", "revenue", "paid_orders"],
        list(period_starts),
        "grain",
        "period_start",
    )
    return audience.with_unit_ratios(
        audience.compute_audience_measures(user_periods, "grain", "period_start")
    )


def rolling_unit_economics(
    spark: SparkSession, source: str, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute ARPU, ARPPU, AOV and exact user counts over trailing N-day windows."""
    measures = audience.compute_trailing_measures(
        BusinessDataset(spark, source).audience, window_days
    )
    return audience.with_unit_ratios(measures)

"""Streaming jobs for financial metrics. Late data is always accepted and restates past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketbook.business import BusinessDataset
from basketbook.functions.money import ratio
from basketbook.incremental.bonuses import CourierBonuses
from basketbook.incremental.journal import delivery_events, user_events
from basketbook.incremental.profit import DailyProfit
from basketbook.incremental.revenue import DailyRevenue
from basketbook.policy import CostPolicy, TaxPolicy
from basketbook.streaming.runner import TriggerConfig, StreamJob


def stream_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update daily revenue and AOV, reversing an order on its second action."""
    job = StreamJob(spark, source, target, "live_revenue", pace)
    revenue = DailyRevenue(BusinessDataset(spark, source), job.folder)
    job.apply(job.stream("user_actions"), revenue.apply)
    job.run()
    return revenue.days().withColumn("aov", ratio("revenue", "paid_orders"))


def stream_courier_bonus(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Incrementally award courier bonuses, retracting any invalidated by a late cancellation."""
    job = StreamJob(spark, source, target, "live_bonuses", pace)
    bonuses = CourierBonuses(spark, job.folder, costs)
    job.apply(_read_order_events(job), bonuses.apply)
    job.run()
    return bonuses.read()


def stream_gross_profit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Incrementally update daily revenue, VAT, costs and gross profit from both action logs."""
    job = StreamJob(spark, source, target, "live_profit", pace)
    profit = DailyProfit(BusinessDataset(spark, source, tax), job.folder, costs)
    job.apply(_read_order_events(job), profit.apply)
    job.run()
    return profit.read()


def _read_order_events(job: StreamJob) -> DataFrame:
    deliveries_df = delivery_events(job.stream("courier_actions"))
    return user_events(job.stream("user_actions")).unionByName(deliveries_df)

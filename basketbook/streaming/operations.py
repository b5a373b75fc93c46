"""Streaming jobs for operational metrics: overdue orders, cancellation rates and courier shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.functions.actions import is_cancellation, is_delivery
from basketbook.functions.clock import day, month_start
from basketbook.functions.columns import known
from basketbook.functions.money import percent
from basketbook.incremental.outcomes import OrderOutcomes
from basketbook.incremental.shifts import CourierShifts
from basketbook.sources.merge import compute_net_amounts, get_partition_values
from basketbook.sources.stored import StoredTable
from basketbook.sources.tables import LOG_ACTORS
from basketbook.sources.workspace import materialize
from basketbook.streaming.runner import TriggerConfig, StreamJob

_WINDOW_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, actions bigint, cancellations bigint,"
    " cancel_share decimal(18,2)"
)


def stream_order_outcomes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    max_delay_hours: int = 24,
    deadline_minutes: int = 60,
) -> DataFrame:
    """Match placed orders with their delivery or cancellation, and flag those that are overdue."""
    job = StreamJob(spark, source, target, "order_outcomes", pace)
    user_actions, courier_actions = (
        job.stream(table)
        .withColumnRenamed(actor_col, "actor_id")
        .withColumn("log", F.lit(table))
        for table, actor_col in LOG_ACTORS.items()
    )
    is_user_action = F.col("log") == "user_actions"
    event_type = (
        F.when(is_user_action & is_cancellation(), "cancelled")
        .when(is_user_action, "placed")
        .when(is_delivery(), "delivered")
    )
    on_time_df = job.timely(user_actions.unionByName(courier_actions), max_delay_hours)
    events_df = on_time_df.select("order_id", event_type.alias("kind"), "time").filter(
        known("order_id", "kind")
    )
    outcomes = OrderOutcomes(spark, job.folder, dt.timedelta(minutes=deadline_minutes))
    job.apply(events_df, outcomes.apply)
    job.run()
    return outcomes.read()


def stream_cancellation_rate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    max_delay_hours: int = 24,
) -> DataFrame:
    """Compute the cancellation rate of user actions in 1-hour windows sliding every 15 minutes."""
    job = StreamJob(spark, source, target, "cancellation_rate", pace)
    table = StoredTable(spark, f"{job.folder}/windows", "month")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        if table.includes(load_id):
            return
        counts_df = materialize(_count_by_window(batch_df), spark)
        months = get_partition_values(counts_df, "month")
        if table.exists:
            counts_df = counts_df.unionByName(table.read(months).drop("cancel_share"))
        totals_df = compute_net_amounts(
            counts_df, ["window_start", "window_end", "month"]
        )
        rates_df = totals_df.withColumn(
            "cancel_share", percent("cancellations", "actions")
        )
        table.replace_partitions(rates_df, months, load_id)

    job.apply(job.timely(job.stream("user_actions"), max_delay_hours), process_batch)
    job.run()
    return table.read_or_empty(_WINDOW_SCHEMA).drop("month")


def stream_courier_shifts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    max_delay_hours: int = 24,
    gap_minutes: int = 120,
) -> DataFrame:
    """Sessionize courier events into shifts and count the deliveries in each."""
    job = StreamJob(spark, source, target, "courier_shifts", pace)
    shifts = CourierShifts(
        spark, f"{job.folder}/shifts", dt.timedelta(minutes=gap_minutes)
    )
    job.apply(job.timely(job.stream("courier_actions"), max_delay_hours), shifts.apply)
    job.run()
    return shifts.read()


def _count_by_window(user_actions: DataFrame) -> DataFrame:
    return (
        user_actions.groupBy(F.window("time", "60 minutes", "15 minutes"))
        .agg(
            F.count("*").alias("actions"),
            F.count_if(is_cancellation()).alias("cancellations"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .withColumn("month", month_start(day("window_start")))
        .drop("window")
    )

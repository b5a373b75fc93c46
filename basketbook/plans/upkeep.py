"""Incremental refresh, upsert and backfill jobs for new and late-arriving user actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.functions.clock import day, midnight, month_start
from basketbook.functions.columns import known
from basketbook.incremental.revenue import DailyRevenue
from basketbook.incremental.user_dates import UserDates
from basketbook.operators.audience import (
    compute_audience_measures,
    build_audience_rows,
    build_period_audience,
)
from basketbook.operators.baskets import build_order_facts
from basketbook.policy import REPORTING_WEEKS, DateRange
from basketbook.sources.load_names import TimedLoads, load_end
from basketbook.sources.stored import LOAD_COLUMN, open_table
from basketbook.sources.tables import SourceTables
from basketbook.sources.workspace import scratch_scope, resolve_target_folder


def incremental_revenue_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply monthly loads of user actions to the daily revenue table and return the changes.

    A load contains the rows with `loaded_at` in one calendar month. Each run resumes from the
    table's high-water mark, so it also completes a partially loaded month.
    """
    tables = SourceTables(spark, source)
    table_path = f"{resolve_target_folder(spark, target)}/daily_revenue"
    revenue = DailyRevenue(tables, table_path, log_changes=True)
    loads = TimedLoads(tables.user_actions, f"{table_path}/cuts")
    monthly_cutoffs = (
        loads.uncut().groupBy(month_start(day("loaded_at"))).agg(F.max("loaded_at"))
    )
    cutoffs = [cutoff for _, cutoff in sorted(monthly_cutoffs.collect())]
    with loads.backlog(after=revenue.last_load, new_cuts=cutoffs):
        for cutoff in cutoffs:
            loads.cut(cutoff)
        for load_id in loads.after(revenue.last_load):
            with scratch_scope():
                revenue.apply(loads.rows(load_id, after=revenue.last_load), load_id)
    return (
        revenue.changes()
        .groupBy(month_start(day(load_end(LOAD_COLUMN))).alias("load_month"), "date")
        .agg(
            F.min_by("old_revenue", LOAD_COLUMN).alias("old_revenue"),
            F.max_by("new_revenue", LOAD_COLUMN).alias("new_revenue"),
        )
        .filter(~F.col("old_revenue").eqNullSafe(F.col("new_revenue")))
    )


def user_dates_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    built_on: dt.date = dt.date(2022, 10, 1),
) -> DataFrame:
    """Upsert each user's first, first paying and last date, and report the latest load's changes.

    The `user_dates` table is initialized from rows loaded before `built_on`. Each run then
    merges all newly loaded rows as a single load.
    """
    actions = SourceTables(spark, source).user_actions
    user_dates = UserDates(
        actions, f"{resolve_target_folder(spark, target)}/user_dates"
    )
    built_at = dt.datetime.combine(built_on, dt.time.min)
    user_dates.advance(through=built_at - dt.timedelta(microseconds=1))
    (max_loaded_at,) = actions.agg(F.max("loaded_at")).first()
    user_dates.advance(through=max(max_loaded_at or built_at, built_at))
    return user_dates.read()


def daily_audience_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: DateRange = REPORTING_WEEKS,
    published_on: dt.date = dt.date(2022, 9, 9),
) -> DataFrame:
    """Backfill the `daily_audience` partitions in `period`, leaving other partitions unchanged.

    If the table does not exist, it is first initialized from rows loaded before `published_on`.
    """
    tables = SourceTables(spark, source)
    orders = tables.orders
    actions = tables.user_actions
    target_table = open_table(spark, target, "daily_audience", "date")
    if not target_table.exists:
        initial_actions = actions.filter(F.col("loaded_at") < midnight(published_on))
        order_facts = build_order_facts(orders, tables.products, initial_actions)
        target_table.replace(
            _compute_daily_measures(
                build_audience_rows(order_facts, orders, initial_actions)
            ),
            balanced=True,
        )

    measures = _compute_daily_measures(
        build_period_audience(orders, tables.products, actions, period)
    )
    target_table.replace_partitions(measures, period.dates(), balanced=True)
    return target_table.read().withColumn("backfilled", period.holds(F.col("date")))


def _compute_daily_measures(audience: DataFrame) -> DataFrame:
    measures = compute_audience_measures(audience.filter(known("date")), "date")
    # There are few rows, but each is written to its own file, so repartition to write in parallel.
    return measures.repartition(
        audience.sparkSession.sparkContext.defaultParallelism, "date"
    )

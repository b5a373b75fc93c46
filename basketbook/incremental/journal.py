"""An append-only log of order events, used to compute the changes caused by each load.

An order is paid while exactly one of its user actions has been ingested, so a load can mark an
order as paid or reverse a payment of any age. For each load, the journal returns prior events for
only the orders in that load, which is enough to compute each order's contribution before and
after it.

Joins on a load's orders are forced to sort-merge. Sorted ids compress so well in the journal's
files that Spark would otherwise underestimate the table size and broadcast millions of orders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.functions.actions import is_delivery
from basketbook.functions.clock import day, midnight, week_start
from basketbook.functions.columns import known, coalesce_zero
from basketbook.operators.joins import lookup
from basketbook.sources.append_log import AppendLog
from basketbook.sources.merge import build_id_range_filter


def user_events(user_actions: DataFrame) -> DataFrame:
    """Convert user actions to journal events.

    Timestamps are truncated to the day so that rows for a hot `order_id` can be aggregated.
    """
    return user_actions.filter(known("order_id")).select(
        "order_id",
        F.lit(False).alias("is_delivery"),
        F.lit(None).cast("bigint").alias("courier_id"),
        midnight(day("time")).alias("time"),
    )


def delivery_events(courier_actions: DataFrame) -> DataFrame:
    """Convert deliveries with a non-null `order_id` and `time` to journal events."""
    return courier_actions.filter(is_delivery() & known("order_id", "time")).select(
        "order_id", F.lit(True).alias("is_delivery"), "courier_id", "time"
    )


@dataclass(frozen=True)
class AffectedOrders:
    """The full event history of the orders in one load, with `copies` and `is_new` columns."""

    events: DataFrame
    near_order_ids: Column

    def payments(self) -> DataFrame:
        """Return orders paid before or after the load, with `was_paid`, `is_paid` (0/1), `date`."""
        is_prior = ~F.col("is_new")
        action_counts = (
            self.events.filter(~F.col("is_delivery"))
            .groupBy("order_id")
            .agg(
                coalesce_zero(F.sum(F.when(is_prior, F.col("copies")))).alias(
                    "rows_before"
                ),
                F.sum("copies").alias("rows_after"),
                F.max(F.when(is_prior, F.col("time"))).alias("time_before"),
                F.max("time").alias("time_after"),
            )
        )
        was_paid = F.col("rows_before") == 1
        is_paid = F.col("rows_after") == 1
        paid_at = F.when(was_paid, F.col("time_before")).otherwise(F.col("time_after"))
        return action_counts.filter(was_paid | is_paid).select(
            "order_id",
            was_paid.cast("long").alias("was_paid"),
            is_paid.cast("long").alias("is_paid"),
            day(paid_at).alias("date"),
        )

    def delivery_changes(self) -> DataFrame:
        """Return signed deltas to payable `deliveries` by `courier_id`, `week`, `date`, `time`."""
        deliveries = self.events.filter("is_delivery")
        was_counted = F.when(F.col("is_new"), 0).otherwise(F.col("was_paid"))
        delta = F.col("copies") * (F.col("is_paid") - was_counted)
        return (
            lookup(
                deliveries,
                self.payments().drop("date").hint("merge"),
                "order_id",
                "inner",
            )
            .select(
                "courier_id",
                day("time").alias("date"),
                "time",
                delta.alias("deliveries"),
            )
            .filter(F.col("deliveries") != 0)
            .withColumn("week", week_start("date"))
        )


class OrderJournal:
    """Stores the events from all loads. An event is any row with a non-null `order_id`."""

    def __init__(
        self, spark: SparkSession, location: str, loads_per_folder: int = 64
    ) -> None:
        self._log = AppendLog(spark, location, "order_id", loads_per_folder)

    def record(self, events: DataFrame, load_id: str) -> AffectedOrders:
        """Append a load's events idempotently and return the affected orders' event history."""
        self._log.append(
            events.groupBy(*events.columns).agg(F.count("*").alias("copies")), load_id
        )
        new_events = self._log.of(load_id)
        id_range_filter = build_id_range_filter(new_events, "order_id")
        history = new_events.withColumn("is_new", F.lit(True))
        if (prior_events := self._log.before(load_id)) is not None:
            order_ids = new_events.select("order_id").distinct().hint("merge")
            matched = lookup(
                prior_events.filter(id_range_filter), order_ids, "order_id", "left_semi"
            )
            history = history.unionByName(matched.withColumn("is_new", F.lit(False)))
        return AffectedOrders(history, id_range_filter)

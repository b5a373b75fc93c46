"""Order fulfilment metrics: wait times, concurrent open orders and duplicate submissions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketbook.functions.actions import is_cancellation, is_delivery
from basketbook.functions.clock import hour_number, hour_start, seconds_between
from basketbook.functions.columns import known, coalesce_zero
from basketbook.operators.baskets import filter_non_empty_orders
from basketbook.operators.ordered import with_window_columns
from basketbook.operators.payments import get_order_owners
from basketbook.operators.series import chronological_window, running_sum

_WEEK_HOURS = 168
_HOUR_EVENTS = ("later_starts", "later_net", "peak")


def compute_wait_percentiles(
    wait_times: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `wait` seconds per `date`.

    A null `wait` means the order is undelivered. Percentiles come from a per-second histogram, so
    the window partition for a date does not grow with its order count.
    """
    delivered_count = F.when(known("wait"), F.col("count"))
    date_window = Window.partitionBy("date")
    histogram = (
        wait_times.groupBy("date", "wait")
        .count()
        .withColumn("reached", F.sum(delivered_count).over(date_window.orderBy("wait")))
        .withColumn("delivered", F.sum(delivered_count).over(date_window))
    )
    cumulative_count = F.col("reached")
    total_delivered = F.col("delivered")
    return histogram.groupBy("date").agg(
        F.sum("count").alias("paid_orders"),
        coalesce_zero(F.sum(delivered_count)).alias("delivered_orders"),
        *(
            F.min(
                F.when(cumulative_count * 100 >= p * total_delivered, F.col("wait"))
            ).alias(f"p{p}_seconds")
            for p in percentiles
        ),
    )


def build_open_intervals(
    orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame
) -> DataFrame:
    """Return intervals from creation (`opened`) to first cancellation or delivery (`closed`)."""
    cancellations = user_actions.filter(is_cancellation()).select("order_id", "time")
    deliveries = courier_actions.filter(is_delivery()).select("order_id", "time")
    close_times = (
        cancellations.union(deliveries)
        .groupBy("order_id")
        .agg(F.min("time").alias("closed"))
    )
    intervals = orders.join(close_times, "order_id").select(
        F.col("creation_time").alias("opened"), "closed"
    )
    return intervals.filter(F.col("closed") > F.col("opened"))


def compute_hourly_concurrency(intervals: DataFrame) -> DataFrame:
    """Return the number of intervals open during each hour, the peak concurrency and its time.

    Concurrency changes only at interval boundaries, so it is a running sum over those timestamps
    (a sweep line). The cost is independent of interval length.
    """
    is_start = F.col("edge") == "opened"
    event_counts = (
        intervals.unpivot([], ["opened", "closed"], "edge", "time")
        .groupBy("time")
        .agg(F.count_if(is_start).alias("starts"), F.count_if(~is_start).alias("ends"))
    )
    net_change = F.col("starts") - F.col("ends")
    concurrency = with_window_columns(
        event_counts, [F.asc("time")], sums={"level": net_change}
    )

    # Events exactly on the hour are already included in that hour's `opening_level`.
    has_boundary_event = F.min("time") == hour_start("hour")

    def sum_after_hour_start(delta: Column) -> Column:
        return F.sum(delta) - F.when(
            has_boundary_event, F.min_by(delta, "time")
        ).otherwise(0)

    hourly_stats = (
        concurrency.withColumn("hour", hour_number("time"))
        .groupBy("hour")
        .agg(
            F.sum(net_change).alias("net"),
            sum_after_hour_start(F.col("starts")).alias("later_starts"),
            sum_after_hour_start(net_change).alias("later_net"),
            F.min(F.struct((-F.col("level")).alias("depth"), "time")).alias("peak"),
        )
    )
    opening_level = F.col("opening_level")
    peak_level = -F.col("peak.depth")
    peak_at = F.when(peak_level > opening_level, F.col("peak.time")).otherwise(
        hour_start("hour")
    )
    return (
        _fill_hourly_gaps(
            hourly_stats.withColumn("closing_level", running_sum("net", "hour"))
        )
        .withColumn(
            "opening_level", F.col("closing_level") - coalesce_zero("later_net")
        )
        .select(
            hour_start("hour").alias("hour_start"),
            (opening_level + coalesce_zero("later_starts")).alias("open_orders"),
            F.greatest(opening_level, peak_level).alias("peak_open"),
            peak_at.alias("peak_at"),
        )
        .filter(F.col("open_orders") > 0)
    )


def _fill_hourly_gaps(hourly_stats: DataFrame) -> DataFrame:
    """Add rows for hours with no events, but only while at least one interval is open."""
    hour, last_hour = F.col("hour"), F.col("last")
    gap_end = F.lead(hour).over(chronological_window("hour")) - 1
    # Split each gap into weeks first to bound the size of the exploded arrays.
    week = F.col("week")
    return (
        hourly_stats.withColumn(
            "last", F.when(F.col("closing_level") > 0, gap_end).otherwise(hour)
        )
        .withColumn("week", F.explode(F.sequence(hour, last_hour, F.lit(_WEEK_HOURS))))
        .withColumn(
            "own",
            F.explode(F.sequence(week, F.least(week + _WEEK_HOURS - 1, last_hour))),
        )
        .select(
            *(
                F.when(F.col("own") == hour, F.col(name)).alias(name)
                for name in _HOUR_EVENTS
            ),
            "closing_level",
            F.col("own").alias("hour"),
        )
    )


def find_duplicate_submissions(
    orders: DataFrame, user_actions: DataFrame, max_gap: dt.timedelta
) -> DataFrame:
    """Return orders placed within `max_gap` of the user's previous order with the same basket."""
    user_orders = (
        filter_non_empty_orders(orders)
        .filter(known("creation_time"))
        .join(get_order_owners(user_actions).filter(known("user_id")), "order_id")
        .select(
            "order_id",
            "user_id",
            "creation_time",
            F.sort_array("product_ids").alias("basket"),
            "is_paid",
        )
    )
    orders_with_previous = with_window_columns(
        user_orders,
        [F.asc("creation_time"), F.asc("order_id")],
        ["user_id", "basket"],
        previous={
            f"previous_{name}": name
            for name in ("order_id", "creation_time", "is_paid")
        },
    )
    gap = F.col("creation_time") - F.col("previous_creation_time")
    return orders_with_previous.filter(gap <= F.lit(max_gap)).select(
        "order_id",
        "user_id",
        "previous_order_id",
        seconds_between("previous_creation_time", "creation_time").alias("gap_seconds"),
        (F.col("is_paid") & F.col("previous_is_paid")).alias("both_paid"),
    )

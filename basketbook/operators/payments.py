"""Order payment status derived from the user action log.

Two rules are in use. An order is *paid* if it has exactly one log row, regardless of the action,
since a cancellation normally adds a second row. It is *uncancelled* if it has no cancellation row.
The rules agree on a clean log. Revenue uses *paid*; a user's first payment uses *uncancelled*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.functions.actions import is_cancellation
from basketbook.functions.clock import day
from basketbook.functions.columns import known, coalesce_false
from basketbook.operators.joins import lookup


def aggregate_order_activity(user_actions: DataFrame) -> DataFrame:
    """Aggregate the log to one row per order, with `action_rows`, `cancel_rows` and `is_paid`.

    A paid order also gets the `user_id`, `time` and `date` of its only row, which avoids a join
    back to the log. These columns are null for other orders.
    """
    order_activity = (
        user_actions.filter(known("order_id"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("action_rows"),
            F.count_if(is_cancellation()).alias("cancel_rows"),
            F.max("user_id").alias("user_id"),
            F.max("time").alias("time"),
        )
    )
    is_paid = F.col("action_rows") == 1
    return order_activity.withColumns(
        {
            "is_paid": is_paid,
            "user_id": F.when(is_paid, F.col("user_id")),
            "time": F.when(is_paid, F.col("time")),
            "date": F.when(is_paid, day("time")),
        }
    )


def with_activity(
    orders: DataFrame, user_actions: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the columns from `aggregate_order_activity` to a DataFrame with one row per order.

    With `how="full"`, orders that appear only in the log are also included.
    """
    joined = orders.join(aggregate_order_activity(user_actions), "order_id", how)
    return joined.fillna({"action_rows": 0, "cancel_rows": 0, "is_paid": False})


def paid_orders(user_actions: DataFrame) -> DataFrame:
    """Return the `order_id`, `user_id`, `time` and `date` of every paid order."""
    paid_activity = aggregate_order_activity(user_actions).filter("is_paid")
    return paid_activity.select("order_id", "user_id", "time", "date")


def flag_paid(actions: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Add `is_paid` to `actions`, which may contain any number of log rows per order."""
    paid_flags = paid_orders(user_actions).select(
        "order_id", F.lit(True).alias("is_paid")
    )
    return lookup(actions, paid_flags, "order_id").withColumn(
        "is_paid", coalesce_false("is_paid")
    )


def cancelled_orders(user_actions: DataFrame) -> DataFrame:
    """Return the distinct `order_id` of every order with a cancellation."""
    return (
        user_actions.filter(is_cancellation() & known("order_id"))
        .select("order_id")
        .distinct()
    )


def filter_uncancelled_actions(
    user_actions: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Filter the log, or its aggregate `among` if given, to rows of uncancelled orders."""
    actions = (user_actions if among is None else among).filter(known("order_id"))
    return lookup(actions, cancelled_orders(user_actions), "order_id", "left_anti")


def get_order_owners(user_actions: DataFrame) -> DataFrame:
    """Return the owner, `is_paid`, `cancelled` and `cancelled_at` of each order in the log.

    `user_id` is the order's earliest non-null user id. Null timestamps sort last, and ties are
    broken by the lowest id. `first_user_id` comes from the earliest row even if it is null, so it
    reflects only what was known when the order was placed.
    """
    is_undated = F.col("time").isNull().alias("undated")
    owner_sort_key = F.struct(is_undated, "time", "user_id")
    first_action_sort_key = F.struct(
        is_undated, "time", coalesce_false(is_cancellation()), "user_id"
    )
    return (
        user_actions.filter(known("order_id"))
        .groupBy("order_id")
        .agg(
            F.min(F.when(known("user_id"), owner_sort_key))["user_id"].alias("user_id"),
            F.min(first_action_sort_key)["user_id"].alias("first_user_id"),
            (F.count("*") == 1).alias("is_paid"),
            F.bool_or(is_cancellation()).alias("cancelled"),
            F.min(F.when(is_cancellation(), F.col("time"))).alias("cancelled_at"),
        )
    )


def compute_payment_status(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Return the paid and uncancelled status of every order found in either table."""
    order_ids = orders.select("order_id", F.lit(True).alias("in_orders"))
    joined = order_ids.join(
        aggregate_order_activity(user_actions), "order_id", "full"
    ).fillna({"in_orders": False, "action_rows": 0, "cancel_rows": 0, "is_paid": False})
    is_uncancelled = (F.col("action_rows") > 0) & (F.col("cancel_rows") == 0)
    return joined.select(
        "order_id",
        "in_orders",
        "action_rows",
        "cancel_rows",
        "is_paid",
        is_uncancelled.alias("is_uncancelled"),
        (F.col("is_paid") != is_uncancelled).alias("rules_disagree"),
    )

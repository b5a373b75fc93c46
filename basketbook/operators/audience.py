"""Audience metrics: active, paying and new users, and revenue per user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketbook.functions.clock import day, seconds_between
from basketbook.functions.columns import known, coalesce_false, coalesce_zero
from basketbook.functions.money import to_money, ratio, total
from basketbook.operators.baskets import filter_non_empty_orders, build_order_facts
from basketbook.operators.joins import lookup
from basketbook.operators.ordered import with_window_columns
from basketbook.operators.payments import flag_paid, filter_uncancelled_actions
from basketbook.policy import DateRange
from basketbook.sources.merge import build_id_range_filter


def deduplicate_order_visits(user_actions: DataFrame) -> DataFrame:
    """Return distinct `order_id`, `user_id` and `date` rows, so duplicates cannot inflate joins."""
    return user_actions.select(
        "order_id", "user_id", day("time").alias("date")
    ).distinct()


def build_audience_rows(
    order_facts: DataFrame, orders: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """Build the `date`, `user_id`, paid `revenue` and `paid_orders` rows used for user metrics.

    Any action on a non-empty order makes its user active, and a paid order also contributes
    revenue. The two are unioned instead of joined, so no task has to process all actions of one
    order. An order with no actions adds a placeholder row with no date, user or revenue.
    """
    non_empty = filter_non_empty_orders(orders).select("order_id")
    visits = lookup(
        deduplicate_order_visits(user_actions), non_empty, "order_id", "left_semi"
    ).select("date", "user_id", F.lit(0).alias("paid_orders"))
    payments = order_facts.filter(
        (F.col("units") > 0) & (F.col("action_rows") <= 1)
    ).select(
        "date",
        "user_id",
        F.col("is_paid").cast("int").alias("paid_orders"),
        F.when(F.col("is_paid"), F.col("revenue")).alias("revenue"),
    )
    return payments.unionByName(visits, allowMissingColumns=True)


def build_period_audience(
    orders: DataFrame, products: DataFrame, user_actions: DataFrame, period: DateRange
) -> DataFrame:
    """Run `build_audience_rows` for `period` without pricing the entire order history.

    Only orders with an action in the period are needed, but each requires all of its actions. A
    filter on those orders' id ranges is therefore pushed down to both table scans.
    """
    id_filter = build_id_range_filter(
        user_actions.filter(period.holds(day("time"))), "order_id"
    )
    orders = orders.filter(id_filter)
    user_actions = user_actions.filter(id_filter)
    audience = build_audience_rows(
        build_order_facts(orders, products, user_actions), orders, user_actions
    )
    return audience.filter(period.holds(F.col("date")))


def user_days(full_order_facts: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Aggregate paid `revenue` and `paid_orders` per `user_id` and `date` in the action log.

    `in_ledger` indicates that the user acted on a non-empty order that day, and `is_uncancelled`
    that they acted on an order that was never cancelled.
    """
    is_non_empty = F.col("units") > 0
    is_sale = F.col("is_paid") & is_non_empty
    order_status = full_order_facts.select(
        "order_id",
        F.when(is_sale, F.col("revenue")).alias("revenue"),
        is_sale.alias("is_sale"),
        is_non_empty.alias("in_ledger"),
        (F.col("cancel_rows") == 0).alias("is_uncancelled"),
    )
    return (
        lookup(deduplicate_order_visits(user_actions), order_status, "order_id")
        .groupBy("user_id", "date")
        .agg(
            total("revenue").alias("revenue"),
            F.count_if("is_sale").alias("paid_orders"),
            *(F.bool_or(flag).alias(flag) for flag in ("in_ledger", "is_uncancelled")),
        )
    )


def build_ledger_audience(
    daily_activity: DataFrame, order_facts: DataFrame
) -> DataFrame:
    """Build rows from `user_days` that aggregate to the same totals as `build_audience_rows`."""
    orders_without_actions = order_facts.filter(
        (F.col("units") > 0) & (F.col("action_rows") == 0)
    )
    return daily_activity.filter("in_ledger").unionByName(
        orders_without_actions.select(F.lit(0).alias("paid_orders")),
        allowMissingColumns=True,
    )


def compute_daily_growth(daily_activity: DataFrame) -> DataFrame:
    """Compute daily `revenue`, `paid_orders`, `new_users` and `new_paying_users` from `user_days`.

    The first payment with a null `user_id` also sets `has_first_payer`, but is not counted.
    """
    # One row per user per day, so the number of dates bounds each partition, even for hot keys.
    user_window = Window.partitionBy("user_id")
    date = F.col("date")
    new_user_flags = {
        "is_new": date == F.min(date).over(user_window),
        "is_new_payer": date
        == F.min(F.when(F.col("is_uncancelled"), date)).over(user_window),
    }
    return (
        daily_activity.filter(known("date"))
        .withColumns(new_user_flags)
        .groupBy("date")
        .agg(
            total("revenue").alias("revenue"),
            F.sum("paid_orders").alias("paid_orders"),
            F.count_if("is_new").alias("new_users"),
            F.count_if(F.col("is_new_payer") & known("user_id")).alias(
                "new_paying_users"
            ),
            F.bool_or("is_new_payer").alias("has_first_payer"),
            F.bool_or("in_ledger").alias("in_ledger"),
        )
    )


def aggregate_per_user(audience: DataFrame, *keys: str) -> DataFrame:
    """Sum audience rows by `keys` and `user_id`. Null user ids form a single group."""
    return audience.groupBy(*keys, "user_id").agg(
        total("revenue").alias("revenue"), F.sum("paid_orders").alias("paid_orders")
    )


def compute_audience_measures(audience: DataFrame, *keys: str) -> DataFrame:
    """Compute `revenue`, `active_users`, `paying_users` and `paid_orders` per `keys`.

    Pre-aggregating by user turns the distinct counts into plain counts. Null user ids are excluded
    from the user counts, but their revenue and orders are included.
    """
    return (
        aggregate_per_user(audience, *keys)
        .groupBy(*keys)
        .agg(
            total("revenue").alias("revenue"),
            F.count("user_id").alias("active_users"),
            F.count_if(known("user_id") & (F.col("paid_orders") > 0)).alias(
                "paying_users"
            ),
            F.sum("paid_orders").alias("paid_orders"),
        )
    )


def with_unit_ratios(measures: DataFrame) -> DataFrame:
    """Add revenue per active user (`arpu`), per paying user (`arppu`) and per order (`aov`)."""
    return measures.withColumns(
        {
            "arpu": ratio("revenue", "active_users"),
            "arppu": ratio("revenue", "paying_users"),
            "aov": ratio("revenue", "paid_orders"),
        }
    )


def compute_trailing_measures(
    audience: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Compute audience measures over the trailing `window_days` for every date with activity.

    A user stays in the window for `window_days` after each active day. Each user-day emits deltas
    for when its coverage starts and ends, excluding overlap with the user's previous active day.
    Their running sum is the exact distinct count, so the cost is independent of the window size.
    """
    has_paid = F.col("paid_orders") > 0
    # One row per user per day, so the number of dates bounds each partition, even for hot keys.
    lookback = (
        Window.partitionBy("user_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def days_since(date: Column) -> Column:
        return F.least(
            F.datediff("date", F.max(date).over(lookback)), F.lit(max(window_sizes))
        )

    totals_by_gap = (
        aggregate_per_user(audience.filter(known("date")), "date")
        .withColumns(
            {
                "active_gap": days_since(F.col("date")),
                "paying_gap": days_since(F.when(has_paid, F.col("date"))),
            }
        )
        .groupBy("date", "active_gap", "paying_gap")
        .agg(
            F.count("user_id").alias("active_users"),
            F.count_if(known("user_id") & has_paid).alias("paying_users"),
            total("revenue").alias("revenue"),
            F.sum("paid_orders").alias("paid_orders"),
        )
        .withColumn("window_days", F.explode(F.lit(sorted(set(window_sizes)))))
    )
    measures = ["revenue", "active_users", "paying_users", "paid_orders", "priced_rows"]
    deltas = (
        totals_by_gap.select("window_days", F.inline(_window_deltas()))
        .groupBy("window_days", "date")
        .agg(
            F.bool_or("is_active").alias("is_active"),
            *(F.sum(m).alias(m) for m in measures),
        )
    )
    running_window = Window.partitionBy("window_days").orderBy("date")
    return (
        deltas.withColumns(
            {measure: F.sum(measure).over(running_window) for measure in measures}
        )
        .filter("is_active")
        .withColumn(
            "revenue", to_money(F.when(F.col("priced_rows") > 0, F.col("revenue")))
        )
        .select(
            "date",
            "window_days",
            "revenue",
            "active_users",
            "paying_users",
            "paid_orders",
        )
    )


def _window_deltas() -> Column:
    """Return the deltas for a group of user-days entering and leaving the trailing window."""
    measures = {
        "revenue": coalesce_zero("revenue"),
        "priced_rows": known("revenue").cast("int"),
        "paid_orders": F.col("paid_orders"),
        "active_users": F.col("active_users"),
        "paying_users": F.col("paying_users"),
    }

    def build_delta(
        offset_days: Column, sign: int, *names: str, is_active: bool = False
    ) -> Column:
        return F.struct(
            F.date_add("date", offset_days).alias("date"),
            F.lit(is_active).alias("is_active"),
            *(
                (value * (sign if n in names else 0)).alias(n)
                for n, value in measures.items()
            ),
        )

    window_days = F.col("window_days")
    return F.array(
        build_delta(
            F.lit(0), 1, "revenue", "priced_rows", "paid_orders", is_active=True
        ),
        build_delta(
            window_days - F.least("active_gap", window_days), 1, "active_users"
        ),
        build_delta(
            window_days - F.least("paying_gap", window_days), 1, "paying_users"
        ),
        build_delta(window_days, -1, *measures),
    )


def get_user_first_seen(user_actions: DataFrame) -> DataFrame:
    """Return the `first_date` of activity for each `user_id`. Null user ids count as one user."""
    return user_actions.groupBy("user_id").agg(day(F.min("time")).alias("first_date"))


def flag_new_users(df: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Add `is_new`: whether `date` is the user's first active date. False for a null user or date.

    Including the date in the join key reduces skew by spreading a shared account over many tasks.
    """
    first_dates = first_seen.filter(known("user_id", "first_date")).select(
        "user_id", F.col("first_date").alias("date"), F.lit(True).alias("is_new")
    )
    flagged = df.join(first_dates, ["user_id", "date"], "left")
    return flagged.select(*df.columns, coalesce_false("is_new").alias("is_new"))


def get_active_dates(user_actions: DataFrame) -> DataFrame:
    """Return each distinct `date` with at least one user action."""
    return (
        user_actions.filter(known("time")).select(day("time").alias("date")).distinct()
    )


def count_daily_new_users(first_seen: DataFrame) -> DataFrame:
    """Count `new_users` per `date`. Dates with no new users are omitted."""
    by_date = first_seen.filter(known("first_date")).groupBy(
        F.col("first_date").alias("date")
    )
    return by_date.agg(F.count("*").alias("new_users"))


def count_daily_new_paying_users(user_actions: DataFrame) -> DataFrame:
    """Count `new_paying_users` by the `date` of their first action on an uncancelled order.

    The first such date for a null `user_id` produces a row, but does not increase the count.
    """
    visits = filter_uncancelled_actions(
        user_actions, among=deduplicate_order_visits(user_actions)
    )
    first_paid = (
        visits.filter(known("date")).groupBy("user_id").agg(F.min("date").alias("date"))
    )
    return first_paid.groupBy("date").agg(F.count("user_id").alias("new_paying_users"))


def count_daily_first_actions(user_actions: DataFrame) -> DataFrame:
    """Count daily `new_users`, and the `first_action_payers` whose first action is a paid order.

    Timestamp ties are broken by the lowest order id.
    """
    user_window = Window.partitionBy("user_id").orderBy(
        "time", F.asc_nulls_last("order_id")
    )
    # Spark also applies this limit map-side, shuffling one row per user per input partition.
    first_actions = (
        user_actions.filter(known("time"))
        .withColumn("position", F.row_number().over(user_window))
        .filter(F.col("position") == 1)
    )
    return (
        flag_paid(first_actions, user_actions)
        .groupBy(day("time").alias("date"))
        .agg(
            F.count("*").alias("new_users"),
            F.count_if("is_paid").alias("first_action_payers"),
        )
    )


def action_ledger(order_facts: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Return each action on a non-empty order with `revenue`, `is_paid` and `is_new`.

    An order with no actions produces one row with a null date, user and action.
    """
    non_empty_orders = order_facts.filter(F.col("units") > 0)
    order_columns = ["order_id", "revenue", "is_paid"]
    actions = user_actions.select(
        day("time").alias("date"), "user_id", "order_id", "action"
    )
    enriched = lookup(
        actions, non_empty_orders.select(*order_columns), "order_id", "inner"
    )
    orders_without_actions = non_empty_orders.filter(F.col("action_rows") == 0).select(
        *order_columns, F.lit(False).alias("is_new")
    )
    flagged = flag_new_users(enriched, get_user_first_seen(user_actions))
    return flagged.unionByName(orders_without_actions, allowMissingColumns=True)


def with_action_sequence(actions: DataFrame, actor_col: str) -> DataFrame:
    """Add `action_number` and `seconds_since_previous`, partitioned by `actor_col`.

    Rows are ordered by time, order id and action, nulls last. Null actors form one partition.
    """
    order_by = [F.asc_nulls_last(name) for name in ("time", "order_id", "action")]
    sequenced = with_window_columns(
        actions,
        order_by,
        [actor_col],
        sums={"action_number": F.lit(1)},
        previous={"time_before": "time"},
    )
    gap_seconds = seconds_between("time_before", "time")
    return sequenced.withColumn("seconds_since_previous", gap_seconds).drop(
        "time_before"
    )

"""Customer analytics: cohorts, RFM scores, growth accounting and time to reorder.

Per-user windows run on one row per day or week, so even the guest account's partition is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketbook.functions.clock import week_start, weeks_between
from basketbook.functions.columns import coalesce_zero
from basketbook.functions.money import to_money, percent, total, sum_or_zero
from basketbook.operators.ordered import with_window_columns, with_row_number
from basketbook.operators.series import (
    fill_gaps,
    chronological_window,
    global_aggregate,
    running_sum,
)
from basketbook.sources.workspace import materialize

RFM_SCORE_LEVELS = 5


def user_weeks(df: DataFrame) -> DataFrame:
    """Sum `revenue` for each `user_id` and `week` in which the user has a dated row."""
    by_user_week = df.groupBy("user_id", week_start("date").alias("week"))
    return by_user_week.agg(sum_or_zero("revenue").alias("revenue"))


def build_cohort_matrix(weekly_activity: DataFrame) -> DataFrame:
    """Return `cohort_users`, `active_users` and `revenue` per `cohort_week` and `week_number`.

    A user's cohort is their first active week. Every cohort extends to the last week in the data.
    """
    age = F.col("age")
    cohort_activity = (
        weekly_activity.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("users"), total("revenue").alias("revenue"))
        .withColumn("age", weeks_between("cohort_week", "week"))
        .withColumn("last_age", weeks_between("cohort_week", _max_date("week")))
    )
    # Week 0 includes every user in the cohort, so explode it to give each week the cohort size.
    week_numbers = F.sequence(age, F.when(age == 0, F.col("last_age")).otherwise(age))
    is_activity_week = age == F.col("week_number")
    return (
        cohort_activity.withColumn("week_number", F.explode(week_numbers))
        .groupBy("cohort_week", "week_number")
        .agg(
            F.sum(F.when(age == 0, F.col("users"))).alias("cohort_users"),
            coalesce_zero(F.sum(F.when(is_activity_week, F.col("users")))).alias(
                "active_users"
            ),
            sum_or_zero(F.when(is_activity_week, F.col("revenue"))).alias("revenue"),
        )
    )


def compute_customer_totals(sales: DataFrame) -> DataFrame:
    """Return `recency_days` (as of the last sale overall), `paid_orders` and `revenue` per user."""
    totals = materialize(
        sales.groupBy("user_id").agg(
            F.max("date").alias("last_date"),
            F.count("*").alias("paid_orders"),
            total("revenue").alias("revenue"),
        )
    )
    (as_of_date,) = totals.agg(F.max("last_date")).first()
    recency = F.datediff(F.lit(as_of_date).cast("date"), "last_date")
    return totals.select(
        "user_id", recency.alias("recency_days"), "paid_orders", "revenue"
    )


def compute_rfm_scores(customers: DataFrame) -> DataFrame:
    """Score `compute_customer_totals` rows from 1 to 5 by the share of users ranked strictly lower.

    A score depends only on which of four exact quintile thresholds the metric exceeds. Thresholds
    are computed from distinct value counts, so the user rows are never sorted or joined.
    """
    metrics = {
        "recency_score": to_money(-F.col("recency_days")),
        "frequency_score": to_money("paid_orders"),
        "monetary_score": F.col("revenue"),
    }
    value_counts = (
        customers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    cumulative_counts = with_window_columns(
        value_counts, [F.asc("merit")], ["score"], sums={"reached": F.col("count")}
    )
    num_customers = customers.count()
    quintiles = cumulative_counts.groupBy("score").agg(
        *(
            F.min(
                F.when(
                    F.col("reached") * RFM_SCORE_LEVELS >= level * num_customers,
                    F.col("merit"),
                )
            )
            for level in range(1, RFM_SCORE_LEVELS)
        )
    )
    thresholds = {score: values for score, *values in quintiles.collect()}
    return customers.withColumns(
        {
            score: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(score, ())
                ),
                F.lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def compute_revenue_by_percentile(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by customer spend percentile, highest spenders first."""
    user_spend = sales.groupBy("user_id").agg(total("revenue").alias("spend"))
    ranked = with_row_number(user_spend, "rank", [F.desc("spend"), F.asc("user_id")])
    percentile = F.call_function("div", F.col("rank") * 100 - 1, F.col("buyers")) + 1
    percentile_totals = (
        ranked.withColumn("buyers", global_aggregate(ranked, F.count("*")))
        .groupBy(percentile.cast("int").alias("percent_band"))
        .agg(
            F.count("*").alias("paying_users"),
            total("spend").alias("revenue"),
            F.min("spend").alias("min_user_revenue"),
        )
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return percentile_totals.withColumns(
        {
            "share_in_revenue": percent("revenue", total_revenue),
            "cumulative_share": percent(
                running_sum("revenue", "percent_band"), total_revenue
            ),
        }
    )


def compute_growth_accounting(sales: DataFrame) -> DataFrame:
    """Return weekly revenue and its new, returned, expansion, contraction and lost movements."""
    user_window = Window.partitionBy("user_id").orderBy("week")
    spend = F.col("revenue")
    prev_spend = F.col("spend_before")
    gap_weeks = F.col("pause")
    is_retained = gap_weeks == 1
    components = {
        "revenue": spend,
        "new_revenue": F.when(gap_weeks.isNull(), spend),
        "returned_revenue": F.when(gap_weeks > 1, spend),
        "expansion": F.when(is_retained & (spend > prev_spend), spend - prev_spend),
        "contraction": F.when(is_retained & (spend < prev_spend), prev_spend - spend),
        "retained": F.when(is_retained, prev_spend),
    }
    weekly_totals = (
        user_weeks(sales)
        .withColumn("spend_before", F.lag("revenue").over(user_window))
        .withColumn("pause", weeks_between(F.lag("week").over(user_window), "week"))
        .groupBy(F.col("week").alias("week_start"))
        .agg(*(total(amount).alias(name) for name, amount in components.items()))
    )
    prev_week_revenue = coalesce_zero(
        F.lag("revenue").over(chronological_window("week_start"))
    )
    return (
        fill_gaps(weekly_totals, "week_start", step=7)
        .fillna(0)
        .withColumn("lost_revenue", to_money(prev_week_revenue - F.col("retained")))
        .drop("retained")
    )


def compute_reorder_survival(sales: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days between a user's first and second purchase."""
    user_window = Window.partitionBy("user_id").orderBy("date")
    second_date = F.when(F.col("count") > 1, F.col("date")).otherwise(
        F.lead("date").over(user_window)
    )
    is_first = F.lag("date").over(user_window).isNull()
    # Later purchase dates are included only to find the end of the observation period.
    durations = (
        sales.groupBy("user_id", "date")
        .count()
        .withColumns(
            {"is_first": is_first, "second_date": F.when(is_first, second_date)}
        )
        .groupBy("date", "is_first", "second_date")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "wait_days",
            F.datediff(F.coalesce("second_date", _max_date("date")), "date"),
        )
        .filter("is_first")
    )
    has_reordered = F.col("second_date").isNotNull()
    event_counts = durations.groupBy("wait_days").agg(
        coalesce_zero(F.sum(F.when(has_reordered, F.col("users")))).alias("reordered"),
        coalesce_zero(F.sum(F.when(~has_reordered, F.col("users")))).alias("censored"),
    )
    exit_count = F.col("reordered") + F.col("censored")
    conditional_survival = 1 - F.col("reordered") / F.col("at_risk")
    return (
        event_counts.withColumn(
            "at_risk", F.sum(exit_count).over(Window.orderBy(F.desc("wait_days")))
        )
        .withColumn(
            "still_waiting",
            F.product(conditional_survival).over(chronological_window("wait_days")),
        )
        .select("wait_days", "at_risk", "reordered", "censored", "still_waiting")
    )


def count_idle_transitions(sales: DataFrame, max_idle_weeks: int) -> DataFrame:
    """Return `user_weeks`, `revenue` and transition counts for each `idle_weeks` state.

    In the following week a user either purchases (`bought`) or stays inactive (`idled`). Purchase
    weeks are first aggregated by next purchase week, so idle weeks are never exploded per user.
    """
    user_window = Window.partitionBy("user_id").orderBy("week")
    interval_end = F.coalesce("next_week", F.date_add(_max_date("week"), 7))
    purchase_intervals = (
        user_weeks(sales)
        .withColumn("next_week", F.lead("week").over(user_window))
        .groupBy("week", "next_week")
        .agg(F.count("*").alias("users"), total("revenue").alias("revenue"))
        .withColumn("last_step", weeks_between("week", interval_end) - 1)
    )
    step, users = F.col("step"), F.col("users")
    buys_next_week = (step == F.col("last_step")) & F.col("next_week").isNotNull()
    return (
        purchase_intervals.withColumn(
            "step", F.explode(F.sequence(F.lit(0), "last_step"))
        )
        .groupBy(F.least(step, F.lit(max_idle_weeks)).alias("idle_weeks"))
        .agg(
            F.sum(users).alias("user_weeks"),
            sum_or_zero(F.when(step == 0, F.col("revenue"))).alias("revenue"),
            coalesce_zero(F.sum(F.when(buys_next_week, users))).alias("bought"),
            coalesce_zero(F.sum(F.when(step < F.col("last_step"), users))).alias(
                "idled"
            ),
        )
    )


def _max_date(date_col: str) -> Column:
    """Return the latest date using a global window. Use only on data already aggregated by date."""
    return F.max(date_col).over(Window.partitionBy())

"""Sketch- and sample-based estimates for when exact queries over the full log are too costly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.chance import poisson_from_uniform, hash_uniform
from basketbook.functions.clock import day, month_start, week_start
from basketbook.functions.columns import known
from basketbook.functions.money import from_cents, to_money, ratio, to_cents, total
from basketbook.operators.payments import flag_paid
from basketbook.operators.series import chronological_window, running_sum
from basketbook.sources.stored import publish
from basketbook.sources.workspace import materialize

# A sketch size of 2^14 gives a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def approx_unit_economics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative ARPU using one HyperLogLog sketch of users per day.

    The sketches are written to `daily_audience_sketches` and can be merged over any set of days.
    """
    dataset = BusinessDataset(spark, source)
    sketches = (
        dataset.user_actions.filter(known("time"))
        .groupBy(day("time").alias("date"))
        .agg(F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"))
    )
    daily_revenue = dataset.sales.groupBy("date").agg(total("revenue").alias("revenue"))
    cumulative_sketch = F.hll_union_agg("users", allowDifferentLgConfigK=True).over(
        chronological_window()
    )
    return (
        publish(sketches, target, "daily_audience_sketches")
        .join(daily_revenue, "date", "left")
        .fillna({"revenue": 0})
        .select(
            "date",
            "revenue",
            to_money(running_sum("revenue")).alias("total_revenue"),
            F.hll_sketch_estimate("users").alias("active_users"),
            F.hll_sketch_estimate(cumulative_sketch).alias("total_users"),
        )
        .withColumn("arpu", ratio("revenue", "active_users"))
        .withColumn("running_arpu", ratio("total_revenue", "total_users"))
    )


def approx_audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate user overlap for every pair of weeks by intersecting weekly theta sketches."""
    weekly_sketches = materialize(
        BusinessDataset(spark, source)
        .visits.groupBy(week_start("date").alias("week"))
        .agg(F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"))
        .withColumn("users", F.theta_sketch_estimate("sketch"))
        .withColumn("number", F.row_number().over(chronological_window("week")))
    )
    earlier, later = (
        weekly_sketches.toDF(*(f"{prefix}_{name}" for name in weekly_sketches.columns))
        for prefix in ("earlier", "later")
    )
    overlap = F.theta_sketch_estimate(
        F.theta_intersection("earlier_sketch", "later_sketch")
    )
    return (
        later.filter(F.col("later_number") > 1)
        .withColumn(
            "earlier_number", F.explode(F.sequence(F.lit(1), F.col("later_number") - 1))
        )
        .join(earlier, "earlier_number")
        .withColumn("shared_users", F.least(overlap, "earlier_users", "later_users"))
        .select(
            "earlier_week", "later_week", "earlier_users", "later_users", "shared_users"
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: str, percentiles: tuple[int, ...] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per week, plus an overall row with a null `week_start`."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        BusinessDataset(spark, source)
        .sales.filter(known("date"))
        .select(
            week_start("date").alias("week_start"), to_cents("revenue").alias("cents")
        )
        .rollup("week_start")
        .agg(
            F.count("*").alias("paid_orders"),
            F.percentile_approx("cents", fractions, _QUANTILE_ACCURACY).alias("cents"),
        )
    )
    percentile_columns = (
        from_cents(F.col("cents")[i]).alias(f"p{p}") for i, p in enumerate(percentiles)
    )
    return summaries.select("week_start", "paid_orders", *percentile_columns)


def approx_heavy_accounts(
    spark: SparkSession, source: str, min_percent: float = 1.0
) -> DataFrame:
    """Find user and courier accounts with at least `min_percent` percent of their log's rows.

    A frequent-items sketch finds a small candidate set with no false negatives and without
    shuffling the log. Only those candidates are then counted individually.
    """
    dataset = BusinessDataset(spark, source)
    heavy_users = _find_heavy_hitters(dataset.user_actions, "user", min_percent)
    return heavy_users.unionByName(
        _find_heavy_hitters(dataset.courier_actions, "courier", min_percent)
    )


def user_panel_sample(
    spark: SparkSession, source: str, target: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Write sampled users' full action histories to `user_panel` and return per-user summaries.

    Sampling is deterministic and depends only on the user ID. Payment status comes from the full
    log, since a user outside the sample may have cancelled a sampled user's order.
    """
    actions = BusinessDataset(spark, source).user_actions
    sampled_actions = actions.filter(
        known("user_id") & (hash_uniform(F.lit("panel"), "user_id") < fraction)
    )
    panel = publish(flag_paid(sampled_actions, actions), target, "user_panel")
    return panel.groupBy("user_id").agg(
        F.count("*").alias("actions"),
        F.count_if("is_paid").alias("paid_orders"),
        day(F.min("time")).alias("first_date"),
    )


def aov_confidence_intervals(
    spark: SparkSession, source: str, level: float = 0.95, replicates: int = 1_000
) -> DataFrame:
    """Compute monthly AOV with confidence intervals from a user-level Poisson bootstrap.

    A hash determines each user's weight in each replicate. Weighted values are aggregated
    map-side, so each task shuffles only one row per month and replicate.
    """
    month_col = "month_start"
    orders = F.col("paid_orders")
    revenue = F.col("revenue")
    user_months = materialize(
        BusinessDataset(spark, source)
        .customer_sales.groupBy(month_start("date").alias(month_col), "user_id")
        .agg(F.count("*").alias("paid_orders"), total("revenue").alias("revenue"))
    )
    monthly_aov = user_months.groupBy(month_col).agg(
        F.count("*").alias("paying_users"),
        F.sum(orders).alias("paid_orders"),
        (F.sum(revenue).cast("double") / F.sum(orders)).alias("aov"),
    )
    # Sum integer cents so results are reproducible regardless of aggregation order.
    weight, cents = F.col("draws"), F.col("cents")
    intervals = (
        user_months.select(
            month_col, "user_id", orders, to_cents(revenue).alias("cents")
        )
        .repartition(spark.sparkContext.defaultParallelism, month_col, "user_id")
        .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
        .withColumn("chance", hash_uniform(month_col, "user_id", "replicate"))
        .withColumn("draws", poisson_from_uniform(F.col("chance")))
        .groupBy(month_col, "replicate")
        .agg(
            F.try_divide(F.sum(weight * cents), F.sum(weight * orders) * 100).alias(
                "aov"
            )
        )
        .groupBy(month_col)
        .agg(
            F.percentile("aov", (1 - level) / 2).alias("aov_low"),
            F.percentile("aov", (1 + level) / 2).alias("aov_high"),
        )
    )
    return monthly_aov.join(intervals, month_col)


def _find_heavy_hitters(log: DataFrame, log_type: str, min_percent: float) -> DataFrame:
    accounts = log.select(F.col(f"{log_type}_id").alias("account_id")).filter(
        known("account_id")
    )
    # The sketch has 200 / min_percent counters, which bounds the IDs collected to the driver.
    (candidates,) = accounts.freqItems(
        ["account_id"], support=min_percent / 200
    ).first()
    candidate_id = F.when(F.col("account_id").isin(candidates), F.col("account_id"))
    row_count = F.col("estimated_rows")
    return (
        accounts.groupBy(
            F.lit(log_type).alias("account_kind"), candidate_id.alias("account_id")
        )
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("log_rows", F.sum(row_count).over(Window.partitionBy()))
        .filter(
            known("account_id") & (row_count * 100 >= F.col("log_rows") * min_percent)
        )
    )

"""Customer value and retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.columns import known
from basketbook.functions.money import to_money, percent, ratio
from basketbook.operators import customers

_COHORT_KEYS = ("cohort_week", "week_number", "cohort_users")


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute the percentage of each weekly acquisition cohort active in each subsequent week."""
    visits = BusinessDataset(spark, source).visits.withColumn("revenue", F.lit(0))
    retention = percent("active_users", "cohort_users").alias("retention")
    cohort_matrix = customers.build_cohort_matrix(customers.user_weeks(visits))
    return cohort_matrix.select(*_COHORT_KEYS, "active_users", retention)


def cohort_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute cumulative revenue per acquired user by weekly cohort and cohort age."""
    dataset = BusinessDataset(spark, source)
    activity = dataset.customer_sales.unionByName(
        dataset.visits, allowMissingColumns=True
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_number")
    return (
        customers.build_cohort_matrix(customers.user_weeks(activity))
        .select(*_COHORT_KEYS, "revenue")
        .withColumn("total_revenue", to_money(F.sum("revenue").over(cohort_window)))
        .withColumn("value_per_user", ratio("total_revenue", "cohort_users"))
    )


def user_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each paying user from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        customers.compute_customer_totals(BusinessDataset(spark, source).customer_sales)
    )


def revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute cumulative revenue share by paying-user percentile (top 1%, top 2% and so on)."""
    return customers.compute_revenue_by_percentile(
        BusinessDataset(spark, source).sales.filter(known("user_id"))
    )


def revenue_growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Split weekly revenue change into new, reactivation, expansion, contraction and churn."""
    return customers.compute_growth_accounting(
        BusinessDataset(spark, source).customer_sales
    )


def second_order_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate time to second order, right-censoring customers who have not yet reordered."""
    return customers.compute_reorder_survival(
        BusinessDataset(spark, source).customer_sales
    )

"""Jobs for the catalogue change feed, price history, and price effects on revenue and demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.clock import day, midnight
from basketbook.functions.columns import known
from basketbook.functions.money import sum_or_zero
from basketbook.operators import catalogue
from basketbook.operators.baskets import explode_baskets
from basketbook.sources.stored import open_table, publish
from basketbook.sources.tables import SourceTables
from basketbook.sources.workspace import materialize


def catalogue_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the `catalogue` table and return the active products.

    The table keeps the latest change per product, including tombstones for deletions. The merge
    is therefore idempotent and independent of how changes are ordered or batched.
    """
    tables = SourceTables(spark, source)
    target_table = open_table(spark, target, "catalogue")
    if not target_table.exists:
        target_table.replace(catalogue.get_initial_states(tables.products))
    states = target_table.read().unionByName(
        catalogue.get_changed_states(tables.product_changes)
    )
    target_table.replace(catalogue.get_latest_states(states, "product_id"))
    active_products = target_table.read().filter("is_present")
    return active_products.select(
        "product_id", "name", "price", F.col("change_id").alias("last_change_id")
    )


def price_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the catalogue with validity periods (SCD Type 2) to preserve historical prices."""
    tables = SourceTables(spark, source)
    periods = catalogue.build_price_periods(tables.products, tables.product_changes)
    return publish(periods, target, "price_history")


def revenue_at_historic_prices(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily paid revenue at listed, point-in-time and latest prices."""
    business = BusinessDataset(spark, source)
    periods = materialize(
        catalogue.build_price_periods(business.products, business.product_changes)
    )
    units = catalogue.count_units_by_price_time(business.paid_baskets, periods)
    latest_prices = periods.filter(~known("valid_to"))
    price = F.col("price")
    return (
        catalogue.with_price_at(units, periods, "moment")
        .withColumnRenamed("price", "historic")
        .join(
            business.products.select("product_id", price.alias("listed")),
            "product_id",
            "left",
        )
        .join(
            latest_prices.select("product_id", price.alias("restated")),
            "product_id",
            "left",
        )
        .groupBy(day("moment").alias("date"))
        .agg(
            *(
                sum_or_zero(F.col("units") * F.col(basis)).alias(f"{basis}_revenue")
                for basis in ("listed", "historic", "restated")
            )
        )
    )


def price_elasticity(spark: SparkSession, source: str, min_days: int = 30) -> DataFrame:
    """Estimate each product's price elasticity from its daily unit share and its price at noon.

    `elasticity` is the least-squares slope of log share on log price. A product must have at
    least `min_days` days with sales and at least two distinct prices across those days.
    """
    business = BusinessDataset(spark, source)
    dated_baskets = business.paid_baskets.select(
        day("creation_time").alias("date"), "product_ids"
    )
    daily_units = materialize(
        explode_baskets(dated_baskets)
        .filter(known("date", "product_id"))
        .groupBy("date", "product_id")
        .count()
    )
    daily_totals = daily_units.groupBy("date").agg(F.sum("count").alias("all_units"))
    shares = daily_units.join(daily_totals, "date").select(
        "product_id",
        (midnight("date") + F.lit(dt.timedelta(hours=12))).alias("noon"),
        F.log(F.col("count") / F.col("all_units")).alias("log_share"),
    )
    periods = catalogue.build_price_periods(business.products, business.product_changes)
    return (
        catalogue.with_price_at(shares, periods, "noon")
        .filter(F.col("price") > 0)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sales_days"),
            F.count_distinct("price").alias("price_points"),
            F.regr_slope("log_share", F.log("price")).alias("elasticity"),
            F.regr_intercept("log_share", F.log("price")).alias("intercept"),
        )
        .filter((F.col("sales_days") >= min_days) & (F.col("price_points") > 1))
    )

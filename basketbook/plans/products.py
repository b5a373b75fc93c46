"""Jobs for product sales and market basket analysis."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.clock import week_start
from basketbook.functions.columns import known
from basketbook.functions.money import percent, total, sum_or_zero
from basketbook.operators.baskets import compute_product_revenue, compute_product_sales
from basketbook.operators.cooccurrence import (
    find_frequent_pairs,
    find_frequent_itemsets,
    build_product_sets,
)
from basketbook.operators.graph import component_roots
from basketbook.operators.joins import lookup
from basketbook.operators.ordered import with_window_columns
from basketbook.operators.series import global_aggregate
from basketbook.sources.workspace import materialize


def catalogue_sales(
    spark: SparkSession,
    source: str,
    class_a_percent: int = 80,
    class_b_percent: int = 95,
) -> DataFrame:
    """Compute sales and the ABC class for every product, including unsold products.

    A product's class is based on the cumulative revenue share of products with higher revenue.
    """
    business = BusinessDataset(spark, source)
    product_sales = materialize(
        compute_product_sales(business.paid_baskets, business.products)
    )
    tiers = product_sales.groupBy("revenue").agg(total("revenue").alias("tier"))
    cumulative_tiers = with_window_columns(
        tiers, [F.desc("revenue")], sums={"through": F.col("tier")}
    )
    scaled_preceding_revenue = (F.col("through") - F.col("tier")) * 100
    total_revenue = F.col("whole")
    abc_class = (
        F.when(scaled_preceding_revenue < total_revenue * class_a_percent, "A")
        .when(scaled_preceding_revenue < total_revenue * class_b_percent, "B")
        .otherwise("C")
    )
    return (
        product_sales.join(cumulative_tiers, "revenue")
        .withColumn("whole", global_aggregate(product_sales, F.sum("revenue")))
        .select(
            *product_sales.columns,
            percent("revenue", total_revenue).alias("share_in_revenue"),
            abc_class.alias("abc_class"),
        )
    )


def weekly_top_products(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Return each week's top product names by revenue, with revenue share and prior-week rank."""
    business = BusinessDataset(spark, source)
    weekly_baskets = business.paid_baskets.filter(known("date")).withColumn(
        "week_start", week_start("date")
    )
    # Window partitions are bounded: there is one row per week and catalogue name.
    week_window = Window.partitionBy("week_start")
    previous_week_window = (
        Window.partitionBy("name")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        compute_product_revenue(weekly_baskets, business.products, "week_start")
        .filter(known("revenue"))
        .withColumn(
            "revenue_rank", F.rank().over(week_window.orderBy(F.desc("revenue")))
        )
        .withColumn(
            "share_in_revenue", percent("revenue", F.sum("revenue").over(week_window))
        )
        .withColumn("previous_rank", F.max("revenue_rank").over(previous_week_window))
        .filter(F.col("revenue_rank") <= top)
        .select(
            "week_start",
            F.col("name").alias("product_name"),
            "revenue_rank",
            "revenue",
            "share_in_revenue",
            "previous_rank",
        )
    )


def product_pair_affinity(
    spark: SparkSession, source: str, min_orders: int = 5
) -> DataFrame:
    """Compute confidence and lift for product pairs that are frequently bought together."""
    product_sets = _materialize_paid_sets(BusinessDataset(spark, source))
    pair_orders = F.col("pair_orders")
    orders_a = F.col("orders_a")
    orders_b = F.col("orders_b")
    return find_frequent_pairs(product_sets, min_orders).withColumns(
        {
            "confidence_a_to_b": pair_orders / orders_a,
            "confidence_b_to_a": pair_orders / orders_b,
            "lift": pair_orders
            * float(product_sets.count())
            / (orders_a.cast("double") * orders_b),
        }
    )


def frequent_product_sets(
    spark: SparkSession,
    source: str,
    min_orders: int = 10,
    min_percent: Decimal = Decimal("0.2"),
) -> DataFrame:
    """Find frequent itemsets in paid baskets as candidates for product bundles.

    An itemset must appear in at least `min_orders` baskets and `min_percent` percent of baskets.
    """
    business = BusinessDataset(spark, source)
    product_sets = _materialize_paid_sets(business)
    min_support_count = max(
        min_orders, math.ceil(product_sets.count() * min_percent / 100)
    )
    exploded_ids = F.explode(F.split("product_set", ",").cast("array<bigint>"))
    return (
        find_frequent_itemsets(product_sets, min_support_count)
        .withColumn("product_id", exploded_ids)
        .join(business.products, "product_id")
        .groupBy("product_set")
        .agg(
            F.count("*").cast("int").alias("set_size"),
            F.max("orders").alias("paid_orders"),
            sum_or_zero("price").alias("set_price"),
        )
    )


def product_families(
    spark: SparkSession, source: str, min_orders: int = 5, min_percent: int = 5
) -> DataFrame:
    """Group products by connected component of the co-purchase graph, with revenue per family.

    Two products share an edge if they co-occur in at least `min_orders` paid orders and the
    Jaccard similarity of their order sets is at least `min_percent` percent.
    """
    business = BusinessDataset(spark, source)
    pair_orders = F.col("pair_orders")
    union_orders = F.col("orders_a") + F.col("orders_b") - pair_orders
    edges = find_frequent_pairs(_materialize_paid_sets(business), min_orders).filter(
        pair_orders * 100 >= union_orders * min_percent
    )
    roots = component_roots(edges, "product_a", "product_b").withColumnRenamed(
        "node", "product_id"
    )
    members = business.products.join(roots, "product_id", "left").select(
        "product_id", F.coalesce("root", "product_id").alias("family_id")
    )
    family_totals = (
        compute_product_sales(business.paid_baskets, business.products)
        .join(members, "product_id")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("family_size"), total("revenue").alias("family_revenue")
        )
    )
    return lookup(members, family_totals, "family_id", "inner")


def _materialize_paid_sets(business: BusinessDataset) -> DataFrame:
    product_sets = build_product_sets(business.orders, business.products)
    return materialize(
        product_sets.join(business.paid_orders, "order_id").select("items")
    )

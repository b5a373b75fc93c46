"""Basket pricing: derive order items, order values and sales from orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.functions.clock import day, midnight
from basketbook.functions.columns import known
from basketbook.functions.money import (
    from_cents,
    included_vat,
    to_money,
    to_cents,
    total,
)
from basketbook.operators.payments import paid_orders, with_activity
from basketbook.policy import TaxPolicy

# Maps each unit-level amount column to the name of its order-level total.
_ORDER_AMOUNTS = {"price": "revenue", "tax": "tax"}


def filter_non_empty_orders(orders: DataFrame) -> DataFrame:
    """Return orders with at least one basket item, including unknown or null product ids."""
    return orders.filter(F.size("product_ids") > 0)


def paid_baskets(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Return paid orders with their baskets and the `user_id`, `time` and `date` of payment."""
    return orders.join(paid_orders(user_actions), "order_id")


def explode_baskets(orders: DataFrame) -> DataFrame:
    """Explode baskets into one `product_id` row per unit. Repeated ids represent quantity."""
    return orders.withColumn("product_id", F.explode("product_ids")).drop("product_ids")


def build_order_items(
    orders: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per unit with its catalogue columns; `how="left"` keeps unknown products."""
    return explode_baskets(orders).join(products, "product_id", how)


def with_vat(
    products: DataFrame, reduced_vat_names: DataFrame, tax_policy: TaxPolicy
) -> DataFrame:
    """Add each product's `vat_rate` and the `tax` included in its price.

    VAT is rounded per unit, so it can be computed once per product instead of once per sale.
    """
    # Spark estimates an outer join's size as the product of its inputs, which would force a shuffle
    # join of all sold units with the catalogue. Semi and anti joins preserve its size estimate.
    reduced, standard = (
        products.join(reduced_vat_names, "name", how).withColumn(
            "vat_rate", F.lit(rate)
        )
        for how, rate in (
            ("left_semi", tax_policy.reduced_rate),
            ("left_anti", tax_policy.standard_rate),
        )
    )
    products_with_rate = reduced.unionByName(standard)
    unit_tax = included_vat("price", "vat_rate")
    return products_with_rate.select(
        *products.columns, "vat_rate", unit_tax.alias("tax")
    )


def order_values(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per order with its `creation_time`, `units`, `known_units` and `revenue`.

    `known_units` counts the items found in the catalogue, and `revenue` is null if none has a
    price. If `products` comes from `with_vat`, the order's `tax` is summed as well. Baskets are
    priced map-side, so only one narrow row per order is shuffled.
    """
    amounts = {
        col: alias for col, alias in _ORDER_AMOUNTS.items() if col in products.columns
    }
    prices = products.select(
        "product_id",
        F.lit(1).alias("listed"),
        *(to_cents(col).alias(col) for col in amounts),
    )
    items = orders.select(
        "order_id",
        "creation_time",
        F.posexplode_outer("product_ids").alias("position", "product_id"),
    )
    return (
        items.join(prices, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.max("creation_time").alias("creation_time"),
            F.count("position").alias("units"),
            F.count("listed").alias("known_units"),
            *(from_cents(F.sum(col)).alias(alias) for col, alias in amounts.items()),
        )
    )


def build_order_facts(
    orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """Return one row per order with the `order_values` and `aggregate_order_activity` columns."""
    return with_activity(order_values(orders, products), user_actions)


def build_full_order_facts(
    orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """Extend `build_order_facts` with log-only orders, whose `units` and amounts are null."""
    return with_activity(order_values(orders, products), user_actions, "full")


def aggregate_order_facts_by_day(order_facts: DataFrame) -> DataFrame:
    """Aggregate order facts by day, for metrics that need no user- or order-level detail.

    Each row sums `order_count` orders, grouped by creation date, payment date, paid status and
    whether they have any units, known units and actions.
    """
    count_columns = ("units", "known_units", "action_rows")
    amount_columns = [
        name for name in _ORDER_AMOUNTS.values() if name in order_facts.columns
    ]
    nonzero_flags = {f"has_{name}": F.col(name) > 0 for name in count_columns}
    return (
        order_facts.withColumns(
            nonzero_flags | {"creation_time": midnight(day("creation_time"))}
        )
        .groupBy("creation_time", "date", "is_paid", *nonzero_flags)
        .agg(
            F.count("*").alias("order_count"),
            *(F.sum(name).alias(name) for name in count_columns),
            *(total(name).alias(name) for name in amount_columns),
        )
        .drop(*nonzero_flags)
    )


def filter_assembled_orders(order_facts: DataFrame) -> DataFrame:
    """Return paid orders with at least one catalogue product, whether or not it has a price."""
    return order_facts.filter(F.col("is_paid") & (F.col("known_units") > 0))


def sales(order_facts: DataFrame) -> DataFrame:
    """Return paid orders with at least one priced product."""
    return order_facts.filter(F.col("is_paid") & known("revenue"))


def daily_revenue(order_facts: DataFrame) -> DataFrame:
    """Sum paid `revenue` by order creation `date`."""
    by_date = filter_assembled_orders(order_facts).groupBy(
        day("creation_time").alias("date")
    )
    return by_date.agg(total("revenue").alias("revenue"))


def compute_product_revenue(
    orders: DataFrame, products: DataFrame, *keys: str
) -> DataFrame:
    """Compute `revenue` per product `name` and any additional `keys`.

    Units are pre-aggregated by product id, so names and prices are joined once per product.
    """
    counts = (
        explode_baskets(orders)
        .groupBy(*keys, "product_id")
        .agg(F.count("*").alias("units"))
    )
    return (
        counts.join(products, "product_id")
        .groupBy(*keys, "name")
        .agg(total(F.col("units") * F.col("price")).alias("revenue"))
    )


def compute_product_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute `units`, `paid_orders` and `revenue` for every catalogue product; 0 if unsold."""
    # Append each basket's distinct products so that one pass counts both units and orders.
    items = orders.withColumn("size", F.size("product_ids")).select(
        "size", F.posexplode(F.concat("product_ids", F.array_distinct("product_ids")))
    )
    is_unit = F.col("pos") < F.col("size")
    counts = items.groupBy(F.col("col").alias("product_id")).agg(
        F.count_if(is_unit).alias("units"), F.count_if(~is_unit).alias("paid_orders")
    )
    revenue = to_money(F.col("units") * F.col("price")).alias("revenue")
    product_counts = products.join(counts, "product_id", "left").fillna(0)
    return product_counts.select("product_id", "name", "units", "paid_orders", revenue)

"""Catalogue history: change feed (CDC) processing and point-in-time price lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketbook.functions.clock import day, midnight
from basketbook.functions.columns import known
from basketbook.operators.baskets import explode_baskets

DELETE_CHANGE = "delete"


def get_initial_states(products: DataFrame) -> DataFrame:
    """Return the catalogue as initial product states that sort before all changes."""
    return products.select(
        "product_id",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(True).alias("is_present"),
        "name",
        "price",
    )


def get_changed_states(product_changes: DataFrame) -> DataFrame:
    """Return the product state after each change. Deleted products have a null name and price."""
    is_present = F.col("change_type") != DELETE_CHANGE
    return product_changes.select(
        "product_id",
        "changed_at",
        "change_id",
        is_present.alias("is_present"),
        F.when(is_present, F.col("name")).alias("name"),
        F.when(is_present, F.col("price")).alias("price"),
    )


def get_latest_states(states: DataFrame, *keys: str) -> DataFrame:
    """Return the latest state per `keys` by `changed_at`, breaking ties by highest `change_id`.

    Deletes are kept as tombstones so that an older, late-arriving change cannot undo them.
    """
    state = F.struct(*(name for name in states.columns if name not in keys))
    latest = F.max_by(state, F.struct("changed_at", "change_id")).alias("latest")
    return states.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def build_price_periods(products: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's `name` and `price` while it is listed.

    `valid_from` is inclusive and `valid_to` exclusive; null means unbounded.
    """
    states = get_initial_states(products).unionByName(
        get_changed_states(product_changes)
    )
    product_window = Window.partitionBy("product_id").orderBy(
        F.asc_nulls_first("changed_at")
    )
    attributes = F.struct("is_present", "name", "price")
    return (
        get_latest_states(states, "product_id", "changed_at")
        .withColumn(
            "alters", ~attributes.eqNullSafe(F.lag(attributes).over(product_window))
        )
        .filter("alters")
        .withColumn("valid_to", F.lead("changed_at").over(product_window))
        .filter("is_present")
        .select(
            "product_id",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            "name",
            "price",
        )
    )


def with_price_at(df: DataFrame, periods: DataFrame, time_col: str) -> DataFrame:
    """Add the `price` of each row's `product_id` as of `time_col`; null if none was in effect.

    Each row is compared with all periods of its product, so aggregate sales before pricing them.
    """
    prices = periods.drop("name").withColumnRenamed("product_id", "priced_id")
    join_condition = (
        (F.col("product_id") == F.col("priced_id"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(time_col)))
        & (F.col("valid_to").isNull() | (F.col(time_col) < F.col("valid_to")))
    )
    return df.join(prices, join_condition, "left").select(*df.columns, "price")


def count_units_by_price_time(orders: DataFrame, periods: DataFrame) -> DataFrame:
    """Count `units` per `product_id` and `moment`, the timestamp used to look up their price.

    `moment` is the product's latest same-day change at or before the order, or else midnight. Each
    unit is therefore joined only to that day's changes, however long the product's history is.
    """
    product_window = Window.partitionBy("changed_id").orderBy("changed_at")
    changes = (
        periods.select(
            F.col("product_id").alias("changed_id"),
            F.explode(F.array("valid_from", "valid_to")).alias("changed_at"),
        )
        .filter(known("changed_at"))
        .distinct()
        .withColumn("next_change", F.lead("changed_at").over(product_window))
    )
    ordered_at = F.col("creation_time")
    is_latest_same_day_change = (
        (F.col("product_id") == F.col("changed_id"))
        & (F.col("day_start") == midnight(day("changed_at")))
        & (F.col("changed_at") <= ordered_at)
        & (F.col("next_change").isNull() | (ordered_at < F.col("next_change")))
    )
    dated_orders = orders.filter(known("creation_time")).select(
        ordered_at, midnight(day(ordered_at)).alias("day_start"), "product_ids"
    )
    return (
        explode_baskets(dated_orders)
        .join(changes, is_latest_same_day_change, "left")
        .groupBy("product_id", F.coalesce("changed_at", "day_start").alias("moment"))
        .agg(F.count("*").alias("units"))
    )

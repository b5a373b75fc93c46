"""Row-level fact tables underlying the reports, for ad hoc analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.clock import day
from basketbook.operators import audience
from basketbook.operators.payments import flag_paid, with_activity
from basketbook.policy import TaxPolicy
from basketbook.session import small_tasks
from basketbook.sources.stored import open_table, publish


def priced_order_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tax: TaxPolicy = TaxPolicy(),
) -> DataFrame:
    """Publish sales facts: one row per unit ordered, with its price, VAT and payment status."""
    dataset = BusinessDataset(spark, source, tax)
    # Rebalance by date before exploding so only one row per order is shuffled.
    orders = (
        with_activity(dataset.orders, dataset.user_actions)
        .select(
            "order_id", day("creation_time").alias("date"), "product_ids", "is_paid"
        )
        .hint("rebalance", "date")
    )
    unit_number = (F.col("index") + 1).alias("unit_number")
    order_lines = (
        orders.select("*", F.posexplode("product_ids").alias("index", "product_id"))
        .join(dataset.taxed_products, "product_id", "left")
        .select(
            "order_id",
            unit_number,
            "date",
            "product_id",
            "name",
            "price",
            "tax",
            "is_paid",
        )
    )
    table = open_table(spark, target, "priced_order_lines", "date")
    table.replace(order_lines, balanced=True)
    return table.read()


def action_ledger(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish user actions enriched with order value, payment status and a new-user flag."""
    dataset = BusinessDataset(spark, source)
    ledger = audience.action_ledger(dataset.book, dataset.user_actions)
    with small_tasks(spark, max(dataset.orders.count(), dataset.user_actions.count())):
        return publish(ledger, target, "action_ledger", "date")


def user_action_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Number each user's actions chronologically.

    Also mark paid actions and include the seconds elapsed since the previous action.
    """
    actions = BusinessDataset(spark, source).user_actions.drop("loaded_at")
    return flag_paid(audience.with_action_sequence(actions, "user_id"), actions).select(
        "user_id",
        "action_number",
        "order_id",
        "action",
        "time",
        F.when(F.col("is_paid"), F.col("action_number")).alias("paid_action_number"),
        "seconds_since_previous",
    )

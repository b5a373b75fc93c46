"""Order-level predictions from features available when the order is placed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.clock import day, midnight, weekday_number
from basketbook.functions.columns import known, coalesce_false, coalesce_zero
from basketbook.models.regression import CategoricalFeature, fit
from basketbook.operators.costs import get_first_deliveries
from basketbook.operators.joins import lookup_group
from basketbook.operators.payments import get_order_owners
from basketbook.sources.workspace import materialize

TRAINING_CUTOFF = dt.date(2022, 10, 1)


def cancellation_risk_model(
    spark: SparkSession, source: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the cancellation `risk` and actual outcome of each order placed on or after `cutoff`.

    A logistic regression is trained on earlier orders. Its features cover the order time, the
    basket, and the user's order and cancellation history as of the start of the order date.
    """
    orders = _with_user_history(BusinessDataset(spark, source))
    prior_orders = F.col("orders_before")
    prior_cancellations = F.col("cancellations_before")
    features = [
        *_time_features(),
        F.log1p(F.greatest(coalesce_zero("revenue"), F.lit(0))),
        F.log1p("units"),
        (prior_orders == 0).cast("double"),
        # Smooth the log odds with a prior of one cancellation in twelve orders.
        F.log((prior_cancellations + 1) / (prior_orders - prior_cancellations + 11)),
    ]
    is_train = F.col("creation_time") < midnight(cutoff)
    risk = fit(
        orders.filter(is_train), features, F.col("cancelled").cast("int"), "binomial"
    )
    return orders.filter(~is_train).select("order_id", "cancelled", risk.alias("risk"))


def delivery_time_model(
    spark: SparkSession,
    source: str,
    cutoff: dt.date = TRAINING_CUTOFF,
    max_minutes: int = 180,
) -> DataFrame:
    """Return predicted and actual minutes to delivery for each order placed on or after `cutoff`.

    The model regresses log minutes on the order time and basket size, so it predicts the typical
    duration and is not skewed by slow deliveries. Durations over `max_minutes` are dropped as
    data errors.
    """
    business = BusinessDataset(spark, source)
    seconds = (F.col("delivered_at") - F.col("creation_time")).cast("decimal(18,6)")
    delivered = (
        business.orders.join(get_first_deliveries(business.courier_actions), "order_id")
        .withColumn("actual_minutes", seconds.cast("double") / 60)
        .filter(F.col("actual_minutes").between(0, max_minutes))
    )
    features = [*_time_features(), F.log1p(coalesce_zero(F.array_size("product_ids")))]
    is_train = F.col("creation_time") < midnight(cutoff)
    log_minutes = fit(
        delivered.filter(is_train), features, F.log1p("actual_minutes"), "gaussian"
    )
    predicted = F.greatest(F.expm1(log_minutes), F.lit(0.0)).alias("predicted_minutes")
    return delivered.filter(~is_train).select("order_id", "actual_minutes", predicted)


def _time_features() -> list[Column | CategoricalFeature]:
    is_weekend = (weekday_number(day("creation_time")) >= 6).cast("double")
    return [CategoricalFeature(F.hour("creation_time"), levels=24), is_weekend]


def _with_user_history(business: BusinessDataset) -> DataFrame:
    """Return dated orders with the user's `orders_before` and `cancellations_before` that date."""
    orders = materialize(
        business.order_values.filter(known("creation_time"))
        .join(get_order_owners(business.user_actions), "order_id", "left")
        .withColumns(
            {"date": day("creation_time"), "cancelled": coalesce_false("cancelled")}
        )
        .drop("known_units", "is_paid", "user_id")
        .withColumnRenamed("first_user_id", "user_id")
    )
    # Never date a cancellation before its order date, as that would leak the order's label.
    cancel_date = F.when(known("cancelled_at"), F.greatest(day("cancelled_at"), "date"))
    is_placement = F.col("event") == "placed_on"
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    user_history = (
        orders.select(
            "user_id", F.col("date").alias("placed_on"), cancel_date.alias("lost_on")
        )
        .unpivot("user_id", ["placed_on", "lost_on"], "event", "date")
        .filter(known("user_id", "date"))
        .groupBy("user_id", "date")
        .agg(
            F.count_if(is_placement).alias("placed"),
            F.count_if(~is_placement).alias("lost"),
        )
        .select(
            "user_id",
            "date",
            F.sum("placed").over(prior_days_window).alias("orders_before"),
            F.sum("lost").over(prior_days_window).alias("cancellations_before"),
        )
    )
    orders_with_history = lookup_group(orders, user_history, ["user_id", "date"])
    return orders_with_history.fillna(0, ["orders_before", "cancellations_before"])

"""User churn, spend and lifetime value models."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.money import sum_or_zero
from basketbook.models.regression import fit
from basketbook.operators.customers import count_idle_transitions
from basketbook.sources.workspace import materialize

PREDICTION_CUTOFF = dt.date(2022, 10, 4)
# Prior weight, in orders, for smoothing a user's mean order value towards the global mean.
_PRIOR_ORDERS = 3


def user_churn_model(
    spark: SparkSession,
    source: str,
    cutoff: dt.date = PREDICTION_CUTOFF,
    horizon_days: int = 28,
) -> DataFrame:
    """Return each existing user's predicted `churn_risk` and actual `churned` label.

    Churn means no activity during the horizon. A logistic regression is trained on user features
    as of one horizon before `cutoff`, labelled by whether the user then churned.
    """
    visits = (
        BusinessDataset(spark, source).visits.distinct().withColumn("revenue", F.lit(0))
    )
    training, scoring = _build_snapshots(visits, cutoff, horizon_days)
    churned = F.col("future_events") == 0
    risk = fit(
        training, _activity_features(), churned.cast("int"), "binomial", default=0.5
    )
    return scoring.select("user_id", churned.alias("churned"), risk.alias("churn_risk"))


def user_spend_forecast(
    spark: SparkSession,
    source: str,
    cutoff: dt.date = PREDICTION_CUTOFF,
    horizon_days: int = 28,
) -> DataFrame:
    """Return each paying user's predicted and actual revenue for the horizon starting at `cutoff`.

    The prediction is the product of the user's historical order rate, a rate multiplier estimated
    by Poisson regression, and the user's smoothed mean order value.
    """
    training, scoring = _build_snapshots(
        BusinessDataset(spark, source).customer_sales, cutoff, horizon_days
    )
    order_rate = F.col("events") * horizon_days / (F.col("tenure") + 7)
    multiplier = fit(
        training,
        _activity_features(),
        F.col("future_events"),
        "poisson",
        order_rate,
        default=1.0,
    )
    (mean_order_value,) = scoring.agg(
        F.sum("revenue").cast("double") / F.sum("events")
    ).first()
    prior_revenue = _PRIOR_ORDERS * (mean_order_value or 0.0)
    order_value = (F.col("revenue") + prior_revenue) / (F.col("events") + _PRIOR_ORDERS)
    return scoring.select(
        "user_id",
        F.col("future_revenue").alias("actual_revenue"),
        F.greatest(order_rate * multiplier * order_value, F.lit(0.0)).alias(
            "predicted_revenue"
        ),
    )


def user_state_value(
    spark: SparkSession,
    source: str,
    longest_idle: int = 8,
    weekly_discount: float = 0.98,
) -> DataFrame:
    """Estimate a user's discounted future revenue by weeks since their last purchase.

    Each number of idle weeks is a state in a Markov chain. Spark counts the transitions, and the
    driver solves a linear system with one equation per state.
    """
    counts = count_idle_transitions(
        BusinessDataset(spark, source).customer_sales, longest_idle
    )
    states = sorted(counts.collect())
    transitions = np.zeros((len(states), len(states)))
    for idle_weeks, state in enumerate(states):
        transitions[idle_weeks, 0] += state.bought
        transitions[idle_weeks, min(idle_weeks + 1, len(states) - 1)] += state.idled
        if not transitions[idle_weeks].any():
            transitions[idle_weeks, idle_weeks] = 1
    probabilities = transitions / transitions.sum(axis=1, keepdims=True)
    weekly_revenue = [float(state.revenue) / state.user_weeks for state in states]
    values = np.linalg.solve(
        np.eye(len(states)) - weekly_discount * probabilities, weekly_revenue
    )
    return spark.createDataFrame(
        [
            (s.idle_weeks, s.user_weeks, r, float(v))
            for s, r, v in zip(states, weekly_revenue, values)
        ],
        "idle_weeks int, user_weeks bigint, weekly_revenue double, lifetime_value double",
    )


def _build_snapshots(
    events: DataFrame, cutoff: dt.date, horizon: int
) -> tuple[DataFrame, DataFrame]:
    """Aggregate past and future events per user, as of one horizon before `cutoff` and at it."""
    training_cutoff = cutoff - dt.timedelta(days=horizon)
    age_days = F.datediff("seen_on", "date")
    is_past = age_days > 0
    in_horizon = (age_days <= 0) & (age_days > -horizon)
    snapshots = materialize(
        events.withColumn("seen_on", F.explode(F.lit([training_cutoff, cutoff])))
        .groupBy("user_id", "seen_on")
        .agg(
            F.min(F.when(is_past, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            F.count_if(is_past).alias("events"),
            F.count_if(is_past & (age_days <= horizon)).alias("recent_events"),
            sum_or_zero(F.when(is_past, F.col("revenue"))).alias("revenue"),
            F.count_if(in_horizon).alias("future_events"),
            sum_or_zero(F.when(in_horizon, F.col("revenue"))).alias("future_revenue"),
        )
        .filter(F.col("events") > 0)
    )
    as_of_date = F.col("seen_on")
    return snapshots.filter(as_of_date == training_cutoff), snapshots.filter(
        as_of_date == cutoff
    )


def _activity_features() -> list[Column]:
    recency = F.col("recency")
    events = F.col("events")
    # Expected number of events since the user was last active, at their historical event rate.
    expected_events = recency * events / (F.col("tenure") - recency + 14)
    return [
        F.log(recency),
        F.log("tenure"),
        F.log(events),
        F.log1p("recent_events"),
        (events == 1).cast("double"),
        F.log1p(expected_events),
        F.sqrt(expected_events),
    ]

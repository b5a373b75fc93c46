"""Test model accuracy on held-out data and check for target leakage."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from basketbook.models import (
    forecasts,
    orders,
    recommendations,
    regression,
    segments,
    users,
)
from basketbook.plain_sql import load_sql
from tests.odd_shop import generate_edge_case_shop
from tests.small_shop import event, build_small_shop
from tests.support import at, parse_date, query, collect_rows, write_tables

PREDICTIONS = {
    orders.cancellation_risk_model: "risk",
    orders.delivery_time_model: "predicted_minutes",
    users.user_churn_model: "churn_risk",
    users.user_spend_forecast: "predicted_revenue",
    forecasts.daily_revenue_forecast: "forecast_revenue",
    forecasts.product_demand_forecast: "forecast_units",
    recommendations.product_recommendations: "product_id",
    segments.user_segments: "segment",
}


def run_reference_query(source, query_name):
    return query(source, load_sql("basketbook.models", query_name))[1]


def name_of(job):
    return job.__name__


def area_under_curve(labels, scores):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def count_pairs(pdf, *columns):
    return Counter(zip(*(pdf[column] for column in columns)))


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, sample_source):
    scored = orders.cancellation_risk_model(spark, sample_source).toPandas()
    labels = Counter(run_reference_query(sample_source, "held_out_cancellations"))
    assert count_pairs(scored, "order_id", "cancelled") == labels
    assert area_under_curve(scored.cancelled, scored.risk) >= 0.62
    assert abs(scored.risk.mean() - scored.cancelled.mean()) <= 0.02


@pytest.mark.parametrize(
    ("user", "cancelled_at"), [(1, "08-20 10:00"), (None, "10-05 10:30")]
)
def test_cancellation_risk_has_no_target_leakage(spark, tmp_path, user, cancelled_at):
    risks = []
    for cancellations in ([], [event(1, 7, "cancel_order", cancelled_at)]):
        tables = generate_edge_case_shop()
        tables["grocery_orders"].append((7, at("10-05 10:00"), [1, 2]))
        tables["user_actions"] += [
            event(user, 7, "create_order", "10-05 10:00"),
            *cancellations,
        ]
        source = write_tables(tmp_path / str(len(cancellations)), tables)
        scored = (
            orders.cancellation_risk_model(spark, source).where("order_id = 7").first()
        )
        assert scored.cancelled == bool(cancellations)
        risks.append(scored.risk)
    assert risks[0] == risks[1]


def test_regression_handles_different_feature_scales(spark):
    df = spark.range(40).selectExpr("id / 1000 AS fine", "id % 3 * 500D AS large")
    label = 5_000 * df.fine + df.large
    fitted_df = df.select(
        regression.fit(df, [df.fine, df.large], label, "gaussian"), label
    )
    assert all(
        y_pred == pytest.approx(y_true, abs=0.1)
        for y_pred, y_true in fitted_df.collect()
    )


def test_delivery_time_model_outperforms_median_baseline(spark, sample_source):
    scored = orders.delivery_time_model(spark, sample_source).toPandas()
    deliveries = run_reference_query(sample_source, "delivery_minutes")
    held_out = Counter(
        (order, minutes) for order, minutes, is_train in deliveries if not is_train
    )
    assert count_pairs(scored, "order_id", "actual_minutes") == held_out
    median = np.median([minutes for _, minutes, is_train in deliveries if is_train])
    mae = (scored.predicted_minutes - scored.actual_minutes).abs().mean()
    assert mae <= 0.92 * (median - scored.actual_minutes).abs().mean()


def test_churn_risk_meets_auc_and_calibration_thresholds(spark, sample_source):
    scored = users.user_churn_model(spark, sample_source).toPandas()
    labels = Counter(run_reference_query(sample_source, "held_out_churn"))
    assert count_pairs(scored, "user_id", "churned") == labels
    assert area_under_curve(scored.churned, scored.churn_risk) >= 0.85
    assert abs(scored.churn_risk.mean() - scored.churned.mean()) <= 0.05


def test_spend_forecast_outperforms_mean_baseline(spark, sample_source):
    scored = users.user_spend_forecast(spark, sample_source).toPandas()
    labels = Counter(run_reference_query(sample_source, "held_out_spend"))
    assert count_pairs(scored, "user_id", "actual_revenue") == labels
    actual = scored.actual_revenue.astype(float)
    predicted = scored.predicted_revenue
    assert (predicted - actual).abs().mean() <= 0.7 * (
        actual.mean() - actual
    ).abs().mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_revenue_forecast_error_is_within_tolerance(spark, sample_source):
    scored = forecasts.daily_revenue_forecast(spark, sample_source).toPandas()
    labels = Counter(run_reference_query(sample_source, "held_out_revenue"))
    assert count_pairs(scored, "date", "actual_revenue") == labels
    actual = scored.actual_revenue.astype(float)
    assert (scored.forecast_revenue - actual).abs().sum() <= 0.2 * actual.sum()


def test_forecast_captures_trend_and_weekly_seasonality(spark):
    horizon = forecasts.REVENUE_HORIZON
    dates = [horizon.end - dt.timedelta(days=offset) for offset in range(154, 0, -1)]
    series = [
        (d, (100 + n) * (2 if d.weekday() >= 5 else 1)) for n, d in enumerate(dates)
    ]
    df = forecasts.forecast_series(
        spark.createDataFrame(series, ["date", "actual"]), horizon
    )
    rows = df.collect()
    assert sorted(row.date for row in rows) == horizon.dates()
    assert [row.forecast for row in rows] == pytest.approx(
        [row.actual for row in rows], rel=0.03
    )


def test_demand_forecast_outperforms_mean_baseline(spark, sample_source):
    scored = forecasts.product_demand_forecast(spark, sample_source).toPandas()
    labels = Counter(run_reference_query(sample_source, "held_out_demand"))
    assert count_pairs(scored, "product_id", "date", "actual_units") == labels
    actual = scored.actual_units
    forecast = scored.forecast_units
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert ((forecast - actual) ** 2).sum() <= 0.4 * (
        (actual.mean() - actual) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (users.user_churn_model, ["user_id"]),
        (users.user_spend_forecast, ["user_id"]),
        (forecasts.daily_revenue_forecast, ["date"]),
        (forecasts.product_demand_forecast, ["product_id", "date"]),
        (recommendations.product_recommendations, ["user_id", "list_rank"]),
    ],
)
def test_orders_after_cutoff_do_not_affect_predictions(
    spark, odd_source, tmp_path, job, keys
):
    tables = generate_edge_case_shop()
    for order in range(1, 60):
        tables["grocery_orders"].append((order, at("10-26 10:00"), [order % 18 + 1, 4]))
        tables["user_actions"].append(
            event(order, order, "create_order", "10-26 10:00")
        )
    before, after = (
        job(spark, source).toPandas().set_index(keys).sort_index()[PREDICTIONS[job]]
        for source in (odd_source, write_tables(tmp_path, tables))
    )
    pd.testing.assert_series_equal(before, after, rtol=1e-12)


@pytest.mark.parametrize("job", PREDICTIONS, ids=name_of)
@pytest.mark.parametrize("source", ["odd_source", "small_source", "empty_source"])
def test_predictions_are_finite_and_non_negative_on_edge_cases(
    spark, request, job, source
):
    predictions_df = job(spark, request.getfixturevalue(source)).select(
        PREDICTIONS[job]
    )
    assert all(
        math.isfinite(value) and value >= 0 for (value,) in predictions_df.collect()
    )


def test_segments_have_low_within_cluster_variance(spark, sample_source):
    customers = segments.user_segments(spark, sample_source).toPandas()
    features = np.log1p(
        customers[["recency_days", "paid_orders", "revenue"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.97
    inertia = squared_distances[np.arange(len(features)), customers.segment].sum()
    assert inertia <= 0.35 * (features.to_numpy() ** 2).sum()


def test_five_distinct_feature_vectors_produce_five_segments(spark, tmp_path):
    tables = build_small_shop()
    baskets = [[3] * 50, [3] * 50 + [4], [3] * 50 + [4, 4], [3] * 50 + [5], *[[4]] * 30]
    tables["grocery_orders"] = [
        (n, at("09-01 10:00"), items) for n, items in enumerate(baskets)
    ]
    tables["user_actions"] = [
        event(n, n, "create_order", "09-01 10:00") for n in range(34)
    ]
    df = segments.user_segments(spark, write_tables(tmp_path, tables))
    assert sorted(Counter(row.segment for row in df.collect()).values()) == [
        1,
        1,
        1,
        1,
        30,
    ]


def test_recommendations_outperform_popularity_baseline(spark, sample_source):
    train = defaultdict(set)
    held_out = defaultdict(set)
    for user, product, is_train in run_reference_query(
        sample_source, "dated_purchases"
    ):
        (train if is_train else held_out)[user].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            held_out[user].intersection(
                [p for p in best_sellers if p not in purchased][:10]
            )
        )
        for user, purchased in train.items()
    )

    recs = recommendations.product_recommendations(spark, sample_source).collect()
    assert sorted(row[:2] for row in recs) == [
        (user, rank) for user in sorted(train) for rank in range(1, 11)
    ]
    assert len({(row.user_id, row.product_id) for row in recs}) == len(recs)
    for row in recs:
        assert row.product_id not in train[row.user_id]
        assert row.bought_later == (row.product_id in held_out[row.user_id])
    assert sum(row.bought_later for row in recs) >= 1.25 * baseline_hits


def test_recommendations_are_independent_of_block_size(spark):
    rng = np.random.default_rng(0)
    histories = [
        sorted(set(rng.integers(1, 25, size).tolist())) for size in [1, 2, 3, 5] * 8
    ]
    histories += [list(range(1, 29)), list(range(1, 32)), [31]]
    purchases = [
        (user, product) for user, history in enumerate(histories) for product in history
    ]
    purchases_df = spark.createDataFrame(purchases, "user_id bigint, product_id bigint")
    products_df = spark.range(1, 32).toDF("product_id")
    recs, small_block_recs = (
        sorted(
            collect_rows(
                recommendations.recommend(purchases_df, products_df, 10, block_size)
            )
        )
        for block_size in (100, 12)
    )
    assert recs == small_block_recs and not {row[:2] for row in recs} & set(purchases)
    rec_counts = Counter(user for user, _, _ in recs)
    assert [rec_counts[user] for user in (31, 32, 33, 34)] == [10, 3, 0, 10]


@pytest.mark.parametrize(
    "source", ["sample_source", "odd_source", "small_source", "empty_source"]
)
def test_state_values_match_value_iteration(spark, request, source):
    source = request.getfixturevalue(source)
    user_states = defaultdict(list)
    spend_by_state = defaultdict(list)
    for user, _, spend in run_reference_query(source, "weekly_buyer_spend"):
        user_states[user].append(
            0 if spend is not None else min(user_states[user][-1] + 1, 8)
        )
        spend_by_state[user_states[user][-1]].append(float(spend or 0))
    observed_transitions = defaultdict(Counter)
    for states in user_states.values():
        for state, next_state in pairwise(states):
            observed_transitions[state][next_state] += 1
    rewards = {state: np.mean(amounts) for state, amounts in spend_by_state.items()}
    transitions = {
        state: observed_transitions[state] or Counter([state]) for state in rewards
    }
    values = dict.fromkeys(rewards, 0.0)
    for _ in range(2_000):
        values = {
            state: rewards[state]
            + 0.98 * sum(n * values[s] for s, n in counts.items()) / counts.total()
            for state, counts in transitions.items()
        }
    expected = [
        (s, len(spend_by_state[s]), rewards[s], values[s]) for s in sorted(rewards)
    ]
    actual = sorted(collect_rows(users.user_state_value(spark, source)))
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]


def test_churn_model_accepts_custom_cutoff_and_horizon(spark, small_source):
    scored = users.user_churn_model(
        spark, small_source, cutoff=parse_date("09-02"), horizon_days=3
    )
    churned = {row.user_id: row.churned for row in scored.collect()}
    assert churned == {1: False, 2: False, 3: True, 4: True, 5: True}

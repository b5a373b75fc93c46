"""Forecasts of daily revenue and product demand, based on trend and weekly seasonality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.columns import known, coalesce_zero
from basketbook.functions.money import to_money, total
from basketbook.operators.baskets import explode_baskets
from basketbook.operators.series import fill_gaps, global_aggregate
from basketbook.policy import DateRange
from basketbook.sources.workspace import materialize

REVENUE_HORIZON = DateRange(dt.date(2022, 10, 18), dt.date(2022, 11, 1))
DEMAND_HORIZON = DateRange(dt.date(2022, 10, 25), dt.date(2022, 11, 1))
# Half-lives of the recency weights, in days. Product shares follow prices and change faster.
_TREND_HALF_LIFE = 28
_SHARE_HALF_LIFE = 14


def daily_revenue_forecast(
    spark: SparkSession, source: str, horizon: DateRange = REVENUE_HORIZON
) -> DataFrame:
    """Forecast daily revenue over the horizon from earlier sales, alongside the actuals."""
    sales = BusinessDataset(spark, source).sales
    daily = forecast_series(
        sales.groupBy("date").agg(total("revenue").alias("actual")), horizon
    )
    return daily.select(
        "date",
        to_money("actual").alias("actual_revenue"),
        F.col("forecast").alias("forecast_revenue"),
    )


def product_demand_forecast(
    spark: SparkSession, source: str, horizon: DateRange = DEMAND_HORIZON
) -> DataFrame:
    """Return forecast and actual units for each product and day of the horizon.

    Most products sell too rarely to estimate their own seasonality, so the total is forecast
    and then allocated top-down by each product's recent share of units.
    """
    business = BusinessDataset(spark, source)
    products = business.products.select("product_id")
    sales = materialize(
        explode_baskets(business.paid_baskets.filter(F.col("date") < horizon.end))
        .groupBy("product_id", "date")
        .agg(F.count("*").alias("actual_units"))
        .join(products, "product_id", "left_semi")
    )
    daily = forecast_series(
        sales.groupBy("date").agg(F.sum("actual_units").alias("actual")), horizon
    )
    recent_units = F.sum(
        F.col("actual_units") * _recency_weight(horizon, _SHARE_HALF_LIFE)
    )
    share = coalesce_zero(
        F.try_divide("recent_units", global_aggregate(sales, recent_units))
    )
    recent_sales = sales.groupBy("product_id").agg(recent_units.alias("recent_units"))
    return (
        products.join(recent_sales, "product_id", "left")
        .withColumn("date", F.explode(F.lit(horizon.dates())))
        .join(daily, "date")
        .join(sales, ["product_id", "date"], "left")
        .select(
            "product_id",
            "date",
            coalesce_zero("actual_units").alias("actual_units"),
            (share * F.col("forecast")).alias("forecast_units"),
        )
    )


def forecast_series(series: DataFrame, horizon: DateRange) -> DataFrame:
    """Return `actual` and `forecast` for each `date` of the horizon, fitted on the days before it.

    The model is a linear trend times a day-of-week factor. Both are fitted with exponentially
    decaying weights. Missing days count as 0.
    """
    first_day = F.lit(horizon.start)
    horizon_dates = series.sparkSession.range(
        len(horizon.dates()), numPartitions=1
    ).select(F.date_add(first_day, F.col("id").cast("int")).alias("date"))
    observed = series.filter(known("date") & (F.col("date") < horizon.end))
    daily = fill_gaps(observed.join(horizon_dates, "date", "full"), "date").fillna(0)

    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.weekday("date"))
    value = F.col("actual").cast("double")
    time = F.col("time")
    factor = F.col("factor")

    def weighted_mean(col: Column, window: WindowSpec = global_window) -> Column:
        return F.try_divide(
            F.sum(col * F.col("weight")).over(window), F.sum("weight").over(window)
        )

    level = coalesce_zero(F.try_divide(value, factor))
    # The constant is a ridge penalty, so a few days of history cannot produce a steep trend.
    slope = coalesce_zero(
        weighted_mean(time * level) / (weighted_mean(time * time) + 25)
    )
    return (
        daily.withColumn("weight", _recency_weight(horizon, _TREND_HALF_LIFE))
        .withColumn(
            "factor",
            F.try_divide(weighted_mean(value, weekday_window), weighted_mean(value)),
        )
        .fillna({"factor": 1.0})
        .withColumn("weight", F.col("weight") * F.greatest(factor, F.lit(0.0)))
        .withColumn("time", F.unix_date("date") - weighted_mean(F.unix_date("date")))
        .withColumn(
            "forecast", (coalesce_zero(weighted_mean(level)) + slope * time) * factor
        )
        .filter(horizon.holds(F.col("date")))
        .select("date", "actual", F.greatest("forecast", F.lit(0.0)).alias("forecast"))
    )


def _recency_weight(horizon: DateRange, half_life: int) -> Column:
    """Return the exponential decay weight of a row's `date`; 0 on or after the horizon start."""
    age = F.datediff(F.lit(horizon.start), "date")
    return F.when(age > 0, F.pow(0.5, age / half_life)).otherwise(0.0)

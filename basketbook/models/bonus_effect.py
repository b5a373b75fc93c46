"""Estimate whether the courier bonus generates enough extra deliveries to cover its cost.

A courier who is a delivery or two short of the bonus has an incentive to continue. If they do,
days exactly at the threshold are more common than the otherwise smooth workload distribution
predicts. The excess mass measures the response (Kleven, "Bunching", 2016). The method needs no
control group and is not confounded by business growth, but cannot detect whether the bonus brings
couriers to work at all. Extra deliveries are valued as extra orders, which overstates the benefit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.chance import hash_bucket
from basketbook.functions.clock import month_start
from basketbook.functions.columns import coalesce_zero
from basketbook.functions.money import to_money
from basketbook.operators.baskets import sales
from basketbook.operators.series import chronological_window
from basketbook.policy import CostPolicy, TaxPolicy
from basketbook.sources.workspace import materialize

# Maximum number of extra deliveries a courier is assumed to make to earn the bonus.
_REACH = 2
_POLYNOMIAL_DEGREE = 3
# The fit requires enough workloads whose kernel-weighted day count exceeds this value.
_MIN_WEIGHT = 0.1
# Standard errors come from leaving out one group of couriers at a time.
_JACKKNIFE_GROUPS = 20
_Z_95 = 1.96


def bonus_effect_estimate(
    spark: SparkSession,
    source: str,
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
    bandwidth: float = 5.0,
) -> DataFrame:
    """Estimate monthly extra deliveries due to the bonus, and compare their margin with its cost.

    Rows with `effect` "bonus" use a no-bonus baseline. Rows with "rise" use the last month
    before the bonus increased. The `verdict` accounts for the standard error, and is "unclear"
    when there are too few courier-days for an estimate.

    Courier-days are weighted in the fit by a Gaussian kernel of `bandwidth` deliveries around
    the threshold, so that shared accounts with hundreds of deliveries a day cannot distort it.
    """
    business = BusinessDataset(spark, source, tax)
    month = month_start("date").alias("month_start")
    group = hash_bucket("courier_id", _JACKKNIFE_GROUPS).alias("group")
    workloads = materialize(
        business.courier_days.groupBy(month, group, "deliveries").count()
    )
    handling_cost = costs.rate("assembly_per_order") + costs.rate("pay_per_delivery")
    margin = to_money(F.mean(F.col("revenue") - F.col("tax") - handling_cost)).alias(
        "margin_per_delivery"
    )
    responses = _estimate_monthly_responses(
        workloads, costs.bonus_deliveries, bandwidth
    )
    monthly = materialize(
        workloads.groupBy("month_start")
        .agg(
            F.sum("count").alias("courier_days"),
            F.sum(F.col("count") * F.col("deliveries")).alias("deliveries"),
            F.sum(F.col("count") * costs.earns_bonus().cast("int")).alias("bonus_days"),
        )
        .withColumn("bonus", costs.rate("bonus_per_day", "month_start"))
        .join(responses, "month_start", "left")
        .join(
            sales(business.taxed_book).groupBy(month).agg(margin), "month_start", "left"
        )
    )
    bonus_cols = {
        "effect": F.lit("bonus"),
        "cost": to_money(F.col("bonus") * F.col("bonus_days")),
    }
    return _compute_cost_effectiveness(
        monthly.withColumns(bonus_cols).unionByName(
            _estimate_bonus_increase_effects(monthly)
        )
    )


class BonusResponse(NamedTuple):
    """The extra qualifying courier-days and extra deliveries attributable to the bonus."""

    days: float
    deliveries: float


def response(
    workload: np.ndarray, days: np.ndarray, needed: int, bandwidth: float
) -> BonusResponse:
    """Estimate bunching at threshold `needed`, where `days[i]` days had `workload[i]` deliveries.

    The workloads must be sorted and include every value up to `needed`. The counterfactual is a
    Poisson distribution adjusted by a local polynomial, fitted to the workloads unaffected by the
    bonus. Returns NaN if too few of those are observed.
    """
    shortfall = needed - workload
    is_affected = (shortfall >= 0) & (shortfall <= _REACH) & (workload > 0)
    is_usable = (days > 0) & ~is_affected
    weight = days * np.exp(-((shortfall / bandwidth) ** 2) / 2)
    is_informative = is_usable & (weight > _MIN_WEIGHT)
    if (
        is_informative.sum() <= _POLYNOMIAL_DEGREE + 1
        or not is_informative[shortfall > 0].any()
    ):
        return BonusResponse(math.nan, math.nan)
    log_factorial = np.array([math.lgamma(n + 1) for n in workload])
    target = np.log(days[is_usable]) + log_factorial[is_usable]
    coeffs = np.polyfit(
        workload[is_usable], target, _POLYNOMIAL_DEGREE, w=np.sqrt(weight[is_usable])
    )
    counterfactual = np.exp(
        np.polyval(coeffs, workload[is_affected]) - log_factorial[is_affected]
    )
    *missing, excess = days[is_affected] - counterfactual
    missing = np.maximum(np.negative(missing), 0)
    avg_shortfall = (
        np.average(shortfall[is_affected][:-1], weights=missing) if missing.any() else 1
    )
    return BonusResponse(float(excess), float(excess * avg_shortfall))


def _estimate_monthly_responses(
    workloads: DataFrame, needed: int, bandwidth: float
) -> DataFrame:
    """Estimate each month's response and jackknife standard error from its workload histogram."""
    counts = workloads.collect()
    levels = np.union1d(np.arange(needed + 1), [row.deliveries for row in counts])
    histograms = defaultdict(lambda: np.zeros((_JACKKNIFE_GROUPS, len(levels))))
    for row in counts:
        histograms[row.month_start][row.group, levels.searchsorted(row.deliveries)] = (
            row["count"]
        )
    responses = []
    for month, by_group in histograms.items():
        days = by_group.sum(axis=0)
        replicates = [
            response(levels, days - held_out, needed, bandwidth)
            for held_out in by_group
        ]
        std_error = math.sqrt(
            (_JACKKNIFE_GROUPS - 1) * np.var([r.deliveries for r in replicates])
        )
        if math.isfinite(std_error):
            responses.append(
                (month, *response(levels, days, needed, bandwidth), std_error)
            )
    schema = "month_start date, extra_bonus_days double, extra_deliveries double, standard_error double"
    return workloads.sparkSession.createDataFrame(responses, schema)


def _estimate_bonus_increase_effects(monthly: DataFrame) -> DataFrame:
    """Return months after a bonus increase, with the amount and response net of their prior values.

    The incremental cost is all bonuses now paid, less the old bonus on days that would have
    qualified anyway. A day that qualifies only because of the increase costs the full new bonus.
    """
    window = chronological_window("month_start")
    per_day = F.struct(
        "bonus",
        (F.col("extra_deliveries") / F.col("courier_days")).alias("extra"),
        (F.col("standard_error") / F.col("courier_days")).alias("error"),
        (F.col("extra_bonus_days") / F.col("courier_days")).alias("lifted"),
    )
    baseline = F.when(
        F.col("bonus") != F.lag("bonus").over(window), F.lag(per_day).over(window)
    )
    days = F.col("courier_days")
    bonus_days = F.col("bonus_days")
    incremental_days = F.col("extra_bonus_days") - F.col("before.lifted") * days
    baseline_cost = F.col("before.bonus") * (
        bonus_days - coalesce_zero(incremental_days)
    )
    return (
        monthly.withColumn("before", baseline)
        .withColumn("before", F.last("before", ignorenulls=True).over(window))
        .filter(F.col("bonus") > F.col("before.bonus"))
        .withColumns(
            {
                "effect": F.lit("rise"),
                "cost": to_money(F.col("bonus") * bonus_days - baseline_cost),
                "extra_bonus_days": incremental_days,
                "bonus": to_money(F.col("bonus") - F.col("before.bonus")),
                "extra_deliveries": F.col("extra_deliveries")
                - F.col("before.extra") * days,
                "standard_error": F.hypot(
                    "standard_error", F.col("before.error") * days
                ),
            }
        )
        .drop("before")
    )


def _compute_cost_effectiveness(effects: DataFrame) -> DataFrame:
    extra_margin = F.col("extra_deliveries") * F.col("margin_per_delivery")
    net_gain = extra_margin - F.col("cost")
    ci_half_width = _Z_95 * F.col("standard_error") * F.abs("margin_per_delivery")
    verdict = (
        F.when(net_gain > ci_half_width, "covered_its_cost")
        .when(net_gain < -ci_half_width, "did_not_cover_its_cost")
        .otherwise("unclear")
    )
    return effects.select(
        "effect",
        "month_start",
        "bonus",
        "courier_days",
        "bonus_days",
        "deliveries",
        "extra_bonus_days",
        "extra_deliveries",
        "standard_error",
        "margin_per_delivery",
        extra_margin.alias("extra_margin"),
        "cost",
        net_gain.alias("net_gain"),
        verdict.alias("verdict"),
    )

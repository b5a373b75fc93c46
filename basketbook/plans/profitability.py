"""Jobs for profit drivers, break-even analysis and what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.clock import month_start
from basketbook.functions.columns import known, coalesce_zero
from basketbook.functions.money import to_money, percent, ratio, total, sum_or_zero
from basketbook.operators import costs as costing
from basketbook.operators.customers import build_cohort_matrix, user_weeks
from basketbook.operators.series import chronological_window
from basketbook.policy import CostPolicy, TaxPolicy

_MONTHLY_AMOUNTS = (
    "revenue",
    "tax",
    "assembly_cost",
    "courier_cost",
    "fixed_cost",
    "gross_profit",
)


def break_even_orders(
    spark: SparkSession,
    source: str,
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Compute the monthly break-even order count and margin of safety.

    `contribution` is revenue less VAT, assembly and courier costs. If it is not positive, there
    is no break-even point, and `break_even_orders` and `margin_of_safety` are null.
    """
    contribution = F.col("contribution")
    orders = F.col("paid_orders")
    positive_contribution = F.when(contribution > 0, contribution)
    return (
        _compute_monthly_financials(BusinessDataset(spark, source, tax), costs)
        .withColumn(
            "contribution", to_money(F.col("gross_profit") + F.col("fixed_cost"))
        )
        .select(
            "month_start",
            orders,
            "fixed_cost",
            contribution,
            ratio(contribution, orders).alias("contribution_per_order"),
            ratio(F.col("fixed_cost") * orders, positive_contribution).alias(
                "break_even_orders"
            ),
            percent("gross_profit", positive_contribution).alias("margin_of_safety"),
        )
    )


def profit_bridge(
    spark: SparkSession,
    source: str,
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Break down by driver each month's gross profit change from the previous month with sales.

    Four effects multiply this month's order count by the change in a per-order amount.
    `volume_effect` values the change in order count at the previous per-order amounts. It also
    absorbs rounding differences, so the six effects sum exactly to `profit_change`.
    """
    monthly_financials = (
        _compute_monthly_financials(BusinessDataset(spark, source, tax), costs)
        .filter(F.col("paid_orders") > 0)
        .withColumn(
            "before", F.lag(F.struct("*")).over(chronological_window("month_start"))
        )
        .filter(known("before"))
    )
    per_order_drivers = {
        "basket_effect": ("revenue", 1),
        "tax_effect": ("tax", -1),
        "assembly_effect": ("assembly_cost", -1),
        "courier_effect": ("courier_cost", -1),
    }
    effects = {}
    for effect, (amount_col, sign) in per_order_drivers.items():
        baseline_amount = ratio(
            F.col(f"before.{amount_col}") * F.col("paid_orders"), "before.paid_orders"
        )
        effects[effect] = to_money((F.col(amount_col) - baseline_amount) * sign)
    effects["fixed_cost_effect"] = to_money(
        F.col("before.fixed_cost") - F.col("fixed_cost")
    )
    profit_change = to_money(F.col("gross_profit") - F.col("before.gross_profit"))
    return monthly_financials.withColumns(effects).select(
        "month_start",
        "gross_profit",
        profit_change.alias("profit_change"),
        to_money(profit_change - sum(map(F.col, effects))).alias("volume_effect"),
        *effects,
    )


def cohort_contribution(
    spark: SparkSession,
    source: str,
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Compute cumulative order margin per acquired user by weekly cohort and cohort age.

    This is the maximum customer acquisition cost that would be paid back by the given week.
    """
    business = BusinessDataset(spark, source, tax)
    margins = costing.compute_order_margins(
        business.taxed_book, business.deliveries, costs
    )
    user_margins = margins.filter(known("user_id")).select(
        "user_id", "date", F.col("margin").alias("revenue")
    )
    weekly_activity = user_weeks(
        user_margins.unionByName(business.visits, allowMissingColumns=True)
    )
    cumulative_window = Window.partitionBy("cohort_week").orderBy("week_number")
    return (
        build_cohort_matrix(weekly_activity)
        .select(
            "cohort_week",
            "week_number",
            "cohort_users",
            F.col("revenue").alias("margin"),
        )
        .withColumn("total_margin", to_money(F.sum("margin").over(cumulative_window)))
        .withColumn("margin_per_user", ratio("total_margin", "cohort_users"))
    )


def minimum_order_scenarios(
    spark: SparkSession,
    source: str,
    minimums: tuple[int, ...] = (200, 300, 400, 500, 600, 800),
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Estimate the monthly impact of refusing orders below each minimum order value.

    Assembly and delivery costs do not depend on basket size. `margin_change` is positive when
    the refused orders made a loss; it assumes that users do not add items to reach the minimum.
    """
    business = BusinessDataset(spark, source, tax)
    thresholds = sorted(set(minimums))
    thresholds_met = sum(
        (F.col("revenue") >= threshold).cast("int") for threshold in thresholds
    )
    buckets = (
        costing.compute_order_margins(business.taxed_book, business.deliveries, costs)
        .groupBy(
            month_start("date").alias("month_start"),
            thresholds_met.alias("levels_reached"),
        )
        .agg(
            F.count("*").alias("orders"),
            total("revenue").alias("revenue"),
            total("margin").alias("margin"),
        )
        .select("*", F.posexplode(F.lit(thresholds)).alias("level", "minimum"))
    )
    is_refused = F.col("levels_reached") <= F.col("level")
    return buckets.groupBy("month_start", "minimum").agg(
        F.sum("orders").alias("paid_orders"),
        coalesce_zero(F.sum(F.when(is_refused, F.col("orders")))).alias(
            "refused_orders"
        ),
        sum_or_zero(F.when(is_refused, F.col("revenue"))).alias("refused_revenue"),
        sum_or_zero(F.when(is_refused, -F.col("margin"))).alias("margin_change"),
    )


def _compute_monthly_financials(
    business: BusinessDataset, costs: CostPolicy
) -> DataFrame:
    daily_totals = costing.trading_days(
        costing.compute_daily_sales(business.taxed_book),
        costing.count_daily_deliveries(business.courier_days, costs),
    )
    return (
        costing.with_profit(daily_totals, costs)
        .groupBy(month_start("date").alias("month_start"))
        .agg(
            F.sum("paid_orders").alias("paid_orders"),
            *(total(amount_col).alias(amount_col) for amount_col in _MONTHLY_AMOUNTS),
        )
    )

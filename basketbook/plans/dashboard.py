"""Jobs that publish the seven dashboard reports, individually or in a single refresh.

Each job overwrites its table in the `target` folder and returns the published data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketbook.business import BusinessDataset
from basketbook.operators import audience, reports
from basketbook.operators.baskets import (
    aggregate_order_facts_by_day,
    build_full_order_facts,
    compute_product_revenue,
)
from basketbook.operators.costs import (
    courier_days,
    count_daily_deliveries,
    compute_daily_sales,
)
from basketbook.operators.joins import lookup
from basketbook.operators.series import sort_by_date
from basketbook.policy import (
    REPORTING_WEEKS,
    CostPolicy,
    DateRange,
    TailPolicy,
    TaxPolicy,
)
from basketbook.session import run_concurrently
from basketbook.sources.stored import publish
from basketbook.sources.workspace import (
    materialize,
    materialize_together,
    resolve_target_folder,
)

_ROW_KEYS = {
    "weekday_unit_economics": "weekday_number",
    "product_revenue_mix": "product_name",
}


def revenue_dynamics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish daily paid revenue, its running total and growth over the prior sales day."""
    report = reports.revenue_dynamics(BusinessDataset(spark, source).book)
    return sort_by_date(_publish_report(report, target, "revenue_dynamics"))


def daily_unit_economics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish daily revenue per active user (ARPU), per paying user (ARPPU) and per order (AOV)."""
    report = reports.daily_unit_economics(BusinessDataset(spark, source).audience)
    return sort_by_date(_publish_report(report, target, "daily_unit_economics"))


def running_unit_economics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish cumulative ARPU, ARPPU and AOV over days with a first-time payer."""
    report = reports.running_unit_economics(BusinessDataset(spark, source).user_days)
    return sort_by_date(_publish_report(report, target, "running_unit_economics"))


def running_unit_economics_all_days(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish cumulative ARPU, ARPPU and AOV over all active days, so no revenue is excluded."""
    report = reports.running_unit_economics_all_days(
        BusinessDataset(spark, source).user_days
    )
    return sort_by_date(
        _publish_report(report, target, "running_unit_economics_all_days")
    )


def weekday_unit_economics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: DateRange = REPORTING_WEEKS,
) -> DataFrame:
    """Publish ARPU, ARPPU and AOV by day of the week within a period."""
    dataset = BusinessDataset(spark, source)
    period_audience = audience.build_period_audience(
        dataset.orders, dataset.products, dataset.user_actions, period
    )
    report = reports.weekday_unit_economics(period_audience, period)
    return _publish_report(report, target, "weekday_unit_economics").orderBy(
        "weekday_number"
    )


def new_user_revenue_share(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the daily revenue split between users first seen that day and all other users."""
    dataset = BusinessDataset(spark, source)
    report = reports.new_user_revenue_share(dataset.book, dataset.first_seen)
    return sort_by_date(_publish_report(report, target, "new_user_revenue_share"))


def product_revenue_mix(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tail: TailPolicy = TailPolicy(),
) -> DataFrame:
    """Publish revenue and revenue share by product name, collapsing the long tail into one row."""
    report = _build_product_mix(BusinessDataset(spark, source), tail)
    return _sort_by_revenue(_publish_report(report, target, "product_revenue_mix"))


def product_mix_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tail: TailPolicy = TailPolicy(),
    file_format: str = "csv",
) -> DataFrame:
    """Export the product mix as CSV, JSON or ORC for tools that do not read Parquet."""
    report = _build_product_mix(BusinessDataset(spark, source), tail)
    return _sort_by_revenue(
        _publish_report(report, target, "product_mix_export", file_format=file_format)
    )


def gross_profit_statement(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Publish daily and cumulative revenue, costs, VAT and profit.

    Only days with both sales and deliveries are reported.
    """
    dataset = BusinessDataset(spark, source, tax)
    report = reports.gross_profit_statement(
        compute_daily_sales(dataset.taxed_book),
        count_daily_deliveries(dataset.courier_days, costs),
        costs,
    )
    return sort_by_date(_publish_report(report, target, "gross_profit_statement"))


def gross_profit_all_days(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Publish the profit statement for all days with sales or deliveries, so totals reconcile."""
    dataset = BusinessDataset(spark, source, tax)
    report = reports.gross_profit_all_days(
        compute_daily_sales(dataset.taxed_book),
        count_daily_deliveries(dataset.courier_days, costs),
        costs,
    )
    return sort_by_date(_publish_report(report, target, "gross_profit_all_days"))


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    period: DateRange = REPORTING_WEEKS,
    tail: TailPolicy = TailPolicy(),
    tax: TaxPolicy = TaxPolicy(),
    costs: CostPolicy = CostPolicy(),
) -> DataFrame:
    """Refresh all seven reports in one run and return their metrics in long format.

    All sources are checked before anything is written. Each table is fully overwritten, so the
    job is idempotent and safe to rerun after an interruption.
    """
    target = resolve_target_folder(spark, target)
    reports_by_name = _build_reports(
        BusinessDataset(spark, source, tax), period, tail, costs
    )

    def publish_and_unpivot(name: str) -> DataFrame:
        return _unpivot_report(name, publish(reports_by_name[name], target, name))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, publish_and_unpivot, reports_by_name),
    )


def _build_reports(
    dataset: BusinessDataset, period: DateRange, tail: TailPolicy, costs: CostPolicy
) -> dict[str, DataFrame]:
    """Build the seven reports from shared, materialized intermediate tables.

    The log is grouped by order once to build the order facts, which supply payment status to all
    downstream steps. The reports read only their daily and per-user daily aggregates.
    """
    orders = dataset.orders
    actions = dataset.user_actions
    order_facts = materialize(
        build_full_order_facts(orders, dataset.taxed_products, actions).drop("time")
    )
    paid_order_ids = order_facts.filter("is_paid").select("order_id")
    # Deliveries and baskets join to paid orders the same way, so materializing them together
    # shuffles the paid orders only once.
    summaries = [
        count_daily_deliveries(
            courier_days(dataset.courier_actions, paid_order_ids), costs
        ),
        compute_product_revenue(
            lookup(orders, paid_order_ids, "order_id", "left_semi"), dataset.products
        ),
        aggregate_order_facts_by_day(order_facts),
    ]
    table_groups = [[audience.user_days(order_facts, actions)], summaries]
    materialized = run_concurrently(
        dataset.spark, lambda tables: materialize_together(*tables), table_groups
    )
    [user_days], [daily_deliveries, product_revenue, daily_order_facts] = materialized
    ledger_audience = audience.build_ledger_audience(user_days, daily_order_facts)
    first_seen = user_days.groupBy("user_id").agg(F.min("date").alias("first_date"))
    return {
        "revenue_dynamics": reports.revenue_dynamics(daily_order_facts),
        "daily_unit_economics": reports.daily_unit_economics(ledger_audience),
        "running_unit_economics": reports.running_unit_economics(user_days),
        "weekday_unit_economics": reports.weekday_unit_economics(
            ledger_audience, period
        ),
        "new_user_revenue_share": reports.new_user_revenue_share(
            daily_order_facts, first_seen, user_days
        ),
        "product_revenue_mix": reports.product_revenue_mix(product_revenue, tail),
        "gross_profit_statement": reports.gross_profit_statement(
            compute_daily_sales(daily_order_facts), daily_deliveries, costs
        ),
    }


def _publish_report(
    report: DataFrame, target: str | None, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish a small report and read it back as one partition so sorting needs no shuffle."""
    return publish(report, target, name, file_format=file_format).coalesce(1)


def _build_product_mix(dataset: BusinessDataset, tail: TailPolicy) -> DataFrame:
    product_revenue = compute_product_revenue(dataset.paid_baskets, dataset.products)
    return reports.product_revenue_mix(product_revenue, tail)


def _sort_by_revenue(product_mix: DataFrame) -> DataFrame:
    return product_mix.orderBy(F.desc_nulls_first("revenue"), "product_name")


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    """Unpivot a report's decimal columns into one row per row key and metric."""
    metrics = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    row_key = F.col(_ROW_KEYS.get(name, "date")).cast("string")
    labelled = report.select(
        F.lit(name).alias("report"), row_key.alias("row_key"), *metrics
    )
    return labelled.unpivot(["report", "row_key"], metrics, "metric", "metric_value")

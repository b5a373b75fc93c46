"""Data quality jobs that report invalid or ambiguous source records."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.functions.columns import coalesce_zero
from basketbook.operators import validation
from basketbook.operators.fulfilment import find_duplicate_submissions
from basketbook.operators.payments import compute_payment_status
from basketbook.session import run_concurrently
from basketbook.sources.stored import publish
from basketbook.sources.tables import SourceTables
from basketbook.sources.workspace import materialize, materialize_together

_LOG_CHECKS = ("orphan", "incomplete", "repeated")


def source_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count data quality violations that silently distort reports; write each to `source_findings`."""
    tables = SourceTables(spark, source)
    logs = {"user": tables.user_actions, "courier": tables.courier_actions}
    findings = [
        validation.validate_orders(tables.orders, tables.user_actions),
        validation.validate_baskets(tables.orders, tables.products),
        validation.validate_products(tables.products),
    ]
    event_counts = materialize(validation.count_duplicate_events(logs))
    violations = (
        validation.validate_log(log, log_type, tables.orders)
        for log_type, log in logs.items()
    )
    log_violations, *duplicate_candidates = materialize_together(
        reduce(DataFrame.unionByName, violations),
        *(
            validation.filter_duplicate_candidates(log, event_counts)
            for log in logs.values()
        ),
    )
    findings += [
        log_violations,
        *run_concurrently(
            spark,
            lambda pair: validation.find_duplicate_events(*pair),
            zip(duplicate_candidates, logs),
        ),
    ]
    published_findings = publish(
        reduce(DataFrame.unionByName, findings), target, "source_findings"
    )
    failure_counts = published_findings.groupBy("check_name").agg(
        F.count("*").alias("failed")
    )
    return (
        _count_checked_records(tables, event_counts)
        .join(failure_counts, "check_name", "left")
        .fillna({"failed": 0})
    )


def order_payment_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's status under both payment rules and flag mismatches."""
    tables = SourceTables(spark, source)
    return compute_payment_status(tables.orders, tables.user_actions)


def double_submitted_orders(
    spark: SparkSession, source: str, within_seconds: int = 120
) -> DataFrame:
    """Find possible double charges: orders repeating a user's basket within `within_seconds`."""
    tables = SourceTables(spark, source)
    max_gap = dt.timedelta(seconds=within_seconds)
    return find_duplicate_submissions(tables.orders, tables.user_actions, max_gap)


def _count_checked_records(tables: SourceTables, event_counts: DataFrame) -> DataFrame:
    row_count = F.count("*")
    order_checks = {
        "order_without_action": row_count,
        "empty_basket": row_count,
        "unknown_product": coalesce_zero(F.sum(F.array_size("product_ids"))),
    }
    log_checks = {
        f"{log_type}_action_{check}": coalesce_zero(F.sum(f"{log_type}_rows"))
        for log_type in ("user", "courier")
        for check in _LOG_CHECKS
    }
    log_checks["delivery_before_creation"] = coalesce_zero(F.sum("courier_deliveries"))
    return (
        validation.count_checked_records(tables.orders, order_checks)
        .union(
            validation.count_checked_records(tables.products, {"bad_price": row_count})
        )
        .union(validation.count_checked_records(event_counts, log_checks))
    )

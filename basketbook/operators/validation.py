"""Data quality checks for source errors that silently affect the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.functions.actions import is_delivery
from basketbook.functions.columns import known
from basketbook.operators.joins import lookup, lookup_group
from basketbook.operators.ordered import with_row_number
from basketbook.operators.payments import with_activity

_DUPLICATE_KEYS = ("order_id", "event")


def build_findings(
    df: DataFrame, columns: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per record and failed check, with `check_name` and the `record` as JSON.

    `checks` maps each check name to its failure condition.
    """
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    record = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return (
        df.filter(reduce(or_, checks.values()))
        .withColumn("check_name", F.explode(failed_checks))
        .select("check_name", record.alias("record"))
    )


def validate_orders(orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Report orders with no user actions or with a null or empty basket."""
    checks = {
        "order_without_action": F.col("action_rows") == 0,
        "empty_basket": F.col("product_ids").isNull() | (F.size("product_ids") == 0),
    }
    return build_findings(with_activity(orders, user_actions), orders.columns, checks)


def validate_baskets(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Report basket items whose product ID is null or missing from the catalogue."""
    order_lines = orders.select(
        "order_id", F.posexplode("product_ids").alias("index", "product_id")
    )
    unmatched = order_lines.join(products, "product_id", "left_anti").select(
        "order_id", (F.col("index") + 1).alias("unit_number"), "product_id"
    )
    return build_findings(
        unmatched, unmatched.columns, {"unknown_product": F.lit(True)}
    )


def validate_products(products: DataFrame) -> DataFrame:
    """Report products with a null or non-positive price."""
    is_invalid_price = F.col("price").isNull() | (F.col("price") <= 0)
    return build_findings(products, products.columns, {"bad_price": is_invalid_price})


def validate_log(log: DataFrame, log_type: str, orders: DataFrame) -> DataFrame:
    """Report orphaned or incomplete rows in the `user` or `courier` log.

    For the courier log, also report deliveries timestamped before order creation.
    """
    # Use the same projection for every log so a query over several logs shuffles orders only once.
    order_lookup = orders.select(
        "order_id", F.struct("creation_time").alias("stored_order")
    )
    checks = {
        f"{log_type}_action_orphan": F.col("stored_order").isNull(),
        f"{log_type}_action_incomplete": ~known(*log.columns),
    }
    if log_type == "courier":
        is_before_creation = F.col("time") < F.col("stored_order.creation_time")
        checks["delivery_before_creation"] = is_delivery() & is_before_creation
    return build_findings(lookup(log, order_lookup, "order_id"), log.columns, checks)


def count_duplicate_events(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count `<log_type>_rows` and `<log_type>_deliveries` per duplicated `(order_id, event)` key.

    Unique rows are counted under null keys. `event` is a hash, which reduces the shuffle size. A
    collision only adds a false candidate, since `find_duplicate_events` compares the full events.
    """
    per_log_counts = []
    for log_type, log in logs.items():
        event_counts = log.groupBy("order_id", _event_hash(log).alias("event")).agg(
            F.count("*").alias(f"{log_type}_rows"),
            F.count_if(is_delivery()).alias(f"{log_type}_deliveries"),
        )
        is_duplicate = F.col(f"{log_type}_rows") > 1
        per_log_counts.append(
            event_counts.withColumns(
                {key: F.when(is_duplicate, F.col(key)) for key in _DUPLICATE_KEYS}
            )
        )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), per_log_counts
    )
    count_columns = combined.drop(*_DUPLICATE_KEYS).columns
    return combined.groupBy(*_DUPLICATE_KEYS).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def filter_duplicate_candidates(
    log: DataFrame, duplicate_counts: DataFrame
) -> DataFrame:
    """Return log rows whose event appears in the output of `count_duplicate_events`.

    Joining on `order_id` first gives the same shuffle as `validate_log`, so a query using both
    scans and shuffles the log once. `duplicate_counts` grows with the log, so it is not broadcast.
    """
    candidate_orders = (
        duplicate_counts.select("order_id")
        .distinct()
        .withColumn("is_listed", F.lit(True))
    )
    flagged = lookup(log, candidate_orders.hint("merge"), "order_id")
    candidates = flagged.filter(F.col("is_listed") | F.col("order_id").isNull())
    hashed = candidates.withColumn("event", _event_hash(log))
    return lookup_group(
        hashed, duplicate_counts.hint("merge"), _DUPLICATE_KEYS, "inner"
    ).select(*log.columns)


def find_duplicate_events(log: DataFrame, log_type: str) -> DataFrame:
    """Report duplicate events, excluding the earliest loaded occurrence of each.

    This sorts and materializes all input rows, so prefilter large logs with
    `filter_duplicate_candidates`.
    """
    ranked = with_row_number(
        log, "copy_number", [F.asc("loaded_at")], _event_columns(log)
    )
    return build_findings(
        ranked, log.columns, {f"{log_type}_action_repeated": F.col("copy_number") > 1}
    )


def count_checked_records(
    df: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return the `checked` record count per `check_name`, given a count expression for each."""
    totals = df.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    return totals.unpivot([], list(count_exprs), "check_name", "checked")


def _event_columns(log: DataFrame) -> list[str]:
    return [name for name in log.columns if name != "loaded_at"]


def _event_hash(log: DataFrame) -> Column:
    return F.xxhash64(*_event_columns(log))

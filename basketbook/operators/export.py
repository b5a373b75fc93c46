"""Parse exported text lines into typed rows. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.functions import export_format as fields
from basketbook.sources.tables import LOG_ACTORS

ORDER_TABLE = "grocery_orders"
ORDER_HEADER = "order_id,creation_time,product_ids"


def parse_order_lines(export_lines: DataFrame) -> DataFrame:
    """Parse each line of the orders table and assign a `status` of `ok`, `header` or `rejected`.

    Only `ok` lines get `order_id`, `creation_time` and `product_ids`; others get a `reason`.
    """
    order_id, time, basket = (_get_field(i) for i in range(3))
    reason = (
        _line_format_error([ORDER_HEADER], field_count=3)
        .when((order_id == "") | ~fields.is_id(order_id), "bad_order_id")
        .when(~fields.is_time(time), "bad_time")
        .when(~fields.is_basket(basket), "bad_basket")
    )
    is_valid = F.col("reason").isNull()
    status = (
        F.when(is_valid, "ok")
        .when(F.col("reason") == "header", "header")
        .otherwise("rejected")
    )
    return (
        export_lines.filter(F.col("source_table") == ORDER_TABLE)
        .withColumn("fields", F.split("line", ",", 3))
        .withColumn("reason", reason)
        .select(
            "line_id",
            status.alias("status"),
            F.when(is_valid, fields.parse_id(order_id)).alias("order_id"),
            F.when(is_valid, fields.parse_time(time)).alias("creation_time"),
            F.when(is_valid, fields.parse_basket(basket)).alias("product_ids"),
            F.when(~is_valid, F.col("line")).alias("line"),
            "reason",
        )
    )


def parse_log_lines(export_lines: DataFrame) -> DataFrame:
    """Parse user and courier log lines, setting a rejection `reason` on invalid ones."""
    actor_id, order_id, action, time = (_get_field(i) for i in range(4))
    headers = [f"{actor},order_id,action,time" for actor in LOG_ACTORS.values()]
    reason = (
        _line_format_error(headers, field_count=4)
        .when(~fields.is_id(actor_id), "bad_actor_id")
        .when(~fields.is_id(order_id), "bad_order_id")
        .when(~fields.is_time(time), "bad_time")
    )
    return (
        export_lines.filter(F.col("source_table").isin(*LOG_ACTORS))
        .withColumn("fields", F.split("line", ",", 5))
        .select(
            "line_id",
            "source_table",
            fields.parse_id(actor_id).alias("actor_id"),
            fields.parse_id(order_id).alias("order_id"),
            F.when(action != "", action).alias("action"),
            fields.parse_time(time).alias("time"),
            "line",
            reason.alias("reason"),
        )
    )


def get_latest_order_versions(parsed_orders: DataFrame) -> DataFrame:
    """Deduplicate by `order_id`, keeping the valid line with the highest `line_id`."""
    version = F.struct("creation_time", "product_ids", "line_id")
    return (
        parsed_orders.filter(F.col("reason").isNull())
        .groupBy("order_id")
        .agg(F.max_by(version, "line_id").alias("latest"))
        .select("order_id", "latest.*")
    )


def _get_field(index: int) -> Column:
    return F.get("fields", index)


def _line_format_error(headers: list[str], field_count: int) -> Column:
    line = F.col("line")
    return (
        F.when(line.isNull() | (line == ""), "empty_line")
        .when(line.isin(headers), "header")
        .when(F.size("fields") != field_count, "wrong_field_count")
    )

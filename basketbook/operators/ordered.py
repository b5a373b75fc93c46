"""Skew-tolerant running sums and lag values over groups of any size.

A window function sorts each group in one task, which fails for an account that holds a third of
the log and for a global ranking of users. Here the rows are range-partitioned by their sort order
into roughly equal partitions (`_slice`), and the window runs within each. Only groups that cross
a partition boundary need carry-over values, so there are fewer carry-over rows than partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketbook.functions.columns import coalesce_zero
from basketbook.operators.joins import lookup_group
from basketbook.sources.workspace import materialize


def with_window_columns(
    df: DataFrame,
    order_by: Sequence[Column],
    group: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sum and lag columns within each `group`, ordered by `order_by`.

    `sums` maps each output column to a non-null expression summed through the current row; summing
    1 gives a row number. `previous` maps each output column to the source column to lag by one
    row. The order of rows that tie on `order_by` is non-deterministic.
    """
    sums, previous = sums or {}, previous or {}
    partition_window = Window.partitionBy("_slice", *group).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    partial_results = materialize(
        _range_partition(df, group, order_by).withColumns(
            {name: F.sum(value).over(running_window) for name, value in sums.items()}
            | {
                name: F.lag(source).over(partition_window)
                for name, source in previous.items()
            }
            | {
                "_opens": F.lag("_slice").over(partition_window).isNull(),
                "_closes": F.lead("_slice").over(partition_window).isNull(),
            }
        )
    )
    # Safe to broadcast: at most one carry-over row per shuffle partition, regardless of input size.
    last_rows = _get_partition_last_rows(
        partial_results.filter("_closes"), group, [*sums, *previous.values()]
    )
    carry_overs = F.broadcast(_carries(last_rows, group, list(sums), previous))
    result = lookup_group(partial_results, carry_overs, ["_slice", *group]).withColumns(
        {name: F.col(name) + coalesce_zero(f"_carry.{name}") for name in sums}
        | {
            name: F.when(F.col("_opens"), F.col(f"_carry.{name}")).otherwise(
                F.col(name)
            )
            for name in previous
        }
    )
    return result.drop("_slice", "_opens", "_closes", "_carry")


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column], group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number column `name` within each `group`, ordered by `order_by`."""
    return with_window_columns(df, order_by, group, sums={name: F.lit(1)})


def _range_partition(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    # Break ties on the input partition id so that even identical rows can span partitions.
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*group, *order_by, "_origin")
        .select(*df.columns, F.spark_partition_id().alias("_slice"))
    )


def _get_partition_last_rows(
    group_last_rows: DataFrame, group: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the last row of each partition's last group, selected before any shuffle.

    Only that group can continue into the next partition.
    """
    row = F.struct(*dict.fromkeys([*group, *value_cols]))
    return (
        group_last_rows.groupBy("_slice")
        .agg(F.max(row).alias("_end"))
        .select("_slice", "_end.*")
    )


def _carries(
    slice_ends: DataFrame,
    group: Sequence[str],
    sums: Sequence[str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Compute the sums and lag values that each partition's last group may carry into the next."""
    running_window = Window.partitionBy(*group).orderBy("_slice")
    carry_over = F.struct(
        *(F.sum(name).over(running_window).alias(name) for name in sums),
        *(F.col(source).alias(name) for name, source in previous.items()),
    )
    next_partition = F.lead("_slice").over(Window.orderBy("_slice"))
    return slice_ends.select(
        *group, carry_over.alias("_carry"), next_partition.alias("_slice")
    )

"""Time series and share-of-total operators for aggregated tables.

These windows are unpartitioned and run in a single task. Use them on tables with one row per hour,
day or week, whose size depends on the date range rather than data volume. For larger tables, see
`ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketbook.functions.columns import ColumnOrName, known
from basketbook.functions.money import percent, total
from basketbook.policy import TailPolicy
from basketbook.sources.workspace import materialize


def chronological_window(period_col: str = "date") -> WindowSpec:
    """Return an unpartitioned window ordered by `period_col`, nulls last."""
    return Window.orderBy(F.asc_nulls_last(period_col))


def running_sum(value_col: ColumnOrName, period_col: str = "date") -> Column:
    """Return the cumulative sum through the current row; null until the first non-null value."""
    return F.sum(value_col).over(chronological_window(period_col))


def sort_by_date(series: DataFrame) -> DataFrame:
    """Sort a daily table by date, nulls last."""
    return series.orderBy(F.asc_nulls_last("date"))


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery, which scans `df` separately."""
    return df.agg(aggregate).scalar()


def with_series_growth(series: DataFrame, value_col: str) -> DataFrame:
    """Add the running `total_<value_col>` and row-over-row percentage `<value_col>_change`."""
    previous = F.lag(value_col).over(chronological_window())
    return series.withColumns(
        {
            f"total_{value_col}": running_sum(value_col).cast(
                series.schema[value_col].dataType
            ),
            f"{value_col}_change": percent(F.col(value_col) - previous, previous),
        }
    )


def fill_gaps(series: DataFrame, period_col: str, step: int = 1) -> DataFrame:
    """Add a row of nulls for every missing period between the first and last in a series.

    `period_col` must contain dates or integers, with consecutive periods `step` apart.
    """
    distance = (
        F.lead(period_col).over(chronological_window(period_col)) - F.col(period_col)
    ).cast("int")
    spans = series.withColumn("_span", F.coalesce(distance, F.lit(step)))
    offsets = F.explode(F.sequence(F.lit(0), F.col("_span") - step, F.lit(step)))
    is_original = F.col("_offset") == 0
    return spans.withColumn("_offset", offsets).select(
        (F.col(period_col) + F.col("_offset")).alias(period_col),
        *(
            F.when(is_original, F.col(c)).alias(c)
            for c in series.columns
            if c != period_col
        ),
    )


def with_share_of_total(df: DataFrame, value_col: str) -> DataFrame:
    """Add `share`, each row's rounded percentage of the sum of `value_col`."""
    df = materialize(df)
    with_total = df.withColumn("_whole", global_aggregate(df, F.sum(value_col)))
    return with_total.withColumn("share", percent(value_col, "_whole")).drop("_whole")


def collapse_long_tail(
    shares: DataFrame, label_col: str, value_col: str, tail: TailPolicy
) -> DataFrame:
    """Aggregate rows whose `share` is below the threshold into a single row.

    The combined share is a sum of rounded shares, so the column may not total exactly 100.
    """
    group_label = F.when(F.col("share") < F.lit(tail.min_share), tail.label).otherwise(
        F.col(label_col)
    )
    return shares.groupBy(group_label.alias(label_col)).agg(
        total(value_col).alias(value_col), total("share").alias("share")
    )


def count_running_distinct(df: DataFrame, entity_col: str) -> DataFrame:
    """Return the cumulative distinct count as `total` for each `date` with a new entity."""
    first_seen = (
        df.filter(known(entity_col, "date"))
        .groupBy(entity_col)
        .agg(F.min("date").alias("date"))
    )
    return (
        first_seen.groupBy("date")
        .count()
        .select("date", running_sum("count").alias("total"))
    )

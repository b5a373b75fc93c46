"""Skew-tolerant joins to lookup tables with one row per join key.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only when both
sides read directly from a shuffle. A side that was just grouped by the join key needs no new
shuffle, so a plain join would send all rows of the guest account to one task. These helpers join
on expressions of the keys, which forces a shuffle on both sides that AQE can split.

No broadcast hint is used, so Spark broadcasts a side only when it determines that it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.functions.columns import unique_column_name


def lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join `rows` to `table` on an integer key. Null keys never match."""
    right_key = unique_column_name(rows, f"_{key}_looked_up")
    join_condition = F.bitwise_not(key) == F.bitwise_not(right_key)
    return rows.join(table.withColumnRenamed(key, right_key), join_condition, how).drop(
        right_key
    )


def lookup_group(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `table` on grouping columns using null-safe equality."""
    right_keys = {key: unique_column_name(rows, f"_{key}_looked_up") for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )

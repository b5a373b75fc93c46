"""Merge changes into a stored table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.sources.stored import StoredTable
from basketbook.sources.workspace import materialize

_ID_RANGE_BITS = 5


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column, which should have low cardinality."""
    return [value for (value,) in df.select(column).distinct().collect()]


def build_id_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ID ranges that covers every non-null `key` in `df`.

    IDs tend to increase over time, so for recent rows predicate pushdown skips most of a large
    Parquet table. Outlier IDs get their own narrow ranges instead of widening a single one.
    """
    ids_df = df.select(key).filter(F.col(key).isNotNull())
    min_id, max_id = ids_df.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright(key, max((max_id - min_id).bit_length() - _ID_RANGE_BITS, 0))
    ranges: list[tuple[int, int]] = []
    prev_index = None
    for index, low, high in sorted(
        ids_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    ):
        ranges.append((ranges.pop()[0] if prev_index == index - 1 else low, high))
        prev_index = index
    return reduce(or_, (F.col(key).between(low, high) for low, high in ranges))


def upsert(
    table: StoredTable,
    changes: DataFrame,
    keys: Sequence[str],
    load_id: str | None = None,
) -> None:
    """Upsert `changes` into `table` on `keys`, which must be unique and non-null in `changes`.

    If the partition column is not one of the `keys`, an update may move a row to another
    partition. The first key must then be an integer ID, which is used to find the existing row.
    """
    if not table.exists:
        table.replace(changes, load_id)
        return
    changes = materialize(changes)
    affected_df = changes
    if table.partition_by not in keys:
        candidates_df = table.read().filter(build_id_range_filter(changes, keys[0]))
        affected_df = candidates_df.join(changes, list(keys), "left_semi").unionByName(
            changes
        )
    partitions = get_partition_values(affected_df, table.partition_by)
    unchanged_df = table.read(partitions).join(changes, list(keys), "left_anti")
    table.replace_partitions(
        unchanged_df.unionByName(changes).select(*changes.columns), partitions, load_id
    )


def apply_deltas(
    table: StoredTable,
    deltas: DataFrame,
    keys: Sequence[str],
    load_id: str,
    partitions: Sequence,
) -> None:
    """Add signed `deltas` to the stored totals, once per load. They must fall in `partitions`."""
    if not table.includes(load_id):
        combined_df = (
            table.read(partitions).unionByName(deltas) if table.exists else deltas
        )
        table.replace_partitions(
            compute_net_amounts(combined_df, keys), partitions, load_id
        )


def compute_net_amounts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns, dropping groups where every sum is zero."""
    measures = {name: dtype for name, dtype in df.dtypes if name not in keys}
    net_df = df.groupBy(*keys).agg(
        *(F.sum(c).cast(dtype).alias(c) for c, dtype in measures.items())
    )
    return net_df.filter(reduce(or_, (F.col(name) != 0 for name in measures)))

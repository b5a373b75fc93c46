"""Deterministic range partitioning on a sort key.

Spark's built-in range partitioning resamples on every run and balances rows, not bytes. These
ranges are independent of input partitioning and row order, and are roughly equal in bytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketbook.functions.chance import hash_uniform
from basketbook.functions.columns import unique_column_name
from basketbook.llm.expressions import bind, array_literal, coalesce_empty

MAX_RANGES = 16_384
_SAMPLES_PER_RANGE = 24


def id_sort_key(id_col: Column | str) -> Column:
    """Encode a 64-bit ID as an order-preserving string, with nulls last."""
    unsigned = F.coalesce(id_col, F.lit(0)).cast("bigint").bitwiseXOR(F.lit(-(1 << 63)))
    return F.when(F.isnull(id_col), "G" * 16).otherwise(
        F.lpad(F.hex(unsigned), 16, "0")
    )


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of a string key, each defined by its inclusive lower bound."""

    firsts: tuple[str, ...]

    @classmethod
    def balanced(
        cls, df: DataFrame, key: Column, size: Column, range_bytes: int
    ) -> KeyRanges:
        """Build ranges of about `range_bytes`, or larger if needed to stay within `MAX_RANGES`."""
        key_sizes = df.select(key.alias("key"), size.alias("size"))
        total_bytes, min_key = key_sizes.agg(F.sum("size"), F.min("key")).first()
        num_ranges = min(math.ceil((total_bytes or 1) / range_bytes), MAX_RANGES)
        lower_bounds = {min_key or ""}
        if num_ranges > 1:
            is_sampled = hash_uniform("key") * total_bytes < F.col("size") * float(
                num_ranges * _SAMPLES_PER_RANGE
            )
            keys = key_sizes.filter(is_sampled).select("key").distinct()
            sample = sorted(row.key for row in keys.collect())
            lower_bounds.update(
                sample[len(sample) * i // num_ranges]
                for i in range(1, num_ranges)
                if sample
            )
        return cls(tuple(sorted(lower_bounds)))

    def __len__(self) -> int:
        return len(self.firsts)

    def first_key(self, range_id: Column) -> Column:
        """Return the lower bound of a range, or null if `range_id` is out of bounds."""
        return F.get(array_literal(self.firsts, "string"), range_id)

    def number_of(self, key: Column) -> Column:
        """Find the zero-based index of the range containing `key` by binary search."""
        strides = F.lit(
            [1 << power for power in reversed(range(len(self).bit_length()))]
        )

        def binary_search(target: Column) -> Column:
            def advance(idx: Column, stride: Column) -> Column:
                return F.when(
                    self.first_key(idx + stride) <= target, idx + stride
                ).otherwise(idx)

            return F.aggregate(strides, F.lit(0), advance)

        return bind(key, binary_search)


def with_next_text(documents: DataFrame, range_bytes: int = 8 << 20) -> DataFrame:
    """Add `next_text`, the next row's text by ascending `doc_id`, wrapping around at the end.

    Null IDs sort last, and ties are broken deterministically by text hash. Texts are shuffled
    once; the first row of each range is replicated to the previous range so `lead` can see it.
    """
    key = F.concat(id_sort_key("doc_id"), F.hex(F.xxhash64("text")))
    ranges = KeyRanges.balanced(
        documents, key, F.octet_length(coalesce_empty("text")) + 32, range_bytes
    )
    range_col, replica_col, sort_col = (
        unique_column_name(documents, name) for name in ("part", "guest", "order")
    )

    def assign_partitions(range_id: Column) -> Column:
        primary = F.struct(range_id.alias("part"), F.lit(False).alias("guest"))
        replica = F.struct(
            F.pmod(range_id - 1, len(ranges)).alias("part"), F.lit(True).alias("guest")
        )
        is_range_start = ranges.first_key(range_id) == F.col(sort_col)
        return F.when(is_range_start, F.array(primary, replica)).otherwise(
            F.array(primary)
        )

    range_window = Window.partitionBy(range_col).orderBy(replica_col, sort_col)
    return (
        documents.withColumn(sort_col, key)
        .select(
            "*",
            F.inline(bind(ranges.number_of(F.col(sort_col)), assign_partitions)).alias(
                range_col, replica_col
            ),
        )
        .repartitionById(len(ranges), range_col)
        .withColumn("next_text", F.lead("text").over(range_window))
        .filter(~F.col(replica_col))
        .drop(range_col, replica_col, sort_col)
    )

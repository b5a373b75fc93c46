"""Product co-occurrence in baskets: frequent pairs and frequent itemsets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.functions.columns import coalesce_zero
from basketbook.operators.baskets import build_order_items
from basketbook.operators.joins import lookup_group
from basketbook.sources.workspace import materialize

# Larger blocks pre-aggregate more counts before the shuffle, but use more memory.
_ITEMS_PER_BLOCK = 1 << 18
# Number of pairs generated and counted at a time within a block.
_PAIRS_PER_STEP = 1 << 16


def build_product_sets(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct catalogue products as sorted `items` for each `order_id` that has any."""
    # Unknown ids are rare, so removing them is cheaper than rebuilding every basket.
    unknown_products = (
        build_order_items(orders, products, "left_anti")
        .groupBy("order_id")
        .agg(
            F.collect_set("product_id").alias("unknown_ids"),
            F.count("*").alias("unknown_units"),
        )
    )
    valid_ids = F.array_except(
        F.array_compact("product_ids"), F.coalesce("unknown_ids", F.array())
    )
    return (
        orders.join(unknown_products, "order_id", "left")
        .filter(F.size("product_ids") > coalesce_zero("unknown_units"))
        .select("order_id", F.sort_array(valid_ids).alias("items"))
    )


def count_items(product_sets: DataFrame) -> DataFrame:
    """Return the `count` of product sets containing each `product_id`."""
    return (
        product_sets.select(F.explode("items").alias("product_id"))
        .groupBy("product_id")
        .count()
    )


def find_frequent_pairs(product_sets: DataFrame, min_orders: int) -> DataFrame:
    """Return pairs `product_a` < `product_b` that occur in at least `min_orders` product sets.

    `pair_orders` counts the sets containing both products; `orders_a` and `orders_b` count the
    sets containing each one.
    """
    item_counts = count_items(product_sets)
    return (
        _count_pairs(product_sets.withColumn("stem", F.lit("")), min_orders)
        .join(item_counts.toDF("product_a", "orders_a"), "product_a")
        .join(item_counts.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
    )


def find_frequent_itemsets(product_sets: DataFrame, min_orders: int) -> DataFrame:
    """Return each `product_set` of two or more products with support `orders` >= `min_orders`.

    Each iteration extends the itemsets by one product. A row holds a frequent prefix (`stem`) and
    the subsequent products of one basket that are frequent with that prefix, so each frequent pair
    among them forms a frequent itemset. Rows stay distributed across the cluster, whereas
    FP-growth would send all baskets containing one product to a single task.
    """
    projected_baskets = product_sets.withColumn("stem", F.lit(""))
    pairs_by_level = []
    while True:
        frequent_pairs = materialize(_count_pairs(projected_baskets, min_orders))
        pairs_by_level.append(frequent_pairs)
        # Each list is bounded by the number of frequent products, not the number of orders.
        extensions = (
            frequent_pairs.groupBy("stem", "product_a")
            .agg(F.collect_list("product_b").alias("partners"))
            .filter(F.size("partners") > 1)
        )
        if extensions.isEmpty():
            break
        candidates = projected_baskets.filter(F.size("items") > 2).withColumn(
            "product_a", F.explode("items")
        )
        projected_baskets = materialize(
            lookup_group(candidates, extensions, ["stem", "product_a"], "inner")
            .select(
                F.concat("stem", F.col("product_a").cast("string"), F.lit(",")).alias(
                    "stem"
                ),
                F.sort_array(F.array_intersect("partners", "items")).alias("items"),
            )
            .filter(F.size("items") > 1)
        )
    return reduce(DataFrame.unionByName, pairs_by_level).select(
        F.format_string("%s%d,%d", "stem", "product_a", "product_b").alias(
            "product_set"
        ),
        F.col("pair_orders").alias("orders"),
    )


def _count_pairs(projected_baskets: DataFrame, min_orders: int) -> DataFrame:
    """Count pairs of the sorted `items` per `stem`, keeping those seen at least `min_orders` times.

    The counts are the sparse matrix product `X.T @ X`, where X is the row-item incidence matrix.
    Each task multiplies a block of rows, one chunk of the result at a time, and emits only non-zero
    counts. Blocks are sized by item count and chunks by pair count, so neither large baskets nor
    popular products increase a task's memory use.
    """

    # Nested functions are serialized by value, so workers do not need to import this package.
    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, capacity = [], _ITEMS_PER_BLOCK
        for batch in batches:
            while batch.num_rows:
                end_offsets = np.cumsum(batch["items"].value_lengths().to_numpy())
                last_row = min(
                    np.searchsorted(end_offsets, capacity), batch.num_rows - 1
                )
                buffer.append(batch.slice(0, last_row + 1))
                batch = batch.slice(last_row + 1)
                capacity = capacity - end_offsets[last_row]
                if capacity <= 0:
                    yield pa.Table.from_batches(buffer)
                    buffer, capacity = [], _ITEMS_PER_BLOCK
        if buffer:
            yield pa.Table.from_batches(buffer)

    def count_block_pairs(block: pa.Table) -> Iterator[pa.RecordBatch]:
        prefixes = block["stem"].combine_chunks().dictionary_encode()
        baskets = block["items"].combine_chunks()
        items = baskets.flatten().to_numpy()
        sizes = baskets.value_lengths().to_numpy()
        prefix_ids = np.repeat(prefixes.indices.to_numpy(), sizes)
        pairs_per_item = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(items)) - 1
        sort_idx = np.lexsort((items, prefix_ids))
        # X has one column per (prefix, item); `unique_idx` points to one occurrence of each.
        is_first = np.ones(len(items), bool)
        is_first[1:] = (np.diff(items[sort_idx]) != 0) | (
            np.diff(prefix_ids[sort_idx]) != 0
        )
        unique_idx = sort_idx[is_first]
        col_ids = np.empty_like(sort_idx)
        col_ids[sort_idx] = np.cumsum(is_first) - 1
        chunk_ids = np.cumsum(pairs_per_item[sort_idx]) // _PAIRS_PER_STEP
        for positions in np.split(sort_idx, np.flatnonzero(np.diff(chunk_ids)) + 1):
            num_pairs = pairs_per_item[positions]
            if not num_pairs.any():
                continue
            offsets = np.repeat(
                positions + 1 - (np.cumsum(num_pairs) - num_pairs), num_pairs
            )
            col_ids_b = col_ids[offsets + np.arange(len(offsets))]
            pair_keys = (
                np.repeat(col_ids[positions], num_pairs) * len(unique_idx) + col_ids_b
            )
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            idx_a = unique_idx[pair_keys // len(unique_idx)]
            idx_b = unique_idx[pair_keys % len(unique_idx)]
            yield pa.record_batch(
                {
                    "stem": prefixes.dictionary.take(prefix_ids[idx_a]),
                    "product_a": items[idx_a],
                    "product_b": items[idx_b],
                    "orders": counts,
                }
            )

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield from count_block_pairs(block)

    schema = "stem string, product_a bigint, product_b bigint, orders bigint"
    return (
        projected_baskets.select("stem", "items")
        .mapInArrow(count_partition_pairs, schema)
        .groupBy("stem", "product_a", "product_b")
        .agg(F.sum("orders").alias("pair_orders"))
        .filter(F.col("pair_orders") >= min_orders)
    )

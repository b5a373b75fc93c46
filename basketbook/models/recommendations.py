"""Product recommendations from a latent factor model of purchase history.

Alternating least squares (ALS) for implicit feedback (Hu, Koren and Volinsky, 2008) learns a
factor vector for each user and product. A user's highest-scoring unpurchased products are
recommended. Ties are broken by popularity, which also orders the products with no purchases.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.functions.columns import known
from basketbook.models.tastes import fit_product_factors, make_user_factor_solver
from basketbook.operators.baskets import build_order_items
from basketbook.operators.joins import lookup
from basketbook.operators.ordered import with_row_number
from basketbook.sources.workspace import materialize

# Scores are rounded because their last digits depend on task completion order.
_SCORE_DECIMALS = 4


def product_recommendations(
    spark: SparkSession,
    source: str,
    cutoff: dt.date = dt.date(2022, 10, 1),
    length: int = 10,
) -> DataFrame:
    """Return a ranked list of not-yet-purchased products for each buyer before `cutoff`.

    `bought_later` indicates whether the user bought the product on or after `cutoff`.
    """
    dataset = BusinessDataset(spark, source)
    product_ids = dataset.products.select("product_id")
    baskets = dataset.paid_baskets.filter(known("user_id", "date"))
    is_past = F.col("date") < cutoff
    pair_keys = ["user_id", "product_id"]
    purchases = materialize(
        build_order_items(baskets, product_ids)
        .groupBy(*pair_keys)
        .agg(
            F.bool_or(is_past).alias("earlier"),
            F.bool_or(~is_past).alias("bought_later"),
        )
    )
    return (
        recommend(purchases.filter("earlier").select(*pair_keys), product_ids, length)
        .join(purchases.filter("bought_later"), pair_keys, "left")
        .select(
            "user_id",
            "list_rank",
            "product_id",
            known("bought_later").alias("bought_later"),
        )
    )


def recommend(
    purchases: DataFrame, products: DataFrame, length: int, block: int = 2048
) -> DataFrame:
    """Return a recommended `product_id` per `user_id` and `list_rank` from distinct `purchases`.

    Every product is scored for every user. A task holds a `block` x `block` score matrix at a
    time, using fewer users when there are more products, and emits only each user's top products.
    """
    buyer_counts = products.join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    )
    by_popularity = [F.desc_nulls_last("count"), F.asc("product_id")]
    items = materialize(
        with_row_number(buyer_counts, "item", by_popularity).drop("count")
    )
    # Each history is bounded by the catalogue size, regardless of the user's order count.
    histories = materialize(
        lookup(purchases, items, "product_id")
        .repartition("user_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("item")).alias("owned"))
    )
    num_user_blocks = math.ceil(histories.count() / block)
    if not num_user_blocks:
        return purchases.withColumn("list_rank", F.lit(1))

    product_factors = fit_product_factors(
        histories, items.count(), math.isqrt(num_user_blocks)
    )
    scorer = _make_block_scorer(product_factors, length, block)
    top_items = histories.mapInArrow(scorer, "user_id long, item long, list_rank int")
    return lookup(top_items, items, "item").select("user_id", "product_id", "list_rank")


def _make_block_scorer(
    product_factors: np.ndarray, length: int, block: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that selects each user's top `length` unpurchased products."""
    solve_user_factors = make_user_factor_solver(product_factors)
    chunk_size = max(min(block, block * block // max(len(product_factors), 1)), 1)

    # Nested so that it is pickled by value and workers do not need to import this package.
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                purchased = chunk["owned"]
                row_idx = np.arange(chunk.num_rows)
                scores = solve_user_factors(chunk) @ product_factors.T
                scores.round(_SCORE_DECIMALS, out=scores)
                scores[
                    purchased.value_parent_indices(), purchased.flatten().to_numpy() - 1
                ] = -np.inf
                for rank in range(1, min(length, len(product_factors)) + 1):
                    # On ties, argmax returns the first index, which is the most popular product.
                    top_idx = scores.argmax(axis=1)
                    ranks = np.full(len(top_idx), rank, np.int32)
                    columns = {
                        "user_id": chunk["user_id"],
                        "item": top_idx + 1,
                        "list_rank": ranks,
                    }
                    yield pa.record_batch(columns).filter(
                        np.isfinite(scores[row_idx, top_idx])
                    )
                    scores[row_idx, top_idx] = -np.inf

    return score_batches

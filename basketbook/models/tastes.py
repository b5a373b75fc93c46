"""User and product latent factors, fitted by alternating least squares for implicit feedback.

Follows Hu, Koren and Volinsky (2008), with the same weighting and initialisation as Spark's
`ALS`. That estimator shuffles each user's factors to every product block in every iteration,
which moves more data than the purchases themselves. Here, user factors are computed map-side and
only per-product sums are shuffled. The model, a short factor vector per product, is sent to every
task.

A *history* is a row with a `user_id` and `owned`, the 1-based indices of the purchased products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.operators.ordered import with_row_number
from basketbook.sources.workspace import materialize

_RANK = 10
_CONFIDENCE = 2.0
_REG_PARAM = 0.4
_ITERATIONS = 10

# Maps a batch of purchase histories to a matrix with one row of factors per user.
UserFactorSolver = Callable[[pa.RecordBatch], np.ndarray]


def fit_product_factors(
    histories: DataFrame, num_products: int, init_blocks: int
) -> np.ndarray:
    """Fit a factor matrix with one row per product. Products with no purchases get zeros."""

    def read_initial_factors(batch: pa.RecordBatch) -> np.ndarray:
        return batch["start"].flatten().to_numpy().reshape(-1, _RANK)

    initial = _init_user_factors(histories.select("user_id"), init_blocks)
    factors = _update_product_factors(
        histories.join(initial.hint("merge"), "user_id"),
        read_initial_factors,
        num_products,
    )
    for _ in range(_ITERATIONS - 1):
        factors = _update_product_factors(
            histories, make_user_factor_solver(factors), num_products
        )
    return factors


def make_user_factor_solver(product_factors: np.ndarray) -> UserFactorSolver:
    """Build a function that solves for user factors with the product factors held fixed."""
    compute_moments, sum_moments, solve = _make_least_squares_steps()
    product_moments = compute_moments(product_factors)
    global_sums = product_moments.sum(axis=1)

    def solve_user_factors(batch: pa.RecordBatch) -> np.ndarray:
        items = batch["owned"]
        user_idx = items.value_parent_indices().to_numpy()
        item_idx = items.flatten().to_numpy() - 1
        return solve(
            sum_moments(product_moments, item_idx, user_idx, len(items)), global_sums
        )

    return solve_user_factors


def _init_user_factors(users: DataFrame, num_blocks: int) -> DataFrame:
    """Return each `user_id` with `start`, the seeded unit vector that `ALS` initialises it to."""
    users = materialize(with_row_number(users, "user", [F.asc("user_id")]))
    # Initialisation depends only on the users, so one dummy rating per user is enough.
    ratings = users.select(
        "user", (F.col("user") % num_blocks).alias("item"), F.lit(1).alias("rating")
    )
    als = ALS(
        rank=_RANK,
        maxIter=0,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    )
    initial_factors = als.fit(ratings).userFactors.toDF("user", "start")
    return users.join(initial_factors.hint("merge"), "user").drop("user")


def _update_product_factors(
    histories: DataFrame, user_solver: UserFactorSolver, num_products: int
) -> np.ndarray:
    """Solve for the product factors with the user factors held fixed."""
    compute_moments, sum_moments, solve = _make_least_squares_steps()
    num_moments = (_RANK + 1) * (_RANK + 2) // 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Row 0 sums over all users; row i sums over the buyers of product i.
        totals = np.zeros((num_products + 1, num_moments))
        for batch in batches:
            items = batch["owned"]
            user_moments = compute_moments(user_solver(batch))
            user_idx = items.value_parent_indices().to_numpy()
            item_idx = items.flatten().to_numpy() - 1
            totals[0] += user_moments.sum(axis=1)
            totals[1:] += sum_moments(user_moments, user_idx, item_idx, num_products)
        nonzero_idx = np.flatnonzero(totals[:, -1])
        yield pa.record_batch([nonzero_idx, list(totals[nonzero_idx])], schema=schema)

    schema = pa.schema({"item": pa.int64(), "sums": pa.list_(pa.float64())})
    moment_sums = (
        histories.drop("user_id")
        .mapInArrow(aggregate_partition, "item bigint, sums array<double>")
        .groupBy("item")
        .agg(F.array(*(F.expr(f"sum(sums[{i}])") for i in range(num_moments))))
    )
    totals = np.zeros((num_products + 1, num_moments))
    for item, row in moment_sums.collect():
        totals[item] = row
    return solve(totals[1:], totals[0])


def _make_least_squares_steps() -> tuple[Callable, Callable, Callable]:
    """Return the three steps of an ALS update, which apply to either user or product factors."""
    rows, cols = np.triu_indices(_RANK + 1)
    packed_idx = np.empty((_RANK + 1, _RANK + 1), int)
    packed_idx[rows, cols] = packed_idx[cols, rows] = np.arange(len(rows))

    # Nested so that they are pickled by value and workers do not need to import this package.
    def compute_moments(factors: np.ndarray) -> np.ndarray:
        """Append 1 to each vector and return its outer product's upper triangle as a column."""
        augmented = np.ones((_RANK + 1, len(factors)))
        augmented[:-1] = factors.T
        return augmented[rows] * augmented[cols]

    def sum_moments(
        moments: np.ndarray, source: np.ndarray, target: np.ndarray, size: int
    ) -> np.ndarray:
        """Sum the moments at the `source` indices by `target` index, returning `size` rows."""
        target = target.astype(np.intp)
        return np.column_stack(
            [np.bincount(target, moment.take(source), size) for moment in moments]
        )

    def solve(group_sums: np.ndarray, global_sums: np.ndarray) -> np.ndarray:
        """Solve the normal equations per row of `group_sums`, given the fixed side's totals."""
        ridge = _REG_PARAM * np.maximum(group_sums[:, -1:], 1) * (rows == cols)
        lhs = (global_sums + _CONFIDENCE * group_sums + ridge).take(
            packed_idx[:-1, :-1], axis=1
        )
        rhs = (1 + _CONFIDENCE) * group_sums.take(packed_idx[:-1, -1:], axis=1)
        # Casting to single precision drops the digits that depend on summation order.
        return np.linalg.solve(lhs, rhs)[..., 0].astype(np.float32).astype(float)

    return compute_moments, sum_moments, solve

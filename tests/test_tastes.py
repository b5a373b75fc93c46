"""Test that the recommender matches Spark ML's ALS while shuffling far less data."""

from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from basketbook.models.recommendations import recommend
from tests.support import collect_rows

NUM_PRODUCTS = 40


def generate_purchases(spark, num_users, products_per_user):
    rng = np.random.default_rng(0)
    purchases = [
        (user, product + 1)
        for user in range(1, num_users + 1)
        for product in rng.choice(
            NUM_PRODUCTS, products_per_user, replace=False
        ).tolist()
    ]
    return spark.createDataFrame(purchases, "user_id bigint, product_id bigint")


@pytest.fixture
def products(spark):
    return spark.range(1, NUM_PRODUCTS + 1).toDF("product_id")


def get_shuffle_file_sizes(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirs():
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            # Spark may clean up shuffle files from earlier jobs at any time.
            with suppress(FileNotFoundError):
                sizes[path.name] = path.stat().st_size
    return sizes


def test_shuffle_size_is_proportional_to_purchase_count(spark, products):
    existing_files = get_shuffle_file_sizes(spark)
    recommendations_df = recommend(
        generate_purchases(spark, 2_000, 15), products, 10, block=32
    )
    assert len(collect_rows(recommendations_df)) == 20_000
    shuffle_bytes = sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in existing_files
    )
    assert shuffle_bytes < 70 * 2_000 * 15


def test_recommendation_ranks_match_spark_als_scores(spark, products):
    purchases_df = generate_purchases(spark, 60, 4)
    columns = {"userCol": "user_id", "itemCol": "product_id"}
    estimator = ALS(
        rank=10, implicitPrefs=True, alpha=2.0, regParam=0.4, seed=0, **columns
    )
    model = estimator.setNumBlocks(1).fit(purchases_df.withColumn("rating", F.lit(1.0)))
    user_factors, item_factors = (
        np.array([features for _, features in sorted(collect_rows(factors_df))])
        for factors_df in (model.userFactors, model.itemFactors)
    )
    scores = user_factors @ item_factors.T
    for user, product in collect_rows(purchases_df):
        scores[user - 1, product - 1] = -np.inf
    recommendations = collect_rows(recommend(purchases_df, products, 10))
    assert len(recommendations) == 600
    for user, product, rank in recommendations:
        expected_score = np.sort(scores[user - 1])[-rank]
        assert scores[user - 1, product - 1] == pytest.approx(
            expected_score, abs=1.1e-4
        )

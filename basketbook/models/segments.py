"""Customer segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketbook.business import BusinessDataset
from basketbook.operators.customers import compute_customer_totals
from basketbook.sources.workspace import materialize

_FEATURE_COLUMNS = ("recency_days", "paid_orders", "revenue")
# K-means has converged once no centroid moves by this many standard deviations.
_TOLERANCE = 0.002
# Tried in order, because an initialisation can leave a cluster empty, especially with few points.
_INIT_MODES = ("k-means||", "random", "random", "random")


def user_segments(spark: SparkSession, source: str, segments: int = 5) -> DataFrame:
    """Cluster paying users by the standardised logarithms of recency, frequency and spend (RFM).

    Segments are numbered from 0 in ascending order of spend.
    """
    customers = compute_customer_totals(BusinessDataset(spark, source).customer_sales)
    features = _standardise_features(customers)
    centroids = _fit_centroids(customers.select(*features), segments)
    if not centroids:
        return customers.withColumn("segment", F.lit(0))
    distances = F.array(
        *(
            sum(F.pow(x - coord, 2) for x, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return customers.withColumn("segment", nearest.cast("int"))


def _standardise_features(customers: DataFrame) -> list[Column]:
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _FEATURE_COLUMNS
    ]
    stats = customers.agg(
        *(F.array(F.mean(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    return [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]


def _fit_centroids(points: DataFrame, segments: int) -> list[list[float]]:
    """Fit k-means and return the centroids. Duplicate points are merged into one weighted point."""
    weighted_points = _build_weighted_points(points.toDF(*_FEATURE_COLUMNS))
    if weighted_points.isEmpty():
        return []

    for seed, init_mode in enumerate(_INIT_MODES):
        kmeans = KMeans(k=segments, weightCol="count", initMode=init_mode, seed=seed)
        model = kmeans.setMaxIter(60).setTol(_TOLERANCE).fit(weighted_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            break
    return sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda c: c[::-1],
    )


def _build_weighted_points(points: DataFrame) -> DataFrame:
    # Sort so that the same seed selects the same initial centroids in every run.
    counts = materialize(
        points.groupBy(*_FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    return VectorAssembler(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features"
    ).transform(counts)

"""Cluster candle shapes by the position of the open and close within the low-high range."""

import math
import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewick.session import checkpointed

_FEATURE_COLUMNS = ["open_pos", "close_pos"]
_CELLS_PER_SIDE = 100
_TOLERANCE = 0.002
_MAX_REFINEMENTS = 200

Centroid = tuple[float, float]


def cluster_shapes(
    candles: DataFrame, num_clusters: int = 6, min_trades: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster candles with a non-zero range and at least ``min_trades`` trades using k-means."""
    price_range = F.col("high") - F.col("low")
    points = checkpointed(
        candles.filter((F.col("trade_count") >= min_trades) & (price_range > 0)).select(
            "symbol",
            "minute_ms",
            ((F.col("open") - F.col("low")) / price_range).alias("open_pos"),
            ((F.col("close") - F.col("low")) / price_range).alias("close_pos"),
        )
    )
    centroids = [(0.0, 0.0)]
    if not points.isEmpty():
        centroids = _refine_centroids(
            points, _init_centroids(points, num_clusters, seed), num_clusters
        )
    assigned = points.withColumn("_own", _nearest_centroid(centroids))
    return assigned.select("*", "_own.*").drop("_own", "distance")


def _init_centroids(points: DataFrame, num_clusters: int, seed: int) -> list[Centroid]:
    """Fit weighted k-means on a 2D histogram to avoid scanning the candles on each iteration."""
    cells = points.groupBy(
        *(F.floor(F.col(name) * _CELLS_PER_SIDE) for name in _FEATURE_COLUMNS)
    ).agg(
        F.count("*").alias("weight"),
        *(F.avg(name).alias(name) for name in _FEATURE_COLUMNS),
    )
    features = VectorAssembler(
        inputCols=_FEATURE_COLUMNS, outputCol="features"
    ).transform(cells)
    sorted_features = checkpointed(
        features.repartition(1).sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    # Unlike the block solver, the row solver handles having fewer cells than clusters.
    k_means = KMeans(
        k=num_clusters, seed=seed, weightCol="weight", maxIter=100, solver="row"
    )
    return sorted(
        tuple(centroid.tolist())
        for centroid in k_means.fit(sorted_features).clusterCenters()
    )


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Iterate k-means on all points until each centroid is the mean of a non-empty cluster."""
    for _ in range(_MAX_REFINEMENTS):
        nearest = _nearest_centroid(centroids)
        cluster_stats = (
            points.groupBy(nearest["cluster_no"].alias("cluster_no"))
            .agg(
                F.array(*map(F.avg, _FEATURE_COLUMNS)),
                F.max(F.struct(nearest["distance"], *_FEATURE_COLUMNS)),
            )
            .collect()
        )
        means = {cluster_no: tuple(mean) for cluster_no, mean, _ in cluster_stats}
        max_distance, *farthest_point = max(
            candidate for _, _, candidate in cluster_stats
        )
        # Reseed a missing cluster at the point farthest from its nearest centroid.
        reseeded = (
            [tuple(farthest_point)]
            if len(means) < num_clusters and max_distance > 0
            else []
        )
        max_shift = max(
            math.dist(centroids[cluster_no], mean) for cluster_no, mean in means.items()
        )
        if not reseeded and max_shift <= _TOLERANCE:
            return [centroids[cluster_no] for cluster_no in sorted(means)]
        centroids = sorted([*means.values(), *reseeded])
    warnings.warn(f"The candle shapes did not converge in {_MAX_REFINEMENTS} steps")
    return centroids


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    candidates = [
        F.struct(
            F.hypot(F.col("open_pos") - x, F.col("close_pos") - y).alias("distance"),
            F.lit(cluster_no).alias("cluster_no"),
            F.lit(x).alias("centre_open"),
            F.lit(y).alias("centre_close"),
        )
        for cluster_no, (x, y) in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))

"""K-means clustering with checks for convergence and empty clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.sources.workspace import materialize_with_metrics

Point = tuple[float, ...]

# Clustering has converged when at most this fraction of rows is closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.005


def with_clusters(
    df: DataFrame, features: Sequence[str], count: int, output_col: str
) -> DataFrame:
    """Add a 1-based cluster number, ordered by each cluster's mean of the first feature.

    Produces ``count`` clusters, or one per distinct point if there are fewer.
    """
    points_df, metrics = materialize_with_metrics(
        df.groupBy(*features).count(), distinct=F.count("*")
    )
    if metrics["distinct"] <= count:
        centroids = sorted(map(tuple, points_df.select(*features).collect()))
    elif count == 1:
        centroids = []
    else:
        kmeans = KMeans(k=count, weightCol="count", maxIter=100, tol=5e-3, seed=0)
        model = kmeans.fit(
            points_df.withColumn("features", array_to_vector(F.array(*features)))
        )
        initial_centroids = [
            tuple(centroid.tolist()) for centroid in model.clusterCenters()
        ]
        centroids = refine_centroids(points_df, features, initial_centroids, count)
    return df.withColumn(
        output_col,
        _nearest_centroid(features, centroids)["number"] if centroids else F.lit(1),
    )


def refine_centroids(
    points_df: DataFrame, features: Sequence[str], centroids: list[Point], count: int
) -> list[Point]:
    """Run Lloyd iterations until ``count`` clusters converge, and return their centroids.

    MLlib stops based on centroid movement and may leave a cluster empty. Here an empty cluster
    is reseeded at the point farthest from its assigned centroid. ``points_df`` must hold more
    than ``count`` points, all distinct and weighted by their ``count`` column.
    """
    candidate_centroids: list[Point] = []
    while True:
        nearest = _nearest_centroid(features, centroids)
        previous_nearest = _nearest_centroid(features, candidate_centroids or centroids)
        clusters = (
            points_df.withColumns(
                {"nearest": nearest, "earlier": previous_nearest["number"]}
            )
            .groupBy("nearest.number")
            .agg(
                F.array(
                    *(F.expr(f"sum(`{x}` * count) / sum(count)") for x in features)
                ).alias("mean"),
                F.sum("count").alias("size"),
                F.expr("sum(if(nearest.number = earlier, 0, count)) AS moved"),
                F.max(F.array("nearest.distance", *features)).alias("farthest"),
            )
            .collect()
        )
        total_rows, reassigned_rows = (
            sum(cluster[field] for cluster in clusters) for field in ("size", "moved")
        )
        if (
            candidate_centroids
            and reassigned_rows <= _CONVERGENCE_TOLERANCE * total_rows
        ):
            return candidate_centroids
        clusters.sort(key=lambda cluster: cluster.mean)
        has_all_clusters = len(clusters) == count
        candidate_centroids = (
            [centroids[cluster.number - 1] for cluster in clusters]
            if has_all_clusters
            else []
        )
        centroids = [tuple(cluster.mean) for cluster in clusters]
        if not has_all_clusters:
            centroids.append(tuple(max(cluster.farthest for cluster in clusters)[1:]))


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and 1-based ``number``."""
    candidates = []
    for number, centroid in enumerate(centroids, 1):
        distance = " + ".join(
            f"pow(`{x}` - ({coord!r}D), 2)" for x, coord in zip(features, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {number} AS number)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")

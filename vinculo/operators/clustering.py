"""MLlib k-means with point deduplication and a guarantee that no cluster is empty."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    row_number,
    sqrt,
    zip_with,
)

from vinculo.operators.aggregates import count_by
from vinculo.runtime.scratch import materialize

_MAX_FIT_ATTEMPTS = 60


def cluster_points(
    df: DataFrame, point_col: str, k: int, restarts: int = 3
) -> DataFrame:
    """Assign each distinct array in ``point_col`` a ``cluster`` and a ``distance`` to its centroid.

    Points are deduplicated and weighted by count, so duplicates share a cluster and cannot be
    chosen as two initial centroids. With at most ``k`` distinct points, each is its own cluster.
    """
    points = materialize(count_by(df, point_col, name="weight"))
    if points.count() <= k:
        cluster = row_number().over(Window.orderBy(point_col)) - 1
        return points.select(
            point_col, cluster.alias("cluster"), lit(0.0).alias("distance")
        )

    points = points.withColumn("features", array_to_vector(col(point_col)))
    assignments = _fit_best_model(points, k, restarts).transform(points)

    centroid = vector_to_array(
        Summarizer.mean(col("features"), col("weight").cast("double"))
    )
    centroids = assignments.groupBy("cluster").agg(centroid.alias("mean"))
    squared_diffs = zip_with(point_col, "mean", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # There are only k centroids, so they are safe to broadcast.
    return assignments.join(broadcast(centroids), "cluster").select(
        point_col, "cluster", distance.alias("distance")
    )


def _fit_best_model(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Return the lowest-cost model with no empty clusters, retrying with new seeds if needed."""
    kmeans = KMeans(
        k=k, weightCol="weight", predictionCol="cluster", maxIter=50, tol=1e-3
    )
    for first_seed in range(0, _MAX_FIT_ATTEMPTS, restarts):
        models = [kmeans.setSeed(first_seed + n).fit(points) for n in range(restarts)]
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if all(model.summary.clusterSizes):
                return model
    raise ArithmeticError(f"none of {_MAX_FIT_ATTEMPTS} starts gave {k} clusters")

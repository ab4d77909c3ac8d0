"""K-means clustering of unit vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tunefold.functions.batches import to_matrix
from tunefold.functions.vectors import squared_norm
from tunefold.runtime import create_small_df

# Convergence tolerance: stop once reassigning vectors would reduce the loss by less than this fraction.
_MIN_RELATIVE_IMPROVEMENT = 0.002

_SEGMENT_SCHEMA = "cell bigint, segment int, size bigint, centre array<double>"


def fit_centroids(
    vectors: DataFrame, k: int, seed: int, steps: int, start: str = "k-means||"
) -> np.ndarray:
    """Fit up to ``k`` centroids to materialized ``features`` using MLlib's distributed k-means."""
    points = vectors.select(array_to_vector(F.col("features")).alias("features"))
    model = KMeans(k=max(k, 2), seed=seed, maxIter=steps, initMode=start).fit(points)
    return np.array(model.clusterCenters()[:k])


def cluster_vectors(
    vectors: DataFrame, id_column: str, k: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster materialized vectors into ``k`` non-empty segments, capped at the number of distinct vectors.

    Returns each vector's ``segment`` and ``distance`` to its centroid, and each segment's ``size`` and
    ``centre`` (its mean vector). Segments are numbered from 1 by descending size, then smallest id.
    """
    k = vectors.select("features").distinct().limit(k).count()
    assigned, clusters = vectors.withColumn("cell", F.lit(0)), []
    if k:
        assigned, clusters = _refine_centroids(
            vectors, id_column, fit_centroids(vectors, k, seed, steps=10), k
        )
    clusters.sort(key=lambda cluster: (-cluster.size, cluster.first_id))
    segment_rows = [
        (cluster.cell, segment_id, cluster.size, cluster.mean)
        for segment_id, cluster in enumerate(clusters, 1)
    ]
    segments = create_small_df(vectors.sparkSession, segment_rows, _SEGMENT_SCHEMA)
    distance = F.sqrt(
        squared_norm(F.zip_with("features", "centre", lambda value, mean: value - mean))
    )
    assignments = assigned.join(F.broadcast(segments), "cell").select(
        id_column, "segment", distance.alias("distance")
    )
    return assignments, segments.drop("cell")


def _refine_centroids(
    vectors: DataFrame, id_column: str, centroids: np.ndarray, k: int
) -> tuple[DataFrame, list[Row]]:
    """Continue k-means until it converges with no empty clusters, since MLlib guarantees neither."""
    mean = F.array(
        *(F.avg(F.col("features")[dim]) for dim in range(centroids.shape[1]))
    ).alias("mean")
    aggregates = [
        F.count("*").alias("size"),
        F.min(id_column).alias("first_id"),
        F.sum("miss").alias("miss"),
        mean,
    ]
    previous_result, loss_threshold = None, np.inf
    while True:
        assigned = _assign_clusters(vectors, centroids)
        clusters = sorted(assigned.groupBy("cell").agg(*aggregates).collect())
        if sum(cluster.miss for cluster in clusters) >= loss_threshold:
            return previous_result
        if len(clusters) < k:
            farthest = assigned.orderBy(F.desc("miss"), id_column).first().features
            centroids, loss_threshold = (
                np.vstack(
                    [centroids[[cluster.cell for cluster in clusters]], farthest]
                ),
                np.inf,
            )
            continue
        centroids, sizes = np.array([cluster.mean for cluster in clusters]), np.array(
            [cluster.size for cluster in clusters]
        )
        previous_result = (assigned, clusters)
        loss_threshold = (
            (1 - _MIN_RELATIVE_IMPROVEMENT)
            * sizes
            @ (1 - (centroids**2).sum(axis=1) - 1e-13)
        )


def _assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Append the nearest centroid's index as ``cell`` and the squared distance to it as ``miss``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["features"])
            sq_distances = np.array(
                [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
            )
            yield batch.append_column(
                "cell", pa.array(sq_distances.argmin(0))
            ).append_column("miss", pa.array(sq_distances.min(0)))

    return vectors.mapInArrow(
        assign, vectors.schema.toNullable().add("cell", "long").add("miss", "double")
    )

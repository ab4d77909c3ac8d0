"""Exact and approximate nearest neighbour search by cosine similarity.

Approximate search uses an inverted file (IVF) index: vectors are clustered into cells by direction,
then ranked exactly within the nearest cells. The number of cells to probe is calibrated on a sample
of queries, so poorly clustered data increases run time rather than reducing recall.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tunefold.functions.batches import to_matrix, matrix_to_list_array
from tunefold.functions.block_scores import CandidateBlock
from tunefold.functions.draws import hash_uniform
from tunefold.functions.vectors import is_zero, l2_normalize
from tunefold.operators.segments import fit_centroids
from tunefold.operators.top_k import (
    flatten_recommendations,
    compute_top_k_entries,
    compute_top_k_lists,
)
from tunefold.runtime import default_task_count
from tunefold.sources.scratch import checkpoint

# Sample sizes: vectors per cell for fitting centroids, and queries for measuring recall.
_SAMPLES_PER_CELL = 64
_NUM_CALIBRATION_QUERIES = 256
_KMEANS_ITERATIONS = 6


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize the vectors so that dot products equal cosine similarities. Zero vectors are dropped."""
    return vectors.filter(~is_zero("features")).withColumn(
        "features", l2_normalize("features")
    )


def find_nearest_neighbours(vectors: DataFrame, id_column: str, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector in one model, breaking cosine ties by higher id.

    Returns one row per neighbour, with ``list_position``, ``neighbour`` and ``similarity``.
    """
    normalized = normalize_vectors(vectors)
    candidates = normalized.withColumnRenamed(id_column, "neighbour")
    ranked_lists = compute_top_k_lists(
        normalized, candidates, k + 1, query_id=id_column, candidate_id="neighbour"
    )
    return _drop_self_matches(
        flatten_recommendations(ranked_lists, id_column, candidate_id="neighbour"),
        id_column,
        k,
    )


def find_approximate_neighbours(
    vectors: DataFrame, id_column: str, k: int, recall: float, seed: int
) -> DataFrame:
    """Approximate :func:`find_nearest_neighbours` for large inputs, targeting the given ``recall``.

    Each vector is indexed in its nearest cell and probes the cells closest to it. Among duplicate
    vectors only the ``k + 1`` highest ids are indexed, since the rest can never be returned.
    """
    repartitioned = vectors.repartition(
        default_task_count(vectors.sparkSession), id_column
    )
    normalized = checkpoint(normalize_vectors(repartitioned))
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("features"), "features").orderBy(
            F.desc(id_column)
        )
    )
    candidates = (
        normalized.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    candidates = checkpoint(candidates.withColumnRenamed(id_column, "neighbour"))
    n_candidates = candidates.count()
    if n_candidates <= k + 1:
        # Every candidate is in the top k, so fall back to exact search.
        return find_nearest_neighbours(vectors, id_column, k)

    centroids = _fit_cell_centroids(candidates, n_candidates, k + 1, seed)
    n_probes = _estimate_probe_count(
        _sample_vectors(candidates, "neighbour", _NUM_CALIBRATION_QUERIES, seed),
        candidates,
        centroids,
        k,
        recall,
    )
    entries = compute_top_k_entries(
        _assign_to_nearest_cells(normalized, centroids, n_probes),
        _assign_to_nearest_cells(candidates, centroids, 1),
        k + 1,
        query_id=id_column,
        candidate_id="neighbour",
        group="cell",
        across_groups=True,
    )
    return _drop_self_matches(entries, id_column, k)


def _drop_self_matches(entries: DataFrame, id_column: str, k: int) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy(id_column).orderBy(F.desc("rating"), F.desc("neighbour"))
    )
    neighbours = entries.filter(F.col("neighbour") != F.col(id_column))
    ranked = neighbours.select(
        id_column,
        position.alias("list_position"),
        "neighbour",
        F.col("rating").alias("similarity"),
    )
    return ranked.filter(F.col("list_position") <= k)


def _sample_vectors(
    vectors: DataFrame, id_column: str, size: int, seed: int
) -> pa.Table:
    """Sample up to ``size`` of the materialized vectors, in random order."""
    random_value = hash_uniform(seed, id_column)
    return (
        vectors.filter(random_value * vectors.count() < 2 * size)
        .orderBy(random_value, id_column)
        .limit(size)
        .toArrow()
    )


def _find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, n: int
) -> np.ndarray:
    """Return the ``n`` nearest cells for each point, nearest first."""
    block = CandidateBlock(np.arange(len(centroids)), centroids)
    batch_size = block.queries_at_once
    cells = [
        block.best(points[start : start + batch_size], n)[1]
        for start in range(0, len(points), batch_size)
    ]
    return np.concatenate(cells).reshape(len(points), n)


def _fit_cell_centroids(
    candidates: DataFrame, n_candidates: int, min_cell_size: int, seed: int
) -> np.ndarray:
    """Fit normalized k-means centroids, dropping those assigned fewer than ``min_cell_size`` vectors.

    The cell count scales with the square root of the vector count: about 16,000 for a billion vectors.
    """
    n_cells = math.ceil(math.sqrt(n_candidates) / 2)
    sample = candidates.filter(
        hash_uniform(seed + 1, "neighbour") * n_candidates < n_cells * _SAMPLES_PER_CELL
    )
    centroids = fit_centroids(sample, n_cells, seed, _KMEANS_ITERATIONS, start="random")
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1e-12)
    cell_sizes = dict(
        _assign_to_nearest_cells(candidates, centroids, 1)
        .groupBy("cell")
        .count()
        .collect()
    )
    return centroids[
        sorted(cell for cell, size in cell_sizes.items() if size >= min_cell_size)
        or [0]
    ]


def _assign_to_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, n: int
) -> DataFrame:
    """Explode each row into one row per ``cell`` for its ``n`` nearest cells."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                matrix_to_list_array(
                    _find_nearest_cells(
                        to_matrix(batch["features"]), broadcast_centroids.value, n
                    )
                ),
            )

    schema = vectors.schema.toNullable().add("cell", ArrayType(LongType()))
    assigned = checkpoint(vectors.mapInArrow(assign_cells, schema))
    broadcast_centroids.destroy()
    return assigned.withColumn("cell", F.explode("cell"))


def _estimate_probe_count(
    sample: pa.Table,
    candidates: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach the target ``recall`` on the sampled queries."""
    queries = candidates.sparkSession.createDataFrame(sample).withColumnRenamed(
        "neighbour", "query"
    )
    ground_truth = compute_top_k_entries(
        queries, candidates, k + 1, query_id="query", candidate_id="neighbour"
    )
    ground_truth = ground_truth.filter(F.col("neighbour") != F.col("query")).select(
        "query", "neighbour"
    )
    neighbours = (
        candidates.join(F.broadcast(ground_truth), "neighbour")
        .select("query", "features")
        .toArrow()
    )
    neighbour_cells = _find_nearest_cells(
        to_matrix(neighbours["features"].combine_chunks()), centroids, 1
    )
    probe_order = _find_nearest_cells(
        to_matrix(sample["features"].combine_chunks()), centroids, len(centroids)
    )
    query_indices = pc.index_in(
        neighbours["query"], sample["neighbour"].combine_chunks()
    ).to_numpy()
    probes_needed = (
        np.argsort(probe_order, axis=1)[query_indices, neighbour_cells[:, 0]] + 1
    )
    return int(np.quantile(probes_needed, recall, method="higher"))

"""Item-based collaborative filtering, using the Jaccard similarity of the tracks' listener sets."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions.batches import list_lengths
from tunefold.functions.draws import hash_bucket
from tunefold.operators.blocks import can_broadcast
from tunefold.operators.joins import is_broadcastable, lookup_join
from tunefold.operators.popularity import count_track_listeners
from tunefold.operators.top_k import collect_ranked_lists
from tunefold.runtime import (
    repartition_if_large,
    default_task_count,
    task_count_for_rows,
)
from tunefold.sources.scratch import stored

# Strengths are fixed-point integers (millionths), so sums and ties are exact.
_STRENGTH_SCALE = 1_000_000

# Pair generation splits a long history into chunks of this size and distributes them across tasks.
_TRACKS_PER_CHUNK = 128

# Target number of cells in one task's co-occurrence matrix, and the maximum number of such tasks.
_BAND_CELLS = 1 << 23
_MAX_BANDS = 1 << 15


def compute_track_neighbours(interactions: DataFrame, n_neighbours: int) -> DataFrame:
    """Return the most similar other tracks for each ``t_id``, as ``neighbour`` and a positive ``strength``.

    ``interactions`` holds distinct (``u_id``, ``t_id``) pairs and should be materialised. The strength
    is the scaled Jaccard similarity of the two listener sets. Unless there are too many tracks, each
    task counts co-occurrences for a subset of them in a bounded matrix, which avoids shuffling pairs.
    """
    spark = interactions.sparkSession
    listener_counts = stored(count_track_listeners(interactions))
    n_tracks = listener_counts.count()
    n_bands = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_tracks**2 / _BAND_CELLS)
    )
    if n_bands <= _MAX_BANDS and can_broadcast(spark, 3 * n_tracks):
        return _neighbours_by_band(interactions, listener_counts, n_neighbours, n_bands)
    return _neighbours_by_pair(interactions, listener_counts, n_neighbours)


def recommend_by_neighbours(
    interactions: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` ``items`` and ``scores`` per ``u_id``, ranked by total similarity to the user's tracks."""
    if is_broadcastable(neighbours):
        # Partition by user before the join fans out, so the joined rows need no shuffle.
        max_neighbours = (
            neighbours.groupBy("t_id").count().agg(F.max("count")).first()[0] or 0
        )
        interactions = stored(interactions)
        interactions = interactions.repartition(
            task_count_for_rows(
                interactions.sparkSession, max_neighbours * interactions.count()
            ),
            "u_id",
        )
    scores = (
        lookup_join(interactions, neighbours, "t_id")
        .groupBy("u_id", "neighbour")
        .agg(F.sum("strength").alias("strength"))
    )
    return collect_ranked_lists(
        _top_k_by_strength(scores, "u_id", k), ["u_id"], "neighbour", "strength"
    )


def _neighbours_by_band(
    interactions: DataFrame, listener_counts: DataFrame, n_neighbours: int, n_bands: int
) -> DataFrame:
    """Find neighbours by hashing tracks into bands and sending each history once to every band it has a track in."""
    tracks = (
        listener_counts.withColumn("band", hash_bucket(n_bands, "t_id"))
        .toArrow()
        .sort_by([("t_id", "descending")])
    )
    tracks_bc = interactions.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in tracks.columns]
    )

    def find_top_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (ids, listeners, bands), band_tracks, counts = tracks_bc.value, [], []
        for batch in batches:
            if not len(band_tracks):
                band_tracks = np.flatnonzero(bands == batch["band"][0].as_py())
                counts = np.zeros((len(band_tracks), len(ids)), np.int64)
            track_indices = pc.index_in(
                batch["tracks"].flatten(), pa.array(ids)
            ).to_numpy()
            _count_cooccurrences(
                counts, band_tracks, track_indices, list_lengths(batch["tracks"])
            )
        for track, overlap in zip(band_tracks, counts):
            overlap[track] = 0
            candidates = np.flatnonzero(overlap)
            strengths = (
                _STRENGTH_SCALE
                * overlap[candidates]
                // (listeners[track] + listeners[candidates] - overlap[candidates])
            )
            top_indices = np.argsort(-strengths, kind="stable")[
                : min(n_neighbours, np.count_nonzero(strengths))
            ]
            columns = {
                "neighbour": ids[candidates[top_indices]],
                "strength": strengths[top_indices],
            }
            yield pa.record_batch(
                {"t_id": np.full(len(top_indices), ids[track])} | columns
            )

    histories = (
        repartition_if_large(interactions, interactions.count(), "u_id")
        .groupBy("u_id")
        .agg(F.collect_list("t_id").alias("tracks"))
    )
    target_bands = F.array_distinct(
        F.transform("tracks", lambda track: hash_bucket(n_bands, track))
    )
    partitioned = histories.select(
        "tracks", F.explode(target_bands).alias("band")
    ).repartitionById(n_bands, "band")
    id_type = dict(interactions.dtypes)["t_id"]
    return partitioned.mapInArrow(
        find_top_neighbours, f"t_id {id_type}, neighbour {id_type}, strength bigint"
    )


def _count_cooccurrences(
    counts: np.ndarray, band_tracks: np.ndarray, tracks: np.ndarray, lengths: np.ndarray
) -> None:
    """Add the co-occurrences of each track in ``band_tracks`` to its row of ``counts``, in place.

    ``tracks`` holds the concatenated user histories, and ``lengths`` gives the length of each.
    """
    matches = np.flatnonzero(np.isin(tracks, band_tracks))
    matches = matches[np.argsort(tracks[matches])]
    users = np.repeat(np.arange(len(lengths)), lengths)[matches]
    ends = np.cumsum(lengths)
    for row, track_users in zip(
        counts, np.split(users, np.searchsorted(tracks[matches], band_tracks[1:]))
    ):
        sizes = lengths[track_users]
        np.add.at(
            row,
            tracks[
                np.arange(sizes.sum())
                + np.repeat(ends[track_users] - np.cumsum(sizes), sizes)
            ],
            1,
        )


def _neighbours_by_pair(
    interactions: DataFrame, listener_counts: DataFrame, n_neighbours: int
) -> DataFrame:
    """Find neighbours by generating track pairs, counting them map-side and shuffling the partial counts."""
    starts = F.sequence(F.lit(1), F.size("tracks"), F.lit(_TRACKS_PER_CHUNK))
    chunks = (
        interactions.groupBy("u_id")
        .agg(F.sort_array(F.collect_list("t_id")).alias("tracks"))
        .select("u_id", "tracks", F.explode(starts).alias("start"))
        .repartition(default_task_count(interactions.sparkSession), "u_id", "start")
    )
    pair_counts = (
        chunks.select(
            "tracks",
            F.explode(F.slice("tracks", F.col("start"), _TRACKS_PER_CHUNK)).alias(
                "t_id"
            ),
        )
        .select("t_id", F.explode("tracks").alias("neighbour"))
        .filter(F.col("t_id") < F.col("neighbour"))
        .groupBy("t_id", "neighbour")
        .agg(F.count("*").alias("shared"))
    )
    with_listeners = lookup_join(
        lookup_join(pair_counts, listener_counts, "t_id"),
        listener_counts.toDF("neighbour", "others"),
        "neighbour",
    )
    symmetric_pairs = with_listeners.select(
        F.expr("stack(2, t_id, neighbour, neighbour, t_id) AS (t_id, neighbour)"),
        F.expr(
            f"{_STRENGTH_SCALE} * shared DIV (listeners + others - shared) AS strength"
        ),
    )
    return _top_k_by_strength(
        symmetric_pairs.filter(F.col("strength") > 0), "t_id", n_neighbours
    )


def _top_k_by_strength(rows: DataFrame, partition_key: str, k: int) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(partition_key).orderBy(
            F.desc("strength"), F.desc("neighbour")
        )
    )
    return (
        rows.withColumn("place", row_number).filter(F.col("place") <= k).drop("place")
    )

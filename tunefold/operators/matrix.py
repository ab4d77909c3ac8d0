"""A ratings matrix with the statistics and partitioning shared by all models trained on it."""

from __future__ import annotations

import math
import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.limits import TASK_ROWS
from tunefold.operators.blocks import can_broadcast
from tunefold.operators.least_squares import histories
from tunefold.runtime import default_task_count, union_all

_ID_COLUMN_BY_SIDE = {"user": "u_id", "track": "t_id"}

# Each task emits partial sums per track, which is only efficient if it has many rows for each track.
_MIN_PAIRS_PER_TASK = 250_000
_MAX_PAIRS_PER_TASK = 20_000_000
_MIN_TRACKS_PER_SOLVER = 2000


class RatingMatrix:
    """Context manager over distinct (``u_id``, ``t_id``) pairs with a positive ``rating``.

    The ratings are scanned several times, so they should be cached or materialized. ``by_user``
    holds one history per user, with a partition count that scales with the number of ratings. It is
    computed lazily and stays cached until the context exits. When ``n_models`` concurrent fits
    already saturate the cluster, the ratings are not split further just to add parallelism.
    """

    def __init__(self, ratings: DataFrame, n_models: int = 1):
        self.ratings = ratings.select("u_id", "t_id", "rating")
        self.n_pairs, self.n_tracks = self.ratings.agg(
            F.count("*"), F.count_distinct("t_id")
        ).first()
        self.n_slots = default_task_count(ratings.sparkSession)
        slots_per_model = math.ceil(self.n_slots / n_models)
        target_parallelism = min(
            slots_per_model, 1 + self.n_pairs // _MIN_PAIRS_PER_TASK
        )
        self.n_tasks = max(
            target_parallelism, math.ceil(self.n_pairs / _MAX_PAIRS_PER_TASK)
        )
        self.n_solvers = max(
            self.n_tasks, min(slots_per_model, self.n_tracks // _MIN_TRACKS_PER_SOLVER)
        )
        partitions_per_task = max(
            1,
            math.ceil(self.n_pairs / self.n_tasks / TASK_ROWS.of(ratings.sparkSession)),
        )
        self.by_user = histories(
            self.ratings, "u_id", "t_id", self.n_tasks * partitions_per_task
        )
        self._needs_building = partitions_per_task > 1
        self._building = threading.Lock()

    def __enter__(self) -> RatingMatrix:
        self.by_user.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.by_user.unpersist()

    def in_tasks(self, users: DataFrame) -> DataFrame:
        """Coalesce a DataFrame derived from ``by_user`` into ``n_tasks`` partitions.

        If a task will read several ``by_user`` partitions, the cache is first materialized with one task each.
        """
        with self._building:
            if self._needs_building:
                self.by_user.count()
                self._needs_building = False
        return users.coalesce(self.n_tasks)

    def can_share_tracks(self, n_values: int) -> bool:
        """Return whether ``n_values`` values per rated track fit within the broadcast limit."""
        return can_broadcast(self.ratings.sparkSession, self.n_tracks * (n_values + 1))


def count_pairs_by_side(pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``n_pairs`` and any ``extra_aggs`` for each ``side`` (user or track) and ``id``."""
    sides = (
        pairs.groupBy(F.lit(side).alias("side"), F.col(name).alias("id"))
        for side, name in _ID_COLUMN_BY_SIDE.items()
    )
    return union_all(
        side.agg(F.count("*").alias("n_pairs"), *extra_aggs) for side in sides
    )

"""Stepwise alternating least squares (ALS) with caller-controlled initialization."""

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.functions.draws import hash_uniform
from tunefold.limits import TASK_ROWS
from tunefold.model import Factors, ModelSpec
from tunefold.operators.least_squares import (
    fold_in_by_join,
    broadcast_factors,
    solve_owner_factors,
    solve_partner_factors,
)
from tunefold.operators.matrix import RatingMatrix
from tunefold.sources.scratch import checkpoint, stored


class ALSSolver:
    """Runs the two ALS half-steps on a rating matrix, for one or more models of the same rank.

    The models' factors are concatenated in ``features``, so they all share each pass over the data.

    If the track factors are small enough to broadcast, an iteration is a single Spark job over the
    ratings grouped by user: each task solves its users and immediately sums their contribution to the
    tracks' normal equations. Otherwise, both steps join the factors to the ratings. The math is the same.
    """

    def __init__(self, matrix: RatingMatrix, *specs: ModelSpec):
        self._matrix = matrix
        self._specs = specs
        ((self._rank, self._iterations),) = {
            (spec.rank, spec.iterations) for spec in specs
        }
        self._shares_tracks = matrix.can_share_tracks(self._rank * len(specs))
        self._users = (
            matrix.by_user
            if self._shares_tracks
            else matrix.ratings.select("u_id").distinct()
        )
        self._shared: Broadcast | None = None

    def start_from(self, saved_factors: DataFrame) -> DataFrame:
        """Warm-start each user in the matrix from ``saved_factors``, using zeros for missing users.

        A task holds on to the join's memory for every partition it streams through. If the factors per
        task are small, a shuffle hash join is used to avoid the buffers for sorting the user histories.
        """
        zeros = F.array_repeat(F.lit(0.0), self._rank * len(self._specs))
        if (
            self._shares_tracks
            and saved_factors.count()
            <= self._matrix.n_tasks * TASK_ROWS.of(saved_factors.sparkSession)
        ):
            saved_factors = saved_factors.hint("shuffle_hash")
        users = self._users.join(
            saved_factors.select("u_id", "features"), "u_id", "left"
        )
        return users.withColumn(
            "features", F.coalesce(F.col("features").cast("array<double>"), zeros)
        )

    def random_start(self) -> DataFrame:
        """Initialize each user in the matrix with a roughly unit-norm vector determined only by id and seed."""
        dimensions = F.sequence(F.lit(1), F.lit(self._rank))
        scale = (12 / self._rank) ** 0.5

        def make_random_vector(seed: int) -> Column:
            return F.transform(
                dimensions, lambda dim: (hash_uniform(seed, "u_id", dim) - 0.5) * scale
            )

        vectors_by_seed = {
            seed: make_random_vector(seed)
            for seed in {spec.seed for spec in self._specs}
        }
        return self._users.withColumn(
            "features", F.concat(*(vectors_by_seed[spec.seed] for spec in self._specs))
        )

    def fit_tracks(self, users: DataFrame) -> DataFrame:
        """Solve the track factors, given the initial user factors or those from the latest :meth:`fit_users`.

        The result is lazy. To reuse it after :meth:`fit_users`, materialize it before that call.
        """
        if self._shares_tracks:
            rows = self._matrix.in_tasks(users).withColumn("in_gram", F.lit(True))
            tracks = solve_partner_factors(
                rows, "t_id", self._specs, self._matrix.n_solvers
            )
        else:
            tracks = fold_in_by_join(
                self._matrix.ratings, users, *self._specs, owner="t_id", partner="u_id"
            )
        return tracks.select("t_id", "features")

    def fit_users(self, tracks: DataFrame) -> DataFrame:
        """Solve the user factors and each user's ``loss`` contribution, superseding the previous result.

        Track factors are broadcast or checkpointed, so losing an executor recomputes only part of one iteration.
        """
        if not self._shares_tracks:
            ratings = self._matrix.ratings
            return checkpoint(
                fold_in_by_join(
                    ratings,
                    checkpoint(tracks),
                    *self._specs,
                    owner="u_id",
                    partner="t_id",
                )
            )
        self._replace_shared(broadcast_factors(tracks, "t_id"))
        return solve_owner_factors(
            self._users, self._shared, self._specs, keep=self._users.columns
        )

    def run(self, users: DataFrame, store_users: bool = True) -> Factors:
        """Train the models for the configured number of iterations, each fitting tracks and then users.

        If ``store_users`` is false, each model's user factors are solved lazily and should be read only
        once, while the matrix is open. This avoids a second copy when the caller saves them.
        """
        tracks = self.fit_tracks(users)
        for _ in range(self._iterations - 1):
            tracks = self._refit_tracks(tracks)
        tracks = self._stored_by_model(tracks, "t_id")
        if not store_users:
            self._replace_shared(None)
            tracks_by_model = (
                tracks.select("t_id", F.col(column).alias("features"))
                for column in tracks.columns[1:]
            )
            return Factors.together(
                Factors.of(
                    spec.name, self._solve_users(model_tracks, spec), model_tracks
                )
                for spec, model_tracks in zip(self._specs, tracks_by_model, strict=True)
            )
        users = self.fit_users(
            tracks.select("t_id", F.concat(*tracks.columns[1:]).alias("features"))
        )
        users = self._stored_by_model(users, "u_id")
        self._replace_shared(None)
        return Factors.together(
            Factors.of(
                spec.name,
                *(
                    factors.withColumnRenamed(column, "features")
                    for factors in (users, tracks)
                ),
            )
            for spec, column in zip(self._specs, tracks.columns[1:], strict=True)
        )

    def _solve_users(self, tracks: DataFrame, spec: ModelSpec) -> DataFrame:
        if not self._shares_tracks:
            return fold_in_by_join(
                self._matrix.ratings, tracks, spec, owner="u_id", partner="t_id"
            )
        return solve_owner_factors(
            self._users, broadcast_factors(tracks, "t_id"), [spec], keep=["u_id"]
        )

    def _refit_tracks(self, tracks: DataFrame) -> DataFrame:
        """Run both half-steps without returning the intermediate user factors."""
        if not self._shares_tracks:
            return self.fit_tracks(self.fit_users(tracks))
        self._replace_shared(broadcast_factors(tracks, "t_id"))
        rows = self._matrix.in_tasks(self._users)
        return solve_partner_factors(
            rows, "t_id", self._specs, self._matrix.n_solvers, previous=self._shared
        )

    def _stored_by_model(self, factors: DataFrame, id_column: str) -> DataFrame:
        """Materialize the factors with one column per model, so reading one model prunes the other columns."""
        model_vectors = (
            F.slice("features", 1 + i * self._rank, self._rank)
            for i in range(len(self._specs))
        )
        return stored(
            factors.select(
                id_column,
                *(vector.alias(f"model_{i}") for i, vector in enumerate(model_vectors)),
            )
        )

    def _replace_shared(self, broadcast: Broadcast | None) -> None:
        if self._shared is not None:
            self._shared.destroy()
        self._shared = broadcast

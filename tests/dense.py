"""Dense-matrix reference implementations of the model, used to verify the distributed versions."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tests.support import to_sorted_rows, run_sql
from tunefold.plans.inputs_sql import build_query


@dataclass
class Matrix:
    """Dense weight matrix with users as rows and tracks as columns. Unobserved pairs are 0."""

    users: list
    tracks: list
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        triples: Iterable[tuple],
        users: Iterable | None = None,
        tracks: Iterable | None = None,
    ) -> "Matrix":
        triples = list(triples)
        user_index = {
            user: i
            for i, user in enumerate(users or sorted({user for user, _, _ in triples}))
        }
        track_index = {
            track: j
            for j, track in enumerate(
                tracks or sorted({track for _, track, _ in triples})
            )
        }
        weights = np.zeros((len(user_index), len(track_index)))
        for user, track, weight in triples:
            weights[user_index[user], track_index[track]] += weight
        return cls(list(user_index), list(track_index), weights)


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may reference the library's shared subqueries and return its sorted rows."""
    return to_sorted_rows(run_sql(data_dir, build_query(sql)))


def load_factors(
    data_dir: str, side: str, model: str = "als_0_40_21"
) -> dict[int, np.ndarray]:
    """Load a saved model's ``users`` or ``tracks`` factors, keyed by id."""
    rows = select(data_dir, f"SELECT * FROM {side} WHERE model_name = '{model}'")
    return {entity_id: np.array(vector) for _, entity_id, vector in rows}


def stack_vectors(vectors: dict, ids: Iterable) -> np.ndarray:
    return np.array([vectors[entity_id] for entity_id in ids], dtype=float)


def solve_least_squares(
    weights: np.ndarray, fixed_factors: np.ndarray, alpha: float, reg: float = 0.0
) -> np.ndarray:
    """Return the minimum-norm least-squares solution for each row of ``weights``."""
    solutions = []
    gram = fixed_factors.T @ fixed_factors
    for row in weights:
        observed_factors = fixed_factors[row > 0]
        extra_confidence = alpha * row[row > 0]
        lhs = (
            gram
            + (observed_factors.T * extra_confidence) @ observed_factors
            + reg * len(observed_factors) * np.eye(len(gram))
        )
        solutions.append(
            np.linalg.pinv(lhs, 1e-13, hermitian=True)
            @ observed_factors.T
            @ (1 + extra_confidence)
        )
    return np.array(solutions)


def als_loss(
    weights: np.ndarray,
    users: np.ndarray,
    tracks: np.ndarray,
    alpha: float,
    reg: float = 0.0,
) -> float:
    observed = weights > 0
    weighted_errors = (1 + alpha * weights) * (observed - users @ tracks.T) ** 2
    l2_penalty = observed.sum(axis=1) @ (users**2).sum(axis=1) + observed.sum(
        axis=0
    ) @ (tracks**2).sum(axis=1)
    return weighted_errors.sum() + reg * l2_penalty


def assert_rows_close(
    actual: np.ndarray, expected: np.ndarray, tolerance: float
) -> None:
    """Assert that each row's error is within ``tolerance``, relative to the expected row's L2 norm."""
    norms = np.linalg.norm(expected, axis=1)
    assert np.all(
        np.linalg.norm(actual - expected, axis=1)
        <= tolerance * np.maximum(norms, 1e-6 * norms.max())
    )


def assert_als_converged(
    matrix: Matrix, factor_rows: Iterable[tuple], alpha: float, reg: float, rank: int
) -> None:
    """Assert that (side, id, features) rows cover the matrix with optimal user and near-optimal track factors."""
    factors = {"user": {}, "track": {}}
    for side, entity_id, features in factor_rows:
        assert entity_id not in factors[side]
        factors[side][entity_id] = features
    assert (sorted(factors["user"]), sorted(factors["track"])) == (
        matrix.users,
        matrix.tracks,
    )
    users = stack_vectors(factors["user"], matrix.users)
    tracks = stack_vectors(factors["track"], matrix.tracks)
    assert users.shape[1] == tracks.shape[1] == rank
    assert_rows_close(
        users, solve_least_squares(matrix.weights, tracks, alpha, reg), 1e-3
    )
    refitted = solve_least_squares(matrix.weights.T, users, alpha, reg)
    assert als_loss(matrix.weights, users, refitted, alpha, reg) > 0.95 * als_loss(
        matrix.weights, users, tracks, alpha, reg
    )


def top_k_ids(
    query: np.ndarray, candidates: dict[int, np.ndarray], k: int
) -> list[int]:
    """Return the top ``k`` candidate ids by dot product, breaking ties by descending id."""
    scores = np.cumsum(stack_vectors(candidates, candidates) * query, axis=1)[:, -1]
    return [
        candidate_id
        for _, candidate_id in sorted(
            zip(scores, candidates, strict=True), reverse=True
        )[:k]
    ]


def average_precision(items: list, labels: set) -> float:
    positions = [position for position, item in enumerate(items, 1) if item in labels]
    return sum(hits / position for hits, position in enumerate(positions, 1)) / len(
        labels
    )

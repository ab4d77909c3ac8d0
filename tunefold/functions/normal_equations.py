"""NumPy routines for one alternating least squares (ALS) step, run inside a task.

With the opposite side's factors ``y`` fixed, the loss of a vector ``x`` is
``x'(G + A)x - 2b'x + c + reg * n * x'x`` (Hu, Koren and Volinsky, ICDM 2008). The Gram matrix ``G``
sums ``yy'`` over all fixed factors. ``A``, ``b`` and ``c`` sum ``alpha*w*yy'``, ``(1 + alpha*w)*y`` and
``1 + alpha*w`` over the vector's own ``n`` pairs. They are stored as one matrix ``[[A, b], [., c]]``,
and because they are additive, they can be partially aggregated across tasks.
"""

from collections.abc import Iterator

import numpy as np

# Maximum number of elements in a batch's largest intermediate array.
_MAX_BATCH_CELLS = 1 << 18

# Eigenvalues of G below this fraction of the largest one are treated as rounding error.
_NULL_SPACE_TOLERANCE = 1e-13


def accumulate_normal_equations(
    lengths: np.ndarray,
    partners: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
    alpha: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the normal equation sums of consecutive runs of pairs as (run indices, matrices) batches.

    ``partners`` indexes into ``vectors``. Runs of similar length are padded to the same length, so
    each batch needs only one batched matrix multiplication.
    """
    augmented = _augment_vectors(vectors)
    for run_ids, partner_ids, run_weights in _batch_padded_runs(
        lengths, partners, weights, augmented.shape[1]
    ):
        yield run_ids, _weighted_outer_sums(
            augmented.take(partner_ids, axis=0), alpha * run_weights
        )


def solve_factors(
    lengths: np.ndarray,
    partners: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
    alpha: float,
    reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal factor vector and loss for each run of pairs. ``vectors`` must hold all fixed factors.

    The systems are solved in the eigenbasis of ``G``, where a run with fewer pairs than the rank
    needs only one equation per pair. Most listeners have few pairs.
    """
    eigvals, eigvecs = np.linalg.eigh(make_gram_invertible(vectors.T @ vectors))
    augmented = _augment_vectors(vectors @ eigvecs)
    rank = len(eigvals)
    factors = np.empty((len(lengths), rank))
    loss = np.empty(len(lengths))
    for run_ids, partner_ids, run_weights in _batch_padded_runs(
        lengths, partners, weights, rank + 1
    ):
        run_vectors = augmented.take(partner_ids, axis=0)
        scaled_weights = alpha * run_weights
        if partner_ids.shape[1] < rank:
            factors[run_ids], loss[run_ids] = _solve_push_through(
                run_vectors, scaled_weights, eigvals + reg * lengths[run_ids, None]
            )
        else:
            factors[run_ids], loss[run_ids] = solve_normal_equations(
                _weighted_outer_sums(run_vectors, scaled_weights),
                lengths[run_ids],
                np.diag(eigvals),
                reg,
            )
    return factors @ eigvecs.T, loss


def null_space_basis(gram: np.ndarray) -> np.ndarray:
    """Return a matrix whose columns form a basis of the Gram matrix's null space."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    return eigvecs[:, eigvals <= _NULL_SPACE_TOLERANCE * eigvals.max(initial=0)]


def make_gram_invertible(gram: np.ndarray) -> np.ndarray:
    """Make ``G`` invertible so that a singular system yields its minimum-norm solution.

    No pair contributes along the null space of ``G``. Penalizing those directions sets their
    components to zero and leaves the rest of the solution unchanged.
    """
    null_basis = null_space_basis(gram)
    return gram + (gram.trace() or 1.0) * null_basis @ null_basis.T


def solve_normal_equations(
    sums: np.ndarray, n_pairs: np.ndarray, gram: np.ndarray, reg: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal factor vector and loss for each matrix of sums. ``gram`` must be complete."""
    lhs = sums[:, :-1, :-1] + gram
    if reg:
        np.einsum("nii->ni", lhs)[:] += reg * n_pairs[:, None]
    rhs = sums[:, :-1, -1:]
    factors = np.linalg.solve(lhs, rhs)
    return factors[:, :, 0], (sums[:, -1, -1] - (factors * rhs).sum(axis=(1, 2))).clip(
        min=0
    )


def pack_sums(sums: np.ndarray, n_pairs: np.ndarray) -> np.ndarray:
    """Pack each matrix into one row: its upper triangle followed by its pair count."""
    rows, columns = np.triu_indices(sums.shape[1])
    return np.column_stack(
        [
            sums.reshape(len(sums), -1).take(rows * sums.shape[1] + columns, axis=1),
            n_pairs,
        ]
    )


def unpack_sums(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Restore the symmetric matrices and pair counts packed by :func:`pack_sums`."""
    size = int(np.sqrt(2 * (packed.shape[1] - 1)))
    rows, columns = np.triu_indices(size)
    packed_indices = np.empty((size, size), dtype=np.intp)
    packed_indices[rows, columns] = packed_indices[columns, rows] = np.arange(len(rows))
    return packed.take(packed_indices, axis=1), packed[:, -1].astype(np.int64)


def _augment_vectors(vectors: np.ndarray) -> np.ndarray:
    """Append a 1 to each vector, then add a final row of zeros for padding."""
    augmented = np.zeros((len(vectors) + 1, vectors.shape[1] + 1))
    augmented[:-1, :-1], augmented[:-1, -1] = vectors, 1
    return augmented


def _batch_padded_runs(
    lengths: np.ndarray, partners: np.ndarray, weights: np.ndarray, dim: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket runs by length and yield batches of (run indices, partners padded with -1, weights)."""
    starts = np.cumsum(lengths) - lengths
    buckets = np.ceil(4 * np.log2(lengths))
    for bucket in np.unique(buckets):
        bucket_runs = np.flatnonzero(buckets == bucket)
        offsets = np.arange(lengths[bucket_runs].max())
        batch_size = max(1, _MAX_BATCH_CELLS // (dim * max(dim, len(offsets))))
        for run_ids in np.split(
            bucket_runs, range(batch_size, len(bucket_runs), batch_size)
        ):
            indices = np.minimum(starts[run_ids, None] + offsets, len(partners) - 1)
            yield run_ids, np.where(
                offsets < lengths[run_ids, None], partners[indices], -1
            ), weights[indices]


def _weighted_outer_sums(
    run_vectors: np.ndarray, scaled_weights: np.ndarray
) -> np.ndarray:
    """Compute each run's matrix of sums from its augmented vectors and their ``alpha * w``."""
    weighted = run_vectors * scaled_weights[:, :, None]
    weighted[:, :, -1] += 1
    return run_vectors.mT @ weighted


def _solve_push_through(
    run_vectors: np.ndarray, scaled_weights: np.ndarray, diagonal: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the normal equations with the push-through identity, where ``G + reg * n`` is a diagonal ``D``.

    With the run's vectors as the rows of ``Y`` and their ``alpha * w`` on the diagonal of ``E``, the
    solution is ``inv(D) Y'z``, where ``(I + E Y inv(D) Y') z = 1 + alpha * w``.
    """
    vectors = run_vectors[:, :, :-1]
    confidence = (1 + scaled_weights[:, :, None]) * run_vectors[:, :, -1:]
    scaled_vectors = vectors / diagonal[:, None]
    lhs = vectors @ scaled_vectors.mT
    lhs *= scaled_weights[:, :, None]
    lhs += np.eye(lhs.shape[1])
    factors = scaled_vectors.mT @ np.linalg.solve(lhs, confidence)
    return factors[:, :, 0], (confidence * (1 - vectors @ factors)).sum(
        axis=(1, 2)
    ).clip(min=0)

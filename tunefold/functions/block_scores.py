"""Executor-side scoring of a batch of query vectors against one block of candidates.

A float32 matrix product screens all candidates. Those that cannot be pruned within its rounding
error are rescored in float64, one term at a time. Scores therefore match
:func:`tunefold.functions.vectors.dot` exactly, regardless of machine or block, and identical
vectors always tie.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Limit on screening scores held in memory at once; small enough to fit in the CPU cache.
_MAX_SCREENING_CELLS = 1 << 19
_MIN_QUERIES = 16


def _safe_norms(norms: np.ndarray) -> np.ndarray:
    return np.where(norms > 0, norms, 1.0)


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` for a 2-D mask using the much faster ``np.flatnonzero``."""
    flat_indices = np.flatnonzero(mask)
    rows = flat_indices // mask.shape[1]
    return rows, flat_indices - rows * mask.shape[1]


class CandidateBlock:
    """Candidate vectors, stored by descending id so that a stable sort breaks ties in favour of the higher id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)[::-1]
        self.ids = ids[order]
        self.queries_at_once = max(_MIN_QUERIES, _MAX_SCREENING_CELLS // (len(ids) + 1))
        self._columns = np.ascontiguousarray(vectors[order].T)
        norms = np.linalg.norm(self._columns, axis=0)
        max_norm = _safe_norms(norms.max(initial=0))
        self._lengths = norms / max_norm
        self._shortlists = {}
        self._scaled = (self._columns / max_norm).astype(np.float32)
        self._slack = np.float32(2 * (vectors.shape[1] + 4) * np.finfo(np.float32).eps)

    def best(
        self,
        queries: np.ndarray,
        k: int,
        barred: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` candidates per query as (list lengths, flattened ids, flattened scores).

        ``barred`` holds the pairs to exclude, as parallel arrays of query indices and candidate ids.
        """
        if not len(self.ids):
            return np.zeros(len(queries), dtype=np.int64), self.ids, np.empty(0)
        approx_scores = self._screen(queries)
        if barred is not None:
            query_indices, ids = barred
            indices = (
                len(self.ids)
                - 1
                - np.searchsorted(self.ids[::-1], ids).clip(max=len(self.ids) - 1)
            )
            in_block = self.ids[indices] == ids
            approx_scores[query_indices[in_block], indices[in_block]] = -np.inf
        threshold = (
            np.maximum(self._reached_by(approx_scores, k), np.finfo(np.float32).min)
            - self._slack
        )
        rows, indices = _nonzero_indices(approx_scores >= threshold[:, None])

        counts = np.bincount(rows, minlength=len(queries))
        valid_mask = np.arange(counts.max()) < counts[:, None]
        candidate_indices = np.zeros(valid_mask.shape, dtype=np.intp)
        candidate_indices[valid_mask] = indices
        scores = np.where(valid_mask, self._exact(queries, candidate_indices), -np.inf)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top_k_mask = valid_mask[:, :k]
        top_k_indices = np.take_along_axis(candidate_indices, order, axis=1)[top_k_mask]
        return (
            counts.clip(max=k),
            self.ids[top_k_indices],
            np.take_along_axis(scores, order, axis=1)[top_k_mask],
        )

    def nearly_best(
        self, queries: np.ndarray, k: int, n_sure: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Approximate :meth:`best`, guaranteeing only the first ``n_sure`` entries of each list.

        A score is bounded by the product of the two norms (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015),
        so each query ranks only the candidates whose norm is large enough to reach its ``n_sure``-th score.
        The lower bound on that score is tightened using growing shortlists of the largest-norm candidates,
        for as long as doing so could still halve the work.
        """
        k, n_required = min(k, len(self.ids)), len(self.ids) * queries.any(axis=1)
        shortlist_size = 3 * k
        while len(pending := np.flatnonzero(n_required > 2 * shortlist_size)):
            lower_bound = (
                self._reached_by(
                    self._longest(shortlist_size)._screen(queries[pending]), n_sure
                )
                - self._slack
            )
            n_required[pending] = len(self.ids) - np.searchsorted(
                self._lengths, lower_bound, sorter=self._by_length
            )
            shortlist_size *= 4
        levels = np.ceil(np.log2(np.maximum(n_required / k, 1))).astype(int)
        ids = np.empty((len(queries), k), self.ids.dtype)
        scores = np.empty((len(queries), k))
        for level in np.unique(levels):
            _, *top_k = self._longest(k << level).best(queries[levels == level], k)
            ids[levels == level], scores[levels == level] = (
                column.reshape(-1, k) for column in top_k
            )
        return np.full(len(queries), k), ids.ravel(), scores.ravel()

    def standing(
        self, query: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For one query, count the candidates that score above each threshold and those that tie with it."""
        scores = np.sort(
            sum(
                values * value
                for values, value in zip(self._columns, query, strict=True)
            )
        )
        n_below = np.searchsorted(scores, thresholds, "left")
        n_at_or_below = np.searchsorted(scores, thresholds, "right")
        return len(scores) - n_at_or_below, n_at_or_below - n_below

    @cached_property
    def _by_length(self) -> np.ndarray:
        return np.argsort(self._lengths, kind="stable")

    def _longest(self, size: int) -> CandidateBlock:
        if size < len(self.ids) and size not in self._shortlists:
            indices = self._by_length[-size:]
            self._shortlists[size] = CandidateBlock(
                self.ids[indices], self._columns.T[indices]
            )
        return self._shortlists.get(size, self)

    def _screen(self, queries: np.ndarray) -> np.ndarray:
        """Compute approximate scores, scaled to [-1, 1] so that one error tolerance applies to all queries.

        An all-zero query ties on every candidate, so its candidates are ranked by descending id instead.
        """
        norms = np.linalg.norm(queries, axis=1)
        approx_scores = (queries / _safe_norms(norms)[:, None]).astype(
            np.float32
        ) @ self._scaled
        approx_scores[norms == 0] = -np.arange(len(self.ids), dtype=np.float32)
        return approx_scores

    def _exact(self, queries: np.ndarray, indices: np.ndarray) -> np.ndarray:
        scores = np.zeros(indices.shape)
        for query_values, candidate_values in zip(
            queries.T, self._columns, strict=True
        ):
            scores += candidate_values.take(indices) * query_values[:, None]
        return scores

    @staticmethod
    def _reached_by(approx_scores: np.ndarray, k: int) -> np.ndarray:
        """Return a lower bound on each row's ``k``-th highest score, or its minimum if it has fewer than ``k``."""
        n_queries, n_candidates = approx_scores.shape
        width = max(256, 16 * k)
        if n_candidates >= 2 * width:
            approx_scores = (
                approx_scores[:, : n_candidates // width * width]
                .reshape(n_queries, -1, width)
                .max(axis=1)
            )
        kth_index = max(approx_scores.shape[1] - k, 0)
        return np.partition(approx_scores, kth_index, axis=1)[:, kth_index]

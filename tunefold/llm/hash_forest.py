"""Approximate maximum inner product search using an LSH forest (Bawa et al., 2005).

Each tree is a sorted array of 32-bit hash codes, with one bit per random hyperplane. A query
descends to its longest matching prefix, then ascends all trees in lockstep, scoring the candidates
added by each shorter prefix. It stops once any better vector would have been found with the target
probability (Aumueller et al., 2019), so there is no candidate limit and no training or tuning.

Candidates are hash-partitioned into shards. Each query block is searched against every shard, and
each shard emits only its top results per query. Within a block, queries are processed in small
batches so that a vector reached by several queries is fetched only once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tunefold.functions.batches import to_matrix
from tunefold.functions.draws import hash_bucket
from tunefold.llm.ragged import lengths_to_offsets, slice_by_budget, concat_ranges
from tunefold.model import DEFAULT_SEED
from tunefold.runtime import default_task_count
from tunefold.sources.scratch import stored

_HASH_BITS = 32
_HASH_BATCH_SIZE = 512
_ASCENT_BATCH_SIZE = 64
_MARK_BATCH_SIZE = 16_384

# Bounds the inner product error caused by summation order, relative to the product of the norms.
_ROUNDING_TOLERANCE = 1e-10


class LSHForest:
    """LSH index for one shard. Identical vectors share one entry, so duplicates add no search cost.

    Vectors are augmented with an extra coordinate so that they all have the same norm, which reduces
    maximum inner product search to angular nearest neighbour search (Neyshabur and Srebro, 2015).
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_trees: int, seed: int):
        self._vectors, entry_indices, self._copies = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        self._ids, self._first_id = ids[
            np.lexsort((ids, entry_indices))
        ], lengths_to_offsets(self._copies)
        self._n_trees = n_trees
        self._planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1] + 1, n_trees * _HASH_BITS), "f"
        )
        norms = np.linalg.norm(self._vectors, axis=1)
        self._radius = norms.max()
        augmented = np.column_stack(
            [self._vectors / self._radius, np.sqrt(1 - (norms / self._radius) ** 2)]
        )
        hashes = np.concatenate(
            [batch.T.copy() for batch in self._hash(augmented)], axis=1
        )
        self._entries = np.argsort(hashes, axis=1).astype("i").ravel()
        hashes.sort(axis=1)
        self._strings = hashes.ravel()
        # Precompute node start offsets at the depth where each node holds only a few entries.
        self._node_width = 1 << (_HASH_BITS - (len(augmented) // 8).bit_length())
        self._node_starts = np.searchsorted(
            self._strings, np.arange(0, (n_trees << _HASH_BITS) + 1, self._node_width)
        )

    def search(
        self, queries: np.ndarray, k: int, n_sure: int, recall: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the approximate top ``k`` ids and scores per query, ordered by descending score, then id.

        Each of the true top ``n_sure`` neighbours is found with probability at least ``recall``.
        """
        unit_queries = np.pad(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        hashes = np.concatenate(list(self._hash(unit_queries)))
        for start in range(0, len(queries), _ASCENT_BATCH_SIZE):
            batch = slice(start, start + _ASCENT_BATCH_SIZE)
            yield from self._best(
                queries[batch],
                *self.ascend(queries[batch], hashes[batch], n_sure, recall),
                k,
            )

    def ascend(
        self, queries: np.ndarray, hashes: np.ndarray, n_sure: int, recall: float
    ) -> tuple[np.ndarray, ...]:
        """Return candidates and their scores for a query or small batch, given its hash codes in each tree.

        Candidates are flat indices into an ``(n_queries, n_entries)`` matrix.
        Each query's traversal depends only on its own candidates.
        """
        queries, hashes = np.atleast_2d(queries, hashes)
        # Search in tree order so that consecutive lookups read the same region of the array.
        low = self._places(hashes.T).T
        high = low.copy()
        xor_distances = (self._strings.take([low - 1, low], mode="clip") ^ hashes).min(
            axis=0
        )
        dropped_bits = np.array(
            [int(distance).bit_length() for distance in xor_distances.min(axis=1)]
        )
        scales = np.linalg.norm(queries, axis=1) * self._radius
        thresholds = np.full(len(queries), -math.inf)
        scores = np.zeros((len(queries), len(self._vectors)))
        is_seen = np.zeros(scores.shape, bool)
        is_scored = np.zeros(len(self._vectors), bool)
        is_active = np.ones(len(queries), bool)
        while is_active.any():
            rows, trees = np.nonzero(
                is_active[:, None] & (xor_distances >> dropped_bits[:, None] == 0)
            )
            prefixes = hashes[rows, trees] >> dropped_bits[rows] << dropped_bits[rows]
            new_low = self._places(prefixes)
            new_high = self._places(prefixes + (1 << dropped_bits[rows]))
            self._mark(is_seen, rows, new_low, low[rows, trees])
            self._mark(is_seen, rows, high[rows, trees], new_high)
            low[rows, trees], high[rows, trees] = new_low, new_high

            new_entries = np.flatnonzero(is_seen.any(axis=0) & ~is_scored)
            is_scored[new_entries] = True
            for row, products in zip(
                np.flatnonzero(is_active),
                queries[is_active] @ self._vectors.take(new_entries, axis=0).T,
            ):
                query_scores = scores[row]
                query_scores[new_entries] = products
                # The threshold (the score at rank n_sure) never decreases, so lower scores can be skipped.
                thresholds[row] = _kth_largest(
                    query_scores.compress(
                        is_seen[row] & (query_scores >= thresholds[row])
                    ),
                    n_sure,
                )

            levels_left = self._levels_left(thresholds / scales, dropped_bits, recall)
            is_active &= (levels_left > 0) & ~is_seen.all(axis=1)
            # Ascend only half the remaining levels, since finding better scores may allow an earlier stop.
            dropped_bits[is_active] += np.maximum(1, levels_left[is_active] // 2)
        candidates = np.flatnonzero(is_seen)
        return candidates, scores.take(candidates)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Return insertion points in the sorted array, skipping binary search at precomputed node boundaries."""
        positions = self._node_starts[hashes // self._node_width]
        needs_search = (hashes & (self._node_width - 1)) > 0
        positions[needs_search] = np.searchsorted(self._strings, hashes[needs_search])
        return positions

    def _mark(
        self,
        is_seen: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Mark the entries in each range of the sorted array in the corresponding row of ``is_seen``."""
        lengths = ends - starts
        for batch in slice_by_budget(lengths, _MARK_BATCH_SIZE):
            entries = self._entries.take(concat_ranges(starts[batch], lengths[batch]))
            is_seen.ravel()[
                np.repeat(rows[batch] * len(self._vectors), lengths[batch]) + entries
            ] = True

    def _levels_left(
        self, cosines: np.ndarray, dropped_bits: np.ndarray, recall: float
    ) -> np.ndarray:
        """Return the levels each query must still ascend to find a vector at its cosine with probability ``recall``."""
        collision_probs = 1 - np.arccos(np.clip(cosines, -1, 1)) / math.pi
        depths = np.arange(1, _HASH_BITS + 1)
        miss_probs = (1 - collision_probs[:, None] ** depths) ** self._n_trees
        return np.count_nonzero(
            (miss_probs >= 1 - recall) & (depths <= _HASH_BITS - dropped_bits[:, None]),
            axis=1,
        )

    def _best(
        self, queries: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
    ) -> Iterator[tuple]:
        """Yield the top ``k`` ids and scores per query among the candidates from :meth:`ascend`.

        Matrix product rounding depends on the matrix shape, so shortlisted candidates are rescored individually.
        """
        n_entries = len(self._vectors)
        split_points = np.searchsorted(
            candidates, np.arange(1, len(queries)) * n_entries
        )
        for query, query_candidates, approx_scores in zip(
            queries, np.split(candidates, split_points), np.split(scores, split_points)
        ):
            shortlist = (
                query_candidates[
                    approx_scores
                    >= _kth_largest(approx_scores, k)
                    - _ROUNDING_TOLERANCE * np.linalg.norm(query) * self._radius
                ]
                % n_entries
            )
            id_counts = np.minimum(self._copies[shortlist], k)
            ids = self._ids[concat_ranges(self._first_id[shortlist], id_counts)]
            final_scores = np.repeat(
                np.einsum("ij,j->i", self._vectors[shortlist], query), id_counts
            )
            order = np.lexsort((ids, -final_scores))[:k]
            yield ids[order], final_scores[order]

    def _hash(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of per-tree hash codes, prefixed with the tree index so all trees share one sorted array."""
        for start in range(0, len(unit_vectors), _HASH_BATCH_SIZE):
            bits = (
                unit_vectors[start : start + _HASH_BATCH_SIZE].astype("f")
                @ self._planes
                > 0
            )
            yield np.packbits(bits, axis=1).view(">u4") + (
                np.arange(self._n_trees) << _HASH_BITS
            )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows that are valid for search.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or contains a null
    or non-finite value. Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = embeddings.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("embedding"))


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    n_trees: int = 128,
    shard_rows: int = 16_384,
    block_rows: int = 2048,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the double-precision inner product, with ties broken by the smaller id. Candidates
    with the query's own id or a different dimension are excluded; if fewer than ``k`` remain, all are
    returned. ``recall`` is the minimum expected fraction of true neighbours found. Set it to 1 for an
    exact search to measure recall against. See :func:`filter_valid_vectors` for input filtering.
    """
    queries = stored(filter_valid_vectors(queries))
    candidates = stored(filter_valid_vectors(candidates))
    n_blocks = 1 + queries.count() // block_rows
    n_shards = 1 + candidates.count() // shard_rows
    # A random shard rarely holds more of a query's top k than this. Add one for a possible self-match.
    n_sure = min(k, math.ceil(k / n_shards + 3 * math.sqrt(k / n_shards))) + 1

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(block) and len(shard):
            forest = LSHForest(
                shard["vec_id"].to_numpy(),
                to_matrix(shard["embedding"].combine_chunks()),
                n_trees,
                seed,
            )
            results = forest.search(
                to_matrix(block["embedding"].combine_chunks()), k + 1, n_sure, recall
            )
            for query_id, (ids, scores) in zip(block["vec_id"].to_numpy(), results):
                chunks.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*chunks))), ["query_id", "vec_id", "score"]
        )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        tile_columns = {
            bucket_col: hash_bucket(n_buckets, "vec_id"),
            replica_col: F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))),
        }
        tile_keys = ["block", "shard", "length"]
        replicated = df.withColumns(tile_columns | {"length": F.size("embedding")})
        return replicated.repartition(
            default_task_count(df.sparkSession), *tile_keys
        ).groupBy(tile_keys)

    blocks = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    shards = group_by_tile(candidates, "shard", n_shards, "block", n_blocks)
    shard_results = blocks.cogroup(shards).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    neighbours = shard_results.filter(F.col("query_id") != F.col("vec_id"))
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _kth_largest(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else -math.inf

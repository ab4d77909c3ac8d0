"""Exact ranking by dot product: the best candidates of a query, and the standing of a given score."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunefold.functions.batches import list_lengths, to_list_array, to_matrix
from tunefold.functions.block_scores import CandidateBlock
from tunefold.model import Factors
from tunefold.operators.blocks import (
    Scorer,
    score_broadcast,
    score_tiled,
    broadcast_vectors,
)
from tunefold.operators.joins import prefilter_by_keys
from tunefold.runtime import default_task_count

_LIST_SCHEMA = "items array<bigint>, scores array<double>"
_RANK_COUNT_COLUMNS = ("n_above", "n_equal", "n_candidates")


def recommend_top_k(
    factors: Factors,
    users: DataFrame | None = None,
    k: int = 500,
    heard: DataFrame | None = None,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """The ``k`` best tracks of each user in each model, as :func:`top_k_lists` gives them.

    ``users`` has one row per ``u_id``, and its other columns are carried along; without it, every
    user of the models is served. ``heard`` holds the (``u_id``, ``t_id``) pairs that must not be
    recommended. Users without a vector get no row; nor, unless ``keep_empty``, do those with no track left.
    """
    queries = (
        factors.users
        if users is None
        else prefilter_by_keys(factors.users, users, ["u_id"]).join(users, "u_id")
    )
    lists = compute_top_k_lists(
        queries, factors.tracks, k, query_id="u_id", candidate_id="t_id", barred=heard
    )
    return lists if keep_empty else lists.filter(F.size("items") > 0)


def compute_top_k_lists(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_id: str,
    candidate_id: str,
    group: str = "model_name",
    barred: DataFrame | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Replace each query's ``features`` by ``items`` and ``scores``, its ``k`` best candidates.

    Lists run from the highest score down, ties to the higher id, and are shorter if the candidates
    run out. ``barred`` holds pairs of ids to leave out. Without those, a ``recall`` below 1 saves
    work: that share of each list, from its top, is still exact, and all scores are true.
    """
    keep = [name for name in queries.columns if name != "features"]
    shared = broadcast_vectors(candidates, candidate_id, group)
    if shared is None:
        columns = {"query_id": query_id, "candidate_id": candidate_id, "group": group}
        entries = compute_top_k_entries(
            queries, candidates, k, **columns, barred=barred, recall=recall
        )
        lists = collect_ranked_lists(entries, [group, query_id], candidate_id)
        or_empty = (
            F.coalesce(name, F.array()).alias(name) for name in ("items", "scores")
        )
        return queries.join(lists, [group, query_id], "left").select(*keep, *or_empty)
    queries = queries.repartition(default_task_count(queries.sparkSession), query_id)
    if barred is not None:
        among_candidates = barred.join(
            candidates.select(candidate_id), candidate_id, "left_semi"
        )
        per_query = among_candidates.groupBy(query_id).agg(
            F.collect_set(candidate_id).alias("barred")
        )
        queries = queries.join(per_query, query_id, "left").withColumn(
            "barred", F.coalesce("barred", F.array())
        )
    return score_broadcast(queries, shared, _best(k, recall), keep, _LIST_SCHEMA, group)


def compute_top_k_entries(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_id: str,
    candidate_id: str,
    group: str = "model_name",
    barred: DataFrame | None = None,
    across_groups: bool = False,
    recall: float = 1.0,
) -> DataFrame:
    """The ranking of :func:`top_k_lists` through a shuffle, for candidates that grow with the data.

    There is one row per entry, with ``list_position`` and ``rating``. Each tile passes on only its
    own best ``k``. With ``across_groups``, a query that is in several groups gets a single list.
    """
    per_tile = score_tiled(
        queries.select(group, query_id, "features"),
        candidates,
        _best(k, recall),
        [group, query_id],
        _LIST_SCHEMA,
        query_id=query_id,
        candidate_id=candidate_id,
        group=group,
        barred=barred,
        entries_each=k,
    )
    keys = [query_id] if across_groups else [group, query_id]
    entries = per_tile.select(
        *keys, F.inline(F.arrays_zip("items", "scores")).alias(candidate_id, "rating")
    )
    position = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("rating"), F.desc(candidate_id))
    )
    ranked = entries.select(
        *keys, position.alias("list_position"), candidate_id, "rating"
    )
    return ranked.filter(F.col("list_position") <= k)


def collect_ranked_lists(
    entries: DataFrame, keys: Sequence[str], candidate_id: str, score: str = "rating"
) -> DataFrame:
    """Group scored entries into ``items`` and ``scores``: highest score first, ties to the higher id."""
    best_first = F.sort_array(F.collect_list(F.struct(score, candidate_id)), asc=False)
    return entries.groupBy(*keys).agg(
        best_first[candidate_id].alias("items"), best_first[score].alias("scores")
    )


def flatten_recommendations(
    lists: DataFrame, *keep: str, candidate_id: str = "t_id"
) -> DataFrame:
    """One row per list entry: the ``keep`` columns, ``list_position`` from 1, the id and ``rating``."""
    entries = lists.select(
        *keep, F.posexplode(F.arrays_zip("items", "scores")).alias("earlier", "entry")
    )
    return entries.select(
        *keep,
        (F.col("earlier") + 1).alias("list_position"),
        F.col("entry.items").alias(candidate_id),
        F.col("entry.scores").alias("rating"),
    )


def add_rank_counts(scored: DataFrame, tracks: DataFrame) -> DataFrame:
    """Place each pair's ``prediction`` among the scores of all the model's tracks for its user.

    ``scored`` has one row per model and pair, with the user's ``features``. These two columns give
    way to ``n_above``, ``n_equal`` (the pair itself included) and ``n_candidates``.
    """
    keep = [name for name in scored.columns if name not in ("features", "prediction")]
    added = ", ".join(f"{name} bigint" for name in _RANK_COUNT_COLUMNS)
    shared = broadcast_vectors(tracks, "t_id")
    if shared is not None:
        spread = scored.repartition(
            default_task_count(scored.sparkSession), "model_name", "u_id"
        )
        return score_broadcast(
            spread.sortWithinPartitions("u_id"),
            shared,
            _compute_rank_counts,
            keep,
            added,
            "model_name",
        )
    per_tile = score_tiled(
        scored,
        tracks,
        _compute_rank_counts,
        keep,
        added,
        query_id="u_id",
        candidate_id="t_id",
        group="model_name",
    )
    return per_tile.groupBy(*keep).agg(
        *(F.sum(name).alias(name) for name in _RANK_COUNT_COLUMNS)
    )


def _best(k: int, recall: float) -> Scorer:
    if k < 1:
        raise ValueError("a list needs at least one place")

    def best(batch: pa.RecordBatch, block: CandidateBlock) -> dict[str, pa.Array]:
        rank = block.best
        if "barred" in batch.column_names:
            numbers = np.repeat(
                np.arange(batch.num_rows), list_lengths(batch["barred"])
            )
            rank = partial(
                block.best, barred=(numbers, batch["barred"].flatten().to_numpy())
            )
        elif recall < 1 and len(block.ids):
            rank = partial(block.nearly_best, n_sure=max(1, math.ceil(recall * k)))
        lengths, ids, scores = rank(to_matrix(batch["features"]), k)
        return {
            "items": to_list_array(ids, lengths),
            "scores": to_list_array(scores, lengths),
        }

    return best


def _compute_rank_counts(
    batch: pa.RecordBatch, block: CandidateBlock
) -> dict[str, np.ndarray]:
    users = batch["u_id"].to_numpy()
    marks = batch["prediction"].to_numpy()
    vectors = to_matrix(batch["features"])
    counts = np.full((len(_RANK_COUNT_COLUMNS), batch.num_rows), len(block.ids))
    for user in np.unique(users):
        pairs = np.flatnonzero(users == user)
        counts[:2, pairs] = block.standing(vectors[pairs[0]], marks[pairs])
    return dict(zip(_RANK_COUNT_COLUMNS, counts, strict=True))

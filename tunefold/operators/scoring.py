"""Scoring and ranking of given user-track pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.functions.vectors import dot
from tunefold.model import Factors
from tunefold.operators.joins import (
    with_shuffle_hash_hint,
    is_broadcastable,
    lookup_join,
)
from tunefold.operators.numbering import add_row_numbers
from tunefold.operators.top_k import collect_ranked_lists
from tunefold.runtime import cached, repartition_if_large
from tunefold.sources.scratch import stored


def score_pairs(
    factors: Factors, pairs: DataFrame, *, with_vectors: bool = False
) -> DataFrame:
    """Append ``model_name`` and ``prediction``, with one row per model that has vectors for both ids.

    The pairs must be distinct, so that only tracks can be hot keys. Cold-start pairs, whose user or
    track has no vector, are dropped. If ``pairs`` already has a ``model_name``, each pair is scored
    by that model only. ``with_vectors`` keeps ``user_features`` and ``track_features``.
    """
    max_rank = factors.tracks.agg(F.max(F.size("features"))).first()[0] or 0
    user_keys = ["model_name", "u_id"] if "model_name" in pairs.columns else ["u_id"]
    tracks = factors.tracks.withColumnRenamed("features", "track_features")
    needs_user_shuffle = not is_broadcastable(factors.users)
    # Sizing a shuffle join scans the pairs first, so materialize them to avoid recomputation.
    model_pairs = pairs = (
        stored(pairs) if needs_user_shuffle or not is_broadcastable(tracks) else pairs
    )
    if "model_name" not in pairs.columns:
        model_pairs = pairs.withColumn(
            "model_name", F.explode(F.lit(list(factors.names)).cast("array<string>"))
        )
    users = factors.users.withColumnRenamed("features", "user_features")
    if needs_user_shuffle:
        n_rows = pairs.count() + users.count()
        joined = repartition_if_large(pairs, n_rows, *user_keys).join(
            with_shuffle_hash_hint(users, n_rows), user_keys
        )
    else:
        joined = pairs.join(F.broadcast(users), user_keys)
    joined = lookup_join(joined, tracks, ["model_name", "t_id"], skew_of=model_pairs)
    predictions = joined.withColumn(
        "prediction", dot("user_features", "track_features", max_rank)
    )
    return (
        predictions
        if with_vectors
        else predictions.drop("user_features", "track_features")
    )


def sort_predictions(predictions: DataFrame) -> DataFrame:
    """Append ``sort_position``, ordering by prediction and track id descending, then user id ascending."""
    with cached(predictions):
        return add_row_numbers(
            predictions, [F.desc("prediction"), F.desc("t_id"), "u_id"], "sort_position"
        )


def rank_predictions(predictions: DataFrame) -> DataFrame:
    """Collect the scored tracks into ranked ``items`` and ``scores`` arrays per model and user.

    The pairs must be distinct, so that each list is bounded by the model's track count.
    """
    return collect_ranked_lists(
        predictions, ["model_name", "u_id"], "t_id", "prediction"
    )

"""Single-model inference jobs: top-k recommendations, pair scoring and similarity search."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions.vectors import is_zero
from tunefold.model import DEFAULT_SEED
from tunefold.operators.joins import lookup_join
from tunefold.operators.metrics import distinct_users, join_labels_with_top_k
from tunefold.operators.neighbours import (
    find_approximate_neighbours,
    find_nearest_neighbours,
)
from tunefold.operators.popularity import most_popular_tracks, count_track_listeners
from tunefold.operators.ratings import filter_valid_plays
from tunefold.operators.scoring import rank_predictions, score_pairs, sort_predictions
from tunefold.operators.top_k import (
    flatten_recommendations,
    recommend_top_k,
    compute_top_k_entries,
    compute_top_k_lists,
)
from tunefold.plans.inputs import (
    EVALUATION_K,
    SERVING_K,
    load_played_tracks,
    load_held_out_labels,
    load_held_out_users,
    load_indexed_split,
    load_data_and_model,
    load_data_and_vectors,
    load_training_pairs,
)
from tunefold.runtime import run_concurrently, union_all
from tunefold.sources.scratch import checkpoint, resolve_output_folder
from tunefold.sources.versioned import ChangeSet, VersionedTables

__all__ = [
    "recommend_top_500",
    "flatten_recommendation_hits",
    "predicted_set_overlap",
    "publish_recommendations",
    "recommend_unheard_tracks",
    "recommend_with_fallback",
    "track_audiences",
    "score_observed_pairs",
    "sort_scored_pairs",
    "rank_scored_pairs",
    "similar_tracks",
    "approx_similar_users",
    "approx_top_500",
]


def recommend_top_500(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return each validation user's top-k tracks and scores as a ranked array, including played tracks."""
    dataset, factors = load_data_and_model(spark, data_dir, models_dir, model)
    recs = recommend_top_k(factors, load_held_out_users(dataset, "validation"), k)
    scored_items = F.arrays_zip("items", "scores").cast(
        "array<struct<t_id: bigint, rating: double>>"
    )
    return recs.select("u_id", scored_items.alias("recommendations"))


def flatten_recommendation_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return one row per validation user and recommended track, flagging hits against the held-out labels."""
    dataset, factors = load_data_and_model(spark, data_dir, models_dir, model)
    recs = recommend_top_k(factors, load_held_out_labels(dataset, "validation"), k)
    exploded_recs = flatten_recommendations(
        recs.withColumn("found", F.array_intersect("items", "labels")), "u_id", "found"
    )
    return exploded_recs.withColumn(
        "is_hit", F.array_contains("found", F.col("t_id"))
    ).drop("found")


def predicted_set_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return each test user's recommended tracks, with their held-out tracks split into hits and misses."""
    dataset, factors = load_data_and_model(spark, data_dir, models_dir, model)
    return join_labels_with_top_k(
        factors, load_held_out_labels(dataset, "test"), k
    ).select(
        "u_id",
        F.sort_array("items").alias("predicted"),
        F.array_intersect("labels", "items").alias("found"),
        F.array_except("labels", "items").alias("missed"),
    )


def publish_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = SERVING_K,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write the top-k tracks for every user in the model to a serving table, with original keys and titles.

    A rerun on the same ``out_dir`` replaces the table atomically; readers see the old version until the commit.
    """
    dataset, factors = load_data_and_model(spark, data_dir, models_dir, model)
    recs = recommend_top_k(factors, k=k).join(dataset.user_index, "u_id", "left")
    exploded_recs = lookup_join(
        flatten_recommendations(recs, "u_id", "user_id"),
        dataset.track_index,
        "t_id",
        "left",
    )
    titles = (
        dataset.catalog("title").groupBy("track_id").agg(F.min("title").alias("title"))
    )
    enriched_recs = lookup_join(exploded_recs, titles, "track_id", "left")
    columns = [
        "u_id",
        "list_position",
        "t_id",
        "rating",
        "user_id",
        "track_id",
        "title",
    ]
    tables = VersionedTables(spark, resolve_output_folder(spark, out_dir))
    tables.commit(
        ChangeSet(
            replace={"recommendations": enriched_recs.select(*columns)},
            notes={"model": factors.names[0]},
        )
    )
    return tables.read("recommendations")


def recommend_unheard_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = SERVING_K,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the top-k unplayed tracks for every user in the model."""
    dataset, factors = load_data_and_model(spark, data_dir, models_dir, model)
    return flatten_recommendations(
        recommend_top_k(factors, k=k, heard=load_played_tracks(dataset)), "u_id"
    )


def recommend_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = SERVING_K,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Recommend tracks to every user in the feed, falling back to popularity if their vector is missing or zero."""
    dataset, factors = load_data_and_model(spark, data_dir, models_dir, model)
    plays = lookup_join(
        filter_valid_plays(dataset.plays("train")), dataset.track_index, "track_id"
    ).select("user_id", "t_id")
    active_users = (
        dataset.feed().filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    )
    user_factors = dataset.user_index.join(
        factors.users.filter(~is_zero("features")), "u_id"
    )
    popular_tracks, users = run_concurrently(
        spark,
        [
            partial(most_popular_tracks, count_track_listeners(plays.distinct()), k),
            partial(checkpoint, active_users.join(user_factors, "user_id", "left")),
        ],
    )
    has_factors = F.col("features").isNotNull()
    model_recs = recommend_top_k(
        replace(factors, users=users.filter(has_factors)), k=k
    ).withColumn("source", F.lit("model"))
    fallback_recs = users.filter(~has_factors).withColumns(
        {"items": popular_tracks, "source": F.lit("popular")}
    )
    exploded_recs = union_all([model_recs, fallback_recs]).select(
        "user_id", F.posexplode("items").alias("earlier", "t_id"), "source"
    )
    return exploded_recs.select(
        "user_id", (F.col("earlier") + 1).alias("list_position"), "t_id", "source"
    )


def track_audiences(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = SERVING_K,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the top-k users for every track in the model, excluding users who have already played it."""
    dataset, factors = load_data_and_model(spark, data_dir, models_dir, model)
    played_pairs = load_played_tracks(dataset)
    top_users = compute_top_k_entries(
        factors.tracks,
        factors.users,
        k,
        query_id="t_id",
        candidate_id="u_id",
        barred=played_pairs,
    )
    return top_users.drop("model_name")


def score_observed_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the total play count and prediction for each training pair, dropping cold-start pairs."""
    dataset, factors = load_data_and_model(spark, data_dir, models_dir, model)
    return score_pairs(factors, load_training_pairs(dataset)).select(
        "u_id", "t_id", "count", "prediction"
    )


def sort_scored_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score the training pairs and assign global row numbers in descending order of prediction."""
    dataset, factors = load_data_and_model(spark, data_dir, models_dir, model)
    predictions = score_pairs(
        factors, load_indexed_split(dataset, "train").select("u_id", "t_id").distinct()
    )
    return sort_predictions(predictions.drop("model_name")).select(
        "sort_position", "u_id", "t_id", "prediction"
    )


def rank_scored_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Rerank each user's test tracks by score and return them as a single untruncated array."""
    dataset, factors = load_data_and_model(spark, data_dir, models_dir, model)
    ranked = rank_predictions(
        score_pairs(
            factors,
            load_indexed_split(dataset, "test").select("u_id", "t_id").distinct(),
        )
    )
    return ranked.select(
        "u_id",
        F.col("items").alias("ranked_tracks"),
        F.col("scores")[0].alias("top_score"),
    )


def similar_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = SERVING_K,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return each track's exact k nearest neighbours by cosine similarity."""
    _, track_factors = load_data_and_vectors(
        spark, data_dir, models_dir, model, "track"
    )
    return find_nearest_neighbours(track_factors, "t_id", k).withColumnRenamed(
        "neighbour", "similar_t_id"
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = SERVING_K,
    recall: float = 0.9,
    seed: int = DEFAULT_SEED,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return each user's approximate k nearest neighbours, targeting the given ``recall``."""
    _, user_factors = load_data_and_vectors(spark, data_dir, models_dir, model, "user")
    return find_approximate_neighbours(
        user_factors, "u_id", k, recall, seed
    ).withColumnRenamed("neighbour", "similar_u_id")


def approx_top_500(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    recall: float = 0.9,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return each test user's approximate top-k tracks with exact scores.

    Tracks whose vector norm is too small to score highly are pruned. Each user's recall against the
    exact top-k is at least ``recall``.
    """
    dataset, factors = load_data_and_model(spark, data_dir, models_dir, model)
    user_factors = factors.users.join(
        distinct_users(load_indexed_split(dataset, "test")), "u_id"
    )
    recs = compute_top_k_lists(
        user_factors,
        factors.tracks,
        k,
        query_id="u_id",
        candidate_id="t_id",
        recall=recall,
    )
    return flatten_recommendations(recs, "u_id")

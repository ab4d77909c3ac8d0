"""Jobs for interpreting user preferences: track co-occurrence, recommendation explanations and user segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.model import DEFAULT_SEED, Factors
from tunefold.operators.co_listening import (
    recommend_by_neighbours,
    compute_track_neighbours,
)
from tunefold.operators.explanations import add_top_contributors
from tunefold.operators.least_squares import fold_in
from tunefold.operators.metrics import compute_mean_metrics, add_ranking_metrics
from tunefold.operators.neighbours import normalize_vectors
from tunefold.operators.ratings import build_model_ratings
from tunefold.operators.segments import cluster_vectors
from tunefold.operators.top_k import (
    flatten_recommendations,
    recommend_top_k,
    compute_top_k_lists,
)
from tunefold.plans.inputs import (
    EVALUATION_K,
    SERVING_K,
    resolve_model_spec,
    load_data_and_model,
    load_data_and_vectors,
    load_labels_by_split,
    load_training_pairs,
)
from tunefold.sources.dataset import HELD_OUT_SPLITS, Dataset
from tunefold.sources.parquet import write_table
from tunefold.sources.reports import write_report
from tunefold.sources.scratch import resolve_output_folder, stored

__all__ = ["co_listening_recommender", "explain_recommendations", "segment_listeners"]


def co_listening_recommender(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    neighbours: int = 100,
    k: int = EVALUATION_K,
) -> DataFrame:
    """Run item-based collaborative filtering and return ranking metrics for each held-out user.

    This is a baseline for the factor models that uses only listener overlap. It also writes each
    track's neighbours and a report of the mean metrics on both splits.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    played_pairs = stored(load_training_pairs(dataset).drop("count"))
    track_neighbours = write_table(
        compute_track_neighbours(played_pairs, neighbours),
        f"{folder}/track_neighbours.parquet",
    )
    labels = stored(load_labels_by_split(dataset, HELD_OUT_SPLITS))
    recs = recommend_by_neighbours(
        played_pairs.join(labels, "u_id", "left_semi"), track_neighbours, k
    )
    labelled_recs = labels.join(recs, "u_id", "left").withColumn(
        "items", F.coalesce("items", F.array())
    )
    user_metrics = add_ranking_metrics(labelled_recs, k).withColumn(
        "n_listed", F.size("items").cast("bigint")
    )
    user_metrics = stored(
        user_metrics.select(
            "split_name", "u_id", "n_listed", "hits", "average_precision", "precision"
        )
    )
    title = F.format_string("co-listening on %s", "split_name")
    mean_metrics = compute_mean_metrics(
        user_metrics, HELD_OUT_SPLITS, "split_name"
    ).withColumn("model_name", title)
    write_report(mean_metrics, k, f"{folder}/report.txt")
    return user_metrics.drop("precision")


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = SERVING_K,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return every user's top-k unplayed tracks, each with the played track that contributes most to its score.

    User vectors are refitted from the current plays so that the contributions sum to the score.
    """
    dataset, track_factors = load_data_and_vectors(
        spark, data_dir, models_dir, model, "track"
    )
    spec = resolve_model_spec(dataset, models_dir, model)
    pairs = stored(load_training_pairs(dataset))
    ratings = build_model_ratings(pairs, spec)
    user_factors = stored(
        fold_in(
            ratings,
            track_factors,
            spec,
            owner="u_id",
            partner="t_id",
            n_pairs=pairs.count(),
        )
    )
    recs = recommend_top_k(
        Factors.of(spec.name, user_factors, track_factors),
        k=k,
        heard=pairs.drop("count"),
    )
    return add_top_contributors(
        flatten_recommendations(recs, "u_id"), ratings, track_factors, spec
    )


def segment_listeners(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_segments: int = 20,
    k: int = SERVING_K,
    seed: int = DEFAULT_SEED,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Cluster users by their normalized factor vectors and attach each segment's top-k tracks.

    Users with an all-zero vector are excluded because it cannot be normalized. Each segment's
    centroid, size and top tracks are saved.
    """
    _, factors = load_data_and_model(spark, data_dir, models_dir, model)
    unit_vectors = stored(normalize_vectors(factors.users.select("u_id", "features")))
    assignments, segments = cluster_vectors(unit_vectors, "u_id", n_segments, seed)
    centroids = segments.withColumns(
        {"model_name": F.lit(factors.names[0]), "features": F.col("centre")}
    )
    recs = compute_top_k_lists(
        centroids, factors.tracks, k, query_id="segment", candidate_id="t_id"
    )
    segment_profiles = recs.select(
        *segments.columns, F.col("items").alias("top_tracks")
    )
    saved_profiles = write_table(
        segment_profiles, f"{resolve_output_folder(spark, out_dir)}/segments.parquet"
    )
    return assignments.join(F.broadcast(saved_profiles), "segment").select(
        *assignments.columns, "top_tracks"
    )

"""Diagnostic jobs for saved models: integrity checks, cold starts, popularity bias and staleness."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions.vectors import squared_norm
from tunefold.model import Factors
from tunefold.operators.encoding import index_plays
from tunefold.operators.joins import lookup_join
from tunefold.operators.least_squares import compute_gram_matrices
from tunefold.operators.metrics import (
    aggregate_with_empty_groups,
    compute_user_metrics,
    compute_mse,
    mean_metric_aggregates,
)
from tunefold.operators.popularity import count_track_listeners
from tunefold.operators.ratings import has_keys, build_indexed_pairs, model_rating_expr
from tunefold.operators.scoring import score_pairs
from tunefold.operators.top_k import recommend_top_k, add_rank_counts
from tunefold.plans.inputs import (
    DEFAULT_MODEL_SPEC,
    EVALUATION_K,
    load_dictionaries_for_users,
    load_held_out_labels,
    load_held_out_users,
    model_specs,
    rename_precision_column,
    load_data_and_model,
    load_data_and_models,
    load_plays_by_split,
    load_training_pairs,
)
from tunefold.runtime import create_small_df, union_all
from tunefold.sources.dataset import HELD_OUT_SPLITS, Dataset
from tunefold.sources.scratch import stored

__all__ = [
    "audit_saved_models",
    "cold_start_report",
    "compare_models_paired",
    "model_list_agreement",
    "metrics_by_user_activity",
    "recommendation_coverage",
    "expected_percentile_rank",
    "mean_squared_error",
    "saved_model_loss",
]

# Average precision differences within this tolerance are rounding error and count as ties.
_TIE_TOLERANCE = 1e-12


def audit_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the model registry, factor tables and dictionaries are consistent.

    A model paired with the wrong dictionary still produces scores, but they are meaningless. For
    each side of each model found in any table, count all vectors, vectors whose id has no key,
    vectors whose length differs from the registered rank, and dictionary keys that have no vector.
    """
    data = Dataset(spark, data_dir)
    registry = create_small_df(
        spark,
        [(spec.name, spec.rank) for spec in data.model_specs],
        "model_name string, rank int",
    )

    def audit_side(side: str, vectors: DataFrame, dictionary: DataFrame) -> DataFrame:
        key_column, id_column = dictionary.columns
        lengths = vectors.select(
            "model_name", id_column, F.size("features").alias("length")
        )
        joined = lengths.join(dictionary, id_column, "left").join(
            F.broadcast(registry), "model_name", "left"
        )
        return (
            union_all([joined, registry])
            .groupBy("model_name", F.lit(side).alias("side"))
            .agg(
                (F.count("rank") > 0).alias("registered"),
                F.count(id_column).alias("n_vectors"),
                (F.count(id_column) - F.count(key_column)).alias("vectors_without_key"),
                F.count_if(F.col("length") != F.col("rank")).alias("misshapen_vectors"),
                (dictionary.count() - F.count(key_column)).alias("keys_without_vector"),
            )
        )

    return audit_side("user", data.user_factors, data.user_index).union(
        audit_side("track", data.track_factors, data.track_index)
    )


def cold_start_report(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Count, for each model and held-out split, the pairs and users that scoring would silently drop.

    Each user and track is tagged with the set of models that have a vector for it. There are few
    distinct sets, so pairs are pre-aggregated by model set before being exploded per model.
    """
    data, factors = load_data_and_models(spark, data_dir, models_dir)
    model_set = F.sort_array(F.collect_list("model_name"))
    users = data.user_index.join(
        factors.users.groupBy("u_id").agg(model_set.alias("user_models")), "u_id"
    )
    tracks = factors.tracks.groupBy("t_id").agg(model_set.alias("track_models"))

    pairs = (
        load_plays_by_split(data, HELD_OUT_SPLITS)
        .filter(has_keys())
        .drop("count")
        .distinct()
    )
    pairs = lookup_join(
        lookup_join(pairs, data.track_index, "track_id", "left"), tracks, "t_id", "left"
    )
    counts_by_user = pairs.groupingSets(
        [["split_name", "user_id", "track_models"], ["split_name", "user_id"]],
        "split_name",
        "user_id",
        "track_models",
    ).agg(
        F.grouping("track_models").alias("users"),
        (F.count("*") * (1 - F.grouping("track_models"))).alias("pairs"),
    )
    counts_by_model_set = (
        counts_by_user.join(users, "user_id", "left")
        .groupBy("split_name", "user_models", "track_models")
        .agg(F.sum("pairs").alias("pairs"), F.sum("users").alias("users"))
    )
    split_placeholders = create_small_df(
        spark, [(split,) for split in HELD_OUT_SPLITS], "split_name string"
    )
    model_names = F.lit(list(factors.names)).cast("array<string>")
    is_warm_user, is_warm_track = (
        F.coalesce(F.array_contains(models_column, F.col("model_name")), F.lit(False))
        for models_column in ("user_models", "track_models")
    )
    return (
        union_all([counts_by_model_set, split_placeholders])
        .withColumn("model_name", F.explode(model_names))
        .groupBy("model_name", "split_name")
        .agg(
            _sum_or_zero(F.col("pairs")).alias("n_pairs"),
            _sum_or_zero(F.when(is_warm_user & is_warm_track, F.col("pairs"))).alias(
                "scored_pairs"
            ),
            _sum_or_zero(F.when(~is_warm_user & is_warm_track, F.col("pairs"))).alias(
                "cold_user_pairs"
            ),
            _sum_or_zero(F.when(is_warm_user & ~is_warm_track, F.col("pairs"))).alias(
                "cold_track_pairs"
            ),
            _sum_or_zero(F.when(~is_warm_user & ~is_warm_track, F.col("pairs"))).alias(
                "cold_both_pairs"
            ),
            _sum_or_zero(F.when(~is_warm_user, F.col("users"))).alias("cold_users"),
        )
    )


def compare_models_paired(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str = DEFAULT_MODEL_SPEC.name,
    k: int = EVALUATION_K,
    models_dir: str | None = None,
) -> DataFrame:
    """Compare each model's per-user average precision with ``baseline`` on validation users both can score.

    Unpaired means are misleading when models cover different users, as with a filtered model.
    """
    challenger_names = [
        spec.name
        for spec in model_specs(Dataset(spark, data_dir), models_dir)
        if spec.name != baseline
    ]
    data, factors = load_data_and_models(
        spark, data_dir, models_dir, [baseline, *challenger_names]
    )
    ap_by_user = _collect_model_map(
        compute_user_metrics(factors, load_held_out_labels(data, "validation"), k),
        "average_precision",
    )
    paired_ap = ap_by_user.select(
        F.explode("by_model").alias("model_name", "own"),
        F.col("by_model")[baseline].alias("other"),
    )
    gain = F.col("own") - F.col("other")
    return aggregate_with_empty_groups(
        paired_ap.filter(F.col("model_name") != baseline),
        "model_name",
        challenger_names,
        F.count(gain).alias("n_users"),
        F.count_if(gain > _TIE_TOLERANCE).alias("wins"),
        F.count_if(gain < -_TIE_TOLERANCE).alias("losses"),
        F.avg(gain).alias("mean_gain"),
        F.when(F.count(gain) > 1, F.stddev_samp(gain) / F.sqrt(F.count(gain))).alias(
            "std_error"
        ),
    )


def model_list_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute the mean Jaccard similarity of validation users' top-k lists for each pair of models."""
    data, factors = load_data_and_models(spark, data_dir, models_dir)
    model_pairs = list(combinations(factors.names, 2))
    pair_schema = "model_a string, model_b string"
    name_arrays = [
        F.lit([pair[i] for pair in model_pairs]).cast("array<string>") for i in (0, 1)
    ]
    top_k_by_user = _collect_model_map(
        recommend_top_k(factors, load_held_out_users(data, "validation"), k), "items"
    )
    paired_top_k = top_k_by_user.select(
        "by_model", F.inline(F.arrays_zip(*name_arrays)).alias("model_a", "model_b")
    )
    items_a, items_b = (
        F.col("by_model")[F.col(column)] for column in ("model_a", "model_b")
    )
    overlaps = paired_top_k.select(
        "model_a",
        "model_b",
        F.array_size(F.array_intersect(items_a, items_b)).alias("on_both"),
        (F.array_size(items_a) + F.array_size(items_b)).alias("entries"),
    )
    jaccard = F.col("on_both") / (F.col("entries") - F.col("on_both"))
    return (
        union_all([overlaps, create_small_df(spark, model_pairs, pair_schema)])
        .groupBy("model_a", "model_b")
        .agg(F.count("on_both").alias("n_users"), F.avg(jaccard).alias("mean_jaccard"))
    )


def metrics_by_user_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute a model's validation metrics by user activity, in power-of-two buckets of distinct training tracks."""
    data, factors = load_data_and_model(spark, data_dir, models_dir, model)
    labels = load_held_out_labels(data, "validation")
    plays = index_plays(data.plays("train"), load_dictionaries_for_users(data, labels))
    history_lengths = plays.groupBy("u_id").agg(
        F.count_distinct("t_id").alias("history")
    )
    bucket_lower_bound = F.expr("shiftleft(1L, length(bin(history)) - 1)")
    user_metrics = compute_user_metrics(factors, labels, k).join(
        history_lengths, "u_id", "left"
    )
    buckets = user_metrics.groupBy(
        F.coalesce(bucket_lower_bound, F.lit(0)).alias("history_from")
    )
    return rename_precision_column(buckets.agg(*mean_metric_aggregates()), k)


def recommendation_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = EVALUATION_K,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute the track coverage and mean popularity of each model's recommendations for validation users."""
    data, factors = load_data_and_models(spark, data_dir, models_dir)
    top_k = recommend_top_k(factors, load_held_out_users(data, "validation"), k)
    recommendations = top_k.select(
        "model_name", "u_id", F.explode("items").alias("t_id")
    )
    tracks = union_all([recommendations, factors.tracks.select("model_name", "t_id")])
    recommendation_counts = tracks.groupBy("model_name", "t_id").agg(
        F.count("u_id").alias("entries")
    )
    n_recommended_tracks = F.count_if(F.col("entries") > 0)
    n_entries = _sum_or_zero(F.col("entries"))
    return aggregate_with_empty_groups(
        recommendation_counts.join(
            count_track_listeners(load_training_pairs(data)), "t_id", "left"
        ),
        "model_name",
        factors.names,
        n_entries.alias("n_entries"),
        n_recommended_tracks.alias("listed_tracks"),
        F.try_divide(n_recommended_tracks, F.count("t_id")).alias("coverage"),
        F.try_divide(
            _sum_or_zero(F.col("entries") * F.col("listeners").cast("double")),
            n_entries,
        ).alias("mean_listeners"),
    )


def expected_percentile_rank(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Compute each model's mean percentile rank of validation plays among all its tracks (0 is best, 0.5 is random)."""
    data, factors = load_data_and_models(spark, data_dir, models_dir)
    pairs = stored(build_indexed_pairs(data.plays("validation"), data.dictionaries))
    scored = score_pairs(factors, pairs, with_vectors=True).drop("track_features")
    ranked = add_rank_counts(
        scored.withColumnRenamed("user_features", "features"), factors.tracks
    )
    percentile = (F.col("n_above") + F.col("n_equal") / 2) / F.col("n_candidates")
    weight = F.col("count").cast("double")
    return aggregate_with_empty_groups(
        ranked,
        "model_name",
        factors.names,
        F.count(percentile).alias("n_pairs"),
        F.avg(percentile).alias("mean_percentile"),
        (F.sum(percentile * weight) / F.sum(weight)).alias("weighted_percentile"),
    )


def mean_squared_error(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Compute each model's mean squared error between summed training counts and predictions."""
    data, factors = load_data_and_models(spark, data_dir, models_dir)
    return compute_mse(score_pairs(factors, load_training_pairs(data)), factors.names)


def saved_model_loss(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Evaluate each model's training objective on the current plays, over its full user-track matrix.

    The sum of squared scores over all pairs equals the inner product of the user and track Gram
    matrices. Subtracting the observed pairs' share gives the unobserved loss without enumerating
    the unobserved pairs.
    """
    data, factors = load_data_and_models(spark, data_dir, models_dir)
    specs = create_small_df(
        spark,
        [
            (spec.name, spec.family, spec.min_count, spec.reg, spec.alpha)
            for spec in model_specs(data, models_dir)
        ],
        "model_name string, family string, min_count bigint, reg double, alpha double",
    )
    factors_with_norms = Factors(
        factors.names,
        factors.users.withColumn("user_norm", squared_norm("features")),
        factors.tracks.withColumn("track_norm", squared_norm("features")),
    )
    rating = model_rating_expr(F.col("family"), F.col("min_count"), F.col("count"))
    score = F.col("prediction")
    scored = score_pairs(factors_with_norms, load_training_pairs(data)).join(
        F.broadcast(specs), "model_name"
    )
    observed_terms = scored.filter(rating.isNotNull()).select(
        "model_name",
        ((1 + F.col("alpha") * rating) * (1 - score) * (1 - score)).alias("miss"),
        (-score * score).alias("square"),
        (F.col("reg") * (F.col("user_norm") + F.col("track_norm"))).alias("penalty"),
    )
    gram_cells = compute_gram_matrices(
        factors.stacked(), ["model_name", "side"]
    ).groupBy("model_name", "cell")
    gram_products = gram_cells.agg(
        F.when(F.count("*") == 2, F.product("value")).alias("square")
    ).drop("cell")
    return aggregate_with_empty_groups(
        union_all([observed_terms, gram_products]),
        "model_name",
        factors.names,
        F.count("miss").alias("n_pairs"),
        _sum_or_zero(F.col("miss")).alias("observed_loss"),
        F.greatest(F.sum("square"), F.lit(0.0)).alias("unobserved_loss"),
        _sum_or_zero(F.col("penalty")).alias("penalty"),
    )


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _collect_model_map(df: DataFrame, value: str) -> DataFrame:
    """Return one row per user with a ``by_model`` map from model name to the ``value`` column."""
    return df.groupBy("u_id").agg(
        F.map_from_entries(F.collect_list(F.struct("model_name", value))).alias(
            "by_model"
        )
    )

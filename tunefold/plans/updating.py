"""Model update jobs: fold-in, warm-start training and full retraining.

Jobs that extend an existing model reuse its alpha, reg and count weighting.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.model import DEFAULT_SEED, Factors, ModelSpec
from tunefold.operators.alternation import ALSSolver
from tunefold.operators.joins import lookup_join
from tunefold.operators.least_squares import fold_in, fold_in_by_join
from tunefold.operators.matrix import RatingMatrix
from tunefold.operators.metrics import aggregate_with_empty_groups, evaluate_models
from tunefold.operators.ratings import (
    deduplicate_events,
    build_indexed_pairs,
    build_model_ratings,
    filter_valid_plays,
    sum_counts,
)
from tunefold.plans.inputs import (
    DEFAULT_MODEL_SPEC,
    EVALUATION_K,
    load_held_out_labels,
    resolve_model_spec,
    load_data_and_model,
    load_data_and_vectors,
    load_training_pairs,
)
from tunefold.plans.training import train_missing
from tunefold.runtime import cached, run_concurrently, create_small_df
from tunefold.sources.models import ModelStore
from tunefold.sources.scratch import (
    checkpoint,
    resolve_output_folder,
    prepare_resumable_folder,
    stored,
)
from tunefold.sources.versioned import ChangeSet, VersionedTables

__all__ = [
    "fold_in_new_users",
    "fold_in_new_tracks",
    "warm_start_model",
    "train_until_converged",
    "retrain_and_promote",
]


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute vectors for training users missing from a model, using their plays of tracks in the model."""
    data, factors = load_data_and_model(spark, data_dir, models_dir, model)
    spec = resolve_model_spec(data, models_dir, model)
    known_users = data.user_index.join(factors.users, "u_id", "left_semi")
    plays = lookup_join(
        filter_valid_plays(data.plays("train")), known_users, "user_id", "left_anti"
    )
    ratings = build_model_ratings(
        sum_counts(
            lookup_join(plays, data.track_index, "track_id"), ["user_id", "t_id"]
        ),
        spec,
    )
    vectors = fold_in(ratings, factors.tracks, spec, owner="user_id", partner="t_id")
    return vectors.select("user_id", F.col("n_pairs").alias("n_tracks"), "features")


def fold_in_new_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compute vectors for played tracks missing from a model, using plays by users in the model."""
    data, factors = load_data_and_model(spark, data_dir, models_dir, model)
    spec = resolve_model_spec(data, models_dir, model)
    known_tracks = data.track_index.join(factors.tracks, "t_id", "left_semi")
    plays = lookup_join(
        filter_valid_plays(data.plays("train")), known_tracks, "track_id", "left_anti"
    )
    ratings = build_model_ratings(
        sum_counts(
            lookup_join(plays, data.user_index, "user_id"), ["track_id", "u_id"]
        ),
        spec,
    )
    vectors = fold_in_by_join(
        stored(ratings), factors.users, spec, owner="track_id", partner="u_id"
    )
    return vectors.select("track_id", F.col("n_pairs").alias("n_users"), "features")


def warm_start_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    iterations: int = DEFAULT_MODEL_SPEC.iterations,
    model: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Warm-start training from a model's user vectors (zeros for new users) and save it as a new model.

    Training is deterministic, and the new vectors remain comparable with the original ones.
    """
    data, saved_users = load_data_and_vectors(
        spark, data_dir, models_dir, model, "user"
    )
    spec = replace(
        _with_inferred_rank(saved_users, resolve_model_spec(data, models_dir, model)),
        iterations=iterations,
    )
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    store.require_absent(spec.name)
    with cached(
        build_model_ratings(load_training_pairs(data), spec)
    ) as ratings, RatingMatrix(ratings) as matrix:
        solver = ALSSolver(matrix, spec)
        store.save(
            spec,
            solver.run(solver.start_from(saved_users)),
            data.dictionary_dir,
            warm_start=True,
        )
    return store.load(spec.name).stacked().drop("model_name")


def train_until_converged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_gain: float = 0.01,
    max_iterations: int = 30,
    model: str = "als_0_40_5",
    models_dir: str | None = None,
) -> DataFrame:
    """Continue training a model until the relative loss improvement is at most ``min_gain``, then save it.

    Returns the loss after each iteration. Each iteration commits its track vectors, from which the
    user vectors can be recomputed, so a rerun with the same ``out_dir`` resumes from the last commit.
    """
    data, saved_users = load_data_and_vectors(
        spark, data_dir, models_dir, model, "user"
    )
    spec = _with_inferred_rank(saved_users, resolve_model_spec(data, models_dir, model))
    folder = prepare_resumable_folder(
        spark, out_dir, data_dir, model=model, models_dir=models_dir, min_gain=min_gain
    )
    progress = VersionedTables(spark, f"{folder}/progress")
    store = ModelStore(spark, folder)
    losses = list(progress.notes.get("losses", []))

    def has_converged(iteration: int) -> bool:
        return (
            iteration > 1
            and losses[iteration - 1] >= (1 - min_gain) * losses[iteration - 2]
        )

    with cached(
        build_model_ratings(load_training_pairs(data), spec)
    ) as ratings, RatingMatrix(ratings) as matrix:
        solver = ALSSolver(matrix, spec)
        users = (
            solver.fit_users(progress.read("tracks"))
            if losses
            else solver.start_from(saved_users)
        )
        while len(losses) < max_iterations and not has_converged(len(losses)):
            tracks = checkpoint(solver.fit_tracks(users))
            users = solver.fit_users(tracks)
            losses.append(users.agg(F.sum("loss")).first()[0] or 0.0)
            progress.commit(
                ChangeSet(replace={"tracks": tracks}, notes={"losses": losses})
            )
        final_spec = replace(
            spec, iterations=len(losses), name=f"{spec.name}_after_{len(losses)}"
        )
        if not store.holds(final_spec, data.dictionary_dir):
            factors = Factors.of(final_spec.name, users, progress.read("tracks"))
            store.save(final_spec, factors, data.dictionary_dir, warm_start=True)
    history = [
        (iteration, loss, has_converged(iteration))
        for iteration, loss in enumerate(losses, 1)
    ]
    return create_small_df(
        spark, history, "round_number int, loss double, converged boolean"
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reg: float = DEFAULT_MODEL_SPEC.reg,
    alpha: float = DEFAULT_MODEL_SPEC.alpha,
    rank: int = DEFAULT_MODEL_SPEC.rank,
    seed: int = DEFAULT_SEED,
    k: int = EVALUATION_K,
    models_dir: str | None = None,
) -> DataFrame:
    """Train a candidate on the plays and the feed; promote it only if it beats the incumbent on validation.

    Both models are evaluated on the users they have in common. The candidate, a copy of the incumbent
    and finally the promotion decision are written to ``out_dir``. A rerun on that folder only resumes
    unfinished work; for the next retraining, pass it as ``models_dir`` and use a new ``out_dir``.
    """
    data, serving = load_data_and_model(spark, data_dir, models_dir, None)
    store = ModelStore(
        spark, prepare_resumable_folder(spark, out_dir, data_dir, models_dir=models_dir)
    )
    candidate = ModelSpec(reg, alpha, rank, seed=seed, name="candidate")
    incumbent = replace(
        _with_inferred_rank(serving.tracks, resolve_model_spec(data, models_dir, None)),
        name="incumbent",
    )

    def save_incumbent() -> None:
        if not store.holds(incumbent, data.dictionary_dir):
            store.save(
                incumbent,
                Factors.of(incumbent.name, serving.users, serving.tracks),
                data.dictionary_dir,
            )

    plays = data.plays("train").unionByName(
        deduplicate_events(data.feed()).drop("event_id")
    )
    with cached(build_indexed_pairs(plays, data.dictionaries)) as pairs:
        run_concurrently(
            spark,
            [
                partial(train_missing, store, pairs, [candidate], data.dictionary_dir),
                save_incumbent,
            ],
        )

    comparison = _compare_on_common_users(
        store.load(candidate.name, incumbent.name),
        load_held_out_labels(data, "validation"),
        k,
    )
    rows = comparison.collect()
    mean_ap = {row.role: row.mean_ap or 0 for row in rows}
    best_model = (
        candidate.name
        if mean_ap[candidate.name] > mean_ap[incumbent.name]
        else incumbent.name
    )
    store.put_in_service(best_model)
    return create_small_df(spark, rows, comparison.schema).withColumn(
        "in_service", F.col("role") == best_model
    )


def _compare_on_common_users(factors: Factors, labels: DataFrame, k: int) -> DataFrame:
    """Return each model's vector counts and its ``mean_ap`` on the users common to all models."""
    held_out_users = factors.users.join(labels, "u_id", "left_semi")
    common_users = (
        held_out_users.groupBy("u_id")
        .count()
        .filter(F.col("count") == len(factors.names))
    )
    scores = evaluate_models(
        factors, labels.join(common_users, "u_id", "left_semi"), k
    ).drop("precision")
    count_exprs = [
        F.count_if(F.col("side") == side).alias(f"{side}_vectors")
        for side in ("user", "track")
    ]
    vector_counts = aggregate_with_empty_groups(
        factors.stacked(), "model_name", factors.names, *count_exprs
    )
    return vector_counts.join(scores, "model_name").withColumnRenamed(
        "model_name", "role"
    )


def _with_inferred_rank(vectors: DataFrame, spec: ModelSpec) -> ModelSpec:
    """Return the spec with its rank set to the actual vector length, or unchanged if there are no vectors."""
    first_row = vectors.select(F.size("features")).first()
    return replace(spec, rank=first_row[0]) if first_row else spec

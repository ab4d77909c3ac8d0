"""Streaming jobs that update the model from the feed."""

from bisect import bisect_right
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.functions.times import utc_date
from tunefold.model import DEFAULT_SEED, Factors, ModelSpec
from tunefold.operators.encoding import encode_ids
from tunefold.operators.joins import is_broadcastable, lookup_join
from tunefold.operators.least_squares import fold_in
from tunefold.operators.ratings import (
    ID_COLUMNS,
    KEY_COLUMNS,
    has_keys,
    build_model_ratings,
    filter_valid_plays,
    project_ratings,
    sum_counts_by_user,
)
from tunefold.operators.scoring import score_pairs
from tunefold.operators.training import fit_trial
from tunefold.plans.inputs import (
    DEFAULT_MODEL_SPEC,
    resolve_model_spec,
    load_data_and_model,
    load_data_and_vectors,
    load_training_pairs,
)
from tunefold.runtime import cached, run_concurrently, eagerly_cached, union_all
from tunefold.sources.models import ModelStore
from tunefold.sources.parquet import write_table
from tunefold.sources.scratch import run_stage_if_needed, prepare_resumable_folder
from tunefold.sources.versioned import ChangeSet, VersionedTables
from tunefold.streaming.feed import (
    FILES_PER_BATCH,
    CommitFn,
    deduplicate_event_stream,
    read_feed,
    process_available_batches,
)
from tunefold.streaming.histories import stream_updated_histories

__all__ = ["stream_refresh_user_vectors", "stream_retrain_and_serve"]

# Retraining intervals are aligned to this Monday.
_INTERVAL_EPOCH = date(1970, 1, 5)


def stream_refresh_user_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str | None = None,
    models_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Refit the vectors of users with new plays, keeping the model's track vectors fixed.

    Each vector reflects the user's full play history. Per-user counts are kept in the state store,
    which is seeded once with the training plays, so a batch processes only its own users and the
    few who share a state bucket with them.
    """
    data, track_vectors = load_data_and_vectors(
        spark, data_dir, models_dir, model, "track"
    )
    spec = resolve_model_spec(data, models_dir, model)
    folder = prepare_resumable_folder(
        spark, out_dir, data_dir, model=spec.name, models_dir=models_dir
    )
    tables = VersionedTables(spark, folder, keys={"user_vectors": ["user_id"]})
    model_tracks = data.track_index.join(track_vectors, "t_id", "left_semi")

    def save_training_counts(path: str) -> None:
        plays = lookup_join(
            filter_valid_plays(data.plays("train")), model_tracks, "track_id"
        )
        write_table(sum_counts_by_user(plays, ["user_id", "t_id"]), path)

    def refresh_vectors(histories: DataFrame, commit: CommitFn) -> None:
        ratings = build_model_ratings(histories, spec)
        vectors = fold_in(
            ratings,
            track_vectors,
            spec,
            owner="user_id",
            partner="t_id",
            n_pairs=histories.count(),
        )
        refreshed = vectors.select(
            "user_id", F.col("n_pairs").alias("n_tracks"), "features"
        )
        commit(ChangeSet(upsert={"user_vectors": refreshed}))

    events = deduplicate_event_stream(
        read_feed(data, files_per_batch)
        .select("event_id", *KEY_COLUMNS)
        .filter(has_keys())
    )
    plays = events.join(
        F.broadcast(model_tracks) if is_broadcastable(model_tracks) else model_tracks,
        "track_id",
    )
    initial_counts_path = run_stage_if_needed(
        spark, folder, "training_counts", save_training_counts
    )
    process_available_batches(
        stream_updated_histories(plays, initial_counts_path), tables, refresh_vectors
    )
    return tables.read("user_vectors")


def stream_retrain_and_serve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    interval_days: int = 7,
    reg: float = DEFAULT_MODEL_SPEC.reg,
    alpha: float = DEFAULT_MODEL_SPEC.alpha,
    rank: int = DEFAULT_MODEL_SPEC.rank,
    seed: int = DEFAULT_SEED,
    model: str | None = None,
    models_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score every play with the deployed model, and retrain at the start of each new interval.

    Serving starts with the saved model. At the start of each later ``received_at`` interval, a model
    is fitted on the training plays and all previously received plays, then saved and deployed.
    No play is scored by a model that was trained on it. ``score`` is null for a cold start. A batch
    that spans several intervals trains a model for each, so batch size affects neither models nor scores.
    Every deployment is recorded in the model folder as soon as its batch is committed.
    """
    data, initial_model = load_data_and_model(spark, data_dir, models_dir, model)
    hyperparams = {"reg": reg, "alpha": alpha, "rank": rank, "seed": seed}
    folder = prepare_resumable_folder(
        spark,
        out_dir,
        data_dir,
        model=model,
        models_dir=models_dir,
        interval_days=interval_days,
        **hyperparams,
    )
    tables = VersionedTables(spark, folder)
    store = ModelStore(spark, f"{folder}/models")
    dictionaries = data.dictionaries

    def retrain(plays: DataFrame, start: date) -> None:
        spec = ModelSpec(**hyperparams, name=_retrained_model_name(start))
        if store.holds(spec, data.dictionary_dir):
            return
        live_plays = union_all([plays, *tables.read_if_present("scored_plays")])
        prior_plays = (
            live_plays.filter(utc_date("received_at") < start)
            .select(*ID_COLUMNS, F.lit(1).alias("count"))
            .dropna()
        )
        with cached(
            project_ratings(
                sum_counts_by_user(tables.read("base").unionByName(prior_plays))
            )
        ) as ratings:
            factors, n_pairs = fit_trial(ratings, spec)
            store.save(spec, factors, data.dictionary_dir, n_pairs=n_pairs)

    def record_deployments() -> None:
        for start in _get_deployment_dates(tables)[1 + len(store.service_history()) :]:
            store.put_in_service(_retrained_model_name(start))

    def retrain_and_score(events: DataFrame, commit: CommitFn) -> None:
        interval_starts = sorted(
            row[0]
            for row in events.select(_interval_start(interval_days))
            .distinct()
            .collect()
        )
        deployment_dates = _get_deployment_dates(tables) or interval_starts[:1]
        retrain_dates = [
            start for start in interval_starts if start > deployment_dates[-1]
        ]
        with eagerly_cached(
            encode_ids(events, dictionaries, "null").select(
                "event_id", "received_at", *ID_COLUMNS
            )
        ) as plays:
            run_concurrently(
                spark, [partial(retrain, plays, start) for start in retrain_dates]
            )
            switchover_dates = _get_switchover_dates(
                interval_starts, deployment_dates + retrain_dates
            )
            models = Factors.together(
                [
                    initial_model,
                    store.load(*map(_retrained_model_name, switchover_dates)),
                ]
            )
            notes = {
                "terms": [
                    start.isoformat() for start in deployment_dates + retrain_dates
                ]
            }
            commit(
                ChangeSet(
                    append={
                        "scored_plays": _score_plays(plays, models, switchover_dates)
                    },
                    notes=notes,
                )
            )
        record_deployments()

    if not tables.has("base"):
        tables.commit(ChangeSet(replace={"base": load_training_pairs(data)}))
    record_deployments()
    process_available_batches(
        deduplicate_event_stream(read_feed(data, files_per_batch).drop("played_at")),
        tables,
        retrain_and_score,
    )
    return tables.read("scored_plays")


def _interval_start(interval_days: int) -> Column:
    day = utc_date("received_at")
    return F.date_sub(
        day, F.pmod(F.datediff(day, F.lit(_INTERVAL_EPOCH)), F.lit(interval_days))
    )


def _retrained_model_name(start: date) -> str:
    return f"retrained_{start.isoformat()}"


def _get_deployment_dates(tables: VersionedTables) -> list[date]:
    """Return the deployment date of each model so far, starting with the initial saved model."""
    return [date.fromisoformat(start) for start in tables.notes.get("terms", [])]


def _get_switchover_dates(interval_starts: list[date], terms: list[date]) -> list[date]:
    """Return the deployment dates, ascending, of the retrained models that serve any of the intervals."""
    active_indices = {bisect_right(terms, start) - 1 for start in interval_starts}
    return [terms[index] for index in sorted(active_indices) if index > 0]


def _score_plays(
    plays: DataFrame, models: Factors, switchover_dates: list[date]
) -> DataFrame:
    """Add ``model_name`` and ``score`` columns, using the model deployed when each play was received.

    The first model serves until the first switchover date.
    """
    model_cases = [
        F.when(utc_date("received_at") >= start, _retrained_model_name(start))
        for start in reversed(switchover_dates)
    ]
    served = plays.withColumn(
        "model_name", F.coalesce(*model_cases, F.lit(models.names[0]))
    )
    join_keys = ["model_name", *ID_COLUMNS]
    scores = score_pairs(models, served.select(*join_keys).distinct())
    return lookup_join(served, scores, join_keys, "left").select(
        *served.columns, F.col("prediction").alias("score")
    )

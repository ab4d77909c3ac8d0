"""Input loaders and defaults shared across jobs."""

from collections.abc import Sequence
from typing import Literal, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.errors import ModelNotFoundError, TunefoldError
from tunefold.model import Dictionaries, Factors, ModelSpec
from tunefold.operators.encoding import index_plays
from tunefold.operators.joins import is_broadcastable, estimate_size_and_skew
from tunefold.operators.metrics import distinct_users, build_label_sets
from tunefold.operators.ratings import (
    ID_COLUMNS,
    KEY_COLUMNS,
    has_keys,
    build_indexed_pairs,
    sum_counts_by_pair,
    sum_counts_by_user,
)
from tunefold.runtime import repartition_if_large, union_all
from tunefold.sources import files
from tunefold.sources.dataset import Dataset
from tunefold.sources.indexed import IndexFolder
from tunefold.sources.models import ModelStore
from tunefold.sources.scratch import stored

Model = TypeVar("Model", str, ModelSpec)

# Hyperparameters of the default serving model, and the top-k cutoff used for evaluation.
DEFAULT_MODEL_SPEC = ModelSpec(reg=0, alpha=40, rank=21)
EVALUATION_K = 500

# Number of recommendations served to each user.
SERVING_K = 10


def load_data_and_models(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    model_names: Sequence[str] | None = None,
) -> tuple[Dataset, Factors]:
    """Load the named models (default: all, in name order) and the dataset with their matching dictionaries."""
    if models_dir is None:
        data = Dataset(spark, data_dir)
        return data, data.models(
            [spec.name for spec in data.model_specs]
            if model_names is None
            else model_names
        )
    store = ModelStore(spark, models_dir)
    if model_names is None and not (model_names := store.names()):
        raise ModelNotFoundError(f"{models_dir} holds no finished model")
    return Dataset(spark, data_dir, store.dictionary_dir(model_names)), store.load(
        *model_names
    )


def load_data_and_model(
    spark: SparkSession, data_dir: str, models_dir: str | None, model_name: str | None
) -> tuple[Dataset, Factors]:
    """Call :func:`load_data_and_models` for a single model, defaulting to the serving model."""
    return load_data_and_models(
        spark,
        data_dir,
        models_dir,
        [model_name or _get_serving_model_name(spark, models_dir)],
    )


def load_data_and_vectors(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    model_name: str | None,
    side: Literal["user", "track"],
) -> tuple[Dataset, DataFrame]:
    """Like :func:`load_data_and_model`, but return the dataset with only the user or track vectors."""
    if models_dir is not None:
        data, factors = load_data_and_model(spark, data_dir, models_dir, model_name)
        return data, factors.users if side == "user" else factors.tracks
    data = Dataset(spark, data_dir)
    vectors = data.user_factors if side == "user" else data.track_factors
    return data, vectors.filter(
        F.col("model_name") == (model_name or DEFAULT_MODEL_SPEC.name)
    )


def resolve_model_spec(
    data: Dataset, models_dir: str | None, model_name: str | None
) -> ModelSpec:
    """Return the spec of the model that :func:`load_data_and_model` loads.

    Without ``models_dir``, the spec is parsed from the model name.
    """
    model_name = model_name or _get_serving_model_name(data.spark, models_dir)
    return (
        ModelSpec.from_name(model_name)
        if models_dir is None
        else ModelStore(data.spark, models_dir).spec(model_name)
    )


def model_specs(data: Dataset, models_dir: str | None) -> list[ModelSpec]:
    """Return the specs of all models that :func:`load_data_and_models` loads by default."""
    if models_dir is None:
        return data.model_specs
    store = ModelStore(data.spark, models_dir)
    return [store.spec(name) for name in store.names()]


def skip_models(skip: int, models: Sequence[Model]) -> Sequence[Model]:
    """Return all but the first ``skip`` models."""
    if skip < 0:
        raise ValueError("skip must not be negative")
    return models[skip:]


def load_plays_by_split(data: Dataset, splits: Sequence[str]) -> DataFrame:
    """Union the raw plays of the given splits, adding a ``split_name`` column."""
    return union_all(
        data.plays(split).withColumn("split_name", F.lit(split)) for split in splits
    )


def load_labels_by_split(data: Dataset, splits: Sequence[str]) -> DataFrame:
    """Aggregate each user's ``labels`` per ``split_name``, keeping task sizes bounded.

    If any user is a hot key, pairs are deduplicated first, limiting each user to one row per track in each split.
    """
    plays = load_plays_by_split(data, splits).filter(has_keys())
    indexed = index_plays(plays, data.dictionaries)
    n_rows, n_hot = estimate_size_and_skew(plays, "user_id")
    if n_hot:
        unit_count_plays = indexed.withColumn("count", F.lit(1))
        indexed = sum_counts_by_pair(
            unit_count_plays,
            n_rows,
            estimate_size_and_skew(plays, *KEY_COLUMNS)[1],
            ("split_name", *ID_COLUMNS),
        )
    return build_label_sets(repartition_if_large(indexed, n_rows, "u_id"), "split_name")


def load_indexed_split(data: Dataset, split: str) -> DataFrame:
    """Encode a split's keys as ids using the saved dictionaries, dropping unmatched rows."""
    return index_plays(data.plays(split), data.dictionaries)


def load_held_out_labels(
    data: Dataset, split: str, index_dir: str | None = None
) -> DataFrame:
    """Build each user's ``labels`` from a held-out split's raw or indexed rows, materialized once for all models."""
    if index_dir is None:
        return stored(build_label_sets(load_indexed_split(data, split)))
    index = IndexFolder(data.spark, index_dir)
    if index.dictionary_dir() != files.to_absolute_path(
        data.spark, data.dictionary_dir
    ):
        raise TunefoldError(
            f"{index_dir} has the ids of {index.dictionary_dir()}, the models of {data.dictionary_dir}"
        )
    return stored(build_label_sets(index.read(split)))


def load_held_out_users(data: Dataset, split: str) -> DataFrame:
    """Return the distinct ``u_id`` values in a held-out split."""
    return stored(distinct_users(load_indexed_split(data, split)))


def load_dictionaries_for_users(data: Dataset, users: DataFrame) -> Dictionaries:
    """Return the saved dictionaries filtered to the ``u_id`` values in ``users``, so encoding drops other users.

    The filtered user dictionary is materialized if its estimated size is too large to broadcast,
    since its actual size may be small enough.
    """
    filtered_index = data.user_index.join(users, "u_id", "left_semi")
    return Dictionaries(
        filtered_index if is_broadcastable(filtered_index) else stored(filtered_index),
        data.track_index,
    )


def load_training_pairs(data: Dataset, index_dir: str | None = None) -> DataFrame:
    """Load observed user-track pairs, with ids and summed counts, from the raw or indexed training split."""
    if index_dir is not None:
        return sum_counts_by_user(IndexFolder(data.spark, index_dir).read("train"))
    return build_indexed_pairs(data.plays("train"), data.dictionaries)


def load_played_tracks(data: Dataset) -> DataFrame:
    """Return the ``u_id`` and ``t_id`` of every training row with a positive count."""
    return (
        load_indexed_split(data, "train")
        .filter(F.col("count") > 0)
        .select("u_id", "t_id")
    )


def rename_precision_column(metrics: DataFrame, k: int) -> DataFrame:
    """Rename the ``precision`` column to ``precision_at_{k}``."""
    return metrics.withColumnRenamed("precision", f"precision_at_{k}")


def _get_serving_model_name(spark: SparkSession, models_dir: str | None) -> str:
    serving_model_name = (
        None if models_dir is None else ModelStore(spark, models_dir).in_service()
    )
    return serving_model_name or DEFAULT_MODEL_SPEC.name

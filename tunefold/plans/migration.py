"""Jobs that import and export dictionaries and models for standard MLlib applications."""

import json
import re
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tunefold.model import Dictionaries, Factors, ModelSpec
from tunefold.operators.joins import lookup_join
from tunefold.operators.numbering import add_row_numbers
from tunefold.plans.inputs import model_specs, load_data_and_models
from tunefold.runtime import run_concurrently, create_small_df, union_all
from tunefold.sources import files, mllib
from tunefold.sources.dictionaries import DICTIONARY_TABLES, save_missing_dictionaries
from tunefold.sources.models import ModelStore
from tunefold.sources.parquet import write_table_if_absent, write_partitions
from tunefold.sources.scratch import prepare_run_once_folder, stored

__all__ = ["import_mllib_models", "export_saved_models"]

_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_MODEL_FOLDER_RE = re.compile(
    rf"models/((?:filter_|log_)?als_{_NUMBER_PATTERN}_{_NUMBER_PATTERN}_([0-9]+))\.model"
)
_QUARANTINE_TABLE = "set_aside.parquet"
_VECTOR_KEYS = ["side", "id"]


def import_mllib_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert saved MLlib indexers and ALS models into a folder that other jobs can use as ``models_dir``.

    ``data_dir`` contains either the ``user_indexer``, ``track_indexer`` and ``models`` folders or
    the equivalent ``legacy_`` tables. MLlib does not save reg and alpha, so they are parsed from the
    model's folder name, ``[filter_|log_]als_REG_ALPHA_RANK.model``. Folders that are corrupt or do
    not match this pattern are recorded in ``set_aside.parquet`` with a rejection reason. Ids, keys
    and vectors are preserved. Return every dictionary entry and vector, read back from the output.
    """
    folder = prepare_run_once_folder(
        spark, out_dir, data_dir, [*DICTIONARY_TABLES, _QUARANTINE_TABLE]
    )
    has_legacy_tables = files.exists(spark, f"{data_dir}/legacy_folders.parquet")
    artifacts = (
        mllib.read_artifacts_from_tables
        if has_legacy_tables
        else mllib.read_artifacts_from_folders
    )(spark, data_dir)
    user_index = artifacts.labels["user"].toDF("user_id", "u_id")
    track_index = artifacts.labels["track"].toDF("track_id", "t_id")
    dictionary_entries = save_missing_dictionaries(
        Dictionaries(user_index, track_index), folder
    ).stacked()
    store = ModelStore(spark, folder)

    shape_aggregates = F.count_distinct("subfolder").alias("n_sides"), F.collect_set(
        F.size("features")
    ).alias("lengths")
    factor_shapes = {
        row.folder: row
        for row in artifacts.factors.groupBy("folder").agg(*shape_aggregates).collect()
    }
    candidate_folders = sorted(
        artifacts.metadata.keys() - mllib.INDEXER_FOLDERS.values()
    )
    rejection_reasons = {
        name: _get_rejection_reason(
            name, artifacts.metadata[name], factor_shapes.get(name)
        )
        for name in candidate_folders
    }
    specs = {
        name: ModelSpec.from_name(_MODEL_FOLDER_RE.fullmatch(name)[1])
        for name in candidate_folders
        if not rejection_reasons[name]
    }

    def import_model(folder_name: str, spec: ModelSpec) -> None:
        model_factors = artifacts.factors.filter(
            F.col("folder") == folder_name
        ).withColumns({"u_id": F.col("id"), "t_id": F.col("id")})
        side_factors = (
            model_factors.filter(F.col("subfolder") == subfolder)
            for subfolder in mllib.FACTOR_FOLDERS.values()
        )
        store.save(
            spec,
            Factors.of(spec.name, *side_factors),
            folder,
            imported_from=folder_name,
        )

    run_concurrently(
        spark,
        [
            partial(import_model, name, spec)
            for name, spec in specs.items()
            if not store.holds(spec, folder)
        ],
    )
    quarantine_rows = [
        (name, reason) for name, reason in rejection_reasons.items() if reason
    ]
    write_table_if_absent(
        create_small_df(spark, quarantine_rows, "folder string, reason string"),
        f"{folder}/{_QUARANTINE_TABLE}",
    )

    saved_specs = {name: store.spec(spec.name) for name, spec in specs.items()}
    model_metadata = create_small_df(
        spark,
        [
            (name, spec.name, spec.family, spec.reg, spec.alpha, spec.rank)
            for name, spec in saved_specs.items()
        ],
        "folder string, model_name string, family string, reg double, alpha double, model_rank int",
    )
    vectors = (
        store.load(*(spec.name for spec in specs.values()))
        .stacked()
        .join(F.broadcast(model_metadata), "model_name")
    )
    indexers = create_small_df(
        spark, mllib.INDEXER_FOLDERS.items(), "side string, folder string"
    )
    imported = union_all(
        [
            dictionary_entries.join(F.broadcast(indexers), "side"),
            lookup_join(vectors, dictionary_entries, ["side", "id"], "left"),
        ]
    )
    return imported.select(
        "folder", "side", "id", "member", *model_metadata.columns[1:], "features"
    )


def export_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    models_dir: str | None = None,
) -> DataFrame:
    """Export each model to a ``NAME.model`` folder that can be loaded with Spark's ``ALSModel.load``.

    That format uses 32-bit ids, so each dictionary is reindexed from 0 in id order and saved
    alongside the models as ``user_ids.parquet`` and ``track_ids.parquet``. Vectors whose id has no
    key are quarantined in ``set_aside.parquet``. Return the exported vectors, read back from the output.
    """
    data, factors = load_data_and_models(spark, data_dir, models_dir)
    specs = {
        f"{quote(spec.name, safe=' ')}.model": spec
        for spec in model_specs(data, models_dir)
    }
    id_tables = {side: f"{side}_ids.parquet" for side in mllib.FACTOR_FOLDERS}
    outputs = [*id_tables.values(), *specs, _QUARANTINE_TABLE]
    folder = prepare_run_once_folder(
        spark, out_dir, data_dir, outputs, models_dir=models_dir
    )

    def export_dictionary(side: str, dictionary: DataFrame) -> DataFrame:
        reindexed = add_row_numbers(
            dictionary, dictionary.columns[1:], "export_id", start=0
        )
        with_int_ids = reindexed.withColumn("export_id", F.col("export_id").cast("int"))
        saved = write_table_if_absent(with_int_ids, f"{folder}/{id_tables[side]}")
        return saved.toDF("member", "id", "export_id").withColumn("side", F.lit(side))

    dictionary_entries = export_dictionary("user", data.user_index).union(
        export_dictionary("track", data.track_index)
    )
    vectors = factors.stacked()
    ids = dictionary_entries.drop("member")
    has_unmatched = _write_missing_models(folder, specs, vectors, ids)
    write_table_if_absent(
        _find_unmatched_vectors(vectors if has_unmatched else vectors.limit(0), ids),
        f"{folder}/{_QUARANTINE_TABLE}",
    )

    ranks = {
        name: json.loads(mllib.read_metadata(spark, f"{folder}/{name}"))["rank"]
        for name in specs
    }
    model_metadata = create_small_df(
        spark,
        [
            (name, specs[name].name, ranks[name], *side_and_subfolder)
            for name in specs
            for side_and_subfolder in mllib.FACTOR_FOLDERS.items()
        ],
        "folder string, model_name string, model_rank int, side string, subfolder string",
    )
    exported = mllib.read_factors(spark, folder, list(specs)).join(
        F.broadcast(model_metadata), ["folder", "subfolder"]
    )
    exported_with_keys = lookup_join(
        exported.withColumn("export_id", F.col("id").cast("int")),
        dictionary_entries.drop("id"),
        ["side", "export_id"],
    )
    return exported_with_keys.select(
        "model_name", "side", "export_id", "member", "model_rank", "features"
    )


def _write_missing_models(
    folder: str, specs: dict[str, ModelSpec], vectors: DataFrame, ids: DataFrame
) -> bool:
    """Write any missing model folders and return whether any vector's id is absent from ``ids``.

    A single pass stages one partition per model and side, which is then published as the model's
    subfolder. Models are numbered from 1. Vectors without an export id are written to partition
    ``model=0`` as null placeholder rows.
    """
    spark = vectors.sparkSession
    staging_path = files.staging_path_for(f"{folder}/vectors")
    model_names = F.lit([spec.name for spec in specs.values()]).cast("array<string>")
    with_model_number = vectors.withColumn(
        "model", F.array_position(model_names, F.col("model_name"))
    )
    has_export_id = F.col("export_id").isNotNull()
    joined = lookup_join(with_model_number, ids, _VECTOR_KEYS, "left").filter(
        ~has_export_id | F.col("features").isNotNull()
    )
    export_rows = joined.select(
        F.when(has_export_id, F.col("model")).otherwise(0).alias("model"),
        "side",
        F.col("export_id").alias("id"),
        F.when(has_export_id, F.col("features")).cast("array<float>").alias("features"),
    )
    write_partitions(
        export_rows,
        staging_path,
        ["model", "side"],
        (len(specs) + 1) * len(mllib.FACTOR_FOLDERS),
    )

    def export_model(model_number: int, folder_name: str) -> None:
        def write_side(side: str, path: str) -> None:
            if files.exists(
                spark,
                partition_path := f"{staging_path}/model={model_number}/side={side}",
            ):
                files.publish(spark, partition_path, path)
            else:
                export_rows.select("id", "features").limit(0).write.parquet(path)

        mllib.write_model(
            spark, f"{folder}/{folder_name}", specs[folder_name].rank, write_side
        )

    missing_models = [
        (number, name)
        for number, name in enumerate(specs, 1)
        if not files.exists(spark, f"{folder}/{name}")
    ]
    run_concurrently(
        spark, [partial(export_model, number, name) for number, name in missing_models]
    )
    return files.exists(spark, f"{staging_path}/model=0")


def _find_unmatched_vectors(vectors: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the vectors whose id is absent from ``ids``.

    The unmatched ids are computed first so that, if there are few, the vectors are not shuffled.
    """
    unmatched_ids = stored(
        lookup_join(
            vectors.select(_VECTOR_KEYS), ids, _VECTOR_KEYS, "left_anti"
        ).distinct()
    )
    flagged = lookup_join(
        vectors,
        unmatched_ids.withColumn("is_unknown", F.lit(True)),
        _VECTOR_KEYS,
        "left",
    )
    return flagged.filter(F.col("is_unknown") | F.col("id").isNull()).drop("is_unknown")


def _get_rejection_reason(
    folder: str, metadata: str | None, factor_shape: Row | None
) -> str | None:
    """Return the reason a folder cannot be imported as a model, or ``None`` if it is valid."""
    if not (name_match := _MODEL_FOLDER_RE.fullmatch(folder)):
        return "name_without_parameters"
    try:
        rank = json.loads(metadata, parse_constant=int)["rank"]
    except (TypeError, ValueError, KeyError):
        return "unreadable_metadata"
    if isinstance(rank, bool) or rank != int(name_match[2]):
        return "rank_differs_from_name"
    if factor_shape is None or factor_shape.n_sides < len(mllib.FACTOR_FOLDERS):
        return "side_without_vectors"
    return None if factor_shape.lengths == [rank] else "vector_of_wrong_length"

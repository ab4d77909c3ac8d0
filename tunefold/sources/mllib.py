"""I/O for dictionaries and factor models in Spark MLlib's persistence formats."""

import json
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.runtime import create_small_df, union_all
from tunefold.sources import files
from tunefold.sources.dictionaries import read_string_indexer
from tunefold.sources.parquet import read_table

# Keyed by side: the saved indexer folder, and the factor subfolder within a saved model.
INDEXER_FOLDERS = {"user": "user_indexer", "track": "track_indexer"}
FACTOR_FOLDERS = {"user": "userFactors", "track": "itemFactors"}

_MODEL_CLASS = "org.apache.spark.ml.recommendation.ALSModel"
_LABEL_COLUMNS = {"folder": "string", "first_id": "bigint", "labels": "array<string>"}
_FACTOR_COLUMNS = {
    "folder": "string",
    "subfolder": "string",
    "id": "bigint",
    "features": "array<float>",
}


class MLlibArtifacts(NamedTuple):
    """Unvalidated artifacts saved by an MLlib deployment.

    ``metadata`` maps each folder to its JSON metadata, ``labels`` maps each side to a table of ``member``
    and ``id``, and ``factors`` has the columns ``folder``, ``subfolder``, ``id`` and ``features``.
    """

    metadata: dict[str, str | None]
    labels: dict[str, DataFrame]
    factors: DataFrame


def read_artifacts_from_folders(spark: SparkSession, root: str) -> MLlibArtifacts:
    """Read both indexers under ``root`` and every model folder under ``root/models``."""
    folders = [
        f"models/{name}" for name in files.list_subfolders(spark, f"{root}/models")
    ]
    metadata = {name: read_metadata(spark, f"{root}/{name}") for name in folders}
    labels = {
        side: read_string_indexer(spark, f"{root}/{name}", "member", "id")
        for side, name in INDEXER_FOLDERS.items()
    }
    return MLlibArtifacts(metadata, labels, read_factors(spark, root, folders))


def read_artifacts_from_tables(spark: SparkSession, data_dir: str) -> MLlibArtifacts:
    """Read MLlib artifacts from the ``legacy_folders``, ``legacy_labels`` and ``legacy_factors`` tables."""
    folders = read_table(
        spark,
        f"{data_dir}/legacy_folders.parquet",
        {"folder": "string", "metadata": "string"},
    )
    label_chunks = read_table(
        spark, f"{data_dir}/legacy_labels.parquet", _LABEL_COLUMNS
    )
    factors = read_table(spark, f"{data_dir}/legacy_factors.parquet", _FACTOR_COLUMNS)
    exploded_labels = label_chunks.select(
        "folder", "first_id", F.posexplode("labels").alias("place", "member")
    )
    labels = {
        side: exploded_labels.filter(F.col("folder") == name).select(
            "member", F.expr("first_id + place AS id")
        )
        for side, name in INDEXER_FOLDERS.items()
    }
    return MLlibArtifacts(dict(folders.collect()), labels, factors)


def read_metadata(spark: SparkSession, folder: str) -> str | None:
    """Return a saved folder's JSON metadata line, or ``None`` if it is missing."""
    line = (
        spark.read.text(f"{folder}/metadata").first()
        if files.exists(spark, f"{folder}/metadata")
        else None
    )
    return line.value if line else None


def read_factors(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Read the factors of the given model folders under ``root``, skipping missing subfolders."""
    factor_tables = (
        spark.read.schema("id int, features array<float>")
        .parquet(path)
        .select(F.lit(folder), F.lit(subfolder), "*")
        for folder in folders
        for subfolder in FACTOR_FOLDERS.values()
        if files.exists(spark, path := f"{root}/{folder}/{subfolder}")
    )
    empty_table = create_small_df(
        spark, [], ", ".join(map(" ".join, _FACTOR_COLUMNS.items()))
    )
    return union_all(
        [empty_table, *(table.toDF(*_FACTOR_COLUMNS) for table in factor_tables)]
    )


def write_model(
    spark: SparkSession, path: str, rank: int, write_factors: Callable[[str, str], None]
) -> None:
    """Atomically write a model folder that ``ALSModel.load`` can read.

    ``write_factors(side, path)`` must write that side's factors as Parquet with schema ``id int, features array<float>``.
    """
    staging_path = files.staging_path_for(path)
    metadata = {
        "class": _MODEL_CLASS,
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": files.unique_name("ALS"),
        "paramMap": {"userCol": "u_id", "itemCol": "t_id", "coldStartStrategy": "drop"},
        "defaultParamMap": {"blockSize": 4096, "predictionCol": "prediction"},
        "rank": rank,
    }
    create_small_df(spark, [(json.dumps(metadata),)], "value string").write.text(
        f"{staging_path}/metadata"
    )
    for side, subfolder in FACTOR_FOLDERS.items():
        write_factors(side, f"{staging_path}/{subfolder}")
    files.publish(spark, staging_path, path)

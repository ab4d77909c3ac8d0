"""Read and write the user and track id dictionaries, stored as two Parquet tables in one folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.model import Dictionaries
from tunefold.runtime import run_concurrently
from tunefold.sources import files
from tunefold.sources.parquet import write_table_if_absent, read_table, write_table

DICTIONARY_TABLES = ("user_index.parquet", "track_index.parquet")
USER_INDEX_COLUMNS = {"user_id": "string", "u_id": "bigint"}
TRACK_INDEX_COLUMNS = {"track_id": "string", "t_id": "bigint"}


def user_index_path(folder: str) -> str:
    """Return the path of the user dictionary in a folder."""
    return f"{folder}/{DICTIONARY_TABLES[0]}"


def track_index_path(folder: str) -> str:
    """Return the path of the track dictionary in a folder."""
    return f"{folder}/{DICTIONARY_TABLES[1]}"


def load_user_index(spark: SparkSession, folder: str) -> DataFrame:
    """Load the user dictionary from a folder."""
    return read_table(spark, user_index_path(folder), USER_INDEX_COLUMNS)


def load_track_index(spark: SparkSession, folder: str) -> DataFrame:
    """Load the track dictionary from a folder."""
    return read_table(spark, track_index_path(folder), TRACK_INDEX_COLUMNS)


def save_dictionaries(dictionaries: Dictionaries, folder: str) -> Dictionaries:
    """Write both dictionaries and return them reloaded from storage. Fail if either already exists."""
    spark = dictionaries.users.sparkSession
    tables = {
        user_index_path(folder): dictionaries.users,
        track_index_path(folder): dictionaries.tracks,
    }
    files.require_absent(spark, *tables)
    return Dictionaries(
        *run_concurrently(
            spark, [partial(write_table, table, path) for path, table in tables.items()]
        )
    )


def save_missing_dictionaries(dictionaries: Dictionaries, folder: str) -> Dictionaries:
    """Like :func:`save_dictionaries`, but reuse any dictionary completed by an interrupted run of the same job."""
    tables = {
        user_index_path(folder): dictionaries.users,
        track_index_path(folder): dictionaries.tracks,
    }
    writes = [
        partial(write_table_if_absent, table, path) for path, table in tables.items()
    ]
    return Dictionaries(*run_concurrently(dictionaries.users.sparkSession, writes))


def read_string_indexer(
    spark: SparkSession, path: str, key_column: str, id_column: str
) -> DataFrame:
    """Read a saved single-column MLlib ``StringIndexerModel`` as a dictionary table, preserving its ids."""
    labels = spark.read.parquet(f"{path}/data").select(
        F.posexplode(F.col("labelsArray")[0])
    )
    return labels.select(
        F.col("col").alias(key_column), F.col("pos").cast("bigint").alias(id_column)
    )

"""Readers for the input tables in a data folder, each validated against its declared schema."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tunefold.model import Dictionaries, Factors, ModelSpec
from tunefold.sources.dictionaries import load_track_index, load_user_index
from tunefold.sources.parquet import enforce_schema, read_table

SPLITS = ("train", "validation", "test")
HELD_OUT_SPLITS = ("validation", "test")

PLAY_COLUMNS = {"user_id": "string", "track_id": "string", "count": "bigint"}
FEED_COLUMNS = {
    "event_id": "bigint",
    "user_id": "string",
    "track_id": "string",
    "played_at": "timestamp",
    "received_at": "timestamp",
}
MODEL_COLUMNS = {
    "model_name": "string",
    "family": "string",
    "reg": "double",
    "alpha": "double",
    "model_rank": "bigint",
}
USER_FACTOR_COLUMNS = {
    "u_id": "bigint",
    "model_name": "string",
    "features": "array<float>",
}
TRACK_FACTOR_COLUMNS = {
    "t_id": "bigint",
    "model_name": "string",
    "features": "array<float>",
}


def scan_interactions(
    spark: SparkSession, path: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Read raw plays. ``renames`` maps source column names to ``user_id``, ``track_id`` and ``count``."""
    plays = spark.read.parquet(path)
    return enforce_schema(
        plays.withColumnsRenamed(dict(renames)) if renames else plays,
        PLAY_COLUMNS,
        path,
    )


def scan_catalog(spark: SparkSession, path: str, *text_columns: str) -> DataFrame:
    """Read the catalog's ``track_id`` and the requested text columns. A track may have multiple rows."""
    return read_table(spark, path, dict.fromkeys(("track_id", *text_columns), "string"))


class Dataset:
    """A folder containing one ``NAME.parquet`` file or directory per table.

    Tables are loaded lazily, so only those a job uses need to exist. Dictionaries are read from
    ``dictionary_dir`` if provided.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dictionary_dir: str | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.dictionary_dir = str(dictionary_dir or self.folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def plays(self, split: str, override_path: str | None = None) -> DataFrame:
        """Read the raw play counts for a split, from ``override_path`` if provided."""
        return scan_interactions(
            self.spark, override_path or self.path(f"plays_{split}")
        )

    def feed(self) -> DataFrame:
        """Read the play events received so far, including duplicate deliveries."""
        return read_table(self.spark, self.path("play_feed"), FEED_COLUMNS)

    def catalog(self, *text_columns: str) -> DataFrame:
        """Read the track catalog."""
        return scan_catalog(self.spark, self.path("track_catalog"), *text_columns)

    @cached_property
    def user_index(self) -> DataFrame:
        """The saved user dictionary."""
        return load_user_index(self.spark, self.dictionary_dir)

    @cached_property
    def track_index(self) -> DataFrame:
        """The saved track dictionary."""
        return load_track_index(self.spark, self.dictionary_dir)

    @property
    def dictionaries(self) -> Dictionaries:
        """The saved user and track dictionaries."""
        return Dictionaries(self.user_index, self.track_index)

    @cached_property
    def model_specs(self) -> list[ModelSpec]:
        """The specs of the saved models, sorted by name. The registry has one row per model."""
        rows = read_table(
            self.spark, self.path("saved_models"), MODEL_COLUMNS
        ).collect()
        specs = [
            ModelSpec(
                row.reg, row.alpha, row.model_rank, row.family, name=row.model_name
            )
            for row in rows
        ]
        return sorted(specs, key=lambda spec: spec.name)

    @cached_property
    def user_factors(self) -> DataFrame:
        """The user vectors of all saved models."""
        return read_table(self.spark, self.path("user_factors"), USER_FACTOR_COLUMNS)

    @cached_property
    def track_factors(self) -> DataFrame:
        """The track vectors of all saved models."""
        return read_table(self.spark, self.path("track_factors"), TRACK_FACTOR_COLUMNS)

    def models(self, names: Sequence[str]) -> Factors:
        """Return the factors of the named saved models."""
        return Factors(tuple(names), self.user_factors, self.track_factors).only(names)

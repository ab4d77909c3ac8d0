"""Versioned Parquet tables with atomic commits, for jobs that may be interrupted at any time.

Each commit writes new Parquet folders, then a numbered manifest that lists the active folders.
Readers use the latest manifest, so they never see a partial commit, and an interrupted job can
simply retry. Nothing is overwritten or deleted. Only one writer is supported at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunefold.operators.joins import clustered, is_broadcastable
from tunefold.runtime import run_concurrently
from tunefold.sources import files

_WRITE_VERSION_COLUMN = "written_in_version"

# A keyed table with this many folders is compacted on its next upsert, to keep reads cheap.
MAX_UPSERT_PARTS = 32


@dataclass(frozen=True)
class ChangeSet:
    """Rows to write, by table name, and commit metadata. Upserts must have one row per key."""

    append: Mapping[str, DataFrame] = field(default_factory=dict)
    upsert: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def with_notes(self, **notes: object) -> ChangeSet:
        """Return a copy with ``notes`` merged into the commit metadata."""
        return ChangeSet(
            self.append, self.upsert, self.replace, {**self.notes, **notes}
        )


class VersionedTables:
    """Named tables that share a folder and are committed together atomically.

    ``keys`` maps each table that receives upserts to its key columns; readers can omit it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._keys = keys or {}
        self._head = files.read_latest_record(spark, self._log) or {
            "number": -1,
            "tables": {},
            "notes": {},
        }

    @property
    def notes(self) -> dict:
        """Metadata committed with the data, such as the ID of the last applied batch."""
        return self._head["notes"]

    def has(self, name: str) -> bool:
        """Return whether the table has ever been committed."""
        return name in self._head["tables"]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        table = self._head["tables"][name]
        if not table["keys"]:
            return self._scan(table, table["parts"])
        base_part, *upsert_parts = table["parts"]
        df = self._scan(table, [base_part])
        if upsert_parts:
            df = _apply_upserts(df, self._scan(table, upsert_parts), table["keys"])
        return df.drop(_WRITE_VERSION_COLUMN)

    def read_if_present(self, name: str) -> list[DataFrame]:
        """Return the snapshot in a list for use in a union, or ``[]`` if the table does not exist."""
        return [self.read(name)] if self.has(name) else []

    def commit(self, change: ChangeSet) -> None:
        """Commit a change set atomically. An upsert writes only its own rows unless compaction is due."""
        version = self._head["number"] + 1
        appends = dict(change.append)
        replacements = dict(change.replace)
        for name, df in change.upsert.items():
            keys = list(self._keys[name])
            if len(self._parts(name)) < MAX_UPSERT_PARTS:
                appends[name] = df
            else:
                replacements[name] = (
                    self.read(name).join(df, keys, "left_anti").unionByName(df)
                )
        writes = [
            partial(self._write, name, df, version, self._parts(name))
            for name, df in appends.items()
        ]
        writes += [
            partial(self._write, name, df, version, [])
            for name, df in replacements.items()
        ]
        manifest = {
            "number": version,
            "tables": {
                **self._head["tables"],
                **dict(run_concurrently(self.spark, writes)),
            },
            "notes": {**self.notes, **change.notes},
        }
        files.write_numbered(self.spark, self._log, version, manifest)
        self._head = manifest

    @property
    def _log(self) -> str:
        return f"{self.folder}/_versions"

    def _parts(self, name: str) -> list[str]:
        return self._head["tables"][name]["parts"] if self.has(name) else []

    def _write(
        self, name: str, df: DataFrame, number: int, existing_parts: list[str]
    ) -> tuple[str, dict]:
        keys = list(self._keys.get(name, ()))
        if keys:
            df = df.withColumn(_WRITE_VERSION_COLUMN, F.lit(number).cast("bigint"))
        part = f"{name}/{files.unique_name(f'v{number}')}"
        df.write.parquet(f"{self.folder}/{part}")
        return name, {
            "schema": df.schema.jsonValue(),
            "keys": keys,
            "parts": [*existing_parts, part],
        }

    def _scan(self, table: dict, parts: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table["schema"]))
        return reader.parquet(*(f"{self.folder}/{part}" for part in parts))


def _apply_upserts(base: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest row per key. Small updates use an anti join; large ones share a shuffle with the base."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(_WRITE_VERSION_COLUMN))
    if is_broadcastable(updates):
        latest = (
            updates.withColumn("age", F.row_number().over(latest_first))
            .filter("age = 1")
            .drop("age")
        )
        return base.join(updates, keys, "left_anti").unionByName(latest)
    # Match the anti join's semantics: base rows with a null key are never replaced.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    combined = base.withColumn("_unmatched", has_null_key).unionByName(
        updates.withColumn("_unmatched", F.lit(False))
    )
    merged = (
        clustered(combined, keys[0])
        .withColumn("age", F.rank().over(latest_first))
        .filter("age = 1 OR _unmatched")
    )
    return merged.select(*keys, *base.drop(*keys).columns)

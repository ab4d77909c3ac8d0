"""Model storage, with one folder per model.

::

    ROOT/als_0_40_21/model.json                 parameters; written last
    ROOT/als_0_40_21/vectors-ID/side=user/      Parquet
    ROOT/als_0_40_21/vectors-ID/side=track/     Parquet

A model is committed once its ``model.json`` exists. An interrupted save leaves an orphaned
``vectors-ID`` folder that is never loaded, so a retry needs no cleanup.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.errors import ModelNotFoundError, ResumeMismatchError, TunefoldError
from tunefold.model import Factors, ModelSpec
from tunefold.runtime import union_all
from tunefold.sources import files


class ModelStore:
    """Saves and loads models under a root folder, and tracks which one is the serving model."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def names(self) -> list[str]:
        """Return the sorted names of all committed models."""
        folder_names = map(unquote, files.list_subfolders(self.spark, self.root))
        return sorted(
            name
            for name in folder_names
            if files.exists(self.spark, self._record_path(name))
        )

    def holds(self, spec: ModelSpec, dictionary_dir: str) -> bool:
        """Return whether the model is committed. Raise if it was saved with different parameters or dictionaries."""
        record = files.read_json(self.spark, self._record_path(spec.name))
        if record is None:
            return False
        record["spec"] = asdict(ModelSpec(**record["spec"]))
        for key, expected in self._identity(spec, dictionary_dir).items():
            if record[key] != expected:
                raise ResumeMismatchError(
                    f"{self._folder(spec.name)} has the {key} {record[key]}, not {expected}"
                )
        return True

    def require_absent(self, *names: str) -> None:
        """Fail if any of the named models is already committed."""
        files.require_absent(self.spark, *map(self._record_path, names))

    def spec(self, name: str) -> ModelSpec:
        """Return the spec of a committed model."""
        return ModelSpec(**self.record(name)["spec"])

    def record(self, name: str) -> dict:
        """Return a model's metadata: its ``spec``, its ``dictionary_dir`` and any extra fields."""
        record = files.read_json(self.spark, self._record_path(name))
        if record is None:
            raise ModelNotFoundError(f"{self._folder(name)} holds no finished model")
        return record

    def dictionary_dir(self, names: Sequence[str]) -> str | None:
        """Return the dictionary folder shared by the named models. Raise if they use different ones."""
        folders = {self.record(name)["dictionary_dir"] for name in names}
        if len(folders) > 1:
            raise TunefoldError(
                f"the models in {self.root} use different dictionaries: {sorted(folders)}"
            )
        return next(iter(folders), None)

    def save(
        self,
        spec: ModelSpec,
        factors: Factors,
        dictionary_dir: str,
        **extra_metadata: object,
    ) -> None:
        """Save the model named by ``spec`` from ``factors``. Fail if it is already committed."""
        self.require_absent(spec.name)
        vectors_name = files.unique_name("vectors")
        vectors = factors.only([spec.name]).stacked()
        vectors.write.parquet(
            f"{self._folder(spec.name)}/{vectors_name}", partitionBy="side"
        )
        layout = {
            "vectors": vectors_name,
            "features_type": dict(vectors.dtypes)["features"],
        }
        record = extra_metadata | self._identity(spec, dictionary_dir) | layout
        files.write_json(self.spark, self._record_path(spec.name), record)

    def load(self, *names: str) -> Factors:
        """Load the named models. Reading a vector whose length differs from its model's rank fails the job."""
        records = {name: self.record(name) for name in names}
        return Factors(
            names,
            self._read_side(records, "user", "u_id"),
            self._read_side(records, "track", "t_id"),
        )

    def put_in_service(self, name: str) -> None:
        """Promote a committed model to serving. Earlier promotions remain in the log."""
        self.record(name)
        latest = files.read_latest_record(self.spark, self._service_log)
        files.write_numbered(
            self.spark,
            self._service_log,
            latest["number"] + 1 if latest else 0,
            {"model": name},
        )

    def in_service(self) -> str | None:
        """Return the name of the serving model, or ``None`` if no model has been promoted."""
        latest = files.read_latest_record(self.spark, self._service_log)
        return latest["model"] if latest else None

    def service_history(self) -> list[str]:
        """Return the names of all promoted models, oldest promotion first."""
        return [
            record["model"]
            for record in files.read_all_records(self.spark, self._service_log)
        ]

    @property
    def _service_log(self) -> str:
        return f"{self.root}/_in_service"

    def _identity(self, spec: ModelSpec, dictionary_dir: str) -> dict[str, object]:
        return {
            "spec": asdict(spec),
            "dictionary_dir": files.to_absolute_path(self.spark, dictionary_dir),
        }

    def _folder(self, name: str) -> str:
        if not name.strip("."):
            raise ValueError(f"{name!r} cannot name a model folder")
        return f"{self.root}/{quote(name, safe='')}"

    def _record_path(self, name: str) -> str:
        return f"{self._folder(name)}/model.json"

    def _read_side(
        self, records: dict[str, dict], side: str, id_column: str
    ) -> DataFrame:
        paths_by_type = defaultdict(list)
        for name, record in records.items():
            vectors_path = f"{self._folder(name)}/{record['vectors']}"
            if not files.exists(self.spark, vectors_path):
                raise ModelNotFoundError(
                    f"the vectors of {name} are gone from {vectors_path}"
                )
            partition_path = f"{vectors_path}/side={side}"
            paths_by_type[record["features_type"]] += (
                [partition_path] if files.exists(self.spark, partition_path) else []
            )
        vectors = union_all(
            self.spark.read.schema(
                f"model_name string, id bigint, features {features_type}"
            ).parquet(*paths)
            for features_type, paths in (paths_by_type or {"array<float>": []}).items()
        )
        ranks = {name: record["spec"]["rank"] for name, record in records.items()}
        expected_rank = F.from_json(F.lit(json.dumps(ranks)), "map<string, int>")[
            F.col("model_name")
        ]
        error_message = F.format_string(
            f"a {side} vector of %s does not have the model's rank", "model_name"
        )
        valid_features = F.when(F.size("features") == expected_rank, F.col("features"))
        return vectors.select(
            "model_name",
            F.col("id").alias(id_column),
            valid_features.otherwise(F.raise_error(error_message)).alias("features"),
        )

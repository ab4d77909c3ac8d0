"""Storage for indexed splits, written by indexing jobs and read by training jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.errors import TunefoldError
from tunefold.sources import files
from tunefold.sources.parquet import enforce_schema, read_table

INDEXED_COLUMNS = {"u_id": "bigint", "t_id": "bigint", "count": "bigint"}
QUARANTINE_COLUMNS = {
    "user_id": "string",
    "track_id": "string",
    "count": "bigint",
    "reason": "string",
}


def index_output_names(splits: Sequence[str]) -> list[str]:
    """Return the output names for the given splits; the last one is the completion marker."""
    return [
        *(
            f"{kind}_{split}.parquet"
            for split in splits
            for kind in ("set_aside", "indexed")
        ),
        "index.json",
    ]


def read_weights(spark: SparkSession, path: str, weight_column: str) -> DataFrame:
    """Read a prepared table's ids and its integer or floating-point ``weight_column``, renamed to ``count``."""
    table = spark.read.parquet(path)
    weight_type = "bigint" if (weight_column, "bigint") in table.dtypes else "double"
    return enforce_schema(
        table, {"u_id": "bigint", "t_id": "bigint", weight_column: weight_type}, path
    ).toDF(*INDEXED_COLUMNS)


class IndexFolder:
    """A folder of indexed splits, their quarantined rows, and metadata identifying the dictionaries used."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._record_path = f"{self.folder}/index.json"

    def indexed_path(self, split: str) -> str:
        """Return the path of a split's indexed rows, whose keys are encoded as ids."""
        return f"{self.folder}/indexed_{split}.parquet"

    def set_aside_path(self, split: str) -> str:
        """Return the path of a split's quarantined rows, which could not be indexed."""
        return f"{self.folder}/set_aside_{split}.parquet"

    def write(self, split: str, encoded: DataFrame) -> None:
        """Write a split's indexed and quarantine tables in one pass; rows with a ``reason`` are quarantined.

        Both tables share a schema, but only quarantined rows keep their original keys. The indexed
        table is published last, and the split is skipped if that table already exists.
        """
        if files.exists(self.spark, self.indexed_path(split)):
            return
        staging_path = files.staging_path_for(self.indexed_path(split))
        is_quarantined = F.col("reason").isNotNull()
        key_columns = (
            F.when(is_quarantined, F.col(key)).alias(key)
            for key in ("user_id", "track_id")
        )
        output = encoded.select(*INDEXED_COLUMNS, *key_columns, "reason")
        output.withColumn("aside", is_quarantined).write.parquet(
            staging_path, partitionBy="aside"
        )
        for partition_value, path in (
            ("true", self.set_aside_path(split)),
            ("false", self.indexed_path(split)),
        ):
            if not files.exists(
                self.spark, partition_path := f"{staging_path}/aside={partition_value}"
            ):
                output.limit(0).write.parquet(partition_path)
            if not files.exists(self.spark, path):
                files.publish(self.spark, partition_path, path)

    def finish(self, dictionary_dir: str) -> None:
        """Write the completion marker if it is missing, recording which dictionaries were used."""
        if not files.exists(self.spark, self._record_path):
            record = {
                "dictionary_dir": files.to_absolute_path(self.spark, dictionary_dir)
            }
            files.write_json(self.spark, self._record_path, record)

    def dictionary_dir(self) -> str:
        """Return the folder of the dictionaries used for indexing."""
        record = files.read_json(self.spark, self._record_path)
        if record is None:
            raise TunefoldError(f"{self.folder} holds no finished index")
        return record["dictionary_dir"]

    def read(self, split: str) -> DataFrame:
        """Read the indexed rows of a split."""
        return read_table(self.spark, self.indexed_path(split), INDEXED_COLUMNS)

    def read_set_aside(self, split: str) -> DataFrame:
        """Read the quarantined rows of a split, each with the reason it was not indexed."""
        return read_table(self.spark, self.set_aside_path(split), QUARANTINE_COLUMNS)

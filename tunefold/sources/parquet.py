"""Parquet I/O with schema validation on read and overwrite protection on write."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.errors import SchemaError
from tunefold.sources import files

# Maps each declared type to the stored types that can be losslessly upcast to it.
_UPCASTABLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "double": ("float", "int", "smallint", "tinyint"),
}

_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 128

# Parquet writer buffer sizes for a single open file, in bytes.
_WRITER_BUFFER_SIZES = {
    "parquet.block.size": 128 << 20,
    "parquet.page.size": 1 << 20,
    "parquet.dictionary.page.size": 1 << 20,
}


def enforce_schema(
    frame: DataFrame, columns: Mapping[str, str], source: str
) -> DataFrame:
    """Select and cast the declared columns, or raise ``SchemaError`` listing every mismatch."""
    actual_types = dict(frame.dtypes)
    errors = []
    for name, expected_type in columns.items():
        if name not in actual_types:
            errors.append(f"column {name} ({expected_type}) is missing")
        elif actual_types[name] not in (
            expected_type,
            *_UPCASTABLE_TYPES.get(expected_type, ()),
        ):
            errors.append(
                f"column {name} is {actual_types[name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    if list(actual_types.items()) == list(columns.items()):
        return frame
    return frame.select(
        *(F.col(name).cast(expected_type) for name, expected_type in columns.items())
    )


def read_table(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read the declared columns of a table; see :func:`enforce_schema`."""
    return enforce_schema(spark.read.parquet(path), columns, path)


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new table and return it reloaded from storage.

    With ``partition_by``, a single pass writes one independently readable ``COLUMN=VALUE`` partition per value.
    """
    spark = frame.sparkSession
    files.require_absent(spark, path)
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def write_partitions(
    frame: DataFrame, path: str, partition_by: list[str], n_partitions: int
) -> None:
    """Write a new table with a small number of partitions, avoiding the usual per-task sort.

    Each task keeps one writer open per partition, splitting a single file's buffer budget among them.
    Spark falls back to sorting in any task that reaches the concurrent writer limit.
    """
    conf = frame.sparkSession.conf
    max_writers = min(n_partitions + 1, _MAX_OPEN_FILES)
    previous_value = conf.get(_MAX_OPEN_FILES_CONF)
    conf.set(_MAX_OPEN_FILES_CONF, max_writers)
    try:
        buffer_options = {
            option: n_bytes // max_writers
            for option, n_bytes in _WRITER_BUFFER_SIZES.items()
        }
        frame.write.options(**buffer_options).parquet(path, partitionBy=partition_by)
    finally:
        conf.set(_MAX_OPEN_FILES_CONF, previous_value)


def write_table_if_absent(frame: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_table`, but for resumable jobs: write atomically, or reuse the table if it exists."""
    spark = frame.sparkSession
    if not files.exists(spark, path):
        staging_path = files.staging_path_for(path)
        frame.write.parquet(staging_path)
        files.publish(spark, staging_path, path)
    return spark.read.schema(frame.schema).parquet(path)

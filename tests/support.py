"""Test helpers for running SQL on a data directory, comparing results and temporarily overriding Spark config."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tunefold import limits

# Thresholds low enough that no table is broadcast and frequent keys are treated as hot keys.
SHUFFLE_ONLY_CONF = {
    limits.MAX_LOOKUP_BYTES.setting: "0",
    limits.MAX_BROADCAST_VECTOR_BYTES.setting: "0",
    limits.TILE_ROWS.setting: "200",
    limits.HOT_KEY_ROWS.setting: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query with DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, in a sort order unaffected by small floating-point differences."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: repr([_exact_sort_key(value) for value in row]))


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats with a relative tolerance."""
    left, right = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(f.name, _normalize_type(f.type)) for f in left.schema] == [
        (f.name, _normalize_type(f.type)) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(left), to_sorted_rows(right), strict=True
    ):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def get_modification_times(directory: Path | str) -> dict[Path, int]:
    """Return each file's mtime, recursively and excluding Hadoop's hidden checksum files, to detect later changes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("[!.]*")
        if path.is_file()
    }


def _exact_sort_key(value: object) -> object:
    if isinstance(value, datetime):
        return value.timestamp()
    return None if isinstance(value, float | list) else value


def _normalize_type(column_type: pa.DataType) -> object:
    if pa.types.is_list(column_type):
        return [_normalize_type(column_type.value_type)]
    if pa.types.is_struct(column_type):
        return {field.name: _normalize_type(field.type) for field in column_type}
    return "timestamp" if pa.types.is_timestamp(column_type) else str(column_type)


def _close(actual: object, expected: object, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _close(list(actual.values()), list(expected.values()), tolerance)
    if (
        isinstance(actual, list | tuple)
        and isinstance(expected, list | tuple)
        and len(actual) == len(expected)
    ):
        return all(
            _close(*values, tolerance) for values in zip(actual, expected, strict=True)
        )
    return False

"""Spark session utilities for partitioning, caching and concurrent jobs."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunefold.limits import TASK_ROWS

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage with a small input.

    Adaptive query execution sizes partitions by bytes and would leave most cores idle in such a stage.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def task_count_for_rows(spark: SparkSession, n_rows: float) -> int:
    """Return :func:`default_task_count`, increased if needed to stay within the per-task row limit."""
    return max(default_task_count(spark), math.ceil(n_rows / TASK_ROWS.of(spark)))


def needs_more_tasks(spark: SparkSession, n_rows: float) -> bool:
    """Return whether ``n_rows`` would exceed the per-task row limit with one task per core."""
    return n_rows > TASK_ROWS.of(spark) * spark.sparkContext.defaultParallelism


def repartition_if_large(frame: DataFrame, n_rows: float, *keys: str) -> DataFrame:
    """Repartition by the join or grouping keys if the estimated ``n_rows`` needs more tasks.

    Adaptive query execution coalesces partitions but never adds any, so only small inputs are left to it.
    """
    spark = frame.sparkSession
    return (
        frame.repartition(task_count_for_rows(spark, n_rows), *keys)
        if needs_more_tasks(spark, n_rows)
        else frame
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as model names, with a size known to the optimiser."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lost partitions are recomputed from their lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def eagerly_cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but materialise the DataFrame immediately so joins are planned with its actual size."""
    with cached(frame):
        frame.count()
        yield frame


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within a ``with`` block, have Spark delete each action's shuffle files as soon as it completes.

    Otherwise they remain until garbage collection and accumulate on disk over a long series of actions.
    Cached DataFrames keep their shuffle files. DataFrames that outlive the block must be built outside it.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        elif previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure is raised, so completed work is preserved.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

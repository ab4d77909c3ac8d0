"""Global row numbers and running totals without shuffling the table into a single partition.

The table is range-partitioned, sorted and checkpointed, which keeps partition boundaries stable even
if an executor is lost. Each partition is then numbered locally, offset by the totals of the preceding
partitions. Only these per-partition totals are collected. Sampling the range boundaries takes an
extra scan, so cache inputs that are expensive to compute.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefold.runtime import create_small_df
from tunefold.sources.scratch import checkpoint

_WORKING_COLUMNS = (
    "_part",
    "_slot",
    "_first_slot",
    "_rows_before",
    "_rows",
    "_sum_before",
    "_sum",
)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    number_column: str,
    *,
    start: int = 1,
    within: Sequence[str] = (),
    size_as: str | None = None,
) -> DataFrame:
    """Add ``number_column``, which numbers the rows from ``start`` in the given order.

    ``within`` restarts the numbering per group and is meant for a few large groups with non-null
    keys, such as models. ``size_as`` names an optional column for the group's row count.
    """
    numbered = _sort_with_partition_offsets(
        df, order_by, list(within), F.lit(0)
    ).withColumn(number_column, _row_offset() + start)
    if size_as:
        numbered = numbered.withColumn(size_as, F.col("_rows"))
    return numbered.drop(*_WORKING_COLUMNS)


def add_row_numbers_and_cumulative_share(
    df: DataFrame,
    order_by: Sequence[Column | str],
    number_column: str,
    value_column: str,
    share_column: str,
) -> DataFrame:
    """Add 1-based row numbers and each row's cumulative share of the ``value_column`` total.

    The share is null if the total is 0.
    """
    running_total = F.col("_sum_before") + F.sum(value_column).over(
        Window.partitionBy("_part").orderBy("_slot")
    )
    return (
        _sort_with_partition_offsets(df, order_by, [], F.col(value_column))
        .withColumns(
            {
                number_column: _row_offset() + 1,
                share_column: F.try_divide(running_total, "_sum"),
            }
        )
        .drop(*_WORKING_COLUMNS)
    )


def _row_offset() -> Column:
    return F.col("_rows_before") + (F.col("_slot") - F.col("_first_slot"))


def _sort_with_partition_offsets(
    df: DataFrame, order_by: Sequence[Column | str], within: list[str], value: Column
) -> DataFrame:
    position_columns = {
        "_part": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*within, *order_by).withColumns(position_columns))
    partition_stats = sorted_df.groupBy("_part", *within).agg(
        F.min("_slot").alias("_first_slot"),
        F.count("*").alias("_rows"),
        F.sum(value).alias("_sum"),
    )
    counts = Counter()
    sums = Counter()
    offset_rows = []
    for partition, *group, first_id, n_rows, total in sorted(partition_stats.collect()):
        group = tuple(group)
        offset_rows.append((partition, group, first_id, counts[group], sums[group]))
        counts[group] += n_rows
        sums[group] += total or 0
    offsets_df = create_small_df(
        df.sparkSession,
        [
            (partition, *group, first_id, counts[group], sums[group], *offsets)
            for partition, group, first_id, *offsets in offset_rows
        ],
        partition_stats.withColumns(
            dict.fromkeys(("_rows_before", "_sum_before"), F.col("_rows"))
        ).schema,
    )
    return sorted_df.join(F.broadcast(offsets_df), ["_part", *within])

"""A skew-aware lookup join that salts hot keys to keep partitions balanced."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunefold.limits import HOT_KEY_ROWS, MAX_LOOKUP_BYTES
from tunefold.runtime import (
    needs_more_tasks,
    create_small_df,
    repartition_if_large,
    task_count_for_rows,
)

# Expected number of sampled rows for a key that is exactly at the hot-key threshold.
_EXPECTED_HOT_KEY_SAMPLES = 200

# Only the hottest keys are salted. The rest are joined as usual, so this cap does not affect results.
_MAX_SALTED_KEYS = 10_000


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the optimiser's size estimate, derived from file sizes, is within the broadcast limit."""
    return _estimated_bytes(table) <= MAX_LOOKUP_BYTES.of(table.sparkSession)


def with_shuffle_hash_hint(table: DataFrame, n_rows: float) -> DataFrame:
    """Hint a shuffle hash join if the join is large and each partition of ``table`` fits the broadcast limit.

    ``table`` should have few rows per key. ``n_rows`` is the size of the other side, as partitioned by
    :func:`repartition_if_large`. A hash join streams those rows, whereas a sort would buffer them all.
    """
    spark = table.sparkSession
    use_hash_join = needs_more_tasks(spark, n_rows) and _estimated_bytes(
        table
    ) <= task_count_for_rows(spark, n_rows) * MAX_LOOKUP_BYTES.of(spark)
    return table.hint("shuffle_hash") if use_hash_join else table


def prefilter_by_keys(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Filter a large ``table`` to the join keys in ``rows``, if those keys are small enough to broadcast.

    Joining a small increment then requires a scan of the table instead of a full shuffle.
    """
    lookup_keys = rows.select(*keys)
    if is_broadcastable(table) or not is_broadcastable(lookup_keys):
        return table
    return table.join(F.broadcast(lookup_keys.distinct()), keys, "left_semi")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    skew_of: DataFrame | None = None,
    *,
    may_hash: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key; ``how`` must be an inner or left join type.

    A small table is broadcast. Otherwise both sides are shuffled: each hot key in ``rows``,
    including null, is salted, and the matching lookup rows are replicated for every salt.
    Hot keys are detected by sampling ``rows``, or ``skew_of``, a cheaper source of the same keys.
    The same sample determines the partition count, so partition size stays bounded as the input grows.
    ``may_hash`` enables :func:`with_shuffle_hash_hint`; use it only if the table's size estimate is reliable.
    """
    keys = [on] if isinstance(on, str) else on
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), keys, how)
    n_rows, hot_keys = _estimate_size_and_hot_keys(
        rows if skew_of is None else skew_of, keys
    )
    if hot_keys is None:
        return repartition_if_large(rows, n_rows, *keys).join(
            with_shuffle_hash_hint(table, n_rows) if may_hash else table, keys, how
        )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = _with_salt_count(rows, hot_keys, keys).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), n_salts)
    )
    replicated = _with_salt_count(table, hot_keys, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted = repartition_if_large(salted.drop("_salts"), n_rows, *keys, "_salt")
    return salted.join(replicated.drop("_salts"), [*keys, "_salt"], how).drop("_salt")


def clustered(
    rows: DataFrame, key: str, sizes: tuple[float, float] | None = None
) -> DataFrame:
    """Repartition by ``key`` into bounded partitions, ahead of a multi-column aggregation that includes it.

    Co-locating rows that share a long key also improves compression. The input is sampled first, so it
    should be cheap to read. Small or skewed inputs are returned unchanged for the aggregation to shuffle.
    Pass the result of :func:`estimate_size_and_skew` as ``sizes`` to skip the sampling scan.
    """
    if is_broadcastable(rows):
        return rows
    n_rows, n_hot_rows = sizes or estimate_size_and_skew(rows, key)
    return (
        rows
        if n_hot_rows
        else rows.repartition(task_count_for_rows(rows.sparkSession, n_rows), key)
    )


def estimate_size_and_skew(rows: DataFrame, *keys: str) -> tuple[float, float]:
    """Estimate the total and hot-key row counts from a sample. Both are zero for a broadcastable input."""
    n_rows, hot_keys = (
        (0, []) if is_broadcastable(rows) else _sampled_sizes(rows, list(keys))
    )
    return n_rows, sum(size for _, size in hot_keys)


def hot_key_sample_fraction(threshold: int) -> float:
    """Return the sampling fraction needed to detect keys with more than ``threshold`` rows."""
    return min(1.0, _EXPECTED_HOT_KEY_SAMPLES / threshold)


def _estimated_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _sampled_sizes(
    rows: DataFrame, keys: list[str]
) -> tuple[float, list[tuple[dict, float]]]:
    """Return the estimated total row count and a list of hot keys with their estimated row counts."""
    threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    fraction = hot_key_sample_fraction(threshold)
    counts = (
        rows.select(F.struct(*keys).alias("_hot"))
        .sample(fraction, seed=0)
        .rollup("_hot")
        .count()
    )
    total_and_hot_keys = counts.filter(
        F.col("_hot").isNull() | (F.col("count") > threshold * fraction)
    )
    (_, total), *hot_keys = total_and_hot_keys.orderBy(F.desc("count"), "_hot").take(
        _MAX_SALTED_KEYS + 1
    ) or [(None, 0)]
    return total / fraction, [
        (key.asDict(), count / fraction) for key, count in hot_keys
    ]


def _estimate_size_and_hot_keys(
    rows: DataFrame, keys: list[str]
) -> tuple[float, DataFrame | None]:
    """Return the estimated row count and a DataFrame of salt counts per hot key (``None`` if no key is hot)."""
    n_rows, hot_keys = _sampled_sizes(rows, keys)
    salt_counts = [
        (key, math.ceil(size / HOT_KEY_ROWS.of(rows.sparkSession)))
        for key, size in hot_keys
    ]
    schema = (
        StructType().add("_hot", rows.select(*keys).schema).add("_salts", "integer")
    )
    return n_rows, (
        create_small_df(rows.sparkSession, salt_counts, schema) if salt_counts else None
    )


def _with_salt_count(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(
        F.broadcast(hot_keys), F.struct(*keys) == F.col("_hot"), "left"
    ).drop("_hot")

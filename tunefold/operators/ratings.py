"""Aggregate play counts into one weighted row per user-track pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.model import FILTER_MIN_COUNT, Dictionaries, ModelSpec
from tunefold.operators.encoding import encode_ids
from tunefold.operators.joins import is_broadcastable, estimate_size_and_skew
from tunefold.runtime import needs_more_tasks, repartition_if_large, task_count_for_rows

KEY_COLUMNS = ("user_id", "track_id")
ID_COLUMNS = ("u_id", "t_id")

# The log family trains on ln(1 + count).
LOG_OFFSET = 1.0


def has_keys() -> Column:
    """Return a predicate that is true when both ``user_id`` and ``track_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("track_id").isNotNull()


def filter_valid_plays(plays: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and a positive count."""
    return plays.filter(has_keys() & (F.col("count") > 0))


def sum_counts(plays: DataFrame, keys: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Sum the positive counts for each pair, ignoring null, zero and negative counts.

    Training treats duplicate rows for a pair differently from their sum, so this runs before every fit.
    """
    return (
        plays.filter(F.col("count") > 0)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )


def sum_counts_by_pair(
    plays: DataFrame,
    n_rows: float,
    n_skewed_rows: float,
    keys: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Run :func:`sum_counts` with bounded task size on about ``n_rows`` rows, ``n_skewed_rows`` of them in hot pairs.

    Hot pairs must be pre-aggregated before they are shuffled to one task. With few other rows, map-side
    aggregation handles this. With many, counts are first summed separately per source partition.
    """
    n_unskewed_rows = n_rows - n_skewed_rows
    if n_skewed_rows and needs_more_tasks(plays.sparkSession, n_unskewed_rows):
        salted = plays.withColumn("_part", F.spark_partition_id())
        plays = sum_counts(
            repartition_if_large(salted, n_rows, *keys, "_part"), (*keys, "_part")
        )
    return sum_counts(repartition_if_large(plays, n_unskewed_rows, *keys), keys)


def sum_counts_by_user(
    plays: DataFrame,
    keys: Sequence[str] = ID_COLUMNS,
    size_and_skew: tuple[float, float] | None = None,
) -> DataFrame:
    """Run :func:`sum_counts` with bounded task size on materialized plays. The first key must be the user.

    Rows are partitioned by user, which compresses well, unless the user key is skewed. ``size_and_skew``
    is an optional precomputed :func:`estimate_size_and_skew` result for the user key.
    """
    if is_broadcastable(plays):
        return sum_counts(plays, keys)
    n_rows, n_skewed_rows = size_and_skew or estimate_size_and_skew(plays, keys[0])
    if n_skewed_rows:
        return sum_counts_by_pair(
            plays, n_rows, estimate_size_and_skew(plays, *keys)[1], keys
        )
    return sum_counts(
        plays.repartition(task_count_for_rows(plays.sparkSession, n_rows), keys[0]),
        keys,
    )


def build_observed_pairs(
    plays: DataFrame, size_and_skew: tuple[float, float] | None = None
) -> DataFrame:
    """Return ``user_id``, ``track_id`` and total ``count`` for each played pair; see :func:`sum_counts_by_user`."""
    return sum_counts_by_user(plays.filter(has_keys()), KEY_COLUMNS, size_and_skew)


def build_indexed_pairs(plays: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return ``u_id``, ``t_id`` and total ``count`` for each played pair with both keys in the dictionaries.

    The user lookup and the aggregation share one shuffle. If the user dictionary is broadcast, the
    shuffle carries ids instead of long keys. Otherwise, grouping by the join key reuses the join's
    partitioning. A second shuffle is only needed when the join splits a skewed user across
    partitions. All shuffles are sized by row count.
    """
    positive_plays = plays.filter(F.col("count") > 0)
    encoded = encode_ids(positive_plays, dictionaries, "skip")
    n_rows, n_skewed_rows = estimate_size_and_skew(positive_plays, "user_id")
    if not (n_skewed_rows or is_broadcastable(dictionaries.users)):
        return sum_counts(encoded, ("user_id", *ID_COLUMNS)).drop("user_id")
    return sum_counts_by_pair(
        encoded,
        n_rows,
        n_skewed_rows
        and estimate_size_and_skew(filter_valid_plays(plays), *KEY_COLUMNS)[1],
    )


def filter_by_min_count(
    pairs: DataFrame, min_count: int = FILTER_MIN_COUNT
) -> DataFrame:
    """Keep pairs whose total count is at least ``min_count``."""
    return pairs.filter(F.col("count") >= min_count)


def add_log_count(pairs: DataFrame, offset: float = LOG_OFFSET) -> DataFrame:
    """Append ``log_count``, computed as ``ln(offset + count)``."""
    if offset <= 0:
        raise ValueError(
            "offset must be positive, or a single play would show no preference"
        )
    return pairs.withColumn("log_count", F.log(F.col("count") + float(offset)))


def project_ratings(pairs: DataFrame, weight_column: str = "count") -> DataFrame:
    """Select the training columns: ``u_id``, ``t_id`` and ``weight_column`` cast to a double ``rating``."""
    return pairs.select(
        *ID_COLUMNS, F.col(weight_column).cast("double").alias("rating")
    )


def model_rating_expr(family: Column, min_count: Column, count: Column) -> Column:
    """Convert a total count to a rating for the given model family, or null if it is below ``min_count``."""
    return F.when(
        count >= min_count,
        F.when(family == "log", F.log(count + LOG_OFFSET)).otherwise(count),
    )


def build_model_ratings(pairs: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return a model's training pairs, with ``count`` replaced by ``rating``."""
    rating = model_rating_expr(
        F.lit(spec.family), F.lit(spec.min_count), F.col("count")
    )
    return (
        filter_by_min_count(pairs, spec.min_count)
        .withColumn("rating", rating)
        .drop("count")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate play events, returning ``event_id``, ``user_id``, ``track_id`` and a ``count`` of 1.

    Redelivered events are exact duplicates, so ``distinct`` is enough to remove them.
    """
    return (
        events.select("event_id", *KEY_COLUMNS)
        .distinct()
        .withColumn("count", F.lit(1).cast("bigint"))
    )

"""Deterministic sampling and splitting of plays and users."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.functions.draws import hash_uniform
from tunefold.operators.joins import lookup_join
from tunefold.operators.numbering import add_row_numbers
from tunefold.runtime import cached

ROW_IDENTITY_COLUMNS = (
    "_metadata.file_name",
    "_metadata.file_size",
    "_metadata.row_index",
)


def sample_rows(
    plays: DataFrame,
    fraction: float,
    seed: int,
    by: Sequence[str] = ROW_IDENTITY_COLUMNS,
) -> DataFrame:
    """Sample each row with probability ``fraction``, without replacement.

    Rows with the same ``by`` values are kept or dropped together. The default is for rows read from
    Parquet: duplicates are sampled independently, and the result does not depend on the input splits.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    return plays.filter(hash_uniform(seed, *by) < fraction)


def assign_splits(
    pairs: DataFrame, weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Append ``split_name``, assigned in proportion to ``weights`` by hashing the pair's keys and the seed."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("shares must not be negative, and one must be positive")
    random_value = hash_uniform(seed, "user_id", "track_id") * total
    cases = [
        F.when(random_value < upper, name)
        for name, upper in zip(weights, accumulate(weights.values()), strict=True)
    ]
    return pairs.withColumn(
        "split_name", F.coalesce(*cases, F.lit(max(weights, key=weights.get)))
    )


def mark_required(df: DataFrame, required_users: DataFrame) -> DataFrame:
    """Append a ``required`` flag that is true if the row's ``user_id`` is in ``required_users``."""
    required = (
        required_users.select("user_id").distinct().withColumn("required", F.lit(True))
    )
    return lookup_join(df, required, "user_id", "left").withColumn(
        "required", F.col("required").isNotNull()
    )


def mark_user_subset(
    plays: DataFrame, fraction: float, required_users: DataFrame, seed: int
) -> DataFrame:
    """Flag all plays of ``required_users`` and of a sampled ``fraction`` of other users as ``in_subset``.

    Rows with a null ``user_id`` are dropped.
    """
    flagged = mark_required(plays.filter(F.col("user_id").isNotNull()), required_users)
    in_subset = F.col("required") | (hash_uniform(seed, "user_id") < fraction)
    return flagged.select(*plays.columns, in_subset.alias("in_subset"))


def assign_random_order(
    df: DataFrame, key: str, seed: int, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows with distinct keys in random order, with ``drawn_at`` running from 1 to ``n_members``."""
    with cached(df):
        return add_row_numbers(
            df,
            [hash_uniform(seed, key), key],
            "drawn_at",
            within=within,
            size_as="n_members",
        )


def is_in_first_percent(percent: int) -> Column:
    """Return a predicate for rows in the first ``percent`` of :func:`assign_random_order`, rounded up."""
    return (F.col("drawn_at") - 1) * 100 < F.col("n_members") * percent

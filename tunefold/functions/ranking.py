"""Column expressions that compute ranking metrics for a single ranked list.

Every metric depends only on the positions of the hits, so the list is matched against the
labels once and the metrics reuse the short array of hit positions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hit_positions(ranked: Column | str, labels: Column | str) -> Column:
    """Return the ascending, 1-based positions of the labels in a ranked list without duplicates."""
    return F.transform(
        F.array_intersect(ranked, labels), lambda hit: F.array_position(ranked, hit)
    )


def _hits_at_k(positions: Column | str, k: Column | int) -> Column:
    return F.filter(positions, lambda position: position <= k)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def precision_at_k(positions: Column | str, k: Column | int) -> Column:
    """Return the number of hits in the top ``k`` divided by ``k``, even if the list is shorter."""
    return F.size(_hits_at_k(positions, k)) / k


def recall_at_k(positions: Column | str, k: Column | int, n_labels: Column) -> Column:
    """Return the number of hits in the top ``k`` divided by the label count, or 0 if there are no labels."""
    return _safe_divide(F.size(_hits_at_k(positions, k)), n_labels)


def average_precision(positions: Column | str, n_labels: Column) -> Column:
    """Return the sum of the precision at each hit divided by the label count, or 0 if there are no labels."""
    return _safe_divide(
        _array_sum(
            F.transform(positions, lambda position, index: (index + 1) / position)
        ),
        n_labels,
    )


def ndcg_at_k(positions: Column | str, k: Column | int, n_labels: Column) -> Column:
    """Return the discounted cumulative gain (DCG) of the top ``k`` divided by the ideal DCG."""

    def dcg(ranks: Column) -> Column:
        return _array_sum(F.transform(ranks, lambda position: 1 / F.log2(position + 1)))

    ideal_positions = F.sequence(
        F.lit(1), F.greatest(F.least(F.lit(k), n_labels), F.lit(1))
    )
    return dcg(_hits_at_k(positions, k)) / dcg(ideal_positions)

"""Ground-truth labels, per-user ranking metrics, and their means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.functions.ranking import average_precision, hit_positions, precision_at_k
from tunefold.model import Factors
from tunefold.operators.top_k import recommend_top_k
from tunefold.runtime import create_small_df, union_all


def distinct_users(indexed: DataFrame) -> DataFrame:
    """Return the distinct ``u_id`` values to evaluate."""
    return indexed.select("u_id").distinct()


def build_label_sets(indexed: DataFrame, *group_columns: str) -> DataFrame:
    """Collect each user's distinct tracks into an ascending ``labels`` array, ignoring play counts.

    Duplicates are removed before the shuffle, so the set is bounded by the size of the track
    dictionary regardless of how many rows a user has.
    """
    return indexed.groupBy(*group_columns, "u_id").agg(
        F.sort_array(F.collect_set("t_id")).alias("labels")
    )


def join_labels_with_top_k(
    factors: Factors, label_sets: DataFrame, k: int, exclusions: DataFrame | None = None
) -> DataFrame:
    """Add ranked ``items`` to each row of :func:`build_label_sets`, for each model with a vector for the user."""
    return recommend_top_k(factors, label_sets, k, exclusions).drop("scores")


def add_ranking_metrics(
    df: DataFrame, k: int, ranked: str = "items", labels: str = "labels"
) -> DataFrame:
    """Append ``positions`` of the hits, ``n_labels``, ``hits``, ``precision`` and ``average_precision``."""
    n_labels = F.size(labels).cast("bigint")
    return df.withColumn("positions", hit_positions(ranked, labels)).withColumns(
        {
            "n_labels": n_labels,
            "hits": F.size("positions").cast("bigint"),
            "precision": precision_at_k("positions", k),
            "average_precision": average_precision("positions", n_labels),
        }
    )


def compute_user_metrics(
    factors: Factors, label_sets: DataFrame, k: int, exclusions: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`add_ranking_metrics` to each model's top ``k`` for each held-out user."""
    return add_ranking_metrics(
        join_labels_with_top_k(factors, label_sets, k, exclusions), k
    )


def compute_set_overlap_metrics(
    factors: Factors, label_sets: DataFrame, k: int
) -> DataFrame:
    """Like :func:`compute_user_metrics`, but treat the sorted labels as the ranking and the top ``k`` as labels.

    The result ignores the model's ranking order. It is for comparison with scores recorded that way.
    """
    return add_ranking_metrics(
        join_labels_with_top_k(factors, label_sets, k),
        k,
        ranked="labels",
        labels="items",
    )


def aggregate_with_empty_groups(
    df: DataFrame, key: str, group_names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key``, returning a row for each of ``group_names`` even if its group is empty.

    Each group gets a placeholder row that is null except for the key, so the aggregates must ignore nulls.
    """
    placeholders = create_small_df(
        df.sparkSession, [(name,) for name in group_names], f"{key} string"
    )
    return union_all([df, placeholders]).groupBy(key).agg(*aggregates)


def mean_metric_aggregates() -> list[Column]:
    """Return aggregate expressions over per-user metrics: ``n_users``, mean ``precision`` and ``mean_ap``.

    ``mean_ap`` drives model selection, so it uses decimal arithmetic. This makes it independent of
    row order, and equally good models tie exactly.
    """
    return [
        F.count("u_id").alias("n_users"),
        F.avg("precision").alias("precision"),
        F.avg(F.col("average_precision").cast("decimal(24, 22)"))
        .cast("double")
        .alias("mean_ap"),
    ]


def compute_mean_metrics(
    user_metrics: DataFrame, group_names: Sequence[str], key: str = "model_name"
) -> DataFrame:
    """Compute :func:`mean_metric_aggregates` per group. The means are null for groups with no users."""
    return aggregate_with_empty_groups(
        user_metrics, key, group_names, *mean_metric_aggregates()
    )


def evaluate_models(
    factors: Factors, label_sets: DataFrame, k: int, exclusions: DataFrame | None = None
) -> DataFrame:
    """Compute ``n_users``, ``precision`` and ``mean_ap`` for every model on one split, in a single pass."""
    return compute_mean_metrics(
        compute_user_metrics(factors, label_sets, k, exclusions), factors.names
    )


def compute_mse(predictions: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compute each model's ``n_pairs`` and ``mse``, the mean squared error of ``prediction`` against ``count``.

    Models are fitted to 0/1 preferences rather than counts, so do not use this for model selection.
    """
    error = F.col("count") - F.col("prediction")
    return aggregate_with_empty_groups(
        predictions.select("model_name", error.alias("error")),
        "model_name",
        model_names,
        F.count("error").alias("n_pairs"),
        F.avg(F.col("error") * F.col("error")).alias("mse"),
    )

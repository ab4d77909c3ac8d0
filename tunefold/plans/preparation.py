"""Jobs that prepare training and evaluation tables from raw plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.model import DEFAULT_SEED, FILTER_MIN_COUNT
from tunefold.operators.joins import (
    clustered,
    prefilter_by_keys,
    estimate_size_and_skew,
)
from tunefold.operators.ratings import (
    KEY_COLUMNS,
    LOG_OFFSET,
    filter_by_min_count,
    has_keys,
    add_log_count,
    build_observed_pairs,
    project_ratings,
)
from tunefold.operators.sampling import (
    assign_splits,
    mark_required,
    sample_rows,
    mark_user_subset,
)
from tunefold.plans.inputs import (
    load_plays_by_split,
    load_labels_by_split,
    load_training_pairs,
)
from tunefold.runtime import cached
from tunefold.sources.dataset import HELD_OUT_SPLITS, Dataset
from tunefold.sources.parquet import write_table
from tunefold.sources.scratch import resolve_output_folder
from tunefold.sources.versioned import ChangeSet, VersionedTables

__all__ = [
    "build_rating_matrix",
    "filter_low_counts",
    "log_compress_counts",
    "sample_plays",
    "subset_training_users",
    "split_holdout",
    "truth_sets",
    "merge_feed_into_counts",
]

# Fraction of rows to sample for quick experiments.
DEFAULT_SAMPLE_FRACTION = 0.001

# Ratio of new events to stored pairs at or above which a merge rewrites the counts table instead of upserting.
REWRITE_THRESHOLD = 0.1

FILTERED_TABLE = "filtered_pairs.parquet"
LOG_TABLE = "log_pairs.parquet"


def build_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one (user, track, rating) row per training pair, using the total play count as the rating."""
    return project_ratings(load_training_pairs(Dataset(spark, data_dir)))


def filter_low_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_count: int = FILTER_MIN_COUNT,
    index_dir: str | None = None,
) -> DataFrame:
    """Write the training pairs with at least ``min_count`` total plays, since a single play is a weak signal."""
    filtered_pairs = filter_by_min_count(
        load_training_pairs(Dataset(spark, data_dir), index_dir), min_count
    )
    return write_table(
        filtered_pairs, f"{resolve_output_folder(spark, out_dir)}/{FILTERED_TABLE}"
    )


def log_compress_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    offset: float = LOG_OFFSET,
    index_dir: str | None = None,
) -> DataFrame:
    """Write the training pairs with a ``log_count`` column, which keeps outlier counts from dominating."""
    log_pairs = add_log_count(
        load_training_pairs(Dataset(spark, data_dir), index_dir), offset
    )
    return write_table(
        log_pairs, f"{resolve_output_folder(spark, out_dir)}/{LOG_TABLE}"
    )


def sample_plays(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible Bernoulli sample of the training rows for quick experiments."""
    return sample_rows(Dataset(spark, data_dir).plays("train"), fraction, seed)


def subset_training_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Downsample the training set by user, keeping each selected user's full history.

    The subset includes every held-out user, so it can still be evaluated, and ``fraction`` of the others.
    A single pass writes it to the ``in_subset=true`` partition and the remaining users to
    ``in_subset=false``. The result has one row per user.
    """
    dataset = Dataset(spark, data_dir)
    held_out_plays = load_plays_by_split(dataset, HELD_OUT_SPLITS)
    flagged_plays = mark_user_subset(
        dataset.plays("train"), fraction, held_out_plays, seed
    )
    saved_plays = write_table(
        flagged_plays,
        f"{resolve_output_folder(spark, out_dir)}/training_plays",
        partition_by="in_subset",
    )
    user_counts = saved_plays.groupBy("user_id", "in_subset").agg(
        F.count("*").alias("n_rows")
    )
    return mark_required(user_counts, held_out_plays).select(
        "user_id", "n_rows", "required", "in_subset"
    )


def split_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    validation_share: float = 0.1,
    test_share: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the observed pairs as disjoint training, validation and test splits.

    A pair's split depends only on its keys and the seed, so assignments are stable as the data grows.
    """
    split_fractions = {
        "train": 1 - validation_share - test_share,
        "validation": validation_share,
        "test": test_share,
    }
    pairs = assign_splits(
        build_observed_pairs(Dataset(spark, data_dir).plays("train")),
        split_fractions,
        seed,
    )
    return write_table(
        pairs,
        f"{resolve_output_folder(spark, out_dir)}/splits",
        partition_by="split_name",
    )


def truth_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's set of ground-truth tracks for both held-out splits."""
    dataset = Dataset(spark, data_dir)
    labels = load_labels_by_split(dataset, HELD_OUT_SPLITS)
    return labels.withColumn("n_labels", F.size("labels").cast("bigint"))


def merge_feed_into_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored table of pair counts, initialized from the training plays.

    The merge is idempotent: event IDs are committed atomically with the counts, so reruns, redeliveries
    and restarts never double-count a play. Events missing either key are quarantined in ``set_aside``.
    """
    dataset = Dataset(spark, data_dir)
    tables = VersionedTables(
        spark, resolve_output_folder(spark, out_dir), keys={"counts": KEY_COLUMNS}
    )
    base_stats = (
        None
        if tables.has("counts")
        else _write_base_table(tables, dataset.plays("train"))
    )
    _merge_events(tables, dataset.feed(), base_stats)
    status = (
        F.when(F.col("added") == 0, "kept")
        .when(F.col("added") == F.col("count"), "inserted")
        .otherwise("updated")
    )
    return tables.read("counts").withColumn("status", status)


def _write_base_table(
    tables: VersionedTables, plays: DataFrame
) -> tuple[float, float] | None:
    """Write the initial pair counts and return the plays' :func:`estimate_size_and_skew` result if reusable.

    Aggregation adds no rows, so the estimate also applies to the pairs unless a user is a hot key.
    In that case return ``None``, since aggregating that user's duplicates may or may not remove the skew.
    """
    _, n_hot = stats = estimate_size_and_skew(plays.filter(has_keys()), "user_id")
    base_counts = build_observed_pairs(plays, stats).withColumn(
        "added", F.lit(0).cast("bigint")
    )
    tables.commit(ChangeSet(replace={"counts": base_counts}))
    return None if n_hot else stats


def _merge_events(
    tables: VersionedTables, feed: DataFrame, base_stats: tuple[float, float] | None
) -> None:
    """Deduplicate the feed and commit the new events together with the updated counts.

    A small batch upserts only the changed pairs. A large batch shuffles the full table anyway, so the
    table is rewritten, which saves readers another shuffle to merge the changes on read.
    """
    new_events = feed.distinct()
    if tables.has("merged_events"):
        new_events = new_events.join(
            prefilter_by_keys(tables.read("merged_events"), feed, ["event_id"]),
            "event_id",
            "left_anti",
        )
    with cached(new_events):
        if not (n_events := new_events.count()):
            return
        plays = new_events.filter(has_keys()).select(
            *KEY_COLUMNS, *(F.lit(1).alias(name) for name in ("count", "added", "new"))
        )
        counts = tables.read("counts")
        existing_counts = prefilter_by_keys(counts, new_events, list(KEY_COLUMNS))
        is_full_table = existing_counts is counts
        # A prefiltered table has at most one row per event, so there is no need to sample it.
        n_existing, n_hot = (
            (base_stats or estimate_size_and_skew(counts, "user_id"))
            if is_full_table
            else (n_events, 0)
        )
        stats = (
            n_existing + n_events,
            n_hot + estimate_size_and_skew(plays, "user_id")[1],
        )
        grouped_pairs = clustered(
            existing_counts.withColumn("new", F.lit(0)).unionByName(plays),
            "user_id",
            stats,
        ).groupBy(*KEY_COLUMNS)
        merged_counts = grouped_pairs.agg(
            *(F.sum(name).alias(name) for name in ("count", "added", "new"))
        )
        appends = {
            "merged_events": new_events.select("event_id"),
            "set_aside": new_events.filter(~has_keys()),
        }
        if is_full_table and n_events >= REWRITE_THRESHOLD * n_existing:
            tables.commit(
                ChangeSet(replace={"counts": merged_counts.drop("new")}, append=appends)
            )
        else:
            tables.commit(
                ChangeSet(
                    upsert={
                        "counts": merged_counts.filter(F.col("new") > 0).drop("new")
                    },
                    append=appends,
                )
            )

"""Streaming jobs that maintain daily metrics on track popularity and recommendation quality."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunefold.functions.times import is_more_than_hours_after, utc_date
from tunefold.model import Factors
from tunefold.operators.encoding import encode_ids
from tunefold.operators.ratings import has_keys
from tunefold.operators.top_k import recommend_top_k
from tunefold.plans.inputs import EVALUATION_K, SERVING_K, load_data_and_model
from tunefold.runtime import run_concurrently, union_all
from tunefold.sources.dataset import Dataset
from tunefold.sources.scratch import prepare_resumable_folder
from tunefold.sources.versioned import ChangeSet, VersionedTables
from tunefold.streaming.feed import (
    FILES_PER_BATCH,
    CommitFn,
    deduplicate_event_stream,
    read_feed,
    process_available_batches,
)

__all__ = ["stream_daily_top_tracks", "stream_daily_hit_rate"]


def stream_daily_top_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = SERVING_K,
    late_after_hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the top ``k`` tracks by distinct listeners per UTC day; late plays go to a separate table.

    Lateness is based on an event's own two timestamps, so it is independent of arrival order. Totals
    never decrease, so a day's chart can be recomputed from its current entries and the updated tracks.
    """
    folder = prepare_resumable_folder(
        spark, out_dir, data_dir, k=k, late_after_hours=late_after_hours
    )
    chart_tables = VersionedTables(spark, f"{folder}/charts")
    late_tables = VersionedTables(spark, f"{folder}/set_aside")
    feed = read_feed(Dataset(spark, data_dir), files_per_batch).filter(
        has_keys() & F.col("played_at").isNotNull()
    )
    is_late = is_more_than_hours_after("received_at", "played_at", late_after_hours)

    def update_chart(updates: DataFrame, commit: CommitFn) -> None:
        candidates = union_all([updates, *chart_tables.read_if_present("chart")])
        totals = candidates.groupBy("play_date", "track_id").agg(
            *(F.max(c).alias(c) for c in ("listeners", "plays"))
        )
        position = F.row_number().over(
            Window.partitionBy("play_date").orderBy(F.desc("listeners"), "track_id")
        )
        chart = totals.select(
            "play_date",
            position.alias("chart_position"),
            "track_id",
            "listeners",
            "plays",
        )
        commit(ChangeSet(replace={"chart": chart.filter(F.col("chart_position") <= k)}))

    def append_late_plays(events: DataFrame, commit: CommitFn) -> None:
        commit(ChangeSet(append={"late_plays": events}))

    run_concurrently(
        spark,
        [
            partial(
                process_available_batches,
                _daily_track_totals(feed.filter(~is_late)),
                chart_tables,
                update_chart,
                "update",
            ),
            partial(
                process_available_batches,
                deduplicate_event_stream(feed.filter(is_late)),
                late_tables,
                append_late_plays,
            ),
        ],
    )
    return chart_tables.read("chart")


def stream_daily_hit_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = EVALUATION_K,
    model: str | None = None,
    models_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the hit rate per UTC day: the share of served plays in the user's top ``k`` recommendations.

    A falling rate indicates that the model is going stale. Each batch ranks tracks only for its own users.
    """
    data, factors = load_data_and_model(spark, data_dir, models_dir, model)
    folder = prepare_resumable_folder(
        spark, out_dir, data_dir, k=k, model=factors.names[0], models_dir=models_dir
    )
    tables = VersionedTables(spark, folder)
    dictionaries = data.dictionaries
    metric_columns = ("plays", "served_plays", "hits")

    def update_daily_metrics(events: DataFrame, commit: CommitFn) -> None:
        partial_counts = [
            events.select("play_date", F.lit(1).alias("plays")),
            _count_served_plays(encode_ids(events, dictionaries, "null"), factors, k),
            *tables.read_if_present("daily"),
        ]
        daily = (
            union_all(partial_counts)
            .groupBy("play_date")
            .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in metric_columns))
        )
        commit(
            ChangeSet(
                replace={
                    "daily": daily.withColumn(
                        "hit_rate", F.try_divide("hits", "served_plays")
                    )
                }
            )
        )

    dated_events = read_feed(data, files_per_batch).withColumn(
        "play_date", utc_date("played_at")
    )
    events = dated_events.filter(F.col("play_date").isNotNull()).select(
        "event_id", "user_id", "track_id", "play_date"
    )
    process_available_batches(
        deduplicate_event_stream(events), tables, update_daily_metrics
    )
    return tables.read("daily")


def _daily_track_totals(feed: DataFrame) -> DataFrame:
    """Compute running ``listeners`` and ``plays`` totals by day and track.

    Distinct listeners are counted by deduplicating on day, track and user. This distributes the
    state by listener, so a popular track's listeners are never stored as a single set.
    """
    dated_events = feed.select(
        "event_id", utc_date("played_at").alias("play_date"), "track_id", "user_id"
    )
    plays = deduplicate_event_stream(dated_events.drop("user_id"))
    distinct_listeners = dated_events.drop("event_id").dropDuplicates()
    return (
        union_all([plays, distinct_listeners])
        .groupBy("play_date", "track_id")
        .agg(F.count("user_id").alias("listeners"), F.count("event_id").alias("plays"))
    )


def _count_served_plays(plays: DataFrame, factors: Factors, k: int) -> DataFrame:
    """Return partial ``served_plays`` and ``hits`` counts for users with a vector, to be summed by ``play_date``.

    Recommendations are computed once per user, and each user's row holds only their distinct tracks.
    Row size therefore does not grow with the number of days in a batch, however long the backlog.
    """
    play_counts = (
        plays.filter(F.col("u_id").isNotNull())
        .groupBy("u_id", "play_date", "t_id")
        .count()
    )
    users = play_counts.groupBy("u_id").agg(F.collect_set("t_id").alias("played"))
    recommendations = recommend_top_k(factors, users, k, keep_empty=True)
    served = play_counts.join(
        recommendations.select(
            "u_id", F.array_intersect("items", "played").alias("found")
        ),
        "u_id",
    )
    hits = F.when(F.array_contains("found", F.col("t_id")), F.col("count"))
    return served.select(
        "play_date", F.col("count").alias("served_plays"), hits.alias("hits")
    )

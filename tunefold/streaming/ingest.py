"""Streaming jobs that keep the training inputs up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefold.operators.encoding import (
    encode_ids,
    build_new_entries,
    split_unknown_rows,
)
from tunefold.operators.ratings import KEY_COLUMNS, has_keys
from tunefold.sources.dataset import Dataset
from tunefold.sources.scratch import resolve_output_folder
from tunefold.sources.versioned import ChangeSet, VersionedTables
from tunefold.streaming.feed import (
    FILES_PER_BATCH,
    CommitFn,
    deduplicate_event_stream,
    read_feed,
    process_available_batches,
)

__all__ = ["stream_index_plays", "stream_play_counts", "stream_extend_user_dictionary"]


def stream_index_plays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Append deduplicated plays to an indexed table; quarantine those that cannot be encoded in ``set_aside``."""
    data = Dataset(spark, data_dir)
    tables = VersionedTables(spark, resolve_output_folder(spark, out_dir))
    dictionaries = data.dictionaries

    def index_batch(events: DataFrame, commit: CommitFn) -> None:
        indexed, unmatched = split_unknown_rows(
            encode_ids(events, dictionaries, "null")
        )
        plays = indexed.select("event_id", "u_id", "t_id", "played_at")
        commit(ChangeSet(append={"indexed_plays": plays, "set_aside": unmatched}))

    process_available_batches(
        deduplicate_event_stream(read_feed(data, files_per_batch)), tables, index_batch
    )
    return tables.read("indexed_plays")


def stream_play_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain the play count and first and last play time per user-track pair, upserting only changed pairs."""
    tables = VersionedTables(
        spark, resolve_output_folder(spark, out_dir), keys={"counts": KEY_COLUMNS}
    )
    events = deduplicate_event_stream(
        read_feed(Dataset(spark, data_dir), files_per_batch).filter(has_keys())
    )
    counts = events.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("count"),
        F.min("played_at").alias("first_played_at"),
        F.max("played_at").alias("last_played_at"),
    )
    process_available_batches(
        counts,
        tables,
        lambda updates, commit: commit(ChangeSet(upsert={"counts": updates})),
        "update",
    )
    return tables.read("counts")


def stream_extend_user_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Assign the next available IDs to new users as they appear, in a persisted copy of the dictionary.

    The persisted dictionary is the only state, so an ID is either committed permanently or never visible.
    """
    data = Dataset(spark, data_dir)
    tables = VersionedTables(spark, resolve_output_folder(spark, out_dir))
    if not tables.has("user_index"):
        tables.commit(
            ChangeSet(
                append={
                    "user_index": data.user_index.withColumn("is_new", F.lit(False))
                }
            )
        )

    def add_users(events: DataFrame, commit: CommitFn) -> None:
        new_users = build_new_entries(
            tables.read("user_index"), events, "user_id", "u_id"
        )
        commit(
            ChangeSet(
                append={"user_index": new_users.withColumn("is_new", F.lit(True))}
            )
        )

    process_available_batches(
        read_feed(data, files_per_batch).select("user_id"), tables, add_users
    )
    return tables.read("user_index")

"""Read the feed as a stream and apply each micro-batch to versioned tables exactly once."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tunefold.runtime import cached, create_small_df, default_task_count
from tunefold.sources.dataset import FEED_COLUMNS, Dataset
from tunefold.sources.versioned import ChangeSet, VersionedTables

CommitFn = Callable[[ChangeSet], None]

FILES_PER_BATCH = 1000

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()


def read_feed(data: Dataset, files_per_batch: int) -> DataFrame:
    """Read the feed, a single file or a folder, as a stream with the declared schema.

    The schema is validated first, since a stream would silently read a missing column as null.
    """
    data.feed()
    schema = ", ".join(
        f"{name} {column_type}" for name, column_type in FEED_COLUMNS.items()
    )
    folder, _, name = data.path("play_feed").rpartition("/")
    reader = data.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A glob can match a single file, whereas a plain path must be a folder.
    return reader.parquet(f"{folder}/{{{name}}}")


def deduplicate_event_stream(feed: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark: the state store retains every
    ``event_id``, but no other columns.
    """
    return feed.dropDuplicates(["event_id"])


def process_available_batches(
    stream: DataFrame,
    tables: VersionedTables,
    handle: Callable[[DataFrame, CommitFn], None],
    mode: str = "append",
) -> None:
    """Call ``handle(batch, commit)`` for each available micro-batch; it must commit one change set.

    The batch ID is committed with the data. When Spark replays a batch after a restart, the batch
    is consumed to update the state store but is not applied again. An empty feed still creates
    empty output tables.
    """
    spark = stream.sparkSession

    def make_commit_fn(batch_id: int) -> CommitFn:
        return lambda change: tables.commit(change.with_notes(batch=batch_id))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if batch.count() and batch_id > tables.notes.get("batch", -1):
                handle(batch, make_commit_fn(batch_id))

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _state_store_defaults(spark):
        query = writer.option("checkpointLocation", f"{tables.folder}/_stream").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if "batch" not in tables.notes:
        handle(create_small_df(spark, [], stream.schema), make_commit_fn(-1))


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for on-disk RocksDB state, where the session has no explicit setting.

    A query copies the session config when it starts, so the original config can be restored on exit.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(default_task_count(spark)),
    }
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

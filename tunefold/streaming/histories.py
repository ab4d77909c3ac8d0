"""Per-user play counts, maintained in the streaming state store."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tunefold.functions.draws import hash_bucket
from tunefold.sources import files

_COUNTS_SCHEMA = "user_id string, t_id bigint, count bigint"
_COUNTS_ARROW_SCHEMA = pa.schema(
    {"user_id": pa.string(), "t_id": pa.int64(), "count": pa.int64()}
)
_STATE_SCHEMA = "counts binary"

# A Python call costs about as much as processing this many pairs, so users are bucketed into shared state entries.
_PAIRS_PER_BUCKET = 2000

# Leaves headroom for a feed that outgrows the initial counts.
_MIN_BUCKETS = 4096


def get_bucket_count(spark: SparkSession, initial_counts_path: str) -> int:
    """Return the number of state buckets. It is persisted next to the counts, as it must never change."""
    path = f"{initial_counts_path}.json"
    if not files.exists(spark, path):
        n_pairs = spark.read.schema(_COUNTS_SCHEMA).parquet(initial_counts_path).count()
        files.write_json(
            spark, path, {"buckets": max(_MIN_BUCKETS, n_pairs // _PAIRS_PER_BUCKET)}
        )
    return files.read_json(spark, path)["buckets"]


def stream_updated_histories(plays: DataFrame, initial_counts_path: str) -> DataFrame:
    """Emit all cumulative counts, by ``user_id`` and ``t_id``, for the users active in each batch.

    ``initial_counts_path`` points to a table of counts that seeds the state. It is read as a second
    stream whose files are all consumed once, in the first batch. Users are hashed into small
    buckets, whose state has one row per user and track regardless of the number of plays.
    """

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        accumulated = [_deserialize_counts(state.get[0])] if state.exists else []
        active_users = set()
        for chunk in chunks:
            new_counts = pa.table(
                [chunk[name].to_numpy() for name in _COUNTS_ARROW_SCHEMA.names],
                schema=_COUNTS_ARROW_SCHEMA,
            )
            grouped = pa.concat_tables([*accumulated, new_counts]).group_by(
                ["user_id", "t_id"], use_threads=False
            )
            accumulated = [
                grouped.aggregate([("count", "sum")]).rename_columns(
                    {"count_sum": "count"}
                )
            ]
            active_users.update(
                chunk["user_id"].to_numpy()[chunk["is_live"].to_numpy()]
            )
        (counts,) = accumulated
        state.update((_serialize_counts(counts),))
        if active_users:
            active_counts = counts.filter(
                pc.is_in(counts["user_id"], pa.array(active_users, pa.string()))
            )
            yield active_counts.to_pandas(use_threads=False)

    spark = plays.sparkSession
    initial_counts = (
        spark.readStream.schema(_COUNTS_SCHEMA)
        .parquet(initial_counts_path)
        .withColumn("is_live", F.lit(False))
    )
    combined = initial_counts.union(
        plays.select("user_id", "t_id", F.lit(1), F.lit(True))
    )
    buckets = combined.withColumn(
        "bucket", hash_bucket(get_bucket_count(spark, initial_counts_path), "user_id")
    ).groupBy("bucket")
    return buckets.applyInPandasWithState(
        update_state,
        _COUNTS_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _serialize_counts(counts: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, counts.schema, options=options) as writer:
        writer.write_table(counts)
    return sink.getvalue().to_pybytes()


def _deserialize_counts(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        bytes(payload), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()

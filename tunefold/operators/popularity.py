"""Track popularity by listener count."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_track_listeners(pairs: DataFrame) -> DataFrame:
    """Count ``listeners`` per track. The user-track pairs must be distinct."""
    return pairs.groupBy("t_id").agg(F.count("*").alias("listeners"))


def most_popular_tracks(listeners: DataFrame, k: int) -> Column:
    """Return the top ``k`` track ids by listener count as a constant array, breaking ties by higher id."""
    top_tracks = listeners.orderBy(F.desc("listeners"), F.desc("t_id")).take(k)
    return F.from_json(
        F.lit(json.dumps([row.t_id for row in top_tracks])), "array<bigint>"
    )

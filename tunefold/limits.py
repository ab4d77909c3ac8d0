"""Size thresholds for choosing between broadcast and shuffle plans and for sizing shuffles.

Each limit is a Spark configuration property. It affects the execution plan, never the rows returned.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer limit that can be overridden in the session configuration."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for the session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum stored size of a table that a lookup join broadcasts.
MAX_LOOKUP_BYTES = Limit("spark.tunefold.maxLookupBytes", 16 << 20)

# Maximum in-memory size of a set of vectors that is broadcast to every task.
MAX_BROADCAST_VECTOR_BYTES = Limit("spark.tunefold.maxSharedVectorBytes", 64 << 20)

# Number of vectors per side of a tile when two sets of vectors are joined with a shuffle.
TILE_ROWS = Limit("spark.tunefold.tileRows", 65_536)

# Maximum rows of a single key that one task may receive before the key is split as skewed.
HOT_KEY_ROWS = Limit("spark.tunefold.hotKeyRows", 2_000_000)

# Target rows per task for sorts and aggregations. Larger shuffles get more partitions.
TASK_ROWS = Limit("spark.tunefold.taskRows", 1_000_000)

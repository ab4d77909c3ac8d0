"""Deterministic pseudo-random values derived by hashing a row's keys and, where given, a seed.

Results are independent of partitioning and stable across task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1)."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), *keys), 64 - _DOUBLE_BITS
    )
    return bits / float(1 << _DOUBLE_BITS)


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket id from 0 to ``n_buckets`` - 1."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")

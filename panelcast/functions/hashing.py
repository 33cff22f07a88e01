"""Deterministic pseudo-random values per row key, stable across retries and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MD5_BUCKETS = 10_000


def hash_uniform(keys: Sequence[str], seed: int | str) -> Column:
    """Hash each key to a uniform value in [0, 1). Different seeds give independent values."""
    top_53_bits = F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), *keys), 11)
    return top_53_bits / float(2**53)


def md5_bucket(keys: Sequence[str], seed: int) -> Column:
    """Hash each key to a bucket from 0 to 9999, reproducible in any tool that supports MD5.

    The bucket is the first eight hex digits of the digest of `seed|key|key...`, modulo 10000.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *keys))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % MD5_BUCKETS
    ).cast("int")

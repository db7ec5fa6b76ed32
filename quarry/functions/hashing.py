"""Repeatable hash buckets of keys.

A row's bucket depends only on its key and a seed, never on partitioning or row order:
h = md5('<seed>:<key>') as lower-case hex, bucket = first 8 hex digits as an unsigned
number, modulo the number of buckets. Repeats of a row share its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    high32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (high32 % F.lit(buckets)).cast("int")

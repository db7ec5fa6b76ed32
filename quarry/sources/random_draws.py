"""Random integer draws as rows, for runs that need a fresh sample of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import hash_bucket


def random_integers(spark: SparkSession, n: int = 10, low: int = 0, high: int = 100, seed: int | None = None) -> DataFrame:
    """``n`` uniform integers in [low, high], both bounds included, as (id, value).

    Unseeded draws use ``rand``; a seeded draw hashes (seed, id), so it repeats exactly on
    any number of partitions. Draws are spread over tasks by ``range``.
    """
    span = high - low + 1
    rows = spark.range(n)
    if seed is None:
        value = F.lit(low) + F.floor(F.rand() * F.lit(span))
    else:
        value = F.lit(low) + hash_bucket(F.col("id"), seed, span)
    return rows.select("id", value.cast("int").alias("value"))

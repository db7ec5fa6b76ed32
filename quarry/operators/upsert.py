"""Latest versions and upserts by key, without a table format that supports MERGE.

``latest_versions`` is an aggregation (``max_by`` over an ordering struct), so it is
combined on each task before the shuffle: a key with many versions costs one row per
task. ``upsert`` is one full outer join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, as ``columns``."""
    columns = list(columns or rows.columns)
    payload = [c for c in columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order])
    chosen = rows.groupBy(key).agg(F.max_by(F.struct(*payload), ordering).alias("__v"))
    return chosen.select(*[F.col(key) if c == key else F.col(f"__v.{c}").alias(c) for c in columns])


def upsert(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``current`` with rows of ``changes`` replacing those of the same key (all columns,
    nulls included) and new keys inserted. Both sides must hold one row per key.
    """
    columns = current.columns
    incoming = changes.select(*[F.col(c).alias(f"__n_{c}") for c in columns], F.lit(True).alias("__new"))
    joined = current.join(incoming, current[key] == incoming[f"__n_{key}"], "full")
    return joined.select(
        *[F.when(F.col("__new"), F.col(f"__n_{c}")).otherwise(current[c]).alias(c) for c in columns]
    )

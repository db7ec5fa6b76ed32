"""Relational division: which groups have every member present in another relation.

"For all" is answered with one left join and one aggregation, never a correlated
subquery or a cross product. The present side is reduced to its distinct keys first, so
repeated rows can neither fan the join out nor change the answer, and the grouping
aggregates partially on each map task before the shuffle, so a group holding a large
share of the rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mark_present(members: DataFrame, member_key: Column, present_keys: DataFrame, key: str = "key") -> DataFrame:
    """Left-join ``members`` to the distinct ``present_keys`` (one column ``key``).

    Adds BOOLEAN ``present``: true when the member's key occurs among the present keys,
    false otherwise (a null key never occurs). Each member row is kept exactly once.
    """
    hits = present_keys.select(F.col(key).alias("__present_key")).where(F.col("__present_key").isNotNull()).distinct()
    joined = members.withColumn("__member_key", member_key).join(
        hits, F.col("__member_key") == F.col("__present_key"), "left"
    )
    return joined.withColumn("present", F.col("__present_key").isNotNull()).drop("__member_key", "__present_key")


def covered_groups(
    members: DataFrame,
    group: str,
    member: Column,
    member_key: Column,
    present_keys: DataFrame,
    key: str = "key",
) -> DataFrame:
    """Groups of ``members`` whose every non-null ``member`` has a key among ``present_keys``.

    A member whose key is null (no valid key) can never be present, so its group is not
    covered; members that are themselves null are ignored, so a group of only null
    members is covered. A null group value forms its own group.
    """
    marked = mark_present(members.withColumn("__member", member), member_key, present_keys, key)
    missing = F.col("__member").isNotNull() & ~F.col("present")
    return (
        marked.groupBy(group)
        .agg(F.count_if(missing).alias("__missing"))
        .where(F.col("__missing") == 0)
        .select(group)
    )

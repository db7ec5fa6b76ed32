"""Connected components of a link table, by alternating large-star and small-star steps.

Each round replaces a link by one to the smallest known neighbour (Kiveris et al.,
"Connected components in MapReduce and beyond", 2014) until every component is a star
around its smallest node. Only the number of links and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: every neighbour of a node is linked to the smallest of them."""
    sides = links
    if both_ways:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = sides.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    joined = sides.join(smallest, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.select("a", F.col("root").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    Repeated links, links to itself and either order of the two nodes are fine. Nodes
    without a link to another node have no row.
    """
    ordered = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    current, before = staged(ordered, "links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = staged(_towards_smallest(_towards_smallest(current, True), False), "links")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

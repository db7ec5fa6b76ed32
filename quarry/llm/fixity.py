"""Fixity audit of replicated web archives with hash trees.

Every record of both copies is hashed once. The records whose offsets lie in one range of a
file form a leaf of the file's tree, and neighbouring ranges form the nodes above, up to
the file itself. Copies of a file with equal root hashes are equal; for the others only the
branches whose hashes differ are followed, down to the records at fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged

LEAF_BYTES = 1 << 16
FAN_OUT = 64
# Levels of ranges below the file: 64 KiB, 4 MiB, 256 MiB and 16 GiB.
LEVELS = 4


def _hash_of(children: Column) -> Column:
    """One hash for the (place, hash) pairs of a node, in order of place."""
    return F.sha2(F.array_join(F.transform(F.array_sort(children), lambda c: F.concat_ws(":", c["place"], c["digest"])), ","), 256)


def measured(record: Column) -> tuple[Column, Column]:
    """(length, digest) of a record's bytes; a null record counts as an empty one."""
    body = F.coalesce(record.cast("binary"), F.lit(b""))
    return F.octet_length(body).cast("long").alias("length"), F.sha2(body, 256).alias("digest")


def record_hashes(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """(copy, file, place, record_id, length, digest) of every record of both copies."""
    sides = []
    for copy, records in (("primary", primary), ("replica", replica)):
        known = measured(F.col("record")) if "record" in records.columns else ("length", "digest")
        sides.append(
            records.select(
                F.lit(copy).alias("copy"), F.coalesce("file", F.lit("")).alias("file"),
                F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("place"), F.col("record_id").cast("long").alias("record_id"), *known,
            )
        )
    return sides[0].unionByName(sides[1])


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes above some nodes or records: each covers ``width`` places of theirs."""
    place = F.floor(F.col("place") / width).cast("long")
    pairs = F.collect_list(F.struct("place", "digest"))
    return nodes.withColumn("above", place).groupBy("copy", "file", "above").agg(_hash_of(pairs).alias("digest")).withColumnRenamed("above", "place")


def _differing(nodes: DataFrame, *keys: str) -> DataFrame:
    """Keys at which the two copies have different hashes, or only one of them has a node."""
    return nodes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("a"), F.max("digest").alias("b")).where("n < 2 OR a <> b").select(*keys)


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, record_id, length, fault) of every record that differs between two copies.

    Both frames have the columns file, offset, record_id and record (bytes), or instead of the
    record its length and digest as :func:`measured` gives them. The fault is
    'changed', 'missing' (only the primary has it) or 'added' (only the replica has it). Equal
    records repeated at one offset count as one; a null record counts as an empty one, a null
    file as '' and a null offset as -1. Two empty copies are equal. Other columns are ignored.
    """
    records = staged(record_hashes(primary, replica), "record-hashes")
    levels = [staged(_parents(records.dropDuplicates(["copy", "file", "place", "digest"]), LEAF_BYTES), "hash-tree")]
    for _ in range(LEVELS - 1):
        levels.append(staged(_parents(levels[-1], FAN_OUT), "hash-tree"))
    roots = levels[-1].groupBy("copy", "file").agg(_hash_of(F.collect_list(F.struct("place", "digest"))).alias("digest"))
    wrong = _differing(roots, "file")
    followed = levels[-1].join(wrong, "file", "left_semi")
    for below in [*reversed(levels[:-1]), records]:
        wrong = _differing(followed, "file", "place").withColumnRenamed("place", "above")
        width = LEAF_BYTES if below is records else FAN_OUT
        followed = below.withColumn("above", F.floor(F.col("place") / width).cast("long")).join(wrong, ["file", "above"], "left_semi").drop("above")
    held = {side: F.sort_array(F.collect_set(F.when(F.col("copy") == side, F.col("digest")))) for side in ("primary", "replica")}
    compared = followed.groupBy("file", "place").agg(
        held["primary"].alias("own"), held["replica"].alias("other"),
        F.min("record_id").alias("record_id"), F.max("length").alias("length"),
    )
    fault = F.when(F.size("other") == 0, "missing").when(F.size("own") == 0, "added").otherwise("changed")
    return compared.where("own <> other").select("file", F.col("place").alias("offset"), "record_id", "length", fault.alias("fault"))

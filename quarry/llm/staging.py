"""Intermediate tables and Arrow batches shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import fresh_folder

ROWS_AT_ONCE = 256


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    What follows reads files that survive the loss of an executor, instead of repeating
    the work behind ``df``.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files behind; the session's setting is restored after them."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def raw_text(df: DataFrame, id_column: str, text_column: str, *more: str) -> DataFrame:
    """(id, text as UTF-8 bytes, further columns); a null text becomes an empty one."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text")
    return df.select(F.col(id_column).cast("long").alias("id"), text, *more)


def map_rows(
    df: DataFrame,
    per_slice: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
    rows_at_once: int = ROWS_AT_ONCE,
) -> DataFrame:
    """Apply ``per_slice`` to few rows at a time, so that long texts stay few in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                made = per_slice(batch.slice(at, rows_at_once))
                if made is not None and made.num_rows:
                    yield made

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a sorted partition into tables of whole groups.

    Yields (rows, index of the first row of each group). The rows of the last group of a
    batch wait for the next batch, so a group is never split; callers bound its size.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        first, last = (tuple(waiting[i][k][j].as_py() for k in keys) for i, j in ((0, 0), (-1, -1)))
        if first == last:
            continue
        rows = pa.Table.from_batches(waiting).combine_chunks()
        starts = group_starts(rows, keys)
        yield rows.slice(0, int(starts[-1])), starts[:-1]
        waiting = rows.slice(int(starts[-1])).combine_chunks().to_batches()
    if waiting:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        yield rows, group_starts(rows, keys)


def group_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    changed = np.zeros(rows.num_rows, dtype=bool)
    changed[0] = True
    for key in keys:
        values = rows[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def in_tiles(df: DataFrame, keys: Sequence[str], spread_by: str, rows_in_group: str, block_rows: int) -> DataFrame:
    """Deal groups out to tiles so that any two rows of a group meet in a tile.

    A group of n rows gets ceil(n / ``block_rows``) blocks, and each pair of blocks is a
    tile (``tile_x``, ``tile_y``): a large group is compared by many tasks, none of which
    holds more than about two blocks. ``own_block`` names a row's block; the rows of one
    block also meet in the tile of that block alone.
    """
    blocks = F.ceil(F.col(rows_in_group) / F.lit(block_rows)).cast("int")
    own = F.pmod(F.xxhash64(F.col(spread_by)), F.col("blocks")).cast("int")
    dealt = df.withColumn("blocks", blocks).withColumn("own_block", own)
    dealt = dealt.withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (
        dealt.withColumn("tile_x", F.least("own_block", "other_block"))
        .withColumn("tile_y", F.greatest("own_block", "other_block"))
        .drop("blocks", "other_block")
        .repartition(*keys, "tile_x", "tile_y")
        .sortWithinPartitions(*keys, "tile_x", "tile_y")
    )

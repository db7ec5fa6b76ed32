"""Tables kept as a log of changes, so that a batch writes only the rows that it touches.

Each batch of a stream is a folder of changed rows. A reader takes the newest row of every key from the last
compacted table and the batches after it. Compaction is a job of its own, run now and then.
The compacted table names the stream it belongs to: a stream with a new checkpoint, which sends
all rows again, starts a log of its own and takes the table over with its first batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.upsert import latest_versions
from quarry.sources.published import publish, versions

_DONE = "batch long"


def _log(output: str, stream: str | None) -> str:
    return f"{output}/changes/{stream}"


def append_changes(output: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that adds each batch's rows (one per key) to the log at ``output``.

    A batch that is replayed after a failure replaces its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        folder = f"{_log(output, stream)}/{batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        spark.createDataFrame([(batch_id,)], _DONE).coalesce(1).write.json(f"{folder}/_done")
        known = versions(spark, f"{output}/compacted")
        if not known or known[0].writer != stream:
            publish(batch.limit(0), f"{output}/compacted", stream, -1)

    return write


def _state(spark: SparkSession, output: str, keys: Sequence[str]) -> tuple[DataFrame, str | None, int]:
    """(the newest row of every key, the stream that wrote them, its last whole batch)."""
    known = versions(spark, f"{output}/compacted")
    if not known:
        raise FileNotFoundError(f"no change log under {output}")
    base = known[0]
    rows = spark.read.parquet(f"{output}/compacted/{base.folder}")
    try:
        done = [r.batch for r in spark.read.schema(_DONE).json(f"{_log(output, base.writer)}/*/_done").where(F.col("batch") > base.step).collect()]
    except AnalysisException:
        done = []
    if not done:
        return rows, base.writer, base.step
    log = _log(output, base.writer)
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)/[^/]+$", 1).cast("long")
    changes = spark.read.schema(rows.schema).parquet(*[f"{log}/{batch}" for batch in done]).withColumn("_batch", number)
    together = rows.withColumn("_batch", F.lit(-1).cast("long")).unionByName(changes).withColumn("_key", F.struct(*keys))
    newest = latest_versions(together, "_key", ["_batch"], ["_key", *rows.columns])
    return newest.select(*rows.columns), base.writer, max(done)


def read_changes(spark: SparkSession, output: str, *keys: str) -> DataFrame:
    """The current rows of the log at ``output``, one per ``keys``."""
    return _state(spark, output, keys)[0]


def compact(spark: SparkSession, output: str, *keys: str) -> None:
    """Write the current rows as one table, so that readers no longer need the batches behind it.

    Safe beside a running stream and after a stop at any point.
    """
    rows, stream, last = _state(spark, output, keys)
    publish(rows, f"{output}/compacted", stream, last)

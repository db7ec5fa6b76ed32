"""Sources, sinks and triggers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.sources.published import publish, read_published, versions

__all__ = ["file_stream", "overwrite_each_batch", "read_published", "run_until_done", "start", "upsert_each_batch"]


def file_stream(spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream of rows of ``schema``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def overwrite_each_batch(output_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink replacing the published table by each batch's full result.

    A stop at any point leaves the table before. Read it with :func:`read_published`.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, output_path)

    return write


def upsert_each_batch(output: str, key: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink merging each batch's rows into the published table by ``key``.

    Rows of the batch (one per key) replace the table's rows of the same key and new keys
    are inserted. Each version records the stream and the batch that made it: a batch
    replayed after a failure starts from the same earlier version again, and a stream with a new
    checkpoint, which sends all rows again, starts from an empty table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = batch.persist()
        own = [v for v in versions(spark, output) if v.writer == stream]
        earlier = [v for v in own if v.step < batch_id]
        merged = batch
        if earlier:
            current = spark.read.parquet(f"{output}/{earlier[0].folder}")
            merged = current.join(batch.select(key), key, "left_anti").unionByName(batch)
        publish(merged, output, stream, batch_id, replay=len(own) > len(earlier))
        batch.unpersist()

    return write


def start(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "complete",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_until_done(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()

"""The streaming jobs: each takes a source folder, an output location and a checkpoint.

Results after all input has arrived equal the batch queries of the same name in
:mod:`quarry.plans`; between batches they show the input seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.messages import record_message
from quarry.functions.tokens import explode_tokens
from quarry.operators.cleaning import clean_listings
from quarry.operators.division import covered_groups
from quarry.plans.catalogue import MAKER_COVERAGE_SQL, products_of_type
from quarry.plans.exports import EXPORT_LATEST_STATE_SQL, VERSION_ORDER
from quarry.plans.pricing import LISTING_PREPARATION_SQL
from quarry.plans.records import RECORD_MESSAGES_SQL
from quarry.plans.words import WORD_COUNT_SQL
from quarry.sources.delimited import PC_SCHEMA
from quarry.sources.exports import FIELD_NAMES, parse_export, snapshot_date
from quarry.streaming.changes import append_changes
from quarry.streaming.common import file_stream, overwrite_each_batch, start

# Layouts of the arriving files, so a stream can start before its first file lands.
EXPORT_LINE_SCHEMA = "file_name string, line_no int, received_at timestamp_ntz, raw binary"
TEXT_LINE_SCHEMA = "file_name string, line_no bigint, line string"
DRAW_SCHEMA = "run_id bigint, pos int, value int, drawn_at timestamp_ntz, logged_at timestamp_ntz"
RECORD_SCHEMA = "record_id bigint, name string, role string, received_at timestamp_ntz"


def export_price_summary(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Per-group price summary of the cleaned export lines, kept current per batch.

    The state is one (sum, min, max, count) per group; the mean is derived from it.
    """
    lines = file_stream(spark, source, EXPORT_LINE_SCHEMA, files_per_batch)
    rows = clean_listings(parse_export(lines))
    summary = rows.groupBy("neighbourhood_group").agg(
        F.sum(F.col("price").cast("bigint")).alias("total"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("count"),
    )
    published = summary.select(
        "neighbourhood_group",
        (F.col("total") / F.col("count")).alias("average_price"),
        "min_price",
        "max_price",
        "count",
    )
    return start(published, checkpoint, overwrite_each_batch(output), "complete", trigger, "export_price_summary")


def export_upsert(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Latest version of each listing id from streamed export lines, upserted by id.

    The state holds one version per id and only ever moves to a newer one by the order
    (snapshot date, arrival, file, line), so a late file never overrides newer data. Each
    batch emits the ids it touched (update mode), and only those rows are written, to a log of
    changes; read it with :func:`quarry.streaming.changes.read_changes`.
    """
    lines = file_stream(spark, source, EXPORT_LINE_SCHEMA, files_per_batch)
    parsed = parse_export(lines).where(F.col("id").isNotNull()).withColumn("snapshot_date", snapshot_date(F.col("file_name")))
    columns = ["snapshot_date", *FIELD_NAMES]
    payload = [c for c in columns if c != "id"]
    latest = parsed.groupBy("id").agg(
        F.max_by(F.struct(*payload), F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("v")
    )
    published = latest.select(*[F.col("id") if c == "id" else F.col(f"v.{c}").alias(c) for c in columns])
    return start(published, checkpoint, append_changes(output), "update", trigger, "export_upsert")


def stock_coverage(
    spark: SparkSession,
    product: DataFrame,
    source: str,
    output: str,
    checkpoint: str,
    type_value: str = "PC",
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Covered makers against a static catalogue while stock units stream in.

    The stream's state is the set of distinct stock models seen; after each batch the
    covered makers are recomputed from the catalogue and that set (sizes bounded by the
    catalogue, not by the stock). Stock is only added, so a maker never leaves.
    """
    units = file_stream(spark, source, PC_SCHEMA, files_per_batch)
    keys = units.select(F.col("model").cast("bigint").alias("key")).where(F.col("key").isNotNull()).groupBy("key").count()
    members = products_of_type(product, type_value)

    def publish(batch: DataFrame, batch_id: int) -> None:
        covered = covered_groups(members, "maker", F.col("model"), F.col("key"), batch.select("key"))
        overwrite_each_batch(output)(covered, batch_id)

    return start(keys, checkpoint, publish, "complete", trigger, "stock_coverage")


def word_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, column: str = "line",
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Running word counts of streamed text lines; counts never decrease.

    Each batch writes the words it touched to a log of changes; read it with
    :func:`quarry.streaming.changes.read_changes`.
    """
    lines = file_stream(spark, source, TEXT_LINE_SCHEMA, files_per_batch)
    counts = lines.select(explode_tokens(F.col(column))).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return start(counts, checkpoint, append_changes(output), "update", trigger, "word_counts")


def draw_hourly(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Hourly statistics of the draw log by draw time, late and repeated rows included.

    The state is one entry per (hour, run) holding the run's positions seen (at most ten)
    and its extremes, so a repeated (run, pos) row changes nothing and a late row updates
    its hour whenever it arrives. No watermark drops late rows. Hours are tumbling windows
    of the stored wall-clock times, independent of the session time zone.
    """
    rows = file_stream(spark, source, DRAW_SCHEMA, files_per_batch)
    per_run = rows.groupBy(F.window(F.col("drawn_at"), "1 hour").start.alias("window_start"), "run_id").agg(
        F.collect_set("pos").alias("positions"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum(F.size("positions")).cast("bigint").alias("draws"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        overwrite_each_batch(output)(hourly, batch_id)

    return start(per_run, checkpoint, publish, "complete", trigger, "draw_hourly")


def record_messages(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Append each record's processing sentence to a Parquet table exactly once.

    The file sink commits each batch's files in its own log under the output folder, so
    readers of the folder never see a batch twice, also across restarts.
    """
    records = file_stream(spark, source, RECORD_SCHEMA, files_per_batch)
    messages = records.select("record_id", record_message(F.col("name"), F.col("role")).alias("message"))
    writer = (
        messages.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .queryName("record_messages")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Columns each published table holds, in order.
PRICE_SUMMARY_COLUMNS = ("neighbourhood_group", "average_price", "min_price", "max_price", "count")
UPSERT_COLUMNS = ("snapshot_date", *FIELD_NAMES)
DRAW_HOURLY_COLUMNS = ("window_start", "runs", "draws", "min_value", "max_value")


# Plain-SQL statements (DuckDB dialect) of each stream's result once all input has arrived:
# the batch statements of the same results, and the hourly draw statistics.
EXPORT_PRICE_SUMMARY_SQL = LISTING_PREPARATION_SQL
EXPORT_UPSERT_SQL = EXPORT_LATEST_STATE_SQL
STOCK_COVERAGE_SQL = MAKER_COVERAGE_SQL
WORD_COUNTS_SQL = WORD_COUNT_SQL
RECORD_MESSAGES_STREAM_SQL = RECORD_MESSAGES_SQL
DRAW_HOURLY_SQL = """
WITH draws AS (SELECT DISTINCT run_id, pos, value, drawn_at FROM number_draws)
SELECT date_trunc('hour', drawn_at) AS window_start, count(DISTINCT run_id) AS runs, count(*) AS draws,
       min(value) AS min_value, max(value) AS max_value
FROM draws GROUP BY 1
"""

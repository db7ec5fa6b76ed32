"""Task records rendered as processing sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.messages import record_message
from quarry.sources.tables import read_table


def render_records(records: DataFrame) -> DataFrame:
    """(record_id, message) for each record; names and roles are inserted exactly as stored."""
    return records.select("record_id", record_message(F.col("name"), F.col("role")).alias("message"))


def record_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing sentence of every task record."""
    return render_records(read_table(spark, data_dir, "task_records"))


RECORD_MESSAGES_SQL = """
SELECT record_id, 'Processing ' || coalesce(name, 'null') || ' and role - ' || coalesce(role, 'null') AS message
FROM task_records
"""

"""Named tables: the Parquet inputs, session views and published catalog tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``.

    Parquet gives column pruning and filter pushdown for free: only the columns a query
    touches are read, and predicates reach the row-group statistics.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, frames: Mapping[str, DataFrame]) -> None:
    """Publish DataFrames as session views, replacing views of the same name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a view or catalog table by name."""
    return spark.table(name)


def qualified(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def ensure_database(spark: SparkSession, database: str | None, location: str | None = None) -> None:
    """Create the database unless it exists, optionally at an explicit location."""
    if not database:
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def save_as_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Create or replace a Parquet table, schema included, with the rows of ``df``.

    With ``path`` the table's files live at that location (an external table), which
    keeps reruns independent of leftovers in the session's warehouse folder.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


# Options of the delimited hand-off tables. Values round-trip exactly: the separator,
# quotes and line-ending characters are quoted, surrounding blanks are kept and an empty
# string stays empty. NULL is written as U+FDD0, a code point that Unicode keeps out of
# text, since a reader cannot tell a quoted null mark from a plain one. Quoted values may
# span lines, so each file is read whole (the writer makes one file per task, so reads stay
# parallel).
HANDOFF_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\ufdd0",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def create_text_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    location: str | None = None,
    options: Mapping[str, str] | None = None,
    stored_as: str = "csv",
) -> None:
    """Declare a delimited text table unless it already exists (``CREATE TABLE IF NOT EXISTS``).

    ``stored_as='csv'`` (the default) is a Spark CSV table that round-trips any text and
    works with any catalog. ``stored_as='textfile'`` is a Hive text table (comma-delimited,
    no quoting, so commas inside values split fields); it needs a Hive-enabled session.
    An existing table keeps its rows.
    """
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
    )
    where = f" LOCATION '{location}'" if location else ""
    if stored_as == "textfile":
        sep = (options or {}).get("sep", ",")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) ROW FORMAT DELIMITED FIELDS TERMINATED BY '{_sql_text(sep)}' "
            f"STORED AS TEXTFILE{where}"
        )
        return
    opts = dict(HANDOFF_OPTIONS)
    opts.update(options or {})
    rendered = ", ".join(f"'{k}' '{_sql_text(v)}'" for k, v in opts.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING csv OPTIONS ({rendered}){where}")


def insert_overwrite(df: DataFrame, name: str) -> None:
    """Replace a table's rows, keeping its schema; columns bind by position, not by name."""
    df.write.insertInto(name, overwrite=True)


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")

"""Plain-text sources and sinks: folders of line files and 'key<TAB>value' outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (recursively) as (file_name, line).

    A line ends at a line feed, a carriage return or the pair, none of which is kept.
    ``file_name`` is the full path of the file read. Large files are split across tasks.
    """
    frame = spark.read.option("recursiveFileLookup", "true").text(path)
    return frame.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row into a folder of part files, replacing the folder."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def text_sink(df: DataFrame, path: str, sep: str = "\t", null_value: str = "\\N") -> None:
    """Write every row as one line, its columns joined by ``sep`` (null as ``null_value``),
    into a folder of text part files, replacing the folder."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(null_value)) for c in df.columns]
    write_lines(df.select(F.concat_ws(sep, *fields).alias("line")), path)


def render_counts(counts: DataFrame, key: str = "word", value: str = "count", sep: str = "\t") -> DataFrame:
    """Render (key, value) rows as 'key<sep>value' text lines in column ``line``."""
    return counts.select(F.concat_ws(sep, F.col(key), F.col(value).cast("string")).alias("line"))


def read_counts_text(spark: SparkSession, path: str, key: str = "word", value: str = "count", sep: str = "\t") -> DataFrame:
    """Read 'key<sep>value' lines back as (key STRING, value BIGINT); splits at the last separator."""
    lines = spark.read.text(path)
    cut = F.length("value") - F.locate(sep, F.reverse("value")) + 1
    return lines.select(
        F.substring(F.col("value"), F.lit(1), cut - 1).alias(key),
        F.substring(F.col("value"), cut + 1, F.length("value")).cast("bigint").alias(value),
    )

"""Delimited text files read against a declared or inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quarry.functions.codepage import recode_text

# Stock units as headerless comma-separated text, in file order.
PC_SCHEMA = "id bigint, model int, speed int, ram int, c2 int, c3 string, price int"
# Catalogue products as headerless comma-separated text, in file order.
PRODUCT_SCHEMA = "maker string, model string, type string"


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", null_value: str = "\\N") -> DataFrame:
    """Read headerless delimited files against a fixed schema, binding fields by position.

    Permissive: missing fields and unparsable numbers become null, extra fields are
    ignored, ``null_value`` and empty unquoted fields are null, and a quoted empty field
    is an empty string. Files are split across tasks.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", sep)
        .option("nullValue", null_value)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def csv_scan_inferred(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    encoding: str = "cp1251",
    schema: StructType | str | None = None,
    options: dict[str, str] | None = None,
    path_column: str | None = None,
) -> DataFrame:
    """Read delimited files with a header, in a single-byte code page such as Windows-1251.

    Spark 4 reads only Unicode and ISO-8859-1 charsets, so the file is read as ISO-8859-1
    and text columns and column names are then mapped to the code page (lossless for
    single-byte code pages). Pass ``schema`` to skip the extra pass that inference costs,
    ``options`` for further CSV options (such as ``escape``), and ``path_column`` to add
    each row's file path under that name.
    """
    reader = spark.read.option("header", "true").option("sep", sep).option("encoding", "ISO-8859-1")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    source = reader.csv(path)
    names = [_recode_name(f.name, encoding) for f in source.schema.fields]
    columns = [
        (recode_text(F.col(f"`{f.name}`"), encoding) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")).alias(n)
        for f, n in zip(source.schema.fields, names)
    ]
    if path_column:
        columns.append(F.col("_metadata.file_path").alias(path_column))
    return source.select(*columns)


def _recode_name(name: str, codepage: str) -> str:
    try:
        return name.encode("latin-1").decode(codepage)
    except (UnicodeEncodeError, UnicodeDecodeError):
        return name

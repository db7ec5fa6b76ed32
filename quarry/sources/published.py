"""Tables by location that are replaced whole without ever being half written.

A table alternates between two folders. A new version goes to the folder that is not
current, and only then a marker inside it makes it so. Readers always find a whole table, a stop at
any point leaves the version before, and a table may be computed from itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FOLDERS = ("v0", "v1")
_MARKER = "number long, writer string, step long, folder string"


@dataclass(frozen=True)
class Version:
    """A whole version: its number, and which step of which writer made it."""

    number: int
    writer: str | None
    step: int | None
    folder: str


def versions(spark: SparkSession, path: str) -> list[Version]:
    """The whole versions of a table, the current one first (one or two, none if never written)."""
    found = []
    for folder in FOLDERS:
        try:
            row = spark.read.schema(_MARKER).json(f"{path}/{folder}/_published").first()
        except AnalysisException:
            continue
        if row is not None:
            found.append(Version(*row))
    return sorted(found, key=lambda v: -v.number)


def publish(
    df: DataFrame, path: str, writer: str | None = None, step: int | None = None, replay: bool = False, options: dict | None = None
) -> str:
    """Make the rows of ``df`` the current version of the table at ``path``; returns its folder.

    ``df`` may read the current version. With ``replay`` the new version takes the place
    of the current one instead, and ``df`` may read the one before. ``options`` are those
    of the Parquet writer.
    """
    spark = df.sparkSession
    known = versions(spark, path)
    number = known[0].number + 1 if known else 0
    folder = next((f for f in FOLDERS if known and (f == known[0].folder) == replay), FOLDERS[0])
    df.write.mode("overwrite").options(**(options or {})).parquet(f"{path}/{folder}")
    marker = spark.createDataFrame([(number, writer, step, folder)], _MARKER)
    marker.coalesce(1).write.json(f"{path}/{folder}/_published")
    return f"{path}/{folder}"


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a published table."""
    known = versions(spark, path)
    if not known:
        raise FileNotFoundError(f"no published version under {path}")
    return spark.read.parquet(f"{path}/{known[0].folder}")


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """:func:`publish`, then point the catalog table ``name`` to the new version and return it.

    The catalog table may be among the inputs of ``df``.
    """
    spark, folder = df.sparkSession, publish(df, path)
    columns = [(f.name, f.dataType) for f in df.schema.fields]
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema.fields] == columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=folder, source="parquet", schema=df.schema)
    return spark.table(name)

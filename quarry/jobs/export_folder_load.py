"""Export folder job: raw export files in; one typed table of all their rows out.

Each run takes in only the files that no earlier run has loaded. Its rows and the record of its
files form one load, a folder of its own, which counts only once a marker names it. A run
stopped at any point before that leaves no trace in the table, and the next run takes the same
files again, so files are neither lost nor doubled however they fall into runs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.common import session
from quarry.sources.exports import FIELD_NAMES, read_export_files, snapshot_date

# The part of a file's path that names an export file.
FILE_NAME = r"(exports/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+)$"


def _name(path: str) -> Column:
    """The export file's name in a path, or the whole path if it has none."""
    found = F.regexp_extract(path, FILE_NAME, 1)
    return F.when(found != "", found).otherwise(F.col(path))


def _loads(spark: SparkSession, output: str, part: str) -> list[str]:
    try:
        marked = spark.read.schema("load string").json(f"{output}/_loads").collect()
    except AnalysisException:
        return []
    return [f"{output}/{row.load}/{part}" for row in marked]


def read_loaded(spark: SparkSession, output: str) -> DataFrame:
    """(file_name, snapshot_date, the 16 listing columns) of all files loaded so far."""
    loads = _loads(spark, output, "rows")
    if not loads:
        raise FileNotFoundError(f"no loaded files under {output}")
    return spark.read.parquet(*loads)


def new_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """(path, file_name) of the files in ``folder`` that no load holds; no file is opened."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    files = listed.select("path", _name("path").alias("file_name"))
    loads = _loads(spark, output, "files")
    return files.join(spark.read.parquet(*loads), "file_name", "left_anti") if loads else files


def run(spark: SparkSession, folder: str, output: str) -> int:
    """Load the new files of ``folder`` into the table at ``output``; returns how many there were.

    Only their names reach the driver, which lists the folder anyway. A line ends at a line
    feed, a carriage return or both, and blank lines give no row.
    """
    files = new_files(spark, folder, output).collect()
    if not files:
        return 0
    load = f"load-{uuid.uuid4().hex}"
    spark.createDataFrame([(f.file_name,) for f in files], "file_name string").write.parquet(f"{output}/{load}/files")
    rows = read_export_files(spark, [f.path for f in files]).withColumn("file_name", _name("file_name"))
    rows.select("file_name", snapshot_date(F.col("file_name")).alias("snapshot_date"), *FIELD_NAMES).write.parquet(f"{output}/{load}/rows")
    spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").json(f"{output}/_loads")
    return len(files)


def main(argv: list[str] | None = None) -> None:
    import argparse

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--exports", required=True, help="folder where export files arrive")
    p.add_argument("--output", required=True, help="location of the loaded table")
    args = p.parse_args(argv)
    print(f"{run(session('export-folder-load'), args.exports, args.output)} new files")


if __name__ == "__main__":
    main()

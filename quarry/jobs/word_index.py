"""Word index job: text lines in; per word the files that hold it out, laid out for lookups.

The index is sorted by word across its files, and each file stores the first and last word of
its parts. Looking up one word therefore opens only the files, and reads only the parts,
whose range holds it. A word found in very many files spreads over several index files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tokens import explode_tokens
from quarry.jobs.common import session
from quarry.sources.published import publish, read_published

# Size of a part whose range of words is stored on its own.
PART_BYTES = 4 << 20


def index_rows(lines: DataFrame) -> DataFrame:
    """(word, file_name, occurrences, first_line, files) of every word and file that holds it."""
    held = lines.select("file_name", "line_no", explode_tokens(F.col("line"))).groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line")
    )
    files = held.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    return held.join(files, "word").select("word", "file_name", "occurrences", "first_line", "files")


def run(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Replace the index at ``output`` by one of ``lines`` (file_name, line_no, line) and return it."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = index_rows(lines).repartitionByRange(tasks, "word", "file_name").sortWithinPartitions("word", "file_name")
    publish(ordered, output, options={"parquet.block.size": PART_BYTES})
    return read_published(spark, output)


def look_up(spark: SparkSession, output: str, word: str) -> DataFrame:
    """The index rows of one word."""
    return read_published(spark, output).where(F.col("word") == F.lit(word))


def main(argv: list[str] | None = None) -> None:
    import argparse

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--lines", required=True, help="Parquet table of text lines (file_name, line_no, line)")
    p.add_argument("--output", required=True, help="location of the index")
    args = p.parse_args(argv)
    spark = session("word-index")
    run(spark, spark.read.parquet(args.lines), args.output)


if __name__ == "__main__":
    main()

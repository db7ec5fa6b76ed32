"""Word count job: text lines in, a folder of 'word<TAB>count' text files out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.words import count_words_to_text
from quarry.sources.text import read_text_lines


def run(spark: SparkSession, lines: DataFrame, output_path: str, column: str = "line") -> None:
    count_words_to_text(lines, output_path, column)


def main(argv: list[str] | None = None) -> None:
    import argparse

    from quarry.jobs.common import session

    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--input", required=True, help="folder of text files, or a Parquet table with --column")
    p.add_argument("--format", choices=("text", "parquet"), default="text")
    p.add_argument("--column", default="line", help="text column of a Parquet input")
    p.add_argument("--output", required=True)
    args = p.parse_args(argv)
    spark = session("word-count")
    lines = read_text_lines(spark, args.input) if args.format == "text" else spark.read.parquet(args.input)
    run(spark, lines, args.output, "line" if args.format == "text" else args.column)


if __name__ == "__main__":
    main()

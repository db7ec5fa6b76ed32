"""Listing preparation job: raw export files in; cleaned hand-off table and price summary out.

The input is either the export files themselves or a table of their lines. Decodes
Windows-1251, skips header lines, binds fields by position,
keeps the eight stored columns as whole numbers where numeric, drops incomplete rows and
rows available 15 days a year or fewer, then publishes

* ``processed_listings`` – a declared comma-separated hand-off table, rows replaced; with
  the listing id first if it is kept, and
* ``price_distribution`` – mean, least and greatest price and rows per district group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs.common import Outputs, parser, session
from quarry.operators.cleaning import STORED_COLUMNS, clean_listings
from quarry.plans.listings import price_summary
from quarry.sources.exports import parse_export, read_export_files
from quarry.sources.tables import HANDOFF_OPTIONS, create_text_table, insert_overwrite, save_as_table

HANDOFF_COLUMNS = (
    ("neighbourhood_group", "string"), ("neighbourhood", "string"), ("room_type", "string"), ("price", "int"),
    ("minimum_nights", "int"), ("number_of_reviews", "int"), ("calculated_host_listings_count", "int"),
    ("availability_365", "int"),
)


def handoff_schema(keep_id: bool) -> str:
    columns = ((("id", "bigint"),) if keep_id else ()) + HANDOFF_COLUMNS
    return ", ".join(f"{n} {t}" for n, t in columns)


def read_export(spark: SparkSession, path: str, export_format: str = "lines") -> DataFrame:
    """Typed listing rows of an export: a Parquet table of raw lines, or the raw files."""
    if export_format == "files":
        return read_export_files(spark, path)
    return parse_export(spark.read.parquet(path))


def read_handoff(spark: SparkSession, path: str, keep_id: bool = False) -> DataFrame:
    """Read a hand-off table's files by location (for a later application without the catalog)."""
    return spark.read.options(**HANDOFF_OPTIONS).schema(handoff_schema(keep_id)).csv(path)


def prepared_rows(parsed: DataFrame, keep_id: bool = False) -> DataFrame:
    """Cleaned listing rows of typed export rows (with ``id`` first when ``keep_id``)."""
    if keep_id:
        parsed = parsed.where(F.col("id").isNotNull())
    return clean_listings(parsed, keep=("id",) if keep_id else ())


def run(spark: SparkSession, parsed: DataFrame, outputs: Outputs, keep_id: bool = False) -> DataFrame:
    """Publish the hand-off table and ``price_distribution`` from typed export rows;
    returns the summary table.

    The cleaned rows are written once to the hand-off table; the summary is computed from
    that table rather than from a second parse of the raw lines.
    """
    rows = prepared_rows(parsed, keep_id)
    table = outputs.name("processed_listings")
    if spark.catalog.tableExists(table) and spark.table(table).columns != rows.columns:
        spark.sql(f"DROP TABLE {table}")
    create_text_table(spark, table, handoff_schema(keep_id), outputs.path("processed_listings"))
    insert_overwrite(rows, table)
    handed_off = spark.table(table).select(*STORED_COLUMNS)
    save_as_table(price_summary(handed_off), outputs.name("price_distribution"), outputs.path("price_distribution"))
    return spark.table(outputs.name("price_distribution"))


def main(argv: list[str] | None = None) -> None:
    p = parser(__doc__.splitlines()[0])
    p.add_argument("--export", required=True, help="export files, or a Parquet table of their lines")
    p.add_argument("--export-format", choices=("lines", "files"), default="lines",
                   help="lines: Parquet table (file_name, line_no, received_at, raw); files: the raw files")
    p.add_argument("--keep-id", action="store_true", help="keep the listing id in the hand-off table")
    args = p.parse_args(argv)
    spark = session("listing-preparation")
    parsed = read_export(spark, args.export, args.export_format)
    run(spark, parsed, Outputs(spark, args.output, args.database), args.keep_id)


if __name__ == "__main__":
    main()

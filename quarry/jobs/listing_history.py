"""Listing history job: export lines in; every version of every listing with its period out.

A listing's version on a snapshot date is that date's line that arrived last. Snapshots that
repeat the version before them continue its period. Each stored period also lists the snapshots
that confirm it, so a file that arrives late can split or extend the periods around its date without
any earlier export line. Only listings named in the new lines are recomputed, and the same
lines in any order of runs, or repeated, give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.jobs.common import Outputs, parser, session
from quarry.operators.upsert import latest_versions
from quarry.sources.exports import FIELD_NAMES, parse_export, snapshot_date
from quarry.sources.published import publish_table, read_published, versions

VALUES = tuple(c for c in FIELD_NAMES if c != "id")
HISTORY_COLUMNS = ("id", "valid_from", "valid_to", *VALUES)
# What makes one line of a date win over another of the same listing.
ARRIVAL = ("received_at", "file_name", "line_no")


def dated_versions(parsed: DataFrame, values=VALUES) -> DataFrame:
    """(id, seen, ``values``): each listing's version on every snapshot date that names it.

    ``seen`` holds the date and the arrival of the line.
    """
    seen = F.struct(snapshot_date(F.col("file_name")).alias("snapshot_date"), *ARRIVAL)
    lines = parsed.where(F.col("id").isNotNull()).select("id", seen.alias("seen"), *values)
    return newest_of_date(lines)


def newest_of_date(lines: DataFrame) -> DataFrame:
    keyed = lines.withColumn("key", F.struct("id", F.col("seen.snapshot_date").alias("day")))
    return latest_versions(keyed, "key", ["seen"], ["key", *lines.columns]).drop("key")


def periods(dated: DataFrame) -> DataFrame:
    """The history rows of dated versions, with ``seen``, all snapshots of each period."""
    by_date = Window.partitionBy("id").orderBy("seen.snapshot_date")
    values = F.struct(*VALUES)
    opened = dated.withColumn("opens", ~values.eqNullSafe(F.lag(values).over(by_date)))
    numbered = opened.withColumn("period", F.sum(F.col("opens").cast("int")).over(by_date))
    merged = numbered.groupBy("id", "period").agg(
        F.min("seen.snapshot_date").alias("valid_from"), F.any_value(values).alias("values"), F.sort_array(F.collect_list("seen")).alias("seen")
    )
    next_period = F.lead("valid_from").over(Window.partitionBy("id").orderBy("period"))
    return merged.select("id", "valid_from", next_period.alias("valid_to"), "values.*", "seen")


def run(spark: SparkSession, parsed: DataFrame, outputs: Outputs) -> DataFrame:
    """Take typed export rows into the table ``listing_history`` and return it."""
    path = outputs.path("listing_history")
    fresh = dated_versions(parsed)
    if not versions(spark, path):
        return publish_table(periods(fresh), outputs.name("listing_history"), path)
    stored = read_published(spark, path)
    touched = fresh.select("id").distinct()
    known = stored.join(touched, "id", "left_semi").select("id", F.explode("seen").alias("seen"), *VALUES)
    corrected = periods(newest_of_date(known.unionByName(fresh)))
    return publish_table(stored.join(touched, "id", "left_anti").unionByName(corrected), outputs.name("listing_history"), path)


def main(argv: list[str] | None = None) -> None:
    p = parser(__doc__.splitlines()[0])
    p.add_argument("--export", required=True, help="Parquet table of new export lines (file_name, line_no, received_at, raw)")
    args = p.parse_args(argv)
    spark = session("listing-history")
    run(spark, parse_export(spark.read.parquet(args.export)), Outputs(spark, args.output, args.database))


if __name__ == "__main__":
    main()

"""Listings through time: their past versions, and what prices were on every past day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.jobs import listing_history as history_job
from quarry.jobs.common import Outputs
from quarry.operators.cleaning import STORED_COLUMNS, clean_listings
from quarry.sources.exports import parse_export, snapshot_date
from quarry.sources.published import publish_table
from quarry.sources.tables import read_table


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every listing in the exports, with the dates between which it held."""
    parsed = parse_export(read_table(spark, data_dir, "listing_export"))
    return history_job.run(spark, parsed, Outputs.fresh(spark, "listing-history")).select(*history_job.HISTORY_COLUMNS)


def tree_nodes(first: Column, end: Column, levels: int) -> Column:
    """The fewest nodes of a binary tree over days that cover ``first`` up to, not including, ``end``.

    Node (level, place) covers the 2**level days from place * 2**level on.
    """

    def at_level(level: Column) -> Column:
        low, high = F.ceil(first / F.pow(F.lit(2), level)).cast("int"), F.floor(end / F.pow(F.lit(2), level)).cast("int")
        left = F.when((low < high) & (low % 2 == 1), F.struct(level.alias("level"), low.alias("place")))
        right = F.when((low < high) & (high % 2 == 1), F.struct(level.alias("level"), (high - 1).alias("place")))
        return F.array(left, right)

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at_level)))


def daily_price_summaries(export: DataFrame) -> DataFrame:
    """(as_of, neighbourhood_group, average_price, min_price, max_price, count) of every day.

    Covers each calendar day from the first to the last snapshot date. A listing counts with the version that
    held that day, if that version is complete and available more than 15 days a year.

    A version holds for a run of days. The run is split into a few nodes of a binary tree over
    the days, prices are combined per node, and each day combines the nodes above it. So there are never
    rows for each listing and day, and least and greatest prices come out as exactly as sums.
    """
    snapshot = snapshot_date(F.col("file_name"))
    first, last = export.agg(F.min(snapshot), F.max(snapshot)).first()
    days = (last - first).days + 1 if first else 0
    dated = history_job.dated_versions(parse_export(export), STORED_COLUMNS).where(F.col("seen.snapshot_date").isNotNull())
    day = F.date_diff("seen.snapshot_date", F.lit(first).cast("date"))
    replaced = F.lead(day).over(Window.partitionBy("id").orderBy(day))
    held = dated.select(*STORED_COLUMNS, day.alias("day"), F.coalesce(replaced, F.lit(days)).alias("end"))
    nodes = clean_listings(held, keep=("day", "end")).select(
        "neighbourhood_group", "price", F.inline(tree_nodes(F.col("day"), F.col("end"), max(days - 1, 0).bit_length()))
    )
    summed = nodes.groupBy("level", "place", "neighbourhood_group").agg(
        F.sum("price").alias("total"), F.min("price").alias("least"), F.max("price").alias("greatest"), F.count(F.lit(1)).alias("n")
    )
    width = F.pow(F.lit(2), F.col("level")).cast("int")
    below = F.explode(F.sequence(F.col("place") * width, F.col("place") * width + width - 1))
    per_day = summed.withColumn("day", below).groupBy("day", "neighbourhood_group").agg(
        (F.sum("total") / F.sum("n")).alias("average_price"), F.min("least").alias("min_price"),
        F.max("greatest").alias("max_price"), F.sum("n").alias("count"),
    )
    return per_day.select(F.date_add(F.lit(first).cast("date"), F.col("day")).alias("as_of"), *per_day.columns[1:])


def price_distribution_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price summary per district group of every past day, published as a table."""
    outputs = Outputs.fresh(spark, "price-days")
    summaries = daily_price_summaries(read_table(spark, data_dir, "listing_export"))
    return publish_table(summaries, outputs.name("daily_price_distribution"), outputs.path("daily_price_distribution"))

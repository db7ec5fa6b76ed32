"""Rental listing summaries over the ``listings`` snapshot table.

Cleaned rows are those of :func:`quarry.operators.cleaning.clean_listings`. Group and
neighbourhood values compare exactly: ' Северный' and 'северный' are groups of their own.
All grouping is hash aggregation with a partial step on each task before the shuffle, so
a neighbourhood or host with a large share of the rows adds one row per task, not one
per listing, to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.jobs.common import Outputs
from quarry.operators.cleaning import STORED_COLUMNS, clean_listings
from quarry.sources.tables import create_text_table, insert_overwrite, read_table, save_as_table


def cleaned(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return clean_listings(read_table(spark, data_dir, "listings"), keep=keep)


def listing_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight stored columns of complete listings available more than 15 days a year."""
    return cleaned(spark, data_dir)


def price_summary(rows: DataFrame, keys=("neighbourhood_group",)) -> DataFrame:
    """Mean, least and greatest price and row count per group of ``keys``."""
    return rows.groupBy(*keys).agg(
        F.avg("price").alias("average_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("count"),
    )


def publish_price_distribution(rows: DataFrame, name: str = "price_distribution", path: str | None = None) -> DataFrame:
    """Write the per-group price summary as a table, replacing it, and return the table."""
    save_as_table(price_summary(rows), name, path)
    return rows.sparkSession.table(name)


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price summary per district group over cleaned listings, published as a table."""
    outputs = Outputs.fresh(spark, "price-distribution")
    return publish_price_distribution(
        cleaned(spark, data_dir), outputs.name("price_distribution"), outputs.path("price_distribution")
    )


def neighbourhood_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and price range per (group, neighbourhood)."""
    return cleaned(spark, data_dir).groupBy("neighbourhood_group", "neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("average_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def group_room_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean price per (group, room type)."""
    return cleaned(spark, data_dir).groupBy("neighbourhood_group", "room_type").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("average_price")
    )


def group_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and mean price per (group, neighbourhood), per group and overall (ROLLUP).

    ``level`` is 2 for pairs, 1 for group subtotals and 0 for the grand total.
    """
    rolled = cleaned(spark, data_dir).rollup("neighbourhood_group", "neighbourhood").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("average_price"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "neighbourhood_group", "neighbourhood", "listings", "average_price")


def neighbourhood_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhoods ranked by mean price within their group, dense ranks from 1.

    The window runs over the aggregated pairs (one row per neighbourhood), never over
    listing rows.
    """
    pairs = cleaned(spark, data_dir).groupBy("neighbourhood_group", "neighbourhood").agg(F.avg("price").alias("average_price"))
    order = Window.partitionBy("neighbourhood_group").orderBy(F.col("average_price").desc())
    return pairs.select("neighbourhood_group", "neighbourhood", "average_price", F.dense_rank().over(order).cast("int").alias("rank"))


def price_quantiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quartiles per group, interpolated linearly at position q·(n−1).

    ``percentile`` keeps a count per distinct price (not a list of rows), merged across
    tasks, so memory follows the number of distinct prices in a group.
    """
    q = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return cleaned(spark, data_dir).groupBy("neighbourhood_group").agg(q.alias("q")).select(
        "neighbourhood_group",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per group in one pass (Greenwald–Khanna sketches).

    The rank error is at most n/accuracy, far inside 1% of n at the default accuracy;
    every answer is a price that occurs in its group.
    """
    q = F.percentile_approx("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return cleaned(spark, data_dir).groupBy("neighbourhood_group").agg(q.alias("q")).select(
        "neighbourhood_group",
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
    )


def approx_distinct_hosts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hosts per group (HyperLogLog++), over all listing rows."""
    listings = read_table(spark, data_dir, "listings")
    return listings.groupBy("neighbourhood_group").agg(
        F.approx_count_distinct("host_id", rsd).cast("double").alias("hosts")
    )


def host_listings(listings: DataFrame) -> DataFrame:
    """Distinct listing ids per host, with the stated counts' range.

    Rows are first reduced to one per (host, listing), a shuffle on both columns, so a
    management company with a tenth of all listings spreads over every task instead of
    landing in one; the per-host step then combines on each task before its shuffle.
    """
    per_listing = listings.groupBy("host_id", "id").agg(
        F.min("calculated_host_listings_count").alias("low"),
        F.max("calculated_host_listings_count").alias("high"),
    )
    return per_listing.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("low").alias("stated_min"),
        F.max("high").alias("stated_max"),
    )


def host_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: actual listings against the count the source states."""
    counts = host_listings(read_table(spark, data_dir, "listings"))
    matches = F.when(
        F.col("stated_min").isNotNull(),
        (F.col("stated_min") == F.col("listings")) & (F.col("stated_max") == F.col("listings")),
    )
    return counts.select("host_id", "listings", "stated_min", "stated_max", matches.alias("matches"))


def host_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host with at least two listings: listings, and the least, greatest and mean nightly
    price over them (each listing once), for spotting management companies and their range.
    """
    per_listing = read_table(spark, data_dir, "listings").groupBy("host_id", "id").agg(F.max("price").alias("price"))
    per_host = per_listing.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )
    return per_host.where(F.col("listings") >= 2)


def top_hosts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` hosts with the most listings, ties by host id; ranks 1..n.

    ``orderBy().limit()`` plans as a top-k: each task keeps its best ``n`` and only those
    meet in one task.
    """
    counts = host_listings(read_table(spark, data_dir, "listings")).select("host_id", "listings")
    top = counts.orderBy(F.col("listings").desc(), F.col("host_id").asc()).limit(n)
    order = Window.orderBy(F.col("listings").desc(), F.col("host_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "host_id", "listings")


def listing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing id, all 16 columns unchanged (rows sharing an id are copies)."""
    listings = read_table(spark, data_dir, "listings")
    return listings.dropDuplicates(["id"])


def geo_cell_density(spark: SparkSession, data_dir: str, cells_per_degree: int = 100) -> DataFrame:
    """Distinct listings per 0.01-degree cell, identified by its south-west corner."""
    listings = read_table(spark, data_dir, "listings")
    located = listings.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    cells = located.select(
        "id",
        F.floor(F.col("latitude") * F.lit(float(cells_per_degree))).cast("bigint").alias("lat_cell"),
        F.floor(F.col("longitude") * F.lit(float(cells_per_degree))).cast("bigint").alias("lon_cell"),
    ).distinct()
    return cells.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("listings"))


# The declared hand-off table of cleaned listings.
HANDOFF_SCHEMA = (
    "neighbourhood_group string, neighbourhood string, room_type string, price int, minimum_nights int, "
    "number_of_reviews int, calculated_host_listings_count int, availability_365 int"
)


def handoff_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned listings twice into a declared CSV hand-off table; read back the second set.

    Create-if-absent keeps the table; insert-overwrite replaces its rows and binds columns by
    position. Text with commas, quotes, Cyrillic letters and surrounding blanks survives.
    """
    outputs = Outputs.fresh(spark, "handoff")
    table, location = outputs.name("processed_listings"), outputs.path("processed_listings")
    rows = cleaned(spark, data_dir)
    create_text_table(spark, table, HANDOFF_SCHEMA, location)
    insert_overwrite(rows, table)
    create_text_table(spark, table, HANDOFF_SCHEMA, location)
    insert_overwrite(rows.where(F.col("availability_365") > 200), table)
    return spark.table(table).select(*STORED_COLUMNS)


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------------------

CLEANED_CTE = """
cleaned AS (
  SELECT id, neighbourhood_group, neighbourhood, room_type, price, minimum_nights, number_of_reviews,
         calculated_host_listings_count, availability_365
  FROM listings
  WHERE neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
    AND price IS NOT NULL AND minimum_nights IS NOT NULL AND number_of_reviews IS NOT NULL
    AND calculated_host_listings_count IS NOT NULL AND availability_365 IS NOT NULL
    AND availability_365 > 15
)"""

LISTING_CLEANING_SQL = f"""
WITH {CLEANED_CTE}
SELECT neighbourhood_group, neighbourhood, room_type, price, minimum_nights, number_of_reviews,
       calculated_host_listings_count, availability_365 FROM cleaned
"""

PRICE_DISTRIBUTION_SQL = f"""
WITH {CLEANED_CTE}
SELECT neighbourhood_group, avg(price) AS average_price, min(price) AS min_price, max(price) AS max_price,
       count(*) AS count
FROM cleaned GROUP BY neighbourhood_group
"""

NEIGHBOURHOOD_PRICE_STATS_SQL = f"""
WITH {CLEANED_CTE}
SELECT neighbourhood_group, neighbourhood, count(*) AS listings, avg(price) AS average_price,
       min(price) AS min_price, max(price) AS max_price
FROM cleaned GROUP BY neighbourhood_group, neighbourhood
"""

GROUP_ROOM_PRICES_SQL = f"""
WITH {CLEANED_CTE}
SELECT neighbourhood_group, room_type, count(*) AS listings, avg(price) AS average_price
FROM cleaned GROUP BY neighbourhood_group, room_type
"""

GROUP_PRICE_ROLLUP_SQL = f"""
WITH {CLEANED_CTE}
SELECT CAST(2 - grouping(neighbourhood_group) - grouping(neighbourhood) AS INTEGER) AS level,
       neighbourhood_group, neighbourhood, count(*) AS listings, avg(price) AS average_price
FROM cleaned GROUP BY ROLLUP (neighbourhood_group, neighbourhood)
"""

NEIGHBOURHOOD_PRICE_RANK_SQL = f"""
WITH {CLEANED_CTE},
pairs AS (SELECT neighbourhood_group, neighbourhood, avg(price) AS average_price FROM cleaned GROUP BY ALL)
SELECT neighbourhood_group, neighbourhood, average_price,
       CAST(dense_rank() OVER (PARTITION BY neighbourhood_group ORDER BY average_price DESC) AS INTEGER) AS rank
FROM pairs
"""

PRICE_QUANTILES_BY_GROUP_SQL = f"""
WITH {CLEANED_CTE}
SELECT neighbourhood_group,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75
FROM cleaned GROUP BY neighbourhood_group
"""

HOST_LISTING_COUNTS_SQL = """
SELECT host_id, count(DISTINCT id) AS listings,
       min(calculated_host_listings_count) AS stated_min, max(calculated_host_listings_count) AS stated_max,
       CASE WHEN min(calculated_host_listings_count) IS NOT NULL THEN
         min(calculated_host_listings_count) = count(DISTINCT id) AND max(calculated_host_listings_count) = count(DISTINCT id)
       END AS matches
FROM listings GROUP BY host_id
"""

TOP_HOSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY listings DESC, host_id) AS INTEGER) AS rank, host_id, listings
FROM (SELECT host_id, count(DISTINCT id) AS listings FROM listings GROUP BY host_id)
ORDER BY listings DESC, host_id LIMIT 20
"""

LISTING_DEDUP_SQL = """
SELECT DISTINCT ON (id) * FROM listings
"""

GEO_CELL_DENSITY_SQL = """
SELECT CAST(floor(latitude * 100.0) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100.0) AS BIGINT) AS lon_cell,
       count(DISTINCT id) AS listings
FROM listings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY ALL
"""

HANDOFF_TABLE_ROUNDTRIP_SQL = f"""
WITH {CLEANED_CTE}
SELECT neighbourhood_group, neighbourhood, room_type, price, minimum_nights, number_of_reviews,
       calculated_host_listings_count, availability_365 FROM cleaned WHERE availability_365 > 200
"""

HOST_PRICE_SPREAD_SQL = """
SELECT host_id, count(*) AS listings, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM (SELECT host_id, id, max(price) AS price FROM listings GROUP BY host_id, id)
GROUP BY host_id HAVING count(*) >= 2
"""

"""A clean product catalogue: one spelling per maker and type, one row per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keys import model_key
from quarry.jobs.common import Outputs
from quarry.plans.catalogue import STOCK_TABLES
from quarry.sources.published import publish_table
from quarry.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"


def _bare(column: str) -> Column:
    return F.trim(F.col(column), F.lit(WHITE_SPACE))


def standardise(product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) rows of a catalogue (maker, model, type).

    Makers that differ only in case or in white space around them are one maker. It is written in its
    most frequent spelling; of equally frequent ones, in the first by code point. The clean rows
    are distinct (maker, model as a number, type), and standardising them again changes nothing.
    Rejected rows stay as stored, once each, with how often they occur and why: 'no_key' (the model is no whole
    number), 'no_maker' or 'bad_type'.
    """
    rows = product.groupBy("maker", "model", "type").agg(F.count(F.lit(1)).alias("occurrences"))
    kind = F.create_map(*[F.lit(part) for name in STOCK_TABLES for part in (name.lower(), name)])[F.lower(_bare("type"))]
    rows = rows.select(
        "*", _bare("maker").alias("spelling"), F.lower(_bare("maker")).alias("same"), model_key(F.col("model")).alias("key"), kind.alias("kind")
    )
    named = F.col("spelling") != ""
    used = rows.where(named).groupBy("same", "spelling").agg(F.sum("occurrences").alias("n"))
    standard = used.groupBy("same").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("standard"))
    problems = [("no_key", F.col("key").isNull()), ("no_maker", ~F.coalesce(named, F.lit(False))), ("bad_type", F.col("kind").isNull())]
    checked = rows.withColumn("reasons", F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in problems])))
    clean = checked.where(F.size("reasons") == 0).select("same", "key", "kind").distinct().join(standard, "same")
    rejected = checked.where(F.size("reasons") > 0).select("maker", "model", "type", "occurrences", "reasons")
    return clean.select(F.col("standard").alias("maker"), F.col("key").alias("model"), F.col("kind").alias("type")), rejected


def publish_catalogue(product: DataFrame, outputs: Outputs) -> DataFrame:
    """Replace the tables ``clean_catalogue``, which is returned, and ``rejected_products``."""
    clean, rejected = standardise(product)
    publish_table(rejected, outputs.name("rejected_products"), outputs.path("rejected_products"))
    return publish_table(clean, outputs.name("clean_catalogue"), outputs.path("clean_catalogue"))


def catalogue_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue with one spelling per maker and type, published beside its rejected rows."""
    return publish_catalogue(read_table(spark, data_dir, "product"), Outputs.fresh(spark, "catalogue"))


# The clean catalogue in plain SQL (DuckDB dialect).
CATALOGUE_STANDARDISATION_SQL = r"""
WITH bare AS (
  SELECT regexp_replace(maker, '^\s+|\s+$', '', 'g') AS maker,
         TRY_CAST(regexp_extract(model, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS model,
         lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type
  FROM product
),
spellings AS (SELECT lower(maker) AS same, maker, count(*) AS n FROM bare WHERE maker <> '' GROUP BY ALL),
standard AS (
  SELECT same, maker FROM spellings QUALIFY row_number() OVER (PARTITION BY same ORDER BY n DESC, maker) = 1
)
SELECT DISTINCT s.maker, b.model, CASE b.type WHEN 'pc' THEN 'PC' WHEN 'laptop' THEN 'Laptop' ELSE 'Printer' END AS type
FROM bare b JOIN standard s ON lower(b.maker) = s.same
WHERE b.model IS NOT NULL AND b.type IN ('pc', 'laptop', 'printer')
"""

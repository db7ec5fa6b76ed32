"""Computer catalogue queries: coverage of catalogue models by stock, and catalogue checks.

Inputs: ``product(maker, model, type)`` with models as text, and the stock tables
``pc``, ``laptop`` and ``printer`` with integer models, one row per unit. Types compare
exactly (case and blanks matter). A product's key is its model read as a whole number
(see :mod:`quarry.functions.keys`); a unit matches a product when its model equals the key.

Every query reduces repeated rows with partial aggregation before shuffling, and joins
catalogue keys with distinct stock keys, so one brand or one model holding a large share
of the rows does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keys import canonical_whole_number, is_whole_number, model_key
from quarry.operators.division import covered_groups, mark_present
from quarry.sources.tables import read_table

# Product types and the stock table that holds units of each.
STOCK_TABLES = {"PC": "pc", "Laptop": "laptop", "Printer": "printer"}


def products_of_type(product: DataFrame, type_value: str) -> DataFrame:
    """Catalogue rows of one exact type, with their key."""
    return product.where(F.col("type") == F.lit(type_value)).withColumn("key", model_key(F.col("model")))


def stock_keys(stock: DataFrame) -> DataFrame:
    """Distinct non-null stock models as BIGINT ``key``."""
    return stock.select(F.col("model").cast("bigint").alias("key")).where(F.col("key").isNotNull()).distinct()


def covered_makers(product: DataFrame, stock: DataFrame, type_value: str = "PC") -> DataFrame:
    """Makers whose every non-null catalogue model of ``type_value`` has a key in ``stock``."""
    members = products_of_type(product, type_value)
    return covered_groups(members, "maker", F.col("model"), F.col("key"), stock_keys(stock))


def maker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makers whose every PC catalogue model occurs in the PC stock."""
    return covered_makers(read_table(spark, data_dir, "product"), read_table(spark, data_dir, "pc"), "PC")


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per maker, the two counts of the coverage join: catalogue PC models after a left join
    to every matching stock unit, and the matched units.

    The join fans out (a product row appears once per matching unit), but the fan-out is
    never materialised: units are first counted per model, and a product row with ``m``
    matches adds ``m`` (at least 1 when its model is non-null) and ``m`` to the two counts.
    """
    product = products_of_type(read_table(spark, data_dir, "product"), "PC")
    units = (
        read_table(spark, data_dir, "pc")
        .select(F.col("model").cast("bigint").alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    joined = product.join(units, "key", "left").withColumn("m", F.coalesce(F.col("units"), F.lit(0)))
    return joined.groupBy("maker").agg(
        F.sum(F.when(F.col("model").isNotNull(), F.greatest(F.col("m"), F.lit(1))).otherwise(0)).cast("bigint").alias("count_p_model"),
        F.sum("m").cast("bigint").alias("count_pc_model"),
    )


def all_stock(spark: SparkSession, data_dir: str, columns=("id", "model")) -> DataFrame:
    """Units of every stock table, tagged with the table (``stock``) and its product ``type``."""
    parts = [
        read_table(spark, data_dir, table).select(F.lit(table).alias("stock"), F.lit(type_value).alias("type"), *columns)
        for type_value, table in STOCK_TABLES.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def coverage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product type, the makers covered by that type's stock table.

    One pass over the catalogue: its rows meet the distinct (type, model) pairs of all
    stock tables in one join, and coverage is decided per (type, maker).
    """
    members = (
        read_table(spark, data_dir, "product")
        .where(F.col("type").isin(*STOCK_TABLES))
        .withColumn("key", model_key(F.col("model")))
    )
    present = (
        all_stock(spark, data_dir, ("model",))
        .select(F.col("type").alias("stock_type"), F.col("model").cast("bigint").alias("stock_key"))
        .where(F.col("stock_key").isNotNull())
        .distinct()
        .withColumn("present", F.lit(True))
    )
    marked = members.join(
        present, (F.col("type") == F.col("stock_type")) & (F.col("key") == F.col("stock_key")), "left"
    )
    missing = F.col("model").isNotNull() & F.col("present").isNull()
    return marked.groupBy("type", "maker").agg(F.count_if(missing).alias("missing")).where("missing = 0").select("type", "maker")


def missing_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PC catalogue models (maker, model as stored) that keep their maker from coverage."""
    members = products_of_type(read_table(spark, data_dir, "product"), "PC").where(F.col("model").isNotNull())
    marked = mark_present(members, F.col("key"), stock_keys(read_table(spark, data_dir, "pc")))
    return marked.where(~F.col("present")).select("maker", "model").distinct()


def orphan_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """PC units whose model is the key of no PC catalogue product."""
    keys = products_of_type(read_table(spark, data_dir, "product"), "PC").select("key").where(F.col("key").isNotNull()).distinct()
    units = read_table(spark, data_dir, "pc").select("id", "model").where(F.col("model").isNotNull()).distinct()
    return units.join(keys, F.col("model").cast("bigint") == F.col("key"), "left_anti")


def stock_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock units matching a catalogue model whose type is not the stock table's type.

    All stock tables are matched against the distinct (key, type) pairs of the catalogue in
    one join.
    """
    product = (
        read_table(spark, data_dir, "product")
        .select(model_key(F.col("model")).alias("key"), F.col("type").alias("product_type"))
        .where(F.col("key").isNotNull())
        .distinct()
    )
    units = all_stock(spark, data_dir).where(F.col("model").isNotNull()).distinct()
    matched = units.join(product, F.col("model").cast("bigint") == F.col("key"))
    return (
        matched.where(~F.col("product_type").eqNullSafe(F.col("type")))
        .select("stock", "id", "model", "product_type")
        .distinct()
    )


# Problems the catalogue audit reports, in the order they are checked.
AUDIT_REASONS = ("null_maker", "null_model", "bad_model", "padded_model", "bad_type", "repeated")


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each problem of each distinct catalogue row, with how often that row occurs."""
    rows = read_table(spark, data_dir, "product").groupBy("maker", "model", "type").agg(F.count(F.lit(1)).alias("occurrences"))
    model = F.col("model")
    checks = [
        ("null_maker", F.col("maker").isNull()),
        ("null_model", model.isNull()),
        ("bad_model", model.isNotNull() & ~is_whole_number(model)),
        ("padded_model", is_whole_number(model) & (canonical_whole_number(model) != model)),
        ("bad_type", ~F.coalesce(F.col("type").isin(*STOCK_TABLES), F.lit(False))),
        ("repeated", F.col("occurrences") > 1),
    ]
    reasons = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in checks]), lambda r: r.isNotNull())
    return rows.select("maker", "model", "type", F.explode(reasons).alias("reason"), "occurrences")


def maker_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and maker: distinct matching units, their price total and mean price."""
    owners = (
        read_table(spark, data_dir, "product")
        .where(F.col("type").isin(*STOCK_TABLES))
        .select(F.col("type").alias("owner_type"), "maker", model_key(F.col("model")).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )
    units = all_stock(spark, data_dir, ("id", "model", "price")).where(F.col("model").isNotNull()).distinct()
    owned = (
        units.join(owners, (F.col("type") == F.col("owner_type")) & (F.col("model").cast("bigint") == F.col("key")))
        .select("type", "maker", "id", "price")
        .distinct()
    )
    return owned.groupBy("type", "maker").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").cast("bigint").alias("total_price"),
        F.avg("price").alias("avg_price"),
    )


def pc_config_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit count and price range of PC stock per (speed, ram) configuration."""
    units = read_table(spark, data_dir, "pc").select("id", "speed", "ram", "price").distinct()
    return units.groupBy("speed", "ram").agg(
        F.count(F.lit(1)).alias("units"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def cheapest_pc_per_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each maker's cheapest PC units, ties included.

    The lowest price per maker is an aggregate (combined on each task before the
    shuffle), then units are joined back on (maker, price); no window has to hold a
    whole maker's units in one task.
    """
    owners = products_of_type(read_table(spark, data_dir, "product"), "PC").where(F.col("key").isNotNull()).select("maker", "key").distinct()
    units = read_table(spark, data_dir, "pc").select("id", "model", "price").where(F.col("model").isNotNull() & F.col("price").isNotNull()).distinct()
    owned = units.join(owners, F.col("model").cast("bigint") == F.col("key")).select("maker", "id", "model", "price")
    lowest = owned.groupBy("maker").agg(F.min("price").alias("low")).withColumnRenamed("maker", "low_maker")
    cheapest = owned.join(
        lowest, F.col("maker").eqNullSafe(F.col("low_maker")) & (F.col("price") == F.col("low"))
    )
    return cheapest.select("maker", "id", "model", "price").distinct()


def maker_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per maker, distinct catalogue models of each type side by side."""
    bucket = (
        F.when(F.col("type") == "PC", "pc")
        .when(F.col("type") == "Laptop", "laptop")
        .when(F.col("type") == "Printer", "printer")
        .otherwise("other")
    )
    distinct_models = read_table(spark, data_dir, "product").select("maker", bucket.alias("bucket"), "model").distinct()

    def count_of(name: str):
        return F.count_if((F.col("bucket") == name) & F.col("model").isNotNull()).alias(f"{name}_models")

    return distinct_models.groupBy("maker").agg(count_of("pc"), count_of("laptop"), count_of("printer"), count_of("other"))


def maker_coverage_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per maker: distinct PC models, how many are stocked, their ratio and full coverage."""
    members = (
        read_table(spark, data_dir, "product")
        .where(F.col("type") == "PC")
        .select("maker", "model")
        .distinct()
        .withColumn("key", model_key(F.col("model")))
    )
    marked = mark_present(members, F.col("key"), stock_keys(read_table(spark, data_dir, "pc")))
    counted = marked.groupBy("maker").agg(
        F.count("model").alias("models"),
        F.count_if(F.col("model").isNotNull() & F.col("present")).alias("stocked"),
    )
    return counted.select(
        "maker",
        "models",
        "stocked",
        F.when(F.col("models") > 0, F.col("stocked") / F.col("models")).alias("ratio"),
        (F.col("stocked") == F.col("models")).alias("covered"),
    )


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------------------

_KEYED = """
keyed AS (
  SELECT maker, model, type,
         TRY_CAST(regexp_extract(model, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS key
  FROM product
)"""

MAKER_COVERAGE_SQL = f"""
WITH {_KEYED}
SELECT maker FROM keyed WHERE type = 'PC'
GROUP BY maker
HAVING count(*) FILTER (WHERE model IS NOT NULL
                        AND (key IS NULL OR key NOT IN (SELECT model FROM pc WHERE model IS NOT NULL))) = 0
"""

COVERAGE_COUNTS_SQL = f"""
WITH {_KEYED}
SELECT k.maker, count(k.model) AS count_p_model, count(pc.model) AS count_pc_model
FROM keyed k LEFT JOIN pc ON pc.model = k.key
WHERE k.type = 'PC'
GROUP BY k.maker
"""

COVERAGE_BY_TYPE_SQL = f"""
WITH {_KEYED},
stock AS (
  SELECT 'PC' AS type, model FROM pc UNION ALL
  SELECT 'Laptop', model FROM laptop UNION ALL
  SELECT 'Printer', model FROM printer
)
SELECT k.type, k.maker FROM keyed k
WHERE k.type IN ('PC', 'Laptop', 'Printer')
GROUP BY k.type, k.maker
HAVING count(*) FILTER (WHERE k.model IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM stock s WHERE s.type = k.type AND s.model = k.key)) = 0
"""

MISSING_MODELS_SQL = f"""
WITH {_KEYED}
SELECT DISTINCT maker, model FROM keyed k
WHERE type = 'PC' AND model IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pc WHERE pc.model = k.key)
"""

ORPHAN_STOCK_SQL = f"""
WITH {_KEYED}
SELECT DISTINCT id, model FROM pc
WHERE model IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM keyed k WHERE k.type = 'PC' AND k.key = pc.model)
"""

STOCK_TYPE_MISMATCH_SQL = f"""
WITH {_KEYED},
stock AS (
  SELECT 'pc' AS stock, 'PC' AS expected, id, model FROM pc UNION ALL
  SELECT 'laptop', 'Laptop', id, model FROM laptop UNION ALL
  SELECT 'printer', 'Printer', id, model FROM printer
)
SELECT DISTINCT s.stock, s.id, s.model, k.type AS product_type
FROM stock s JOIN keyed k ON k.key = s.model
WHERE k.type IS DISTINCT FROM s.expected
"""

CATALOGUE_AUDIT_SQL = """
WITH rows AS (
  SELECT maker, model, type, count(*) AS occurrences FROM product GROUP BY ALL
),
checked AS (
  SELECT *, regexp_full_match(model, '\\s*[+-]?[0-9]+\\s*') AS whole,
         CAST(TRY_CAST(regexp_extract(model, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS HUGEINT) AS VARCHAR) AS plain
  FROM rows
)
SELECT maker, model, type, 'null_maker' AS reason, occurrences FROM checked WHERE maker IS NULL
UNION ALL SELECT maker, model, type, 'null_model', occurrences FROM checked WHERE model IS NULL
UNION ALL SELECT maker, model, type, 'bad_model', occurrences FROM checked WHERE model IS NOT NULL AND NOT whole
UNION ALL SELECT maker, model, type, 'padded_model', occurrences FROM checked WHERE whole AND plain <> model
UNION ALL SELECT maker, model, type, 'bad_type', occurrences FROM checked
          WHERE type IS NULL OR type NOT IN ('PC', 'Laptop', 'Printer')
UNION ALL SELECT maker, model, type, 'repeated', occurrences FROM checked WHERE occurrences > 1
"""

MAKER_STOCK_VALUE_SQL = f"""
WITH {_KEYED},
stock AS (
  SELECT DISTINCT 'PC' AS type, id, model, price FROM pc UNION ALL
  SELECT DISTINCT 'Laptop', id, model, price FROM laptop UNION ALL
  SELECT DISTINCT 'Printer', id, model, price FROM printer
),
owned AS (
  SELECT DISTINCT s.type, k.maker, s.id, s.price
  FROM stock s JOIN keyed k ON k.type = s.type AND k.key = s.model
)
SELECT type, maker, count(*) AS units, CAST(sum(price) AS BIGINT) AS total_price, avg(price) AS avg_price
FROM owned GROUP BY type, maker
"""

PC_CONFIG_PRICES_SQL = """
SELECT speed, ram, count(*) AS units, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM (SELECT DISTINCT id, speed, ram, price FROM pc) GROUP BY speed, ram
"""

CHEAPEST_PC_PER_MAKER_SQL = f"""
WITH {_KEYED},
owned AS (
  SELECT DISTINCT k.maker, pc.id, pc.model, pc.price
  FROM pc JOIN keyed k ON k.type = 'PC' AND k.key = pc.model
  WHERE pc.price IS NOT NULL
)
SELECT maker, id, model, price FROM owned o
WHERE price = (SELECT min(price) FROM owned x WHERE x.maker IS NOT DISTINCT FROM o.maker)
"""

MAKER_TYPE_MATRIX_SQL = """
SELECT maker,
       count(DISTINCT model) FILTER (WHERE type = 'PC') AS pc_models,
       count(DISTINCT model) FILTER (WHERE type = 'Laptop') AS laptop_models,
       count(DISTINCT model) FILTER (WHERE type = 'Printer') AS printer_models,
       count(DISTINCT model) FILTER (WHERE type IS NULL OR type NOT IN ('PC', 'Laptop', 'Printer')) AS other_models
FROM product GROUP BY maker
"""

MAKER_COVERAGE_RATIO_SQL = f"""
WITH {_KEYED},
models AS (SELECT DISTINCT maker, model, key FROM keyed WHERE type = 'PC')
SELECT maker, count(model) AS models,
       count(model) FILTER (WHERE key IN (SELECT model FROM pc WHERE model IS NOT NULL)) AS stocked,
       CASE WHEN count(model) > 0 THEN
         count(model) FILTER (WHERE key IN (SELECT model FROM pc WHERE model IS NOT NULL)) / count(model) END AS ratio,
       count(model) = count(model) FILTER (WHERE key IN (SELECT model FROM pc WHERE model IS NOT NULL)) AS covered
FROM models GROUP BY maker
"""

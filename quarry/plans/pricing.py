"""Listing price model queries: split, features, training, scoring and evaluation.

Cleaned rows are those of :func:`quarry.operators.cleaning.clean_listings`, keeping the
listing id. Unless stated otherwise the split is the repeatable md5 bucket of the id
(buckets 0–79 train, 80–99 hold out), which does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import hash_bucket
from quarry.jobs import listing_preparation as preparation_job
from quarry.jobs import price_daily
from quarry.jobs import price_estimation as estimation_job
from quarry.jobs import price_scoring as scoring_job
from quarry.jobs import price_training
from quarry.jobs.common import Outputs
from quarry.models.backtest import monthly_backtest
from quarry.models.price import (
    TRAIN_BUCKETS,
    category_index as index_values,
    coefficients,
    fit_price_model,
    hash_split,
    price_pipeline,
    sparse_features,
)
from quarry.operators.cleaning import CATEGORICAL, STORED_COLUMNS, clean_listings
from quarry.plans.exports import EXPORT_LINES_CTE
from quarry.sources.exports import parse_export, snapshot_date
from quarry.sources.tables import read_table


def cleaned_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(read_table(spark, data_dir, "listings"), keep=("id",))


def _outputs(spark: SparkSession, label: str) -> tuple[Outputs, str]:
    outputs = Outputs.fresh(spark, label)
    return outputs, outputs.path("model")


def listing_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row's bucket and part ('train' or 'holdout'), repeats kept."""
    bucket = hash_bucket(F.col("id"))
    return cleaned_with_id(spark, data_dir).select(
        "id",
        bucket.alias("bucket"),
        F.when(bucket < TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("holdout")).alias("part"),
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked index of each categorical value over the training rows."""
    train, _ = hash_split(cleaned_with_id(spark, data_dir))
    return index_values(train)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse feature vector of each training row: id, size, indices, values."""
    train, _ = hash_split(cleaned_with_id(spark, data_dir))
    features = Pipeline(stages=price_pipeline().getStages()[:-1]).fit(train)
    return sparse_features(features, train)


def price_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on a seeded random 80% of the cleaned listings; save the model; publish the holdout."""
    outputs, model_path = _outputs(spark, "price-training")
    rows = clean_listings(read_table(spark, data_dir, "listings"))
    return price_training.run(spark, rows, model_path, outputs, split="random").select(*STORED_COLUMNS)


def scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Train on the hash split (saving the model), then score the holdout from the saved model."""
    outputs, model_path = _outputs(spark, "price-scoring")
    holdout = price_training.run(spark, cleaned_with_id(spark, data_dir), model_path, outputs, split="hash")
    return scoring_job.run(spark, holdout, model_path, outputs), model_path


def price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted price of every holdout listing whose categories occur in training."""
    predictions, _ = scored(spark, data_dir)
    return predictions.select("id", "prediction", *STORED_COLUMNS)


def unpriced_listing_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of listings that have none, from the model saved by an earlier training run."""
    outputs, model_path = _outputs(spark, "price-estimates")
    price_training.run(spark, cleaned_with_id(spark, data_dir), model_path, outputs, split="hash")
    return estimation_job.run(spark, read_table(spark, data_dir, "listings"), model_path, outputs)


def price_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the exports, how well a model of all earlier months predicts its prices."""
    parsed = parse_export(read_table(spark, data_dir, "listing_export"))
    month = F.trunc(snapshot_date(F.col("file_name")), "month").alias("month")
    return monthly_backtest(clean_listings(parsed.select("*", month).where("month IS NOT NULL"), keep=("month",)))


def price_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines to published predictions in one run (preparation, training, scoring)."""
    outputs, model_path = _outputs(spark, "price-daily")
    parsed = parse_export(read_table(spark, data_dir, "listing_export"))
    return price_daily.run(spark, parsed, model_path, outputs).select("id", "prediction", *STORED_COLUMNS)


def listing_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean the export lines; publish the hand-off table and the price summary."""
    outputs, _ = _outputs(spark, "listing-preparation")
    return preparation_job.run(spark, parse_export(read_table(spark, data_dir, "listing_export")), outputs)


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy: rows, RMSE, MAE and R² of the scored rows."""
    p = price_scoring(spark, data_dir)
    err = F.col("prediction") - F.col("price")
    stats = p.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("sse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(F.col("price").cast("double")).alias("var"),
    )
    return stats.select(
        "rows",
        F.when(F.col("rows") > 0, F.sqrt(F.col("sse") / F.col("rows"))).alias("rmse"),
        "mae",
        F.when(F.col("var") > 0, F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("rows"))).alias("r2"),
    )


def prediction_residuals_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district group of the scored rows: rows, mean residual and RMSE."""
    err = F.col("prediction") - F.col("price")
    return price_scoring(spark, data_dir).groupBy("neighbourhood_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err).alias("mean_residual"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` predictions by id, then prediction."""
    return price_scoring(spark, data_dir).orderBy("id", "prediction").limit(n)


def price_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and per-slot coefficients of the model fitted on the training rows."""
    train, _ = hash_split(cleaned_with_id(spark, data_dir))
    model = fit_price_model(train)
    return spark.createDataFrame(coefficients(model, train), "term string, slot int, coefficient double")


def unseen_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows with a category value never seen in training, and the first such column.

    Each column's training values are reduced to distinct values before the join; the
    joins are left joins on the value, so holdout rows are never multiplied.
    """
    train, holdout = hash_split(cleaned_with_id(spark, data_dir))
    marked = holdout
    for c in CATEGORICAL:
        seen = train.select(F.col(c).alias(f"__seen_{c}")).distinct()
        marked = marked.join(seen, F.col(c) == F.col(f"__seen_{c}"), "left")
    first_unseen = F.coalesce(*[F.when(F.col(f"__seen_{c}").isNull(), F.lit(c)) for c in CATEGORICAL])
    return marked.where(first_unseen.isNotNull()).select("id", *CATEGORICAL, first_unseen.alias("unseen_column"))


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------------------

LISTING_PREPARATION_SQL = f"""
WITH {EXPORT_LINES_CTE}
SELECT neighbourhood_group, avg(price) AS average_price, min(price) AS min_price, max(price) AS max_price,
       count(*) AS count
FROM parsed
WHERE neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
  AND price IS NOT NULL AND minimum_nights IS NOT NULL AND number_of_reviews IS NOT NULL
  AND calculated_host_listings_count IS NOT NULL AND availability_365 IS NOT NULL AND availability_365 > 15
GROUP BY neighbourhood_group
"""

_SPLIT_CTE = """
cleaned AS (
  SELECT id, neighbourhood_group, neighbourhood, room_type, price, minimum_nights, number_of_reviews,
         calculated_host_listings_count, availability_365,
         CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket
  FROM listings
  WHERE neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL
    AND price IS NOT NULL AND minimum_nights IS NOT NULL AND number_of_reviews IS NOT NULL
    AND calculated_host_listings_count IS NOT NULL AND availability_365 IS NOT NULL
    AND availability_365 > 15
)"""

LISTING_SPLIT_SQL = f"""
WITH {_SPLIT_CTE}
SELECT id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'holdout' END AS part FROM cleaned
"""

CATEGORY_INDEX_SQL = f"""
WITH {_SPLIT_CTE},
train AS (SELECT * FROM cleaned WHERE bucket < 80),
vals AS (
  SELECT 'neighbourhood_group' AS column_name, neighbourhood_group AS value FROM train UNION ALL
  SELECT 'neighbourhood', neighbourhood FROM train UNION ALL
  SELECT 'room_type', room_type FROM train
),
counts AS (SELECT column_name, value, count(*) AS frequency FROM vals GROUP BY ALL)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS DOUBLE) AS idx
FROM counts
"""

UNSEEN_CATEGORY_ROWS_SQL = f"""
WITH {_SPLIT_CTE},
train AS (SELECT * FROM cleaned WHERE bucket < 80),
holdout AS (SELECT * FROM cleaned WHERE bucket >= 80),
marked AS (
  SELECT id, neighbourhood_group, neighbourhood, room_type,
    CASE WHEN neighbourhood_group NOT IN (SELECT neighbourhood_group FROM train) THEN 'neighbourhood_group'
         WHEN neighbourhood NOT IN (SELECT neighbourhood FROM train) THEN 'neighbourhood'
         WHEN room_type NOT IN (SELECT room_type FROM train) THEN 'room_type' END AS unseen_column
  FROM holdout
)
SELECT * FROM marked WHERE unseen_column IS NOT NULL
"""

FEATURE_VECTORS_SQL = f"""
WITH {_SPLIT_CTE},
train AS (SELECT * FROM cleaned WHERE bucket < 80),
vals AS (
  SELECT 'neighbourhood_group' AS column_name, neighbourhood_group AS value FROM train UNION ALL
  SELECT 'neighbourhood', neighbourhood FROM train UNION ALL
  SELECT 'room_type', room_type FROM train
),
counts AS (SELECT column_name, value, count(*) AS frequency FROM vals GROUP BY ALL),
idx AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS idx
  FROM counts
),
slots AS (
  SELECT count(*) FILTER (WHERE column_name = 'neighbourhood_group') - 1 AS s1,
         count(*) FILTER (WHERE column_name = 'neighbourhood') - 1 AS s2,
         count(*) FILTER (WHERE column_name = 'room_type') - 1 AS s3
  FROM idx
),
coded AS (
  SELECT t.*, g.idx AS gi, n.idx AS ni, r.idx AS ri, s.s1, s.s2, s.s3
  FROM train t, slots s,
       idx g, idx n, idx r
  WHERE g.column_name = 'neighbourhood_group' AND g.value = t.neighbourhood_group
    AND n.column_name = 'neighbourhood' AND n.value = t.neighbourhood
    AND r.column_name = 'room_type' AND r.value = t.room_type
),
entries AS (
  SELECT id, s1 + s2 + s3 + 4 AS size,
         list_filter([
           {{'i': CASE WHEN gi < s1 THEN gi END, 'v': 1.0}},
           {{'i': CASE WHEN ni < s2 THEN s1 + ni END, 'v': 1.0}},
           {{'i': CASE WHEN ri < s3 THEN s1 + s2 + ri END, 'v': 1.0}},
           {{'i': s1 + s2 + s3, 'v': CAST(minimum_nights AS DOUBLE)}},
           {{'i': s1 + s2 + s3 + 1, 'v': CAST(number_of_reviews AS DOUBLE)}},
           {{'i': s1 + s2 + s3 + 2, 'v': CAST(calculated_host_listings_count AS DOUBLE)}},
           {{'i': s1 + s2 + s3 + 3, 'v': CAST(availability_365 AS DOUBLE)}}
         ], lambda e: e.i IS NOT NULL AND e.v <> 0) AS e
  FROM coded
)
SELECT id, CAST(size AS INTEGER) AS size,
       CAST(list_transform(e, lambda x: x.i) AS INTEGER[]) AS indices,
       list_transform(e, lambda x: x.v) AS "values"
FROM entries
"""

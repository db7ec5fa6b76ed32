"""The random-number draw log: extremes, histogram and completeness of draw runs.

``number_draws`` logs ten draws (positions 0–9, values 0–100) per run; a run may be
logged twice, and some rows or values may be missing. Rows equal in (run_id, pos) are
copies, so de-duplicating on that pair removes logging repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.messages import min_max_message
from quarry.sources.tables import read_table

LOW, HIGH = 0, 100
POSITIONS = 10


def global_min_max(df: DataFrame, column: str = "value") -> DataFrame:
    """One row with the least and greatest non-null value (both null without values)."""
    return df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))


def overall_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes over the whole draw log, with the sentence stating them."""
    extremes = global_min_max(read_table(spark, data_dir, "number_draws"))
    return extremes.select("min_value", "max_value", min_max_message(F.col("min_value"), F.col("max_value")).alias("message"))


def min_max_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: extremes of its drawn numbers and the sentence stating them."""
    per_run = read_table(spark, data_dir, "number_draws").groupBy("run_id").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    return per_run.select(
        "run_id", "min_value", "max_value", min_max_message(F.col("min_value"), F.col("max_value")).alias("message")
    )


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct (run, position) draws hit each value 0–100, zeros included.

    The 101 possible values come from ``range``; the draws are counted per value first, so
    the outer join meets two small relations.
    """
    draws = read_table(spark, data_dir, "number_draws").select("run_id", "pos", "value").where(F.col("value").isNotNull())
    counts = draws.dropDuplicates(["run_id", "pos"]).groupBy("value").agg(F.count(F.lit(1)).alias("draws"))
    values = spark.range(LOW, HIGH + 1).select(F.col("id").cast("int").alias("value"))
    return values.join(counts, "value", "left").select("value", F.coalesce("draws", F.lit(0)).cast("bigint").alias("draws"))


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: logged rows, distinct positions, positions without a value, repeats, completeness."""
    draws = read_table(spark, data_dir, "number_draws")
    per_pos = draws.groupBy("run_id", "pos").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls")
    )
    per_run = per_pos.groupBy("run_id").agg(
        F.sum("rows").cast("bigint").alias("logged_rows"),
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("nulls") > 0).alias("null_values"),
        F.count_if(F.col("pos").between(0, POSITIONS - 1)).alias("in_range"),
    )
    complete = (F.col("in_range") == POSITIONS) & (F.col("null_values") == 0)
    return per_run.select(
        "run_id",
        "logged_rows",
        "positions",
        "null_values",
        (F.col("logged_rows") > F.col("positions")).alias("repeated"),
        complete.alias("complete"),
    )


def draw_logging_delay(spark: SparkSession, data_dir: str, late_after_hours: float = 1.0) -> DataFrame:
    """Per day of drawing: logged rows, rows logged more than ``late_after_hours`` after their
    draw, and the longest delay in hours.

    The delays show how late rows can arrive in the draw stream, which bounds how long
    hourly statistics keep changing after their hour has passed.
    """
    draws = read_table(spark, data_dir, "number_draws")
    delay = F.timestamp_diff("MICROSECOND", F.col("drawn_at"), F.col("logged_at")).cast("double") / F.lit(3_600_000_000.0)
    return (
        draws.select(F.to_date("drawn_at").alias("draw_date"), delay.alias("delay_hours"))
        .groupBy("draw_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_hours") > F.lit(late_after_hours)).alias("late_rows"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )


def draw_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per draw run with a gap: the positions 0–9 it lacks, and its longest delay between
    drawing and logging in hours, to find unreliable loggers.

    Positions are reduced to distinct (run, position) pairs first; the per-run set holds
    only positions 0–9, so it never grows past ten entries.
    """
    draws = read_table(spark, data_dir, "number_draws")
    delay = F.timestamp_diff("MICROSECOND", F.col("drawn_at"), F.col("logged_at")).cast("double") / F.lit(3_600_000_000.0)
    per_pos = draws.groupBy("run_id", "pos").agg(F.max(delay).alias("delay"))
    in_range = F.when(F.col("pos").between(0, POSITIONS - 1), F.col("pos"))
    per_run = per_pos.groupBy("run_id").agg(
        F.collect_set(in_range).alias("seen"), F.max("delay").alias("max_delay_hours")
    )
    missing = F.array_sort(F.array_except(F.sequence(F.lit(0), F.lit(POSITIONS - 1)), F.col("seen")))
    return (
        per_run.select("run_id", missing.alias("missing_positions"), "max_delay_hours")
        .where(F.size("missing_positions") > 0)
    )


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------------------

OVERALL_MIN_MAX_SQL = """
SELECT min(value) AS min_value, max(value) AS max_value,
       'Minimum value - ' || coalesce(CAST(min(value) AS VARCHAR), 'null') ||
       ', Maximum value - ' || coalesce(CAST(max(value) AS VARCHAR), 'null') AS message
FROM number_draws
"""

MIN_MAX_REPORT_SQL = """
SELECT run_id, min(value) AS min_value, max(value) AS max_value,
       'Minimum value - ' || coalesce(CAST(min(value) AS VARCHAR), 'null') ||
       ', Maximum value - ' || coalesce(CAST(max(value) AS VARCHAR), 'null') AS message
FROM number_draws GROUP BY run_id
"""

VALUE_HISTOGRAM_SQL = """
WITH draws AS (SELECT DISTINCT run_id, pos, value FROM number_draws WHERE value IS NOT NULL)
SELECT CAST(v.range AS INTEGER) AS value, count(d.value) AS draws
FROM range(0, 101) v LEFT JOIN draws d ON d.value = v.range
GROUP BY v.range
"""

DRAW_LOGGING_DELAY_SQL = """
SELECT CAST(drawn_at AS DATE) AS draw_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(drawn_at) > 3600000000) AS late_rows,
       max((epoch_us(logged_at) - epoch_us(drawn_at)) / 3600000000.0) AS max_delay_hours
FROM number_draws GROUP BY ALL
"""

RUN_COMPLETENESS_SQL = """
SELECT run_id, count(*) AS logged_rows, count(DISTINCT pos) AS positions,
       count(DISTINCT pos) FILTER (WHERE value IS NULL) AS null_values,
       count(*) > count(DISTINCT pos) AS repeated,
       count(DISTINCT pos) FILTER (WHERE pos BETWEEN 0 AND 9) = 10
         AND count(DISTINCT pos) FILTER (WHERE value IS NULL) = 0 AS complete
FROM number_draws GROUP BY run_id
"""

DRAW_RUN_GAPS_SQL = """
WITH runs AS (
  SELECT run_id, list(DISTINCT pos) AS seen,
         max((epoch_us(logged_at) - epoch_us(drawn_at)) / 3600000000.0) AS max_delay_hours
  FROM number_draws GROUP BY run_id
),
gaps AS (
  SELECT run_id, list_sort(list_filter(range(0, 10), lambda p: NOT list_contains(seen, p))) AS missing_positions,
         max_delay_hours
  FROM runs
)
SELECT run_id, CAST(missing_positions AS INTEGER[]) AS missing_positions, max_delay_hours
FROM gaps WHERE len(missing_positions) > 0
"""

"""Daily listing export files: parsing, validation, latest state and snapshot merge.

``listing_export`` holds one row per line of the raw files (see
:mod:`quarry.sources.exports`). A file's snapshot date is the date in its name; a file
may arrive after files of newer snapshots, and such late files never override newer data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quarry.functions.keys import is_whole_number
from quarry.jobs.common import Outputs
from quarry.operators.upsert import latest_versions, upsert
from quarry.sources.exports import (
    FIELD_NAMES,
    FIELD_TYPES,
    checked_lines,
    decimal_number,
    iso_date,
    parse_export,
    quarantine_split,
    snapshot_date,
    split_lines,
)
from quarry.sources.published import publish_table
from quarry.sources.tables import read_table, save_as_table

# Order of versions of one listing: newest snapshot, then latest arrival, then file and line.
VERSION_ORDER = ("snapshot_date", "received_at", "file_name", "line_no")
LATE_AFTER_HOURS = 24.0


def listing_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing rows of every data line, with file_name and line_no."""
    parsed = parse_export(read_table(spark, data_dir, "listing_export"))
    return parsed.select("file_name", "line_no", *FIELD_NAMES)


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line that breaks the file format, once per reason."""
    return publish_quarantine(read_table(spark, data_dir, "listing_export"), Outputs.fresh(spark, "quarantine"))


def publish_quarantine(export: DataFrame, outputs: Outputs) -> DataFrame:
    """Replace two tables: ``accepted_lines``, the good data lines unchanged, and
    ``export_quarantine``, the failing lines with their reasons; returns the latter's keys."""
    checked = checked_lines(export).persist(StorageLevel.MEMORY_AND_DISK)
    good, bad = quarantine_split(checked)
    save_as_table(good, outputs.name("accepted_lines"), outputs.path("accepted_lines"))
    save_as_table(bad, outputs.name("export_quarantine"), outputs.path("export_quarantine"))
    checked.unpersist()
    return outputs.spark.table(outputs.name("export_quarantine")).select("file_name", "line_no", "reason")


def latest_state(export: DataFrame, columns=FIELD_NAMES) -> DataFrame:
    """One row per listing id: ``snapshot_date`` and ``columns`` of its latest version
    across all export files. Narrow ``columns`` keep the aggregation state small."""
    parsed = parse_export(export).where(F.col("id").isNotNull()).withColumn("snapshot_date", snapshot_date(F.col("file_name")))
    wanted = ["snapshot_date", *[c for c in columns if c != "id"]]
    ordered = parsed.select("id", *wanted, *[c for c in VERSION_ORDER if c not in wanted])
    return latest_versions(ordered, "id", VERSION_ORDER, ["snapshot_date", "id", *wanted[1:]])


def export_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each listing from the export files: its latest version only."""
    return latest_state(read_table(spark, data_dir, "listing_export"))


def current_listings(listings: DataFrame) -> DataFrame:
    """The snapshot with one row per id (rows sharing an id are copies)."""
    return listings.dropDuplicates(["id"])


def listing_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings snapshot with the export's latest versions upserted by id."""
    listings, export = read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "listing_export")
    return publish_current_listings(listings, export, Outputs.fresh(spark, "current-listings"))


def publish_current_listings(listings: DataFrame, export: DataFrame, outputs: Outputs) -> DataFrame:
    """Replace the table ``current_listings`` by ``listings`` updated from export lines.

    ``listings`` is a first snapshot, and on later days the table ``current_listings``
    itself. A repeated or restarted run leaves the same rows.
    """
    merged = upsert(current_listings(listings).select(*FIELD_NAMES), latest_state(export).select(*FIELD_NAMES), "id")
    return publish_table(merged, outputs.name("current_listings"), outputs.path("current_listings"))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose latest exported price differs from the snapshot price."""
    old = current_listings(read_table(spark, data_dir, "listings").select("id", "price")).select(
        "id", F.col("price").alias("old_price")
    )
    new = latest_state(read_table(spark, data_dir, "listing_export"), ("id", "price")).select(
        "id", F.col("price").alias("new_price")
    )
    both = old.join(new, "id").where(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price"))
    )
    return both.select("id", "old_price", "new_price", (F.col("new_price").cast("bigint") - F.col("old_price")).alias("change"))


def export_files(export: DataFrame) -> DataFrame:
    """One row per export file: snapshot date, arrival time, hours after the snapshot day
    and the number of distinct data lines.

    Times have no time zone; the difference is taken between wall-clock values as stored.
    Only the light columns are read (the raw bytes are pruned from the scan).
    """
    files = export.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count_distinct(F.when(F.col("line_no") > 0, F.col("line_no"))).alias("lines"),
    )
    day_end = F.date_add(snapshot_date(F.col("file_name")), 1).cast("timestamp_ntz")
    arrived = F.col("received_at").cast("timestamp_ntz")
    hours = F.timestamp_diff("MICROSECOND", day_end, arrived).cast("double") / F.lit(3_600_000_000.0)
    return files.select(
        "file_name",
        snapshot_date(F.col("file_name")).alias("snapshot_date"),
        "received_at",
        hours.alias("hours_late"),
        "lines",
    )


def late_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files received more than a day after their snapshot day ended."""
    files = export_files(read_table(spark, data_dir, "listing_export"))
    return files.where(F.col("hours_late") > F.lit(LATE_AFTER_HOURS)).drop("lines")


def export_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date: files, distinct data lines, distinct listing ids and late files.

    File-level facts (arrival, distinct lines) are aggregated per file first, a small
    relation; listing ids are de-duplicated per date in a separate aggregation over the
    parsed lines; the two meet in a join of per-date rows.
    """
    export = read_table(spark, data_dir, "listing_export")
    per_date = export_files(export).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_if(F.col("hours_late") > F.lit(LATE_AFTER_HOURS)).alias("late_files"),
    )
    ids = (
        parse_export(export)
        .where(F.col("id").isNotNull())
        .select(snapshot_date(F.col("file_name")).alias("snapshot_date"), "id")
        .distinct()
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    joined = per_date.join(ids, per_date["snapshot_date"].eqNullSafe(ids["snapshot_date"]), "left")
    return joined.select(
        per_date["snapshot_date"],
        "files",
        "lines",
        F.coalesce(F.col("listings"), F.lit(0)).alias("listings"),
        "late_files",
    )


def export_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file its lines, listings, share of failing lines and arrival delay, to rank unreliable batches."""
    export = read_table(spark, data_dir, "listing_export")
    lines = checked_lines(export).groupBy("file_name", "line_no").agg(
        F.any_value("id").alias("id"), F.any_value(F.size("problems") > 0).alias("failing")
    )
    found = lines.groupBy("file_name").agg(F.count_distinct("id").alias("listings"), F.count_if("failing").alias("quarantined_lines"))
    return (
        export_files(export).join(found, "file_name", "left")
        .na.fill(0, ["listings", "quarantined_lines"])
        .select(
            "file_name", "snapshot_date", "lines", "listings", "quarantined_lines",
            F.try_divide(F.col("quarantined_lines").cast("double"), "lines").alias("quarantined_share"),
            F.col("hours_late").alias("delay_hours"),
        )
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing and snapshot date: the exported price, the price at the listing's previous
    snapshot and the change, to study how prices move.

    The version of a date is the latest by arrival, file and line (as for the current
    state). The window runs per listing over its snapshot dates only, a few rows each.
    """
    parsed = parse_export(read_table(spark, data_dir, "listing_export")).where(F.col("id").isNotNull())
    dated = parsed.select(
        "id", snapshot_date(F.col("file_name")).alias("snapshot_date"), "price", "received_at", "file_name", "line_no"
    )
    per_date = dated.groupBy("id", "snapshot_date").agg(
        F.max_by("price", F.struct("received_at", "file_name", "line_no")).alias("price")
    )
    previous = F.lag("price").over(Window.partitionBy("id").orderBy("snapshot_date"))
    return per_date.select(
        "id",
        "snapshot_date",
        "price",
        previous.alias("previous_price"),
        (F.col("price").cast("bigint") - previous).alias("change"),
    )


def export_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date and listing column: data lines, and how many hold the field empty
    (or lack it), malformed for its type, or valid.

    A quality profile of the export files, to see which columns and days break the format.
    Each line is split once and its 16 fields are classified in one pass; the unpivot feeds
    an aggregation that combines per task before shuffling.
    """
    lines = split_lines(read_table(spark, data_dir, "listing_export"))
    f = F.col("fields")

    def status(name: str):
        text = f[name]
        dtype = FIELD_TYPES[name]
        if dtype in ("int", "bigint"):
            fits = is_whole_number(text)
        elif dtype == "double":
            fits = decimal_number(text).isNotNull()
        elif dtype == "date":
            fits = iso_date(text).isNotNull()
        else:
            fits = F.lit(True)
        return F.when(text.isNull() | (text == ""), F.lit("empty")).when(fits, F.lit("valid")).otherwise(F.lit("malformed"))

    cells = lines.select(
        snapshot_date(F.col("file_name")).alias("snapshot_date"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), status(n).alias("status")) for n in FIELD_NAMES])).alias("c"),
    ).select("snapshot_date", "c.column_name", "c.status")
    return cells.groupBy("snapshot_date", "column_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
        F.count_if(F.col("status") == "valid").alias("valid"),
    )


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------------------
#
# The lines are decoded byte by byte: bytes below 0x80 are ASCII, the upper half maps
# through the code page's table (taken from Python's codec, U+FFFD where undefined).
# Fields are the ';'-separated items of ';' || line, quoted items unquoted.

_UPPER_CODEPOINTS = ", ".join(str(ord(c)) for c in bytes(range(0x80, 0x100)).decode("cp1251", errors="replace"))
_BYTE = "('0x' || substr(h, 2 * i + 1, 2))::INTEGER"


def _typed_sql(name: str, index: int) -> str:
    field = f"fields[{index + 1}]"
    dtype = FIELD_TYPES[name]
    if dtype in ("int", "bigint"):
        target = "INTEGER" if dtype == "int" else "BIGINT"
        return f"TRY_CAST(regexp_extract({field}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS {target}) AS {name}"
    if dtype == "double":
        pattern = "^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*$"
        return f"TRY_CAST(NULLIF(regexp_extract({field}, '{pattern}', 1), '') AS DOUBLE) AS {name}"
    if dtype == "date":
        return f"CASE WHEN regexp_full_match({field}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({field} AS DATE) END AS {name}"
    return f"{field} AS {name}"


EXPORT_LINES_CTE = f"""
hexed AS (
  SELECT file_name, line_no, received_at, hex(raw) AS h, octet_length(raw) AS n FROM listing_export WHERE line_no <> 0
),
decoded AS (
  SELECT file_name, line_no, received_at,
         array_to_string(list_transform(range(0, n), lambda i: chr(CASE WHEN {_BYTE} < 128 THEN {_BYTE}
                         ELSE ([{_UPPER_CODEPOINTS}])[{_BYTE} - 127] END)), '') AS line
  FROM hexed
),
items AS (
  SELECT file_name, line_no, received_at,
         regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1) AS items
  FROM decoded
),
split AS (
  SELECT file_name, line_no, received_at, len(items) AS n_fields,
         list_transform(items, lambda f: NULLIF(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
  FROM items
),
parsed AS (
  SELECT file_name, line_no, received_at, n_fields, fields,
         CAST(regexp_extract(file_name, 'exports/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS snapshot_date,
         {", ".join(_typed_sql(name, i) for i, name in enumerate(FIELD_NAMES))}
  FROM split
)"""

_COLUMNS = ", ".join(FIELD_NAMES)

LISTING_FILE_LOAD_SQL = f"""
WITH {EXPORT_LINES_CTE}
SELECT file_name, line_no, {_COLUMNS} FROM parsed
"""

EXPORT_LATEST_STATE_SQL = f"""
WITH {EXPORT_LINES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, received_at DESC, file_name DESC,
                                line_no DESC) AS r
  FROM parsed WHERE id IS NOT NULL
)
SELECT snapshot_date, {_COLUMNS} FROM ranked WHERE r = 1
"""

LISTING_SNAPSHOT_MERGE_SQL = f"""
WITH {EXPORT_LINES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, received_at DESC, file_name DESC,
                                line_no DESC) AS r
  FROM parsed WHERE id IS NOT NULL
),
latest AS (SELECT {_COLUMNS} FROM ranked WHERE r = 1),
snapshot AS (SELECT DISTINCT ON (id) {_COLUMNS} FROM listings)
SELECT * FROM latest
UNION ALL
SELECT * FROM snapshot WHERE id NOT IN (SELECT id FROM latest)
"""

PRICE_CHANGES_SQL = f"""
WITH {EXPORT_LINES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, received_at DESC, file_name DESC,
                                line_no DESC) AS r
  FROM parsed WHERE id IS NOT NULL
),
snapshot AS (SELECT DISTINCT id, price FROM listings)
SELECT s.id, s.price AS old_price, r.price AS new_price, CAST(r.price AS BIGINT) - s.price AS change
FROM snapshot s JOIN ranked r ON r.id = s.id AND r.r = 1
WHERE s.price IS NOT NULL AND r.price IS NOT NULL AND s.price <> r.price
"""

_FILES_CTE = """
files AS (
  SELECT file_name, CAST(regexp_extract(file_name, 'exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS snapshot_date,
         min(received_at) AS received_at
  FROM listing_export GROUP BY file_name
),
timed AS (
  SELECT *, (epoch_us(received_at) - epoch_us(CAST(snapshot_date + INTERVAL 1 DAY AS TIMESTAMP))) / 3600000000.0 AS hours_late
  FROM files
)"""

LATE_EXPORT_FILES_SQL = f"""
WITH {_FILES_CTE}
SELECT file_name, snapshot_date, received_at, hours_late FROM timed WHERE hours_late > 24
"""

EXPORT_DAILY_COUNTS_SQL = f"""
WITH {EXPORT_LINES_CTE}, {_FILES_CTE},
lines AS (
  SELECT CAST(regexp_extract(file_name, 'exports/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS snapshot_date,
         count(DISTINCT (file_name, line_no)) AS lines
  FROM listing_export WHERE line_no > 0 GROUP BY 1
),
ids AS (SELECT snapshot_date, count(DISTINCT id) AS listings FROM parsed WHERE id IS NOT NULL GROUP BY 1),
per_date AS (SELECT snapshot_date, count(*) AS files, count(*) FILTER (WHERE hours_late > 24) AS late_files FROM timed GROUP BY 1)
SELECT p.snapshot_date, p.files, coalesce(l.lines, 0) AS lines, coalesce(i.listings, 0) AS listings, p.late_files
FROM per_date p LEFT JOIN lines l USING (snapshot_date) LEFT JOIN ids i USING (snapshot_date)
"""

EXPORT_QUARANTINE_SQL = f"""
WITH {EXPORT_LINES_CTE},
checked AS (
  SELECT DISTINCT file_name, line_no, n_fields, fields,
    list_bool_or([
      {", ".join(f"fields[{i + 1}] IS NOT NULL AND NOT regexp_full_match(fields[{i + 1}], '\\s*[+-]?[0-9]+\\s*')" for i, n in enumerate(FIELD_NAMES) if FIELD_TYPES[n] in ("int", "bigint"))},
      {", ".join(f"fields[{i + 1}] IS NOT NULL AND NOT regexp_full_match(fields[{i + 1}], '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')" for i, n in enumerate(FIELD_NAMES) if FIELD_TYPES[n] == "double")}
    ]) AS bad_number,
    {" OR ".join(f"(fields[{i + 1}] IS NOT NULL AND last_review IS NULL)" for i, n in enumerate(FIELD_NAMES) if FIELD_TYPES[n] == "date")} AS bad_date
  FROM parsed
)
SELECT file_name, line_no, 'short' AS reason FROM checked WHERE n_fields < 16
UNION ALL SELECT file_name, line_no, 'long' FROM checked WHERE n_fields > 16
UNION ALL SELECT file_name, line_no, 'no_id' FROM checked WHERE fields[1] IS NULL
UNION ALL SELECT file_name, line_no, 'bad_number' FROM checked WHERE bad_number
UNION ALL SELECT file_name, line_no, 'bad_date' FROM checked WHERE bad_date
"""

EXPORT_FILE_PROFILE_SQL = f"""
WITH {EXPORT_LINES_CTE}, {_FILES_CTE},
lines AS (SELECT file_name, count(DISTINCT line_no) AS lines, count(DISTINCT id) AS listings FROM parsed GROUP BY 1),
bad AS (SELECT file_name, count(DISTINCT line_no) AS quarantined_lines FROM ({EXPORT_QUARANTINE_SQL}) GROUP BY 1)
SELECT t.file_name, t.snapshot_date, coalesce(lines, 0) AS lines, coalesce(listings, 0) AS listings,
       coalesce(quarantined_lines, 0) AS quarantined_lines,
       CAST(coalesce(quarantined_lines, 0) AS DOUBLE) / lines AS quarantined_share, t.hours_late AS delay_hours
FROM timed t LEFT JOIN lines USING (file_name) LEFT JOIN bad USING (file_name)
"""

EXPORT_FIELD_QUALITY_SQL = f"""
WITH {EXPORT_LINES_CTE},
cells AS (
  SELECT snapshot_date, column_name, status FROM (
    SELECT snapshot_date,
           unnest([{", ".join(repr(n) for n in FIELD_NAMES)}]) AS column_name,
           unnest([{", ".join(
               f"CASE WHEN fields[{i + 1}] IS NULL THEN 'empty' WHEN {n} IS NOT NULL OR "
               f"(regexp_full_match(fields[{i + 1}], '\\s*[+-]?[0-9]+\\s*') AND '{FIELD_TYPES[n]}' IN ('int', 'bigint')) "
               f"OR '{FIELD_TYPES[n]}' = 'string' THEN 'valid' ELSE 'malformed' END"
               for i, n in enumerate(FIELD_NAMES))}]) AS status
    FROM parsed
  )
)
SELECT snapshot_date, column_name, count(*) AS lines,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'valid') AS valid
FROM cells GROUP BY ALL
"""

LISTING_PRICE_HISTORY_SQL = f"""
WITH {EXPORT_LINES_CTE},
per_date AS (
  SELECT id, snapshot_date, arg_max_null(price, (received_at, file_name, line_no)) AS price
  FROM parsed WHERE id IS NOT NULL GROUP BY id, snapshot_date
)
SELECT id, snapshot_date, price,
       lag(price) OVER (PARTITION BY id ORDER BY snapshot_date) AS previous_price,
       CAST(price AS BIGINT) - lag(price) OVER (PARTITION BY id ORDER BY snapshot_date) AS change
FROM per_date
"""

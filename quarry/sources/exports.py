"""Raw listing export files: one row per text line, bytes in the Windows-1251 code page.

Each file is ';'-separated; fields holding ';' or '"' are double-quoted with '""' as an
escaped quote; an empty field is null. Line 0 of every file is its header and names the
16 listing columns in table order, so fields bind to columns by position: missing fields
are null and extra fields are ignored. Typed reading is strict: a number field must be a
whole number (or, for coordinates and review rates, a decimal with '.' as point) with
optional surrounding blanks, and a date must be 'yyyy-MM-dd'; anything else is null.

All parsing is Spark's own CSV parser (``from_csv``) and built-in expressions, so lines
are parsed inside whole-stage code generation on every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codepage import decode_bytes
from quarry.functions.keys import is_whole_number
from quarry.operators.cleaning import LISTING_COLUMNS
from quarry.sources.delimited import csv_scan_inferred

FIELD_TYPES = dict(LISTING_COLUMNS)
FIELD_NAMES = tuple(FIELD_TYPES)
WHOLE_FIELDS = tuple(n for n, t in LISTING_COLUMNS if t in ("int", "bigint"))
DECIMAL_FIELDS = tuple(n for n, t in LISTING_COLUMNS if t == "double")
DATE_FIELDS = tuple(n for n, t in LISTING_COLUMNS if t == "date")

SEPARATOR = ";"
CSV_OPTIONS = {"sep": SEPARATOR, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# A decimal number with '.' as point and optional surrounding blanks.
DECIMAL_NUMBER = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Snapshot date in a file name such as 'exports/2026-01-13/batch-000009.csv'.
SNAPSHOT_IN_NAME = r"exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/"

_TEXT_SCHEMA = ", ".join(f"`{name}` string" for name in FIELD_NAMES)
# A doubled quote inside a field ends one such run and starts the next.
_QUOTED = r'"[^"]*"'


def decode_lines(export: DataFrame, codepage: str = "cp1251") -> DataFrame:
    """Add ``line``, the raw bytes decoded from ``codepage``."""
    return export.withColumn("line", decode_bytes(F.col("raw"), codepage))


def field_count(line: Column) -> Column:
    """Number of fields on a line: separators outside quoted fields, plus one."""
    bare = F.regexp_replace(line, _QUOTED, "")
    return (F.length(bare) - F.length(F.replace(bare, F.lit(SEPARATOR), F.lit(""))) + 1).cast("int")


def text_fields(line: Column) -> Column:
    """STRUCT of the 16 fields as text, bound by position (missing or empty fields null)."""
    return F.from_csv(line, _TEXT_SCHEMA, CSV_OPTIONS)


def whole_number(text: Column, dtype: str) -> Column:
    # The cast itself reads signs, leading zeros and blanks, so each text is matched only once.
    return F.when(is_whole_number(text), text.try_cast(dtype))


def decimal_number(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def iso_date(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def typed_field(name: str, text: Column) -> Column:
    dtype = FIELD_TYPES[name]
    if dtype in ("int", "bigint"):
        return whole_number(text, dtype)
    if dtype == "double":
        return decimal_number(text)
    if dtype == "date":
        return iso_date(text)
    return text


def snapshot_date(file_name: Column) -> Column:
    """The snapshot date in an export file name."""
    return F.try_to_date(F.regexp_extract(file_name, SNAPSHOT_IN_NAME, 1), "yyyy-MM-dd")


def split_lines(export: DataFrame, codepage: str = "cp1251") -> DataFrame:
    """Data lines (not headers) with ``fields`` (text struct) and ``n_fields``.

    Keeps every export column; repeated lines stay. The split comes out of a one-row
    generator so that filters on the fields (including the ones Spark infers) stay above
    it and the line is decoded and split once.
    """
    lines = decode_lines(export.where(F.col("line_no") != 0), codepage)
    parts = F.struct(text_fields(F.col("line")).alias("fields"), field_count(F.col("line")).alias("n_fields"))
    return lines.select(*lines.columns, F.inline(F.array(parts)))


def parse_export(export: DataFrame, codepage: str = "cp1251") -> DataFrame:
    """Typed listing rows of every data line: file_name, line_no, received_at and the 16 columns.

    The typed row comes out of a one-row generator (``inline``) so that later filters on
    typed columns (such as dropping incomplete rows) stay above it: a filter pushed below
    would repeat the CSV parse for every column it tests. Each line is parsed once.
    """
    lines = decode_lines(export.where(F.col("line_no") != 0), codepage)
    split = lines.select("file_name", "line_no", "received_at", F.inline(F.array(F.struct(text_fields(F.col("line")).alias("fields")))))
    typed = F.struct(*[typed_field(name, F.col("fields")[name]).alias(name) for name in FIELD_NAMES])
    return split.select("file_name", "line_no", "received_at", F.inline(F.array(typed)))


def read_export_files(spark: SparkSession, path: str, codepage: str = "cp1251") -> DataFrame:
    """Typed listing rows straight from raw export files on storage, with ``file_name``.

    The same reading as :func:`parse_export` (header line skipped in every file, fields
    bound by position, strict typing), for files that have not been loaded as lines.
    Folders are searched recursively (exports sit in one folder per snapshot date), and
    files are split across tasks by the CSV reader.
    """
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "recursiveFileLookup": "true"}
    texts = csv_scan_inferred(spark, path, SEPARATOR, codepage, _TEXT_SCHEMA, options, "file_name")
    typed = F.struct(*[typed_field(name, F.col(name)).alias(name) for name in FIELD_NAMES])
    return texts.select("file_name", F.inline(F.array(typed)))


# Reasons a data line breaks the export format, in the order they are checked.
QUARANTINE_REASONS = ("short", "long", "no_id", "bad_number", "bad_date")


def line_problems(width: int = len(FIELD_NAMES)) -> Column:
    """ARRAY<STRING> of the format problems of a split line (empty when it is fine).

    Fields a short line lacks are null and are not type-checked. A number field is bad
    when its text is not a whole number (or decimal), whatever its size.
    """
    f = F.col("fields")

    def bad(name: str, parsed: Column) -> Column:
        return f[name].isNotNull() & (f[name] != "") & parsed.isNull()

    numbers = [bad(n, F.when(is_whole_number(f[n]), F.lit(True))) for n in WHOLE_FIELDS]
    numbers += [bad(n, decimal_number(f[n])) for n in DECIMAL_FIELDS]
    dates = [bad(n, iso_date(f[n])) for n in DATE_FIELDS]
    checks = [
        ("short", F.col("n_fields") < width),
        ("long", F.col("n_fields") > width),
        ("no_id", f["id"].isNull() | (f["id"] == "")),
        ("bad_number", _any(numbers)),
        ("bad_date", _any(dates)),
    ]
    return F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in checks]), lambda r: r.isNotNull())


def _any(tests: list[Column]) -> Column:
    result = tests[0]
    for test in tests[1:]:
        result = result | test
    return result


def checked_lines(export: DataFrame, codepage: str = "cp1251") -> DataFrame:
    """Every data line as it is, with its listing ``id`` and an array of its ``problems``."""
    split = split_lines(export, codepage)
    found = F.struct(whole_number(F.col("fields")["id"], "bigint").alias("id"), line_problems().alias("problems"))
    return split.select(*export.columns, F.inline(F.array(found)))


def quarantine_split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked lines into (good lines as export rows, one row per failing line and reason, with the line).

    Good lines keep the export's columns unchanged, and repeated failing lines give one row
    per reason. Keep ``checked`` while both are written, so that lines are parsed once.
    """
    good = checked.where(F.size("problems") == 0).drop("id", "problems")
    reasons = checked.select("file_name", "line_no", F.explode("problems").alias("reason"), "raw")
    bad = reasons.groupBy("file_name", "line_no", "reason").agg(F.min("raw").alias("raw"))
    return good, bad

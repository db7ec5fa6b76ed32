"""Word statistics over text lines and documents.

Tokens follow :mod:`quarry.functions.tokens`. Counting is a hash aggregation with a
partial step per task (the combiner of the classic word count), so a very frequent word
costs one row per task in the shuffle, and every line and document is tokenised whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.tokens import explode_tokens, tokens
from quarry.jobs import word_index as word_index_job
from quarry.sources.tables import read_table
from quarry.sources.text import read_counts_text, render_counts, text_sink
from quarry.workspace import fresh_folder


def text_rows(spark: SparkSession, data_dir: str, table: str, columns) -> DataFrame:
    """The text columns of a table."""
    return read_table(spark, data_dir, table).select(*columns)


def word_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """(word, count) over all tokens of ``column``; counts sum to the number of tokens."""
    return lines.select(explode_tokens(F.col(column))).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_words_to_text(lines: DataFrame, out_path: str, column: str = "line") -> None:
    """Write one 'word<TAB>count' line per word into a folder of text files."""
    text_sink(word_counts(lines, column), out_path, sep="\t")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all text lines, published as tab-separated text and read back."""
    out = fresh_folder(spark, "word-count") + "/counts"
    count_words_to_text(text_rows(spark, data_dir, "text_lines", ["line"]), out)
    return read_counts_text(spark, out)


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word and file its occurrences and first line, published as an index sorted by word."""
    return word_index_job.run(spark, text_rows(spark, data_dir, "text_lines", ["file_name", "line_no", "line"]), fresh_folder(spark, "word-index"))


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word counts rendered as 'word<TAB>count' lines."""
    return render_counts(word_counts(text_rows(spark, data_dir, "text_lines", ["line"])))


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties by word in code-point order; ranks 1..n."""
    counts = word_counts(text_rows(spark, data_dir, "text_lines", ["line"]))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "count")


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.001, tracked: int = 16384) -> DataFrame:
    """Words with frequency at least ``support`` of all tokens, found with ``tracked`` counters per task."""
    words = text_rows(spark, data_dir, "text_lines", ["line"]).select(explode_tokens(F.col("line")))
    most = 2 * int(1 / support)
    summary = words.agg(F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("tokens"))
    found = summary.select(F.explode("top").alias("found"), "tokens").where(F.col("found.count") >= F.lit(support) * F.col("tokens"))
    return found.select(F.col("found.item").alias("word"), F.col("found.count").alias("est_count"))


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++), one row."""
    lines = text_rows(spark, data_dir, "text_lines", ["line"])
    return lines.select(explode_tokens(F.col("line"))).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")
    )


def words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, lines without tokens, tokens and distinct tokens, in one pass.

    Each line becomes one summary item (word null: the line's own counts) plus one item
    per token. The first aggregation is on (file, word), a shuffle on both columns, so one
    large file spreads over all tasks; the second combines per file on each task first.
    """
    lines = text_rows(spark, data_dir, "text_lines", ["file_name", "line"]).select(
        "file_name", tokens(F.col("line")).alias("toks")
    )
    line_item = F.struct(
        F.lit(None).cast("string").alias("word"),
        F.lit(1).alias("lines"),
        (F.size("toks") == 0).cast("int").alias("empty"),
        F.size("toks").alias("tokens"),
    )
    token_items = F.transform(
        "toks", lambda t: F.struct(t.alias("word"), F.lit(0).alias("lines"), F.lit(0).alias("empty"), F.lit(0).alias("tokens"))
    )
    items = lines.select("file_name", F.explode(F.concat(F.array(line_item), token_items)).alias("i")).select("file_name", "i.*")
    per_word = items.groupBy("file_name", "word").agg(
        F.sum("lines").alias("lines"), F.sum("empty").alias("empty"), F.sum("tokens").alias("tokens")
    )
    return per_word.groupBy("file_name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("empty").cast("bigint").alias("empty_lines"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.count("word").alias("distinct_words"),
    )


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the text of every document (null text has no tokens)."""
    return word_counts(text_rows(spark, data_dir, "documents", ["text"]), "text")


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------------------

TOKENS_CTE = """
toks AS (
  SELECT file_name, unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+')) AS word FROM text_lines
)"""

WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS count FROM toks WHERE word <> '' GROUP BY word
"""

WORD_COUNT_LINES_SQL = f"""
WITH {TOKENS_CTE}
SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM toks WHERE word <> '' GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH {TOKENS_CTE},
counts AS (SELECT word, count(*) AS count FROM toks WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 100
"""

WORDS_PER_FILE_SQL = f"""
WITH {TOKENS_CTE},
lines AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE regexp_full_match(line, '[ \\t\\n\\r\\f]*')) AS empty_lines
  FROM text_lines GROUP BY file_name
),
words AS (
  SELECT file_name, count(*) AS tokens, count(DISTINCT word) AS distinct_words
  FROM toks WHERE word <> '' GROUP BY file_name
)
SELECT l.file_name, l.lines, l.empty_lines, CAST(coalesce(w.tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(w.distinct_words, 0) AS BIGINT) AS distinct_words
FROM lines l LEFT JOIN words w USING (file_name)
"""

DOCUMENT_WORD_COUNT_SQL = """
WITH toks AS (SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS word FROM documents)
SELECT word, count(*) AS count FROM toks WHERE word <> '' GROUP BY word
"""

WORD_INDEX_SQL = """
WITH toks AS (
  SELECT file_name, line_no, unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+')) AS word FROM text_lines
),
held AS (
  SELECT word, file_name, count(*) AS occurrences, min(line_no) AS first_line FROM toks WHERE word <> '' GROUP BY ALL
)
SELECT word, file_name, occurrences, first_line, count(*) OVER (PARTITION BY word) AS files FROM held
"""

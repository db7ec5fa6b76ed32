import pytest
from pyspark.sql import functions as F

from quarry.functions.tokens import tokens
from quarry.plans import draws, records, words
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_lines, words.WORD_COUNT_LINES_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.words_per_file, words.WORDS_PER_FILE_SQL),
    (words.document_word_count, words.DOCUMENT_WORD_COUNT_SQL),
    (draws.overall_min_max, draws.OVERALL_MIN_MAX_SQL),
    (draws.min_max_report, draws.MIN_MAX_REPORT_SQL),
    (draws.value_histogram, draws.VALUE_HISTOGRAM_SQL),
    (draws.run_completeness, draws.RUN_COMPLETENESS_SQL),
    (draws.draw_logging_delay, draws.DRAW_LOGGING_DELAY_SQL),
    (draws.draw_run_gaps, draws.DRAW_RUN_GAPS_SQL),
    (records.record_messages, records.RECORD_MESSAGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_at_sf001(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_tokeniser_keeps_case_and_punctuation(spark):
    df = spark.createDataFrame([(" a  A a, a",), (" x\ty\r",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got == [["a", "A", "a,", "a"], [" x", "y"], [], []]


def test_counts_sum_to_tokens(spark, sf001):
    counts = words.word_counts(spark.read.parquet(f"{sf001}/text_lines.parquet"))
    total = counts.agg(F.sum("count")).first()[0]
    _, rows = duckdb_rows(sf001, f"WITH {words.TOKENS_CTE} SELECT count(*) FROM toks WHERE word <> ''")
    assert total == rows[0][0]


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_approx_top_words_bounds(spark, request, where):
    data_dir = request.getfixturevalue(where)
    _, rows = duckdb_rows(data_dir, f"WITH {words.TOKENS_CTE} SELECT word, count(*) FROM toks WHERE word <> '' GROUP BY word")
    exact = dict(rows)
    n = sum(exact.values())
    got = {r.word: r.est_count for r in words.approx_top_words(spark, data_dir).collect()}
    for word, c in exact.items():
        if c >= 0.001 * n:
            assert word in got
        if c < 0.0005 * n:
            assert word not in got
    for word, est in got.items():
        assert exact[word] <= est <= exact[word] + 0.0005 * n


def test_approx_distinct_words_within_five_percent(spark, sf001):
    _, rows = duckdb_rows(sf001, f"WITH {words.TOKENS_CTE} SELECT count(DISTINCT word) FROM toks WHERE word <> ''")
    got = words.approx_distinct_words(spark, sf001).first()[0]
    assert abs(got - rows[0][0]) <= 0.05 * rows[0][0]


def test_min_max_of_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "value int")
    row = draws.global_min_max(empty).first()
    assert (row.min_value, row.max_value) == (None, None)


"""The word index and the clean catalogue: results, layout and laws."""

import glob

import pyarrow.parquet as pq
import pytest

from quarry.jobs import word_index
from quarry.jobs.common import Outputs
from quarry.plans import standardisation, words
from tests.oracle import assert_same

CASES = [
    (words.word_index, words.WORD_INDEX_SQL),
    (standardisation.catalogue_standardisation, standardisation.CATALOGUE_STANDARDISATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_one_word_is_in_few_parts_of_the_index(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    word_index.run(spark, lines, str(tmp_path))
    found = word_index.look_up(spark, str(tmp_path), "и")
    assert "EqualTo(word,и)" in found._jdf.queryExecution().executedPlan().toString()
    rare = word_index.index_rows(lines).orderBy("files", "word").first().word
    ranges = []
    for path in glob.glob(f"{tmp_path}/v*/*.parquet"):
        parts = pq.ParquetFile(path).metadata
        ranges += [parts.row_group(i).column(0).statistics for i in range(parts.num_row_groups)]
    assert len(ranges) >= 8 and sum(r.min <= rare <= r.max for r in ranges) <= 2
    assert word_index.look_up(spark, str(tmp_path), rare).count() == 1


def test_a_clean_catalogue_stays_as_it_is(spark, odd_dir, tmp_path):
    product = spark.read.parquet(f"{odd_dir}/product.parquet")
    clean, rejected = standardisation.standardise(product)
    again, none = standardisation.standardise(clean.selectExpr("maker", "CAST(model AS string) AS model", "type"))
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, again.collect())) and none.count() == 0
    assert clean.count() > 0 and rejected.count() > 0


def test_spellings_and_rejected_rows(spark, tmp_path):
    rows = [
        ("ACME", "1", "pc"), (" Acme", "01 ", "PC"), ("acme\t", "x", "PC"), ("Acme", None, "tv"), ("b", "2", "LAPTOP "), ("B", "2", "laptop"),
        (" ", "3", "PC"), (None, "4", "Printer"), (None, "4", "Printer"),
    ]
    outputs = Outputs(spark, str(tmp_path), "clean_catalogue_test")
    for _ in range(2):
        clean = standardisation.publish_catalogue(spark.createDataFrame(rows, "maker string, model string, type string"), outputs)
    assert sorted(map(tuple, clean.collect())) == [("Acme", 1, "PC"), ("B", 2, "Laptop")]
    rejected = {(r.maker, r.model, r.type): (r.occurrences, r.reasons) for r in spark.table(outputs.name("rejected_products")).collect()}
    assert rejected == {
        ("acme\t", "x", "PC"): (1, ["no_key"]), ("Acme", None, "tv"): (1, ["no_key", "bad_type"]), (" ", "3", "PC"): (1, ["no_maker"]),
        (None, "4", "Printer"): (2, ["no_maker"]),
    }

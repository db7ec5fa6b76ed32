import pytest
from pyspark.sql import functions as F

from quarry.functions.codepage import decode_bytes, upper_half
from quarry.functions.hashing import hash_bucket
from quarry.sources.delimited import csv_scan_inferred, csv_scan_typed
from quarry.sources.random_draws import random_integers
from quarry.sources.tables import create_text_table, insert_overwrite
from quarry.sources.text import read_counts_text, render_counts, text_sink, write_lines


def test_typed_csv_is_permissive(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text('\\N,\\N\nx,\n4\n5,b,extra\n6,""\n', encoding="utf-8")
    rows = [tuple(r) for r in csv_scan_typed(spark, str(path), "a int, b string").collect()]
    assert rows == [(None, None), (None, None), (4, None), (5, "b"), (6, "")]


def test_code_page_header_file(spark, tmp_path):
    path = tmp_path / "listings.csv"
    path.write_bytes("имя;число\nПривет;1\n\"x;y\";2\n".encode("cp1251"))
    df = csv_scan_inferred(spark, str(path), sep=";", encoding="cp1251")
    assert df.columns == ["имя", "число"]
    assert sorted(tuple(r) for r in df.collect()) == [("x;y", 2), ("Привет", 1)]


def test_every_defined_upper_byte_decodes(spark):
    source, target = upper_half("cp1251")
    raw = bytes(range(0x80, 0x100))
    got = spark.createDataFrame([(bytearray(raw),)], "raw binary").select(decode_bytes(F.col("raw"))).first()[0]
    assert got == raw.decode("cp1251", errors="replace")
    assert len(source) == len(target) == 128


def test_insert_binds_by_position_and_rejects_text_into_numbers(spark, tmp_path):
    create_text_table(spark, "positional_t", "a string, n int", str(tmp_path / "t"))
    insert_overwrite(spark.createDataFrame([(1.9, "k")], "x double, y string").select("y", "x"), "positional_t")
    assert [tuple(r) for r in spark.table("positional_t").collect()] == [("k", 1)]
    with pytest.raises(Exception):
        insert_overwrite(spark.createDataFrame([("k", "1")], "y string, x string"), "positional_t")


def test_hash_split_does_not_depend_on_partitioning(spark):
    one = spark.range(2000).coalesce(1).select("id", hash_bucket(F.col("id")).alias("b"))
    four = spark.range(2000).repartition(4).select("id", hash_bucket(F.col("id")).alias("b"))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, four.collect()))
    assert one.where("id = 0").first().b == 2836948935 % 100


def test_random_integers_bounds_and_seed(spark):
    draws = random_integers(spark, n=5000, low=0, high=100, seed=42)
    stats = draws.agg(F.min("value"), F.max("value"), F.count_distinct("value")).first()
    assert (stats[0], stats[1], stats[2]) == (0, 100, 101)
    again = random_integers(spark, n=5000, low=0, high=100, seed=42).repartition(3)
    assert sorted(map(tuple, draws.collect())) == sorted(map(tuple, again.collect()))
    unseeded = random_integers(spark, n=200).agg(F.min("value"), F.max("value")).first()
    assert 0 <= unseeded[0] <= unseeded[1] <= 100


def test_counts_text_round_trip(spark, tmp_path):
    counts = spark.createDataFrame([("a,", 2), ("Ünï", 1), ("x y", 7)], "word string, count bigint")
    write_lines(render_counts(counts), str(tmp_path / "out"))
    back = sorted(map(tuple, read_counts_text(spark, str(tmp_path / "out")).collect()))
    assert back == sorted(map(tuple, counts.collect()))


def test_text_sink_renders_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, None), (None, 2, 3.5)], "k string, n int, x double")
    text_sink(df, str(tmp_path / "out"), sep="|")
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect())
    assert lines == ["\\N|2|3.5", "a|1|\\N"]

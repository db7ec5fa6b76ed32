import pytest
from pyspark.sql import functions as F

from quarry.functions.keys import canonical_whole_number, model_key
from quarry.plans import catalogue as c
from tests.oracle import assert_same

CASES = [
    (c.maker_coverage, c.MAKER_COVERAGE_SQL),
    (c.coverage_counts, c.COVERAGE_COUNTS_SQL),
    (c.coverage_by_type, c.COVERAGE_BY_TYPE_SQL),
    (c.missing_models, c.MISSING_MODELS_SQL),
    (c.orphan_stock, c.ORPHAN_STOCK_SQL),
    (c.stock_type_mismatch, c.STOCK_TYPE_MISMATCH_SQL),
    (c.catalogue_audit, c.CATALOGUE_AUDIT_SQL),
    (c.maker_stock_value, c.MAKER_STOCK_VALUE_SQL),
    (c.pc_config_prices, c.PC_CONFIG_PRICES_SQL),
    (c.cheapest_pc_per_maker, c.CHEAPEST_PC_PER_MAKER_SQL),
    (c.maker_type_matrix, c.MAKER_TYPE_MATRIX_SQL),
    (c.maker_coverage_ratio, c.MAKER_COVERAGE_RATIO_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_at_sf001(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_model_keys(spark):
    texts = ["07", " 7 ", "7.9", "x", "", "+7", "-0", "000", "X-12", None, "\t12\n"]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    rows = df.select(model_key(F.col("m")), canonical_whole_number(F.col("m"))).collect()
    assert [r[0] for r in rows] == [7, 7, None, None, None, 7, 0, 0, None, None, 12]
    assert [r[1] for r in rows] == ["7", "7", None, None, None, "7", "0", "0", None, None, "12"]


def _write(spark, tmp_path, product, pc):
    d = tmp_path / "data"
    spark.createDataFrame(product, "maker string, model string, type string").write.parquet(str(d / "product.parquet"))
    spark.createDataFrame(pc, "id bigint, model int, speed int, ram int, c2 int, c3 string, price int").write.parquet(
        str(d / "pc.parquet")
    )
    return str(d)


def test_division_edge_cases(spark, tmp_path):
    product = [
        ("full", "1", "PC"), ("full", "2", "PC"),
        ("part", "1", "PC"), ("part", "9", "PC"),
        ("none", "8", "PC"),
        ("badkey", "zz", "PC"),
        ("nullonly", None, "PC"),
        (None, "2", "PC"),
        ("other", "1", "Laptop"),
        ("lower", "1", "pc"),
        ("padded", " 01 ", "PC"), ("padded", " 01 ", "PC"),
    ]
    pc = [(i, m, 1, 1, 1, "x", 1) for i, m in enumerate([1, 1, 2, None])]
    d = _write(spark, tmp_path, product, pc)
    got = {r.maker for r in c.maker_coverage(spark, d).collect()}
    assert got == {"full", "nullonly", None, "padded"}
    counts = {r.maker: (r.count_p_model, r.count_pc_model) for r in c.coverage_counts(spark, d).collect()}
    assert counts["full"] == (3, 3)
    assert counts["part"] == (3, 2)
    assert counts["none"] == (1, 0)
    assert counts["badkey"] == (1, 0)
    assert counts["nullonly"] == (0, 0)
    assert counts[None] == (1, 1)
    ratio = {r.maker: (r.models, r.stocked, r.covered) for r in c.maker_coverage_ratio(spark, d).collect()}
    assert {m for m, v in ratio.items() if v[2]} == got
    missing = {(r.maker, r.model) for r in c.missing_models(spark, d).collect()}
    assert missing == {("part", "9"), ("none", "8"), ("badkey", "zz")}


def test_repeats_never_change_coverage(spark, tmp_path):
    product = [("a", "1", "PC"), ("a", "2", "PC"), ("b", "3", "PC")]
    pc = [(1, 1, 1, 1, 1, "x", 1), (2, 2, 1, 1, 1, "x", 1), (3, 4, 1, 1, 1, "x", 1)]
    once = _write(spark, tmp_path / "once", product, pc)
    twice = _write(spark, tmp_path / "twice", product * 3, pc * 2)
    assert {r.maker for r in c.maker_coverage(spark, once).collect()} == {"a"}
    assert {r.maker for r in c.maker_coverage(spark, twice).collect()} == {"a"}


def test_small_catalogue_example(spark, tmp_path):
    # An invented catalogue: Alder and Cedar stock all their PC models, Birch lacks one, Dogwood sells no PCs.
    product = [
        ("Alder", "71", "PC"), ("Alder", "905", "Laptop"),
        ("Birch", "72", "PC"), ("Birch", "73", "PC"),
        ("Cedar", "74", "PC"), ("Cedar", "75", "PC"), ("Cedar", "76", "PC"),
        ("Dogwood", "640", "Printer"),
    ]
    units = [71, 71, 73, 74, 75, 75, 75, 76]
    pc = [(i, m, 900, 32, 20, "8x", 410) for i, m in enumerate(units, start=1)]
    d = _write(spark, tmp_path, product, pc)
    assert sorted(r.maker for r in c.maker_coverage(spark, d).collect()) == ["Alder", "Cedar"]
    counts = {r.maker: (r.count_p_model, r.count_pc_model) for r in c.coverage_counts(spark, d).collect()}
    assert counts == {"Alder": (2, 2), "Birch": (2, 1), "Cedar": (5, 5)}

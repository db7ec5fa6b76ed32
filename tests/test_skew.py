"""Results stay whole and exact when one key holds a third of all rows."""

import collections

import pandas as pd

from quarry.plans import catalogue, listings, words


def _write(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).repartition(6).write.parquet(path)


def test_hot_maker_coverage_and_counts(spark, tmp_path):
    d = str(tmp_path)
    # Made-up catalogue: brand "hot" owns a third of all products.
    product = [("hot", str(1000 + i), "PC") for i in range(600)]
    product += [(f"b{i % 40}", str(5000 + i), "PC") for i in range(1200)]
    pc = [(i, 1000 + (i % 600), 1, 1, 1, "x", 10 + i % 7) for i in range(3000)]
    pc += [(10000 + i, 5000 + i, 1, 1, 1, "x", 5) for i in range(0, 1200, 2)]
    _write(spark, f"{d}/product.parquet", product, "maker string, model string, type string")
    _write(spark, f"{d}/pc.parquet", pc, "id bigint, model int, speed int, ram int, c2 int, c3 string, price int")
    covered = {r.maker for r in catalogue.maker_coverage(spark, d).collect()}
    stocked = {m for _, m, *_ in pc}
    expected = {
        maker
        for maker, models in pd.DataFrame(product, columns=["maker", "model", "type"]).groupby("maker")["model"]
        if all(int(m) in stocked for m in models)
    }
    assert covered == expected and "hot" in covered
    cheapest = collections.defaultdict(set)
    for r in catalogue.cheapest_pc_per_maker(spark, d).collect():
        cheapest[r.maker].add(r.id)
    hot_units = [(i, price) for i, m, *_, price in pc if 1000 <= m < 1600]
    low = min(price for _, price in hot_units)
    assert cheapest["hot"] == {i for i, price in hot_units if price == low}
    counts = {r.maker: (r.count_p_model, r.count_pc_model) for r in catalogue.coverage_counts(spark, d).collect()}
    units = collections.Counter(m for _, m, *_ in pc)
    assert counts["hot"] == (3000, 3000)
    for maker, models in pd.DataFrame(product, columns=["maker", "model", "type"]).groupby("maker")["model"]:
        n = sum(units[int(m)] for m in models)
        assert counts[maker] == (sum(max(units[int(m)], 1) for m in models), n)


def test_hot_host_counts(spark, tmp_path):
    d = str(tmp_path)
    # Made-up listings: host 1 holds a third of them, and every listing is stored twice.
    rows = []
    for i in range(3000):
        host = 1 if i % 3 == 0 else 100 + i % 50
        row = (i, "n", host, "h", "g", "nb", 1.0, 2.0, "room", 10, 1, 0, None, None, 1000 if host == 1 else 60, 100)
        rows += [row, row]
    schema = (
        "id bigint, name string, host_id bigint, host_name string, neighbourhood_group string, neighbourhood string, "
        "latitude double, longitude double, room_type string, price int, minimum_nights int, number_of_reviews int, "
        "last_review date, reviews_per_month double, calculated_host_listings_count int, availability_365 int"
    )
    _write(spark, f"{d}/listings.parquet", rows, schema)
    got = {r.host_id: (r.listings, r.matches) for r in listings.host_listing_counts(spark, d).collect()}
    assert got[1] == (1000, True)
    assert all(got[100 + k] == (40, False) for k in range(50) if (100 + k) in got)
    top = listings.top_hosts(spark, d).collect()
    assert (top[0].rank, top[0].host_id, top[0].listings) == (1, 1, 1000)


def test_hot_word_counts(spark, tmp_path):
    d = str(tmp_path)
    # Made-up text: "the" is a third of all tokens.
    lines = [("f", i, "the cat " + ("sat " if i % 2 else "ran ") + "the") for i in range(3000)]
    _write(spark, f"{d}/text_lines.parquet", lines, "file_name string, line_no bigint, line string")
    got = {r.word: r["count"] for r in words.word_count(spark, d).collect()}
    assert got == {"the": 6000, "cat": 3000, "sat": 1500, "ran": 1500}
    top = {r.word: r.est_count for r in words.approx_top_words(spark, d).collect()}
    n = 12000
    for w, c in got.items():
        assert c <= top[w] <= c + 0.0005 * n

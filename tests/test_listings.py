import pytest

from quarry.plans import listings as q
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (q.listing_cleaning, q.LISTING_CLEANING_SQL),
    (q.price_distribution, q.PRICE_DISTRIBUTION_SQL),
    (q.neighbourhood_price_stats, q.NEIGHBOURHOOD_PRICE_STATS_SQL),
    (q.group_room_prices, q.GROUP_ROOM_PRICES_SQL),
    (q.group_price_rollup, q.GROUP_PRICE_ROLLUP_SQL),
    (q.neighbourhood_price_rank, q.NEIGHBOURHOOD_PRICE_RANK_SQL),
    (q.price_quantiles_by_group, q.PRICE_QUANTILES_BY_GROUP_SQL),
    (q.host_listing_counts, q.HOST_LISTING_COUNTS_SQL),
    (q.top_hosts, q.TOP_HOSTS_SQL),
    (q.host_price_spread, q.HOST_PRICE_SPREAD_SQL),
    (q.listing_dedup, q.LISTING_DEDUP_SQL),
    (q.geo_cell_density, q.GEO_CELL_DENSITY_SQL),
    (q.handoff_table_roundtrip, q.HANDOFF_TABLE_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_at_sf001(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_approx_quantiles_within_rank_bound(spark, request, where):
    data_dir = request.getfixturevalue(where)
    _, rows = duckdb_rows(data_dir, f"WITH {q.CLEANED_CTE} SELECT neighbourhood_group, list(price ORDER BY price) FROM cleaned GROUP BY 1")
    prices = dict(rows)
    got = q.approx_price_quantiles(spark, data_dir).collect()
    assert len(got) == len(prices)
    for row in got:
        values = prices[row.neighbourhood_group]
        n = len(values)
        for quantile, answer in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert answer in values
            lo = values.index(answer)  # prices below the answer
            hi = n - values[::-1].index(answer)  # prices up to and including it
            target = quantile * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_approx_distinct_hosts_within_five_percent(spark, request, where):
    data_dir = request.getfixturevalue(where)
    _, rows = duckdb_rows(data_dir, "SELECT neighbourhood_group, count(DISTINCT host_id) FROM listings GROUP BY 1")
    exact = dict(rows)
    got = {r.neighbourhood_group: r.hosts for r in q.approx_distinct_hosts(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for group, hosts in got.items():
        assert abs(hosts - exact[group]) <= 0.05 * exact[group]


def test_handoff_keeps_awkward_text(spark, tmp_path):
    # Made-up listings whose text needs quoting or would be trimmed by a careless writer.
    rows = [
        (1, "x,y", ' "q" ', "Комната;", 10, 1, 2, 3, 300),
        (2, "", "  padded  ", "a\\b", 20, 1, 2, 3, 250),
        (3, "keep", "n", "r", 30, 1, 2, 3, 100),
        (4, "two\nlines", "cr\r\nlf", "back\\slash", 40, 1, 2, 3, 201),
        (5, "\\N", "lone\rreturn", "\r", 50, 1, 2, 3, 202),
    ]
    schema = (
        "id bigint, neighbourhood_group string, neighbourhood string, room_type string, price int, "
        "minimum_nights int, number_of_reviews int, calculated_host_listings_count int, availability_365 int"
    )
    d = tmp_path / "data"
    spark.createDataFrame(rows, schema).write.parquet(str(d / "listings.parquet"))
    back = sorted(tuple(r) for r in q.handoff_table_roundtrip(spark, str(d)).collect())
    assert back == sorted(tuple(r[1:]) for r in rows if r[-1] > 200)

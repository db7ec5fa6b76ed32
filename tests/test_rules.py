from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.operators.cleaning import clean_listings
from quarry.plans.listings import listing_cleaning


def _listing(i, availability=100, price=10, group="g"):
    return (i, "n", 1, "h", group, "nb", 1.0, 2.0, "room", price, 1, 0, None, None, 1, availability)


SCHEMA = (
    "id bigint, name string, host_id bigint, host_name string, neighbourhood_group string, neighbourhood string, "
    "latitude double, longitude double, room_type string, price int, minimum_nights int, number_of_reviews int, "
    "last_review date, reviews_per_month double, calculated_host_listings_count int, availability_365 int"
)


def test_cleaning_order(spark, tmp_path):
    rows = [
        _listing(1, availability=15),
        _listing(2, availability=16),
        _listing(3),  # null last_review and reviews_per_month: kept
        _listing(4, price=None),
        _listing(5, price=0),
        _listing(6, price=-1),
        _listing(6, price=-1),
        _listing(7, group=" Северный"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = sorted(r[0] for r in clean_listings(df, keep=("id",)).collect())
    assert kept == [2, 3, 5, 6, 6, 7]
    d = tmp_path / "data"
    df.write.parquet(str(d / "listings.parquet"))
    groups = {r.neighbourhood_group for r in listing_cleaning(spark, str(d)).collect()}
    assert groups == {"g", " Северный"}


def test_nan_outside_stored_columns_is_kept(spark):
    df = spark.createDataFrame([_listing(1)], SCHEMA).withColumn("latitude", F.lit(float("nan")))
    assert clean_listings(df).count() == 1


def test_indexer_and_encoder_defaults(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    model = Pipeline(
        stages=[StringIndexer(inputCol="v", outputCol="i", handleInvalid="skip"), OneHotEncoder(inputCol="i", outputCol="o")]
    ).fit(train)
    assert model.stages[0].labels == ["c", "a", "b"]
    coded = {r.v: r.o for r in model.transform(train).select("v", vector_to_array("o").alias("o")).collect()}
    assert coded == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}
    scored = model.transform(spark.createDataFrame([("a",), ("z",), (None,)], "v string"))
    assert [r.v for r in scored.collect()] == ["a"]


def test_single_category_column_is_named_in_the_error(spark):
    import pytest

    from quarry.models.price import fit_price_model

    rows = [("g", f"n{i % 3}", "room", 100 + i, 1, i, 2, 30) for i in range(30)]
    df = spark.createDataFrame(
        rows,
        "neighbourhood_group string, neighbourhood string, room_type string, price int, minimum_nights int, "
        "number_of_reviews int, calculated_host_listings_count int, availability_365 int",
    )
    with pytest.raises(Exception, match="neighbourhood_group"):
        fit_price_model(df)


def test_nested_categories_are_sliced_and_solved_exactly(spark):
    import numpy as np
    from pyspark.ml.feature import VectorSlicer

    from quarry.models.price import fit_price_model, score

    # Made-up listings: neighbourhoods a and b lie in group G1, c in G2, so the group slot
    # is implied by the neighbourhood slots; every host states the same count, a constant.
    rows = []
    for i in range(60):
        n = "abc"[i % 3]
        g = "G2" if n == "c" else "G1"
        room = "r1" if i % 2 else "r2"
        price = 100 + 7 * (n == "a") - 5 * (n == "c") + 3 * (room == "r1") + 2 * (i % 5) + (i % 7) * 0.5
        rows.append((g, n, room, int(price), i % 5, i % 7, 2, 20 + i))
    schema = (
        "neighbourhood_group string, neighbourhood string, room_type string, price int, minimum_nights int, "
        "number_of_reviews int, calculated_host_listings_count int, availability_365 int"
    )
    df = spark.createDataFrame(rows, schema)
    model = fit_price_model(df)
    assert any(isinstance(s, VectorSlicer) for s in model.stages)
    got = np.array([r.prediction for r in score(model, df).collect()])
    design = np.array(
        [[1.0, g == "G1", n == "a", n == "b", room == "r1", m, r, c, a] for g, n, room, _, m, r, c, a in rows], dtype=float
    )
    beta, *_ = np.linalg.lstsq(design, np.array([r[3] for r in rows], dtype=float), rcond=None)
    assert np.allclose(got, design @ beta, atol=1e-8)


def test_independent_levels_span_every_slot():
    import numpy as np

    from quarry.models.price import independent_levels

    def columns(combinations, slots):
        return np.array([[1, *(levels[c] == level for c, level in slots)] for levels in combinations], dtype=float)

    random = np.random.default_rng(3)
    for _ in range(200):
        sizes = random.integers(1, 6, 3)
        combinations = {tuple(int(random.integers(size)) for size in sizes) for _ in range(int(random.integers(1, 12)))}
        widths = [int(size) - 1 for size in sizes]
        kept = independent_levels(combinations, widths)
        every = [(c, level) for c, width in enumerate(widths) for level in range(width)]
        rank = np.linalg.matrix_rank(columns(combinations, every))
        assert len(kept) + 1 == rank == np.linalg.matrix_rank(columns(combinations, kept))


def test_a_level_in_two_groups_keeps_the_group_slot():
    from quarry.models.price import independent_levels

    # 4,000 neighbourhoods nested in 5 groups; then one of them also occurs in a second group.
    nested = [(n % 5, n, room) for n in range(4000) for room in range(3)]
    widths = [4, 3999, 2]
    assert len(independent_levels(nested, widths)) == 3999 + 2
    assert len(independent_levels([*nested, (1, 0, 0)], widths)) == 3999 + 2 + 1

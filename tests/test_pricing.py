import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from quarry.jobs.common import Outputs
from quarry.models import price
from quarry.models.price import fit_price_model, hash_split, load_model, save_model, score
from quarry.operators.cleaning import CATEGORICAL, NUMERIC, STORED_COLUMNS
from quarry.plans import pricing as q
from tests.oracle import assert_same

CASES = [
    (q.listing_preparation, q.LISTING_PREPARATION_SQL),
    (q.listing_split, q.LISTING_SPLIT_SQL),
    (q.category_index, q.CATEGORY_INDEX_SQL),
    (q.unseen_category_rows, q.UNSEEN_CATEGORY_ROWS_SQL),
    (q.feature_vectors, q.FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_category_index_is_the_indexer_order(spark, sf001):
    train, _ = hash_split(q.cleaned_with_id(spark, sf001))
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_i" for c in CATEGORICAL]).fit(train)
    got = {}
    for r in q.category_index(spark, sf001).collect():
        got.setdefault(r.column_name, {})[r.idx] = r.value
    for column, labels in zip(CATEGORICAL, indexer.labelsArray):
        assert [got[column][float(i)] for i in range(len(labels))] == list(labels)


def _least_squares_predictions(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    def design(frame, vocab):
        blocks = []
        for c in CATEGORICAL:
            levels = vocab[c][:-1]
            blocks.append(np.stack([(frame[c] == v).to_numpy(float) for v in levels], axis=1))
        blocks.append(frame[list(NUMERIC)].to_numpy(float))
        blocks.append(np.ones((len(frame), 1)))
        return np.hstack(blocks)

    vocab = {}
    for c in CATEGORICAL:
        counts = train[c].value_counts()
        vocab[c] = sorted(counts.index, key=lambda v: (-counts[v], v))
    beta, *_ = np.linalg.lstsq(design(train, vocab), train["price"].to_numpy(float), rcond=None)
    return design(test, vocab) @ beta


def test_predictions_match_least_squares(spark, sf001):
    rows = q.cleaned_with_id(spark, sf001)
    train, holdout = hash_split(rows)
    tr, ho = train.toPandas(), holdout.toPandas()
    seen = np.logical_and.reduce([ho[c].isin(set(tr[c])) for c in CATEGORICAL])
    ho = ho[seen]
    expected = pd.Series(_least_squares_predictions(tr, ho), index=ho.index)
    got = q.price_scoring(spark, sf001).toPandas()
    assert len(got) == len(ho)
    merged = got.sort_values(["id", "prediction"]).reset_index(drop=True)
    want = ho.assign(prediction=expected).sort_values(["id", "prediction"]).reset_index(drop=True)
    scale = max(1.0, float(np.abs(want["prediction"]).max()))
    assert np.abs(merged["prediction"] - want["prediction"]).max() <= 1e-9 * scale
    assert merged["id"].tolist() == want["id"].tolist()


def test_predictions_survive_save_and_load(spark, sf001, tmp_path):
    train, holdout = hash_split(q.cleaned_with_id(spark, sf001))
    model = fit_price_model(train)
    before = sorted(tuple(r) for r in score(model, holdout, ("id",)).collect())
    save_model(model, str(tmp_path / "model"))
    save_model(model, str(tmp_path / "model"))
    after = sorted(tuple(r) for r in score(load_model(str(tmp_path / "model")), holdout, ("id",)).collect())
    assert before == after


def test_unseen_rows_are_exactly_the_dropped_ones(spark, sf001):
    rows = q.cleaned_with_id(spark, sf001)
    _, holdout = hash_split(rows)
    unseen = q.unseen_category_rows(spark, sf001).count()
    scored = q.price_scoring(spark, sf001).count()
    assert unseen + scored == holdout.count()


def test_random_split_holdout_share(spark, data_root):
    sf01 = f"{data_root}/sf0.1"
    holdout = q.price_model_training(spark, sf01)
    n_holdout = holdout.count()
    n_all = q.clean_listings(spark.read.parquet(f"{sf01}/listings.parquet")).count()
    assert n_all >= 10000
    assert 0.18 * n_all <= n_holdout <= 0.22 * n_all
    assert holdout.columns == list(STORED_COLUMNS)


def test_feature_vectors_layout(spark, sf001):
    vectors = q.feature_vectors(spark, sf001)
    index = q.category_index(spark, sf001).collect()
    sizes = {}
    for r in index:
        sizes[r.column_name] = sizes.get(r.column_name, 0) + 1
    expected_size = sum(sizes[c] - 1 for c in CATEGORICAL) + len(NUMERIC)
    rows = vectors.limit(50).collect()
    assert all(r.size == expected_size for r in rows)
    assert all(r.indices == sorted(r.indices) and 0 not in r.values for r in rows)
    assert vectors.count() == hash_split(q.cleaned_with_id(spark, sf001))[0].count()


def test_quality_and_residuals_are_consistent(spark, sf001):
    quality = q.model_quality(spark, sf001).first()
    groups = q.prediction_residuals_by_group(spark, sf001).collect()
    assert quality.rows == sum(g.rows for g in groups)
    sse = sum(g.rows * g.rmse ** 2 for g in groups)
    assert abs(np.sqrt(sse / quality.rows) - quality.rmse) < 1e-6 * quality.rmse
    assert 0 < quality.r2 <= 1
    preview = q.prediction_preview(spark, sf001).collect()
    assert len(preview) == 2 and preview[0].id <= preview[1].id


def test_daily_run_is_repeatable(spark, sf001):
    from quarry.jobs import listing_preparation, price_daily
    from quarry.workspace import fresh_folder

    from quarry.sources.exports import parse_export

    export = parse_export(spark.read.parquet(f"{sf001}/listing_export.parquet"))
    work = fresh_folder(spark, "daily-test")
    outputs = Outputs(spark, work, "daily_test_db")
    listing_preparation.run(spark, export, outputs)  # its own hand-off table must not get in the way
    first = sorted(tuple(r) for r in price_daily.run(spark, export, f"{work}/model", outputs).collect())
    second = sorted(tuple(r) for r in price_daily.run(spark, export, f"{work}/model", outputs).collect())
    assert first == second and len(first) > 0
    summary = spark.table("daily_test_db.price_distribution").count()
    assert summary > 0


def test_sparse_features_equal_the_assembled_vectors(spark, sf001):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from quarry.models.price import price_pipeline, sparse_features

    train, _ = hash_split(q.cleaned_with_id(spark, sf001))
    features = Pipeline(stages=price_pipeline().getStages()[:-1]).fit(train)
    dense = features.transform(train).select("id", vector_to_array("features").alias("a"))
    expected = dense.select(
        "id",
        F.size("a").alias("size"),
        F.filter(F.sequence(F.lit(0), F.size("a") - 1), lambda i: F.element_at("a", i + 1) != 0).alias("indices"),
        "a",
    ).select("id", "size", "indices", F.transform("indices", lambda i: F.element_at(F.col("a"), i + 1)).alias("values"))
    got = sparse_features(features, train)

    def rows(df):
        return sorted((r.id, r.size, tuple(r.indices), tuple(r["values"])) for r in df.collect())

    assert rows(got) == rows(expected)


def test_coefficients_reproduce_the_predictions(spark, sf001):
    from pyspark.ml import Pipeline

    from quarry.models.price import price_pipeline, sparse_features

    coefs = {r.slot: r.coefficient for r in q.price_model_coefficients(spark, sf001).collect()}
    intercept = coefs.pop(None)
    train, holdout = hash_split(q.cleaned_with_id(spark, sf001))
    features = Pipeline(stages=price_pipeline().getStages()[:-1]).fit(train)
    slots = {r.id: (r.indices, r["values"]) for r in sparse_features(features, holdout).collect()}
    predicted = {r.id: r.prediction for r in q.price_scoring(spark, sf001).collect()}
    assert predicted
    for listing, prediction in predicted.items():
        indices, values = slots[listing]
        assert abs(intercept + sum(coefs[i] * v for i, v in zip(indices, values)) - prediction) <= 1e-6 * max(1.0, abs(prediction))


def test_regression_with_more_neighbourhoods_than_the_solver_takes(spark, tmp_path):
    """The residuals of a least-squares fit add up to zero in every category, and with every numeric column."""
    row = F.col("id")
    draw = lambda k, size: F.pmod(F.xxhash64(row, F.lit(k)), F.lit(size)).cast("int")
    # Made-up listings: 5,000 neighbourhoods of 40 groups, some with one listing.
    place = F.when(row < 5000, row).otherwise(draw(1, 4000)).cast("int")
    rows = spark.range(25_000).select(
        F.concat(F.lit("g"), place % 40).alias("neighbourhood_group"), F.concat(F.lit("n"), place).alias("neighbourhood"),
        F.concat(F.lit("r"), draw(2, 3)).alias("room_type"), (draw(3, 300) + place % 97 + 20).alias("price"),
        *[draw(4 + i, 50 * (i + 1)).alias(c) for i, c in enumerate(NUMERIC)],
    )
    save_model(fit_price_model(rows), str(tmp_path / "model"))
    found = score(load_model(str(tmp_path / "model")), rows).toPandas()
    assert len(found) == 25_000
    residual = found["price"] - found["prediction"]
    for column in CATEGORICAL:
        assert residual.groupby(found[column]).sum().abs().max() < 1e-5
    for column in NUMERIC:
        assert abs((residual * found[column]).sum()) < 1e-3


def test_eliminating_the_widest_category_changes_no_prediction(spark, sf001, monkeypatch):
    train, holdout = hash_split(q.cleaned_with_id(spark, sf001))
    plain = {r.id: r.prediction for r in score(fit_price_model(train), holdout, ("id",)).collect()}
    monkeypatch.setattr(price, "SOLVER_SLOTS", 30)
    wide = {r.id: r.prediction for r in score(fit_price_model(train), holdout, ("id",)).collect()}
    assert train.select("neighbourhood").distinct().count() > 30
    assert plain.keys() == wide.keys() and max(abs(plain[i] - wide[i]) for i in plain) < 1e-6

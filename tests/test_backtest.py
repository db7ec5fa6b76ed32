"""Monthly fits and estimates of missing prices against numpy's least squares."""

import numpy as np
import pandas as pd
import pytest

from quarry.models import backtest
from quarry.models.price import hash_split
from quarry.operators.cleaning import CATEGORICAL, NUMERIC, STORED_COLUMNS, clean_listings
from quarry.plans import pricing
from tests import export_python_reading as ref


def predictions(train: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    """Least-squares predictions with a column for every category value."""
    both = pd.concat([train, rows])
    columns = pd.get_dummies(both[list(CATEGORICAL)], dtype=float).to_numpy()
    design = np.hstack([np.ones((len(both), 1)), columns, both[list(NUMERIC)].to_numpy(float)])
    fitted = np.linalg.lstsq(design[: len(train)], train["price"].to_numpy(float), rcond=None)[0]
    return design[len(train) :] @ fitted


def by_month(rows: pd.DataFrame, least: int) -> dict:
    wanted = {}
    for month in sorted(set(rows["month"])):
        train, scored = rows[rows["month"] < month], rows[rows["month"] == month]
        if len(train) < least:
            continue
        places = set(zip(train["neighbourhood_group"], train["neighbourhood"]))
        seen = [p in places and r in set(train["room_type"]) for *p, r in ((g, n, r) for g, n, r in scored[list(CATEGORICAL)].values) for p in [tuple(p)]]
        known = scored[seen]
        errors = predictions(train, known) - known["price"] if len(known) else np.array([])
        measures = (float(np.sqrt((errors**2).mean())), float(np.abs(errors).mean())) if len(known) else (None, None)
        wanted[month] = (len(train), len(known), len(scored) - len(known), *measures)
    return wanted


def test_backtest_matches_a_fit_per_month(spark, sf001):
    rows = pd.DataFrame([{"month": ref.snapshot(r["file_name"]).replace(day=1), **r["values"]} for r in ref.load(sf001)])
    rows = rows.dropna(subset=list(STORED_COLUMNS))
    rows = rows[rows["availability_365"] > 15]
    wanted = by_month(rows, backtest.LEAST_TRAINING_ROWS)
    got = {r.month: tuple(r)[1:] for r in pricing.price_backtest(spark, sf001).collect()}
    assert got.keys() == wanted.keys()
    for month, values in wanted.items():
        assert got[month] == pytest.approx(values, rel=1e-6)


def test_backtest_with_new_places_and_many_neighbourhoods(spark):
    draw = np.random.default_rng(4)
    rows = pd.DataFrame({
        "month": pd.to_datetime(draw.choice(["2026-01-01", "2026-02-01", "2026-03-01"], 900)).date,
        "neighbourhood": [f"n{i}" for i in draw.integers(0, 90, 900)], "room_type": draw.choice(["a", "b", "c"], 900, p=[0.5, 0.49, 0.01]),
        **{m: draw.integers(0, 400, 900) for m in (*NUMERIC, "price")},
    })
    rows["neighbourhood_group"] = ["g" + str(int(n[1:]) % 4) for n in rows["neighbourhood"]]
    rows.loc[0, "neighbourhood_group"] = "g9"
    rows["price"] += rows["minimum_nights"] * 3
    rows = pd.concat([rows, rows.tail(1).assign(month=pd.Timestamp("2026-04-01").date(), room_type="new")], ignore_index=True)
    wanted = by_month(rows, 100)
    got = {r.month: tuple(r)[1:] for r in backtest.monthly_backtest(spark.createDataFrame(rows), 100).collect()}
    assert got.keys() == wanted.keys() and list(wanted.values())[-1][1:] == (0, 1, None, None)
    for month, values in wanted.items():
        assert got[month] == (pytest.approx(values, rel=1e-6) if values[1] else values)
    assert backtest.monthly_backtest(spark.createDataFrame(rows).limit(0)).count() == 0


def test_estimates_match_least_squares(spark, sf001):
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    train = hash_split(clean_listings(listings, keep=("id",)))[0].toPandas()
    rows = listings.where("price IS NULL AND availability_365 > 15").toPandas().drop_duplicates("id")
    rows = rows.dropna(subset=[c for c in STORED_COLUMNS if c != "price"])
    rows = rows[np.logical_and.reduce([rows[c].isin(set(train[c])) for c in CATEGORICAL])]
    got = {r.id: r for r in pricing.unpriced_listing_estimates(spark, sf001).collect()}
    assert len(rows) > 0 and got.keys() == set(rows["id"])
    for number, wanted in zip(rows["id"], predictions(train, rows)):
        assert got[number].prediction == pytest.approx(wanted, rel=1e-6, abs=1e-4)

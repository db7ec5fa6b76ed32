"""The price regression refitted month by month, without a pass over earlier rows for each month.

A least-squares fit needs only sums over its rows. They are taken once per month and combination of
categories, and added up over the months. The category with the most values has a
slot of its own for each row, so its equations are solved by themselves: they are put into those of the other
columns, and only a small system remains however many neighbourhoods there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quarry.operators.cleaning import CATEGORICAL, NUMERIC

LABEL = "price"
MEASURES = (*NUMERIC, LABEL)
# Pairs of measures whose products are summed, except the label's square.
PRODUCTS = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i:] if a != LABEL]
LEAST_TRAINING_ROWS = 1000
# Columns whose share left over by the others is below this are combinations of them.
DEPENDENT = 1e-12


def category_sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Per value of ``keys`` and combination of categories: n, the sums of all measures and of their products."""

    def total(*columns: str):
        value = F.lit(1).cast("long")
        for column in columns:
            value = value * F.col(column).cast("long")
        return F.sum(value.cast("decimal(20,0)")).alias("*".join(columns))

    return rows.groupBy(*keys, *CATEGORICAL).agg(
        F.count(F.lit(1)).alias("n"), *[total(m) for m in MEASURES], *[total(a, b) for a, b in PRODUCTS]
    )


class RunningFit:
    """Normal equations of the rows added so far.

    ``own`` columns are the values of the widest category, ``other`` columns those of the other
    categories and the numeric ones. Measures are counted from a whole number near their
    mean, in exact arithmetic, to keep the equations well scaled.
    """

    def __init__(self, cells: list[dict]):
        levels = {c: sorted({cell[c] for cell in cells}) for c in CATEGORICAL}
        self.widest = max(CATEGORICAL, key=lambda c: len(levels[c]))
        self.own = {value: i for i, value in enumerate(levels[self.widest])}
        narrow = [(c, value) for c in CATEGORICAL if c != self.widest for value in levels[c]]
        self.other = {key: i for i, key in enumerate([*narrow, *NUMERIC])}
        n = sum(cell["n"] for cell in cells)
        self.centre = {m: round(sum(int(cell[m]) for cell in cells) / n) for m in MEASURES}
        size = len(self.other)
        self.counts, self.own_label = np.zeros(len(self.own)), np.zeros(len(self.own))
        self.cross, self.inner, self.label = np.zeros((len(self.own), size)), np.zeros((size, size)), np.zeros(size)

    def add(self, cell: dict) -> None:
        n, centre = cell["n"], self.centre
        sums = {m: int(cell[m]) - n * centre[m] for m in MEASURES}
        own = self.own[cell[self.widest]]
        slots = [self.other[c, cell[c]] for c in CATEGORICAL if c != self.widest]
        self.counts[own] += n
        self.own_label[own] += sums[LABEL]
        self.cross[own, slots] += n
        self.inner[np.ix_(slots, slots)] += n
        self.label[slots] += sums[LABEL]
        for m in NUMERIC:
            self.cross[own, self.other[m]] += sums[m]
            self.inner[slots, self.other[m]] += sums[m]
            self.inner[self.other[m], slots] += sums[m]
        for a, b in PRODUCTS:
            product = int(cell[f"{a}*{b}"]) - centre[a] * int(cell[b]) - centre[b] * int(cell[a]) + n * centre[a] * centre[b]
            if b == LABEL:
                self.label[self.other[a]] += product
            else:
                self.inner[self.other[a], self.other[b]] += product
                self.inner[self.other[b], self.other[a]] = self.inner[self.other[a], self.other[b]]

    def solve(self) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients of the ``own`` and the ``other`` columns."""
        share = np.divide(self.cross, self.counts[:, None], out=np.zeros_like(self.cross), where=self.counts[:, None] > 0)
        scale = np.sqrt(np.diag(self.inner))
        scale[scale == 0] = 1
        system = (self.inner - self.cross.T @ share) / np.outer(scale, scale)
        other = np.linalg.lstsq(system, (self.label - share.T @ self.own_label) / scale, rcond=DEPENDENT)[0] / scale
        mean = np.divide(self.own_label, self.counts, out=np.zeros_like(self.counts), where=self.counts > 0)
        return mean - share @ other, other


def _monthly_fits(cells: list[dict], least_rows: int) -> Iterator[tuple]:
    """(month, train_rows, categories, base price, weight of each numeric column) of what each month can score."""
    fit, rooms, places, trained = RunningFit(cells), set(), set(), 0
    place = lambda cell: (cell["neighbourhood_group"], cell["neighbourhood"])
    for month, found in groupby(cells, key=lambda cell: cell["month"]):
        found = list(found)
        if trained >= least_rows:
            own, other = fit.solve()
            weights = [float(other[fit.other[m]]) for m in NUMERIC]
            start = fit.centre[LABEL] - sum(w * fit.centre[m] for w, m in zip(weights, NUMERIC))
            for cell in found:
                base = None
                if cell["room_type"] in rooms and place(cell) in places:
                    base = float(start + own[fit.own[cell[fit.widest]]] + sum(other[fit.other[c, cell[c]]] for c in CATEGORICAL if c != fit.widest))
                yield month, trained, *(cell[c] for c in CATEGORICAL), base, *weights
        for cell in found:
            fit.add(cell)
            rooms.add(cell["room_type"])
            places.add(place(cell))
            trained += cell["n"]


def monthly_backtest(rows: DataFrame, least_rows: int = LEAST_TRAINING_ROWS) -> DataFrame:
    """(month, train_rows, scored_rows, unseen_rows, rmse, mae) of every month with enough earlier rows.

    ``rows`` are cleaned listings with their ``month``. Each month is scored by a fit on all rows of earlier
    months. Rows whose room type, or whose pair of district group and neighbourhood, those months lack are unseen. The driver
    holds one row of sums per month and combination of categories, however many listings there are.
    """
    rows = rows.select("month", *CATEGORICAL, *MEASURES).persist(StorageLevel.MEMORY_AND_DISK)
    cells = [row.asDict() for row in category_sums(rows, "month").orderBy("month").collect()]
    schema = ", ".join(["month date, train_rows long", *(f"{c} string" for c in CATEGORICAL), "base double", *(f"w_{m} double" for m in NUMERIC)])
    fits = rows.sparkSession.createDataFrame(list(_monthly_fits(cells, least_rows)) if cells else [], schema)
    predicted = F.col("base")
    for m in NUMERIC:
        predicted = predicted + F.col(f"w_{m}") * F.col(m)
    scored = rows.join(fits, ["month", *CATEGORICAL]).select("month", "train_rows", (predicted - F.col(LABEL)).alias("error"))
    return scored.groupBy("month", "train_rows").agg(
        F.count("error").alias("scored_rows"), F.count_if(F.col("error").isNull()).alias("unseen_rows"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg(F.abs("error")).alias("mae"),
    )

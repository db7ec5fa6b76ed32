"""The listing price regression as a Spark ML pipeline.

Stages: one multi-column ``StringIndexer`` for the three categorical columns (indices by
descending frequency, ties alphabetical; rows with a null or unseen value are skipped),
a ``OneHotEncoder`` (k−1 slots per column, the last index being the all-zero baseline),
a ``VectorAssembler`` appending the four numeric columns, and an unregularised
``LinearRegression`` for ``price`` with an intercept.

Fitting runs on the executors: the indexer counts values with an aggregation and the
least-squares normal equations (a features² matrix, a few hundred columns here) are summed
with a tree aggregation, so only those small results reach the driver. Slots that others
imply exactly (district groups by their neighbourhoods) are left out of the regression with
a ``VectorSlicer``: the fitted values are those of the full design, and the equations are
solved directly. Spark's solver takes at most 4,096 features. With more, the category with the most values is
eliminated through its group sums, so that only the other columns are solved for. Coefficients of
a rank-deficient design are not unique; predictions are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.storagelevel import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import hash_bucket
from quarry.models.backtest import RunningFit, category_sums
from quarry.operators.cleaning import CATEGORICAL, NUMERIC, STORED_COLUMNS

LABEL = "price"
SEED = 42
TRAIN_SHARE = 0.8
SOLVER_SLOTS = 4096  # features that Spark's direct solver takes
TRAIN_BUCKETS = 80  # buckets 0..79 of 100 train, 80..99 hold out


def price_pipeline(categorical: Sequence[str] = CATEGORICAL, numeric: Sequence[str] = NUMERIC, label: str = LABEL) -> Pipeline:
    indexed = [f"{c}_index" for c in categorical]
    encoded = [f"{c}_ohe" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="skip", stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded),
            VectorAssembler(inputCols=[*encoded, *numeric], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction", solver="normal"),
        ]
    )


def independent_levels(combinations: Iterable[Sequence[int]], widths: Sequence[int]) -> list[tuple[int, int]]:
    """(column, level) of one-hot slots that span all slots, none implied by the others and the intercept.

    ``combinations`` are the distinct level combinations of the rows; column i has slots for
    levels below ``widths[i]``. Exact elimination, so a level that differs from an implied
    one in a single row stays, however many rows there are. Slots of the column with the
    most levels are settled first, which keeps the remaining equations short.
    """
    intercept = (math.inf, 0, 0)
    settled: dict[tuple, dict[tuple, Fraction]] = {}
    widest = max(range(len(widths)), key=widths.__getitem__)
    for levels in sorted(combinations, key=lambda c: c[widest]):
        slots = [(width, column, level) for column, (width, level) in enumerate(zip(widths, levels)) if level < width]
        equation = dict.fromkeys([intercept, *slots], Fraction(1))
        while equation:
            lead = max(equation)
            factor = equation[lead]
            if lead not in settled:
                settled[lead] = {slot: value / factor for slot, value in equation.items()}
                break
            for slot, value in settled[lead].items():
                left = equation.pop(slot, 0) - factor * value
                if left:
                    equation[slot] = left
    return sorted((column, level) for width, column, level in settled if width != math.inf)


def independent_slots(prepared: DataFrame, indexed: Sequence[str], widths: Sequence[int], numeric: Sequence[str]) -> list[int]:
    """Feature slots to fit: independent category levels, and numeric columns that vary.

    One aggregation finds the distinct category combinations, which grow with the
    categories and not with the rows; only they reach the driver.
    """
    bounds = [f(c).alias(f"{name}_{c}") for c in numeric for name, f in (("least", F.min), ("greatest", F.max))]
    found = prepared.groupBy(*indexed).agg(*bounds).collect()
    starts = [sum(widths[:i]) for i in range(len(widths) + 1)]
    levels = independent_levels([[int(row[c]) for c in indexed] for row in found], widths)
    varying = [
        starts[-1] + i
        for i, c in enumerate(numeric)
        if min(row[f"least_{c}"] for row in found) < max(row[f"greatest_{c}"] for row in found)
    ]
    return [starts[column] + level for column, level in levels] + varying


def eliminated_fit(train: DataFrame, labels: Sequence[Sequence[str]], regression: LinearRegression) -> LinearRegressionModel:
    """The regression on all feature slots, however many values its widest category has.

    ``labels`` are the values of each category in the order of their slots, the last one being the
    baseline. The driver holds one row of sums per combination of categories.
    """
    known = train.select(*[F.col(c).cast("string").alias(c) for c in CATEGORICAL], *NUMERIC, LABEL).dropna(subset=list(CATEGORICAL))
    cells = [row.asDict() for row in category_sums(known).collect()]
    narrow = sum(map(len, labels)) - max(map(len, labels)) + len(NUMERIC)
    if narrow > SOLVER_SLOTS:
        raise ValueError(f"{narrow} feature slots besides the widest category; at most {SOLVER_SLOTS} can be solved for")
    fit = RunningFit(cells)
    for cell in cells:
        fit.add(cell)
    own, other = fit.solve()
    weights = [float(other[fit.other[c]]) for c in NUMERIC]
    intercept = fit.centre[LABEL] - sum(w * fit.centre[c] for w, c in zip(weights, NUMERIC))
    slots = []
    for column, values in zip(CATEGORICAL, labels):
        effects = [float(own[fit.own[v]] if column == fit.widest else other[fit.other[column, v]]) for v in values]
        intercept += effects[-1]
        slots += [effect - effects[-1] for effect in effects[:-1]]
    # Spark has no Python constructor for a model with given coefficients.
    java_class = train.sparkSession._jvm.org.apache.spark.ml.regression.LinearRegressionModel
    model = LinearRegressionModel(java_class(regression.uid, _py2java(train.sparkSession.sparkContext, Vectors.dense(slots + weights)), float(intercept)))
    return model.setFeaturesCol(regression.getFeaturesCol()).setPredictionCol(regression.getPredictionCol())


def fit_price_model(train: DataFrame) -> PipelineModel:
    """Fit the pipeline on training rows only.

    Indexing, encoding and assembling are fitted first. When some feature slots are implied
    by others (neighbourhoods nested in district groups make the group slots redundant), a
    ``VectorSlicer`` passes only independent slots to the regression. Its column space, and
    so every prediction, is that of the full design, but the normal equations stay positive
    definite. The training features are kept (memory, then disk) for both steps and released.
    """
    stages = price_pipeline().getStages()
    features = Pipeline(stages=stages[:-1]).fit(train)
    encoder = next(s for s in features.stages if isinstance(s, OneHotEncoderModel))
    regression = stages[-1]
    indexed, widths = encoder.getInputCols(), [size - 1 for size in encoder.categorySizes]
    if sum(widths) + len(NUMERIC) > SOLVER_SLOTS:
        indexer = next(s for s in features.stages if isinstance(s, StringIndexerModel))
        return PipelineModel(stages=[*features.stages, eliminated_fit(train, indexer.labelsArray, regression)])
    needed = [regression.getFeaturesCol(), regression.getLabelCol(), *indexed, *NUMERIC]
    cached = features.transform(train).select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prepared, extra = cached, []
        keep = independent_slots(cached, indexed, widths, NUMERIC) or [0]
        if len(keep) < sum(widths) + len(NUMERIC):
            slicer = VectorSlicer(inputCol=regression.getFeaturesCol(), outputCol="independent_features", indices=keep)
            prepared = slicer.transform(cached)
            regression = regression.copy().setFeaturesCol("independent_features")
            extra.append(slicer)
        fitted = regression.fit(prepared)
    finally:
        cached.unpersist()
    return PipelineModel(stages=[*features.stages, *extra, fitted])


def save_model(model: PipelineModel, path: str) -> None:
    """Store vocabularies and coefficients together, replacing an earlier model at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, ``prediction`` and the eight stored columns of every scorable row.

    Rows with a null or unseen category are dropped by the indexer.
    """
    return model.transform(rows).select(*keep, "prediction", *STORED_COLUMNS)


def hash_split(rows: DataFrame, key: str = "id", seed: int = SEED, train_buckets: int = TRAIN_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Repeatable (train, holdout) split by an md5 bucket of ``key``, independent of partitioning."""
    bucket = hash_bucket(F.col(key), seed, 100)
    return rows.where(bucket < train_buckets), rows.where(bucket >= train_buckets)


def random_split(rows: DataFrame, seed: int = SEED, train_share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """Seeded random (train, holdout) split; every row lands in exactly one part.

    ``randomSplit`` sorts each input partition before sampling, so both parts see the
    same rows as long as the input is read the same way (a file scan, as here).
    """
    train, holdout = rows.randomSplit([train_share, 1.0 - train_share], seed)
    return train, holdout


def category_index(train: DataFrame, categorical: Sequence[str] = CATEGORICAL) -> DataFrame:
    """(column_name, value, frequency, idx) for each categorical value of the training rows.

    The same order as the indexer: count descending, ties by value. Values are first
    counted (an aggregation), so the window only orders the distinct values of a column.
    """
    stacked = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in categorical])).alias("cv")
    ).select("cv.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.select("column_name", "value", "frequency", (F.row_number().over(order) - 1).cast("double").alias("idx"))


def sparse_features(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """``keep`` columns, ``size`` and the non-zero slots (``indices``, ``values``) of each row's
    assembled features, built from the category indices without forming dense vectors.

    ``model`` holds the fitted indexer, encoder and assembler (a full price model works
    too). Slots follow the assembler: each category block (its last level is the all-zero
    baseline) and then the numeric columns; work per row is proportional to the non-zero
    slots, however many categories there are.
    """
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    encoder = next(s for s in model.stages if isinstance(s, OneHotEncoderModel))
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    drop_last = 1 if encoder.getDropLast() else 0
    blocks = dict(zip(encoder.getOutputCols(), zip(encoder.getInputCols(), (len(labels) - drop_last for labels in indexer.labelsArray))))
    entries = []
    offset = 0
    for column in assembler.getInputCols():
        if column in blocks:
            index_column, width = blocks[column]
            level = F.col(index_column).cast("int")
            entries.append(F.when(level < width, F.struct((F.lit(offset) + level).alias("i"), F.lit(1.0).alias("v"))))
            offset += width
        else:
            value = F.col(column).cast("double")
            entries.append(F.when(value != 0, F.struct(F.lit(offset).alias("i"), value.alias("v"))))
            offset += 1
    present = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return indexer.transform(rows).select(
        *keep,
        F.lit(offset).cast("int").alias("size"),
        F.transform(present, lambda e: e["i"]).cast("array<int>").alias("indices"),
        F.transform(present, lambda e: e["v"]).alias("values"),
    )


def coefficients(model: PipelineModel, rows: DataFrame) -> list[tuple[str, int | None, float]]:
    """(term, slot, coefficient): the intercept, then one row per feature slot, named from
    the assembler's metadata. Slots left out as linear combinations of others get 0, which
    is one of the equivalent least-squares solutions. ``rows`` supplies the schema only."""
    regression = model.stages[-1]
    slicers = [s for s in model.stages if isinstance(s, VectorSlicer)]
    feature_stages = [s for s in model.stages if not isinstance(s, (LinearRegressionModel, VectorSlicer))]
    assembler = next(s for s in reversed(feature_stages) if isinstance(s, VectorAssembler))
    prepared = PipelineModel(stages=feature_stages).transform(rows.limit(0))
    attrs = prepared.schema[assembler.getOutputCol()].metadata.get("ml_attr", {}).get("attrs", {})
    names = {a["idx"]: a.get("name", f"f{a['idx']}") for group in attrs.values() for a in group}
    slots = slicers[0].getIndices() if slicers else list(range(len(regression.coefficients)))
    values = dict(zip(slots, (float(c) for c in regression.coefficients.toArray())))
    size = max(names) + 1 if names else len(slots)
    out: list[tuple[str, int | None, float]] = [("intercept", None, float(regression.intercept))]
    for i in range(size):
        out.append((names.get(i, f"f{i}"), i, values.get(i, 0.0)))
    return out

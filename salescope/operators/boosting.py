"""Boosted trees that forecast the monthly sales of many series with one model.

Sales of different series differ a hundredfold, so the model learns each month's sales as a multiple of the
series' recent level. The level, the multiples, the encoding of the series' name, the trees and the way back
to sales are stages of one pipeline: a saved model needs nothing but a feature table to forecast from.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.columns import drop_columns

#: Trees, their depth and the step size of a forecast model.
TREES, DEPTH, RATE = 30, 3, 0.1
#: Models that are trained at the same time.
PARALLEL = 4


def forecast_pipeline(
    known: DataFrame, series: str, target: str = "sales", period: str = "order_date", loss: str = "absolute", trees: int = TREES, depth: int = DEPTH, rate: float = RATE
) -> Pipeline:
    """An unfitted pipeline that adds ``predicted_sales`` to the rows of a feature table like ``known``, the rows to train on.

    Every column but the target and the period is an input; ``series`` is one as a category.
    """
    inputs = drop_columns(known, [series, target, period]).columns
    lags = [c for c in inputs if c.startswith(f"{target}_lag_")]
    n_series, usual = known.agg(F.count_distinct(series), F.coalesce(F.avg(target), F.lit(0.0))).first()
    # the usual sales of all series count like one more month, so that a series without recent sales has a level too
    level = f"(({' + '.join(lags)} + {usual!r}D + 1) / {len(lags) + 1})"
    multiples = [f"{c} / {level} AS _{c}" for c in lags]
    prepare = SQLTransformer(statement=f"SELECT *, {level} AS _level, {target} / {level} AS _multiple, {', '.join(multiples)} FROM __THIS__")
    index = StringIndexer(inputCol=series, outputCol="_series", handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*inputs, *[f"_{c}" for c in lags], "_series"], outputCol="_features")
    # a category needs one bin for each of its values, and one for values not seen in training
    bins = max(64, n_series + 1)
    boost = GBTRegressor(
        featuresCol="_features", labelCol="_multiple", predictionCol="_predicted", lossType=loss, maxIter=trees, maxDepth=depth, stepSize=rate, maxBins=bins, minInstancesPerNode=5, seed=42
    )
    finish = SQLTransformer(statement="SELECT *, greatest(_predicted, 0D) * _level AS predicted_sales FROM __THIS__")
    return Pipeline(stages=[prepare, index, assemble, boost, finish])


def at_once(tasks: Sequence[Callable]) -> list:
    """Run functions that each start Spark jobs side by side, and return their results in order."""
    with ThreadPool(min(PARALLEL, max(1, len(tasks)))) as pool:
        return pool.map(inheritable_thread_target(SparkSession.active())(lambda task: task()), tasks)


def month_folds(table: DataFrame, splits: int, period: str = "order_date") -> list[tuple]:
    """Expanding folds over the table's distinct months: (first test month, last test month) of each fold.

    The months are t = m // (splits + 1) to a test; fewer than splits + 1 months give no folds.
    """
    # one row per month
    months = [row[0] for row in table.select(period).distinct().orderBy(period).collect()]
    m, t = len(months), len(months) // (splits + 1)
    return [(months[m - (splits + 1 - f) * t], months[m - (splits - f) * t - 1]) for f in range(1, splits + 1)] if t else []


def backtest(table: DataFrame, series: str, splits: int = 6, period: str = "order_date", **settings) -> DataFrame | None:
    """Forecast the test months of every expanding fold with a new model that knows earlier months only.

    Returns the tested rows with ``fold`` and ``predicted_sales``, or None if there are too few months.
    """
    def one(fold: int, first, last) -> Callable[[], DataFrame]:
        def run() -> DataFrame:
            known = table.where(F.col(period) < first)
            model = forecast_pipeline(known, series, period=period, **settings).fit(known)
            tested = model.transform(table.where(F.col(period).between(first, last)))
            return tested.select(F.lit(fold).alias("fold"), *table.columns, "predicted_sales")

        return run

    parts = at_once([one(fold, *ends) for fold, ends in enumerate(month_folds(table, splits, period), 1)])
    out = parts[0] if parts else None
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def error_curve(model: PipelineModel, tables: dict[str, DataFrame], loss: str = "absolute") -> list[tuple]:
    """(trees used, error on each table): how the error of a fitted model changes with every tree.

    Errors are in multiples of the series' recent level, the scale on which the trees are trained.
    """
    *before, boosted, _ = model.stages

    def errors(table: DataFrame) -> list[float]:
        return boosted.evaluateEachIteration(PipelineModel(before).transform(table), loss)

    return [(trees, *found) for trees, found in enumerate(zip(*[errors(t) for t in tables.values()], strict=True), 1)]


def best_tree_count(known: DataFrame, aside: DataFrame, series: str, most: int, loss: str = "absolute", **settings) -> int:
    """The number of trees, up to ``most``, with which a model trained on ``known`` errs least on ``aside``."""
    model = forecast_pipeline(known, series, loss=loss, trees=most, **settings).fit(known)
    return min(error_curve(model, {"aside": aside}, loss), key=lambda row: (row[1], row[0]))[0]

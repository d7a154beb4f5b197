"""Jobs that train boosted-tree models on the monthly sales of all states and forecast with them."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.boosting import at_once, backtest, best_tree_count, error_curve, forecast_pipeline, month_folds
from salescope.operators.features import point_in_time_features
from salescope.operators.metrics import score_columns, scores
from salescope.session import materialize, run_folder
from salescope.sources import read_order_lines
from salescope.sources.files import write_csv, write_json, write_parquet

SPLITS = 6
#: Most trees of a model whose number of trees is chosen on months set aside.
MOST_TREES = 60

TESTED = "state string, order_date date, fold int, actual_sales double, previous_sales double, predicted_sales double"


def _training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every state as they were known when each month began, and the coming month with NULL sales."""
    table = materialize(point_in_time_features(read_order_lines(spark, folder), ["state"], coming_month=True))
    # trees are grown in many short jobs; their number of tasks should follow the rows, not the partitions of the last shuffle
    return table.coalesce(max(1, table.count() // 50_000))


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _tested_rows(spark: SparkSession, known: DataFrame) -> DataFrame:
    found = backtest(known, "state", SPLITS)
    if found is None:
        return _empty(spark, TESTED)
    return found.select("state", "order_date", "fold", F.col("sales").alias("actual_sales"), F.col("sales_lag_1").alias("previous_sales"), "predicted_sales")


def saved_model_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest one model for all states, save the final one, and forecast the coming month with the saved model.

    A fold's model learns from earlier months only. The rows of the folds carry actual sales; those of the
    coming month have none. Stored under the run's folder: ``scores`` (per fold and state, the model's beside
    those of the previous month's sales), ``model`` and ``forecasts``. A table with too few months gives no rows.
    """
    table = _training_table(spark, folder)
    known, coming = table.where("sales IS NOT NULL"), table.where("sales IS NULL")
    tested = materialize(_tested_rows(spark, known))
    path = run_folder(spark, "saved_model_forecast")
    write_parquet(backtest_scores(tested), f"{path}/scores")
    if known.isEmpty():
        return tested
    forecast_pipeline(known, "state").fit(known).write().overwrite().save(f"{path}/model")
    write_parquet(forecast_with(spark, f"{path}/model", coming), f"{path}/forecasts")
    ahead = spark.read.parquet(f"{path}/forecasts")
    nothing = F.lit(None)
    return tested.unionByName(
        ahead.select("state", "order_date", nothing.cast("int").alias("fold"), nothing.cast("double").alias("actual_sales"), F.col("sales_lag_1").alias("previous_sales"), "predicted_sales")
    )


def forecast_with(spark: SparkSession, model_path: str, table: DataFrame) -> DataFrame:
    """The rows of a feature table with ``predicted_sales`` from a saved model."""
    return PipelineModel.read().load(model_path).transform(table).select(*table.columns, "predicted_sales")


def backtest_scores(tested: DataFrame) -> DataFrame:
    """Scores per fold and state of the model and of the previous month's sales, and which of them erred less."""
    model = score_columns("actual_sales", "predicted_sales")
    previous = [c.alias(f"previous_{name}") for c, name in zip(score_columns("actual_sales", "previous_sales")[1:], ("mae", "mape", "rmse"), strict=True)]
    better = F.when(F.col("mae") < F.col("previous_mae"), "model").when(F.col("mae") > F.col("previous_mae"), "previous_month").otherwise("equal")
    return tested.groupBy("fold", "state").agg(*model, *previous).withColumnRenamed("n", "n_test").withColumn("better", better)


def pooled_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Score one boosted-tree model for all states on six folds, state by state, beside the previous month's sales."""
    return backtest_scores(materialize(_tested_rows(spark, _training_table(spark, folder).where("sales IS NOT NULL"))))


def total_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """From order lines to scored forecasts of total monthly sales over the newest months.

    One model learns every state's earlier months; its forecasts are added up per month. Stored under the run's
    folder: ``features`` (CSV), ``model``, ``predictions`` and ``scores`` (one JSON record). Returns the tested
    months with the scores on every row; a table with too few months gives no rows.
    """
    known = _training_table(spark, folder).where("sales IS NOT NULL")
    path = run_folder(spark, "total_sales_forecast")
    write_csv(known, f"{path}/features")
    folds = month_folds(known, SPLITS)
    if not folds:
        return _empty(spark, "order_date date, actual_sales double, predicted_sales double, mae double, mape double, rmse double")
    first, last = folds[-1]
    earlier = known.where(F.col("order_date") < first)
    # squared loss aims at the mean: only means add up to a total
    forecast_pipeline(earlier, "state", loss="squared").fit(earlier).write().overwrite().save(f"{path}/model")
    found = forecast_with(spark, f"{path}/model", known.where(F.col("order_date").between(first, last)))
    write_parquet(found.groupBy("order_date").agg(F.sum("sales").alias("actual_sales"), F.sum("predicted_sales").alias("predicted_sales")), f"{path}/predictions")
    months = spark.read.parquet(f"{path}/predictions")
    total = materialize(months.agg(*score_columns("actual_sales", "predicted_sales")[1:]))
    write_json(total.coalesce(1), f"{path}/scores")
    # one row
    return months.crossJoin(F.broadcast(total))


def error_by_tree_count(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the newest fold's model after every tree, on the months it learned from and on the months after them.

    Errors are mean absolute ones, in multiples of each state's recent monthly sales. Where the held-out error
    rises while the other falls, further trees only learn noise.
    """
    schema = "trees int, training_error double, held_out_error double"
    known = _training_table(spark, folder).where("sales IS NOT NULL")
    folds = month_folds(known, SPLITS)
    if not folds:
        return _empty(spark, schema)
    first, last = folds[-1]
    earlier, later = known.where(F.col("order_date") < first), known.where(F.col("order_date").between(first, last))
    model = forecast_pipeline(earlier, "state").fit(earlier)
    # one row per tree
    return spark.createDataFrame(error_curve(model, {"training": earlier, "held_out": later}), schema)


def early_stopped_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Three folds whose models have as many trees as served best on months set aside before the test.

    As many months as a fold tests are set aside, just before its test months, so that the test stays unseen;
    the fold's model then learns from them too, with the chosen number of trees. Returns per fold the rows
    trained on, set aside and tested, the chosen and the largest number of trees, and the scores. Folds
    without months before those set aside are left out.
    """
    known = _training_table(spark, folder).where("sales IS NOT NULL")
    period = F.col("order_date")

    def one(fold: int, first, last) -> tuple[tuple, DataFrame] | None:
        tested = known.where(period.between(first, last))
        span = tested.select("order_date").distinct().count()
        is_aside = period > F.last_day(F.add_months(F.lit(first), -span - 1))
        earlier = known.where(period < first)
        counts = earlier.agg(F.count_if(~is_aside), F.count_if(is_aside)).first()
        if not counts[0] or not counts[1]:
            return None
        trees = best_tree_count(earlier.where(~is_aside), earlier.where(is_aside), "state", MOST_TREES)
        model = forecast_pipeline(earlier, "state", trees=trees).fit(earlier)
        return (fold, counts[0], counts[1], trees, MOST_TREES), model.transform(tested).select(F.lit(fold).alias("fold"), "sales", "predicted_sales")

    found = [x for x in at_once([lambda f=f, ends=ends: one(f, *ends) for f, ends in enumerate(month_folds(known, 3), 1)]) if x]
    tested = _empty(spark, "fold int, sales double, predicted_sales double")
    for _, rows in found:
        tested = tested.unionByName(rows)
    # one row per fold
    chosen = F.broadcast(spark.createDataFrame([row for row, _ in found], "fold int, n_train long, n_aside long, chosen_trees int, most_trees int"))
    return chosen.join(scores(tested, ["fold"], "sales", "predicted_sales").withColumnRenamed("n", "n_test"), "fold")

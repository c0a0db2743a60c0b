"""Evaluate the approval model with a random holdout, an expanding-window backtest or cross-validation.

Each method scans the training table several times, so pass a materialized DataFrame.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollmood.execution import run_concurrently
from pollmood.functions.statistics import error_metrics
from pollmood.ml.boosting import COMPACT_FIT, HOLDOUT_FIT, ApprovalModel, Boosting
from pollmood.operators.frames import union_tables
from pollmood.operators.ordering import number_rows
from pollmood.operators.sampling import DEFAULT_SEED, stratified_split
from pollmood.operators.training import LABEL, ROW_KEY, filter_labelled_rows
from pollmood.sources.scratch import materialize

TUNING_GRID = tuple(
    Boosting(trees=10, learning_rate=rate, max_depth=depth)
    for depth, rate in product((3, 6), (0.1, 0.3))
)


def regression_metrics(
    df: DataFrame, label_col: str = LABEL, prediction_col: str = "prediction"
) -> DataFrame:
    """Return a single row with `mse`, `mae`, `rmse` and `r2`."""
    return df.agg(*error_metrics(F.col(label_col), F.col(prediction_col)))


def split_by_era(training: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign the labelled rows to an 80/20 train/test split, stratified by era."""
    return stratified_split(filter_labelled_rows(training), "era", ROW_KEY, seed=seed)


def holdout_predictions(
    training: DataFrame, params: Boosting = HOLDOUT_FIT
) -> DataFrame:
    """Fit on the 'train' split and return every labelled row with its `split` and `prediction`."""
    with_split = split_by_era(training, params.seed)
    model = ApprovalModel.fit(with_split.filter(F.col("split") == "train"), params)
    return model.predict(with_split).select(
        *ROW_KEY, "era", LABEL, "split", "prediction"
    )


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Summarize `holdout_predictions` as a single row of split sizes and test-set error metrics.

    A random split puts adjacent weeks in both sets, so these metrics are optimistic. See `backtest_predictions`.
    """
    is_test = F.col("split") == "test"
    return predictions.agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        *error_metrics(F.col(LABEL), F.when(is_test, F.col("prediction"))),
    )


def backtest_predictions(
    training: DataFrame, years: Sequence[int], params: Boosting = COMPACT_FIT
) -> DataFrame:
    """Predict each year's labelled weeks with a model trained on all earlier weeks.

    `n_train` is the number of training rows and `baseline` is their mean label.
    """
    labelled = filter_labelled_rows(training)

    def predict_year(year: int) -> DataFrame:
        train = labelled.filter(F.col("week") < F.lit(date(year, 1, 1)))
        n_train, baseline = train.agg(F.count("*"), F.avg(LABEL)).first()
        test = labelled.filter((F.year("week") == year) & F.lit(n_train > 0))
        train_stats = F.lit(n_train).cast("long").alias("n_train"), F.lit(
            baseline
        ).cast("double").alias("baseline")
        return (
            ApprovalModel.fit(train, params)
            .predict(test)
            .select(*ROW_KEY, LABEL, *train_stats, "prediction")
        )

    return union_tables(
        *run_concurrently(
            training.sparkSession, *(partial(predict_year, year) for year in years)
        )
    )


def backtest_metrics(predictions: DataFrame) -> DataFrame:
    """Compute error metrics per test year and `forecaster` ('model' or 'baseline')."""
    return (
        predictions.select(
            F.year("week").alias("year"),
            LABEL,
            F.col("prediction").alias("model"),
            "baseline",
        )
        .unpivot(["year", LABEL], ["model", "baseline"], "forecaster", "forecast")
        .groupBy("year", "forecaster")
        .agg(*error_metrics(F.col(LABEL), F.col("forecast")))
    )


def cross_validated_predictions(
    training: DataFrame,
    param_grid: Sequence[Boosting] = TUNING_GRID,
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return out-of-fold predictions for every labelled row and hyperparameter combination.

    All combinations share the same folds, whose sizes differ by at most one. The result is empty if there are fewer
    rows than folds.
    """
    shuffled = number_rows(
        filter_labelled_rows(training),
        [F.xxhash64(F.lit(seed), *ROW_KEY), *ROW_KEY],
        "fold",
    )
    df = materialize(shuffled.withColumn("fold", F.col("fold") % n_folds))
    if df.count() < n_folds:
        df = df.limit(0)

    def predict_fold(params: Boosting, fold: int) -> DataFrame:
        model = ApprovalModel.fit(df.filter(F.col("fold") != fold), params)
        param_cols = F.lit(params.max_depth).alias("max_depth"), F.lit(
            params.learning_rate
        ).alias("learning_rate")
        return model.predict(df.filter(F.col("fold") == fold)).select(
            *param_cols, "fold", *ROW_KEY, LABEL, "prediction"
        )

    tasks = (
        partial(predict_fold, params, fold)
        for params, fold in product(param_grid, range(n_folds))
    )
    return union_tables(*run_concurrently(training.sparkSession, *tasks))


def rank_settings(predictions: DataFrame) -> DataFrame:
    """Compute `cv_rmse` per hyperparameter combination and flag the lowest with `is_best`.

    Ties are broken by lower depth, then lower learning rate.
    """
    rank = F.row_number().over(Window.orderBy("cv_rmse", "max_depth", "learning_rate"))
    return (
        predictions.groupBy("max_depth", "learning_rate")
        .agg(
            F.count("*").alias("n_rows"),
            *error_metrics(F.col(LABEL), F.col("prediction")),
        )
        .select("max_depth", "learning_rate", "n_rows", F.col("rmse").alias("cv_rmse"))
        .withColumn("is_best", rank == 1)
    )

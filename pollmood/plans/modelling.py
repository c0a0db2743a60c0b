"""Modelling jobs that train gradient-boosted trees on approval, write predictions and report evaluation metrics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood.execution import run_concurrently
from pollmood.ml import evaluation
from pollmood.ml.boosting import HOLDOUT_FIT, ApprovalModel, Boosting
from pollmood.operators.engagement import weekly_community_sentiment
from pollmood.operators.frames import drop_null_rows
from pollmood.operators.scoring import Scorer
from pollmood.operators.training import (
    LABEL,
    ROW_KEY,
    list_communities,
    build_training_table,
    era_counts,
)
from pollmood.plans.reporting import report
from pollmood.sources.csv_files import APPROVAL_CSV, COMMENTS_CSV, POSTS_CSV, CsvLayout
from pollmood.sources.csv_records import get_valid_records
from pollmood.sources.landing import LandingFolder
from pollmood.sources.scratch import materialize
from pollmood.sources.tables import write_and_reload


def evaluate_approval_model(
    training_df: DataFrame, folder: str, params: Boosting = HOLDOUT_FIT
) -> DataFrame:
    """Train on a stratified 80% of the labelled rows, log hold-out metrics, and write all `predictions`."""
    predictions = write_and_reload(
        evaluation.holdout_predictions(training_df, params), f"{folder}/predictions"
    )
    report(
        "Hold-out errors. Weeks were split at random, so this is no test of forecasting.",
        evaluation.holdout_metrics(predictions),
    )
    return predictions


def run_model_pipeline(
    landing: LandingFolder,
    scorer: Scorer,
    communities: Sequence[str] | None,
    folder: str,
    params: Boosting = HOLDOUT_FIT,
    dedupe: bool = True,
) -> DataFrame:
    """Train from the landing CSV files, bypassing the raw tables, and return one row of counts and hold-out metrics.

    If `communities` is None, every community in the files becomes a feature. With `dedupe=False`, a post that
    appears twice has its comments double-counted.
    """

    def read_records(layout: CsvLayout, *columns: str) -> DataFrame:
        return materialize(get_valid_records(landing.records(layout)).select(*columns))

    posts, comments, daily_approval = run_concurrently(
        landing.spark,
        partial(read_records, POSTS_CSV, "post_id", "subreddit"),
        partial(read_records, COMMENTS_CSV, "post_id", "created_utc", "score", "body"),
        partial(read_records, APPROVAL_CSV, "poll_date", "approving", "party"),
    )
    community_weeks = weekly_community_sentiment(
        scorer(comments, "body"), drop_null_rows(posts, posts.columns), dedupe
    )
    if communities is None:
        communities = list_communities(community_weeks)
    training_df = materialize(
        build_training_table(community_weeks, daily_approval, communities)
    )
    report("Training rows per era", era_counts(training_df).orderBy("era_rank"))
    tables_to_count = {
        "n_posts": posts,
        "n_comments": comments,
        "n_training_rows": training_df,
    }
    return evaluation.holdout_metrics(
        evaluate_approval_model(training_df, folder, params)
    ).select(
        *(
            df.agg(F.count("*")).scalar().alias(name)
            for name, df in tables_to_count.items()
        ),
        "*",
    )


def predict_with_saved_model(
    model_path: str, community_weeks: DataFrame, daily_approval: DataFrame, folder: str
) -> DataFrame:
    """Load a model, build features for its saved communities, and write `predictions` for every week."""
    model = ApprovalModel.load(daily_approval.sparkSession, model_path)
    features_df = build_training_table(
        community_weeks, daily_approval, model.communities
    )
    return write_and_reload(
        model.predict(features_df).select(*ROW_KEY, LABEL, "prediction"),
        f"{folder}/predictions",
    )


def backtest_approval_model(
    training_df: DataFrame, years: Sequence[int], folder: str
) -> DataFrame:
    """Predict each year from the preceding years, write the `predictions`, and log model and baseline errors."""
    predictions = write_and_reload(
        evaluation.backtest_predictions(training_df, years), f"{folder}/predictions"
    )
    report(
        "Errors per test year",
        evaluation.backtest_metrics(predictions).orderBy("year", "forecaster"),
    )
    return predictions


def tune_approval_model(training_df: DataFrame, folder: str) -> DataFrame:
    """Cross-validate depth and learning rate, write out-of-fold `predictions`, and return each combination's error."""
    predictions = write_and_reload(
        evaluation.cross_validated_predictions(training_df), f"{folder}/predictions"
    )
    return evaluation.rank_settings(predictions)

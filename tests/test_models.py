"""Tests for the training table and models, using synthetic data with a known signal."""

import math
import random
from datetime import date, timedelta
from itertools import product
from statistics import fmean, pvariance

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from pollmood.ml import evaluation
from pollmood.ml.boosting import ApprovalModel, Boosting, feature_importance
from pollmood.ml.themes import ThemeModel, weekly_themes
from pollmood.operators.training import (
    list_communities,
    build_training_table,
    get_pivoted_communities,
    community_columns,
    pivot_communities,
)
from pollmood.plans import modelling
from pollmood.queries import discussion, model
from pollmood.queries.deliveries_sql import INGESTED_COMMENTS, INGESTED_POSTS
from pollmood.queries.inputs import COMMUNITIES, Inputs
from pollmood.queries.model_sql import TRAINING_TABLE
from pollmood.queries.sentiment_sql import DEDUPLICATED_WEEKLY_SENTIMENT
from pollmood.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    parse_utc,
    rows,
    run_sql,
    running,
    table,
    values,
)

FAST_BOOSTING_PARAMS = Boosting(trees=5, learning_rate=0.3, max_depth=3)
WEEKS = [date(2021, 1, 4) + timedelta(weeks=n) for n in range(200)]


@pytest.fixture(scope="module")
def planted(spark):
    """Generate data where approval tracks 'signal' and drops when 'fickle' is null. The last ten weeks have no polls."""
    rng = random.Random(7)
    features = []
    poll_days = []
    for week in WEEKS:
        sentiments = {
            "signal": rng.uniform(-1, 1),
            "noise": rng.uniform(-1, 1),
            "fickle": rng.choice([0.0, None]),
        }
        features += [
            (week, community, sentiment) for community, sentiment in sentiments.items()
        ]
        approving = (
            45
            + 10 * sentiments["signal"]
            - 6 * (sentiments["fickle"] is None)
            + rng.gauss(0, 0.5)
        )
        poll_days.append({"poll_date": week, "approving": approving, "party": "D"})
    community_weeks = table(
        spark, "week date, subreddit string, avg_engagement double", features
    )
    return community_weeks, table(spark, "approval_days", poll_days[:-10])


@pytest.fixture(scope="module")
def training(planted):
    return materialize(
        build_training_table(*planted, ["signal", "noise", "fickle", "Absent-1"])
    )


def test_materialized_table_preserves_community_list(training):
    assert get_pivoted_communities(training) == [
        "Absent-1",
        "fickle",
        "noise",
        "signal",
    ]
    assert training.columns[1] == "sentiment_absent_1"


@pytest.mark.parametrize("communities", [["same", "same"], []])
def test_community_columns_rejects_duplicates_and_empty_list(communities):
    with pytest.raises(ValueError):
        community_columns(communities)


def test_pivot_assigns_unique_column_to_each_community_name(spark):
    names = ["Town", "ask-town", "ask_town", "town", "東京", "大阪"]
    sentiments = [
        (WEEKS[0], name, float(index)) for index, name in enumerate(sorted(names))
    ]
    weeks = table(
        spark, "week date, subreddit string, avg_engagement double", sentiments
    )
    features = pivot_communities(weeks, list_communities(weeks))
    assert rows(features, *features.columns) == [(WEEKS[0], 0, 1, 2, 3, 4, 5)]
    assert (
        get_pivoted_communities(features) == sorted(names)
        and "sentiment_town" in features.columns
    )


def test_model_generalizes_to_holdout_weeks(training, tmp_path, caplog):
    caplog.set_level("INFO", "pollmood")
    predictions = modelling.evaluate_approval_model(
        training, str(tmp_path), FAST_BOOSTING_PARAMS
    )
    metrics = evaluation.holdout_metrics(predictions).first()
    assert (metrics.n_train, metrics.n_test) == (152, 38) and metrics.r2 > 0.85
    for name in ("mse", "mae", "rmse", "r2"):
        evaluator = RegressionEvaluator(labelCol="approving", metricName=name)
        assert metrics[name] == pytest.approx(
            evaluator.evaluate(predictions.where("split = 'test'"))
        )
    assert "no test of forecasting" in caplog.text


def test_holdout_labels_do_not_leak_into_predictions(training):
    original = evaluation.holdout_predictions(training, FAST_BOOSTING_PARAMS)
    is_test = F.col("week").isin(values(original.where("split = 'test'"), "week"))
    perturbed = training.withColumn(
        "approving", F.when(is_test, 0.0).otherwise(F.col("approving"))
    )
    recomputed = evaluation.holdout_predictions(perturbed, FAST_BOOSTING_PARAMS)
    assert rows(recomputed, "week", "prediction") == rows(
        original, "week", "prediction"
    )


def test_saved_model_rebuilds_features_and_reproduces_predictions(
    training, planted, tmp_path
):
    fitted = ApprovalModel.fit(training, FAST_BOOSTING_PARAMS)
    fitted.save(f"{tmp_path}/model")
    loaded_predictions = modelling.predict_with_saved_model(
        f"{tmp_path}/model", *planted, str(tmp_path)
    )
    assert rows(loaded_predictions, "week", "prediction") == rows(
        fitted.predict(training), "week", "prediction"
    )
    assert values(loaded_predictions, "week") == WEEKS


def test_feature_importance_reflects_signal_and_informative_nulls(training):
    importances = {
        name.removeprefix("sentiment_"): value
        for name, _, value in rows(feature_importance(training, FAST_BOOSTING_PARAMS))
    }
    assert importances["signal"] > importances["fickle"] > 0.1 > importances["noise"]
    assert importances["absent_1"] == importances["party"] == 0 and sum(
        importances.values()
    ) == pytest.approx(1)


def test_backtest_trains_only_on_prior_years(training):
    forecasts = evaluation.backtest_predictions(
        training, [2021, 2023], FAST_BOOSTING_PARAMS
    )
    train_labels = values(training.where("week < '2023-01-01'"), "approving")
    assert_rows_equal(
        forecasts.select(F.year("week"), "n_train", "baseline").distinct(),
        [(2023, 104, fmean(train_labels))],
    )
    perturbed = training.withColumn(
        "approving", F.expr("IF(week < '2023-01-01', approving, 0)")
    )
    recomputed = evaluation.backtest_predictions(
        perturbed, [2023], FAST_BOOSTING_PARAMS
    )
    assert rows(recomputed, "week", "prediction") == rows(
        forecasts, "week", "prediction"
    )
    errors = dict(rows(evaluation.backtest_metrics(forecasts), "forecaster", "rmse"))
    assert errors["model"] < errors["baseline"] / 2


def test_cross_validation_reuses_balanced_folds_and_selects_best_params(training):
    predictions = evaluation.cross_validated_predictions(
        training, [Boosting(1, 0.1, 1), FAST_BOOSTING_PARAMS]
    )
    fold_sizes = rows(
        predictions.select("week", "fold").distinct().groupBy("fold").count(), "count"
    )
    assert fold_sizes == [(63,), (63,), (64,)]
    ranked = rows(
        evaluation.rank_settings(predictions), "max_depth", "n_rows", "is_best"
    )
    assert ranked == [(1, 190, False), (3, 190, True)]


def test_insufficient_rows_skip_fitting_without_error(training):
    one_row, two_rows = (training.where(F.col("week") < WEEKS[n]) for n in (1, 2))
    assert rows(
        evaluation.holdout_predictions(one_row, FAST_BOOSTING_PARAMS),
        "split",
        "prediction",
    ) == [("test", None)]
    assert None not in values(
        evaluation.holdout_predictions(two_rows, FAST_BOOSTING_PARAMS), "prediction"
    )
    assert evaluation.cross_validated_predictions(
        two_rows, [FAST_BOOSTING_PARAMS]
    ).isEmpty()


def test_model_pipeline_metrics_match_written_output(
    spark, awkward_tables, tmp_path, caplog
):
    caplog.set_level("INFO", "pollmood")
    inputs = Inputs(spark, awkward_tables)
    metrics = modelling.run_model_pipeline(
        inputs.landing(),
        inputs.scorer,
        COMMUNITIES,
        str(tmp_path),
        FAST_BOOSTING_PARAMS,
    )
    result = metrics.first()
    assert result[:2] == tuple(
        run_sql(sql, awkward_tables).num_rows
        for sql in (INGESTED_POSTS, INGESTED_COMMENTS)
    )
    test_rows = rows(
        spark.read.parquet(f"{tmp_path}/predictions").where("split = 'test'"),
        "approving",
        "prediction",
    )
    assert (
        len(test_rows)
        == result.n_test
        == math.ceil((result.n_train + result.n_test) / 5)
    )
    assert result.mae == pytest.approx(
        fmean(abs(label - prediction) for label, prediction in test_rows)
    )
    assert "Training rows per era" in caplog.text


FITTING_QUERIES = (
    model.fit_boosted_model,
    model.evaluate_approval_model,
    model.tune_approval_model,
    model.predict_with_saved_model,
    model.backtest_approval_model,
    model.fit_boosted_holdout,
    model.predict,
    model.stratified_split,
    discussion.discover_topics,
)


def test_fitting_queries_are_consistent_with_training_table(spark, awkward_tables):
    with running(spark, FITTING_QUERIES, awkward_tables) as futures:
        fitted, evaluated, tuned, saved, backtest, holdout, predicted, split, themes = (
            future.result().to_pandas() for future in futures.values()
        )
    weeks = run_sql(TRAINING_TABLE, awkward_tables).to_pandas()
    labelled = weeks.dropna(subset="approving")
    test_rows = evaluated[evaluated.split == "test"]
    assert len(fitted) == len(weeks.dropna()) >= 20
    assert (
        fmean((fitted.prediction - fitted.approving) ** 2)
        < pvariance(fitted.approving) / 2
    )
    assert len(evaluated) == len(split) == len(labelled)
    assert (
        sorted(test_rows.week)
        == sorted(holdout.week)
        == sorted(split[split.split == "test"].week)
    )
    assert sorted(holdout.prediction) == pytest.approx(sorted(test_rows.prediction))
    weekly_counts = run_sql(
        f"SELECT week, n_rows FROM ({DEDUPLICATED_WEEKLY_SENTIMENT})", awkward_tables
    ).to_pandas()
    assert dict(themes.groupby("week").n_comments.sum()) == dict(weekly_counts.values)
    assert list(evaluated.mse.unique()) == [
        pytest.approx(fmean((test_rows.prediction - test_rows.approving) ** 2))
    ]
    assert list(tuned.n_rows) == [len(labelled)] * 4 and list(
        tuned[tuned.is_best].cv_rmse
    ) == [tuned.cv_rmse.min()]
    assert len(saved) == len(weeks) and list(saved.prediction) == list(
        saved.loaded_prediction
    )
    assert sorted(predicted.prediction) == sorted(saved.prediction)
    assert backtest.prediction.count() == sum(labelled.week >= date(2023, 1, 1))


def test_fitting_queries_handle_empty_tables(spark, empty_tables):
    with running(spark, FITTING_QUERIES, empty_tables) as futures:
        assert {future.result().num_rows for future in futures.values()} == {0}
    assert (
        rows(model.community_importance(spark, empty_tables), "n_present", "importance")
        == [(0, 0.0)] * 7
    )
    assert rows(model.files_to_model_metrics(spark, empty_tables)) == [
        (0, 0, 0, 0, 0, None, None, None, None)
    ]


def test_theme_model_separates_two_synthetic_topics(spark, scorer):
    rng = random.Random(1)
    topics = {
        "2024-01-01": "wheat barley tractor crop silo acre",
        "2024-01-08": "train track signal fare depot tram",
    }
    records = [
        {
            "created_utc": parse_utc(day),
            "body": " ".join(["the good", *rng.choices(words.split(), k=8)]),
        }
        for day, words in topics.items()
        for _ in range(60)
    ]
    comments = table(
        spark,
        "forum_comments",
        [*records, {"created_utc": parse_utc("2024-01-15")}, {"body": "undated"}],
    )
    theme_model = ThemeModel.fit(comments, scorer, themes=2)
    actual = rows(
        weekly_themes(scorer(comments, "body"), theme_model),
        "week",
        "top_words",
        "n_comments",
        "avg_sentiment",
    )
    assert [
        (set((words or "").split()), count, pytest.approx(sentiment))
        for _, words, count, sentiment in actual
    ] == [
        *((set(words.split()), 60, 0.7) for words in topics.values()),
        (set(), 1, 0),
    ]


def test_theme_model_finds_rare_word_topic_in_large_vocabulary(spark, scorer):
    rng = random.Random(2)
    common_words = [
        "qu" + "".join(letters) for letters in product("abcdefghijklm", repeat=3)
    ]
    rare_words = "wheat barley tractor crop silo acre".split()
    bodies = {
        "2024-01-01": [rng.sample(common_words, 1500) for _ in range(60)],
        "2024-01-08": [rng.choices(rare_words, k=30) for _ in range(15)],
    }
    records = [
        {"created_utc": parse_utc(day), "body": " ".join(words)}
        for day in bodies
        for words in bodies[day]
    ]
    comments = table(spark, "forum_comments", records)
    actual = weekly_themes(
        scorer(comments, "body"), ThemeModel.fit(comments, scorer, themes=2)
    )
    [(words, count)] = rows(
        actual.where("week = '2024-01-08'"), "top_words", "n_comments"
    )
    assert (set(words.split()), count) == (set(rare_words), 15)

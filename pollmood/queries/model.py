"""Queries that build the training table and fit and evaluate the approval model."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood.ml import boosting, evaluation
from pollmood.ml.boosting import FULL_FIT, HOLDOUT_FIT, ApprovalModel
from pollmood.operators import approval, training
from pollmood.operators.frames import drop_null_rows
from pollmood.operators.training import LABEL, ROW_KEY
from pollmood.plans import modelling
from pollmood.queries.inputs import COMMUNITIES, Inputs
from pollmood.sources.scratch import materialize, create_scratch_folder

BACKTEST_YEARS = (2023, 2024, 2025)


def pivot_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot weekly sentiment into one column for each of the six main communities."""
    return training.pivot_communities(
        Inputs(spark, folder).community_weeks, COMMUNITIES
    )


def join_features_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join the weekly community features to each week's party and approval."""
    labels = approval.weekly_approval(Inputs(spark, folder).daily)
    return training.join_features_labels(pivot_communities(spark, folder), labels)


def build_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly community features with the following week's approval, party and era."""
    return Inputs(spark, folder).training


def era_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per era of office, with how many are usable."""
    return training.era_counts(Inputs(spark, folder).training)


def training_rows_for_era(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training rows for the latest era."""
    return training.filter_era(Inputs(spark, folder).training, "era4")


def filter_era(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training rows for the last completed era."""
    return training.filter_era(Inputs(spark, folder).training, "era3")


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select the feature columns from the training table."""
    training_df = Inputs(spark, folder).training
    return training_df.select(training.feature_columns(training_df))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble a feature vector for each complete training row."""
    assembled = boosting.assemble_features(Inputs(spark, folder).training)
    return assembled.select(
        *ROW_KEY, vector_to_array("features").alias("features"), LABEL
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the labelled weeks, stratified by era."""
    split = evaluation.split_by_era(Inputs(spark, folder).stored_training())
    return split.select(*ROW_KEY, "era", "era_test_rows", "split")


def fit_boosted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 100 boosted trees on all complete rows and return in-sample predictions, not forecasts."""
    training_df = Inputs(spark, folder).stored_training()
    complete_rows = drop_null_rows(
        training_df, [LABEL, *training.feature_columns(training_df)]
    )
    model = ApprovalModel.fit(complete_rows, FULL_FIT, keep_incomplete=False)
    return model.predict(complete_rows).select(*ROW_KEY, LABEL, "prediction")


def fit_boosted_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 100 boosted trees of depth 6 on the training split and predict the holdout weeks."""
    predictions = evaluation.holdout_predictions(
        Inputs(spark, folder).stored_training(), HOLDOUT_FIT
    )
    return predictions.filter(F.col("split") == "test").drop("split")


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the compact model on all labelled weeks and predict approval for every week."""
    training_df = Inputs(spark, folder).stored_training()
    return (
        ApprovalModel.fit(training_df)
        .predict(training_df)
        .select(*ROW_KEY, LABEL, "prediction")
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four regression metrics for the naive (no-change) forecast across all years."""
    return evaluation.regression_metrics(
        approval.naive_forecast(Inputs(spark, folder).daily)
    )


def evaluate_approval_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each labelled week's split and prediction, with the holdout metrics repeated on every row."""
    training_df = Inputs(spark, folder).stored_training()
    predictions = modelling.evaluate_approval_model(
        training_df, create_scratch_folder(spark, "holdout")
    )
    metrics = (
        evaluation.holdout_metrics(predictions)
        .select(F.struct("mse", "mae", "rmse", "r2"))
        .scalar()
    )
    return predictions.withColumn("metrics", metrics).select(
        *predictions.columns, "metrics.*"
    )


def files_to_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the model pipeline on the source files and return the holdout metrics."""
    inputs = Inputs(spark, folder)
    output_dir = create_scratch_folder(spark, "holdout")
    return modelling.run_model_pipeline(
        inputs.landing(), inputs.scorer, COMMUNITIES, output_dir
    )


def predict_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's prediction from the same model before and after saving and reloading it."""
    inputs = Inputs(spark, folder)
    output_dir = create_scratch_folder(spark, "model")
    community_weeks = materialize(inputs.community_weeks)
    training_df = materialize(
        training.build_training_table(community_weeks, inputs.daily, COMMUNITIES)
    )
    model = ApprovalModel.fit(training_df)
    model.save(f"{output_dir}/model")
    loaded_predictions = modelling.predict_with_saved_model(
        f"{output_dir}/model", community_weeks, inputs.daily, output_dir
    )
    # Use a struct as the join key so that rows with a null party still match.
    join_key = F.struct(*ROW_KEY).alias("key")
    return (
        model.predict(training_df)
        .select(join_key, LABEL, "prediction")
        .join(
            loaded_predictions.select(
                join_key, F.col("prediction").alias("loaded_prediction")
            ),
            "key",
        )
        .select("key.*", LABEL, "prediction", "loaded_prediction")
    )


def backtest_approval_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each of the last three years with a model trained on the preceding years."""
    training_df = Inputs(spark, folder).stored_training()
    return modelling.backtest_approval_model(
        training_df, BACKTEST_YEARS, create_scratch_folder(spark, "backtest")
    )


def tune_approval_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-validation error for four combinations of tree depth and learning rate."""
    return modelling.tune_approval_model(
        Inputs(spark, folder).stored_training(), create_scratch_folder(spark, "tuning")
    )


def community_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approval model's feature importance for each community and for the party."""
    return boosting.feature_importance(Inputs(spark, folder).stored_training())

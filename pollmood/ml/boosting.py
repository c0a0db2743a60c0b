"""MLlib pipeline that predicts approval from training rows with gradient-boosted regression trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood.operators.training import (
    LABEL,
    ROW_KEY,
    get_pivoted_communities,
    feature_columns,
    filter_labelled_rows,
)
from pollmood.sources.filesystem import literal_path
from pollmood.sources.scratch import ensure_checkpoint_dir

# Labels are means whose last digits depend on summation order. Round them so this noise cannot break split ties.
_LABEL_DECIMALS = 9


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for squared-error boosting. MLlib weights the first tree by 1 and the rest by `learning_rate`."""

    trees: int
    learning_rate: float
    max_depth: int
    seed: int = 10


FULL_FIT = Boosting(trees=100, learning_rate=0.1, max_depth=6)
HOLDOUT_FIT = Boosting(trees=100, learning_rate=0.3, max_depth=6)
# A decade has only about 500 weeks, so deep trees overfit. Use these hyperparameters to predict unseen weeks.
COMPACT_FIT = Boosting(trees=20, learning_rate=0.1, max_depth=3)


def _build_feature_stages(
    columns: Sequence[str], keep_incomplete: bool
) -> list[Transformer]:
    if not keep_incomplete:
        return [
            VectorAssembler(
                inputCols=list(columns), outputCol="features", handleInvalid="skip"
            )
        ]
    # MLlib trees reject nulls, so each feature becomes a zero-filled value followed by a missing-value indicator.
    input_exprs = {}
    for name in columns:
        input_exprs |= {
            f"_filled_{name}": f"coalesce({name}, 0)",
            f"_missing_{name}": f"int({name} IS NULL)",
        }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in input_exprs.items())
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(input_exprs), outputCol="features"),
    ]


def _prepare_examples(
    training: DataFrame, feature_stages: list[Transformer]
) -> DataFrame:
    assembled = PipelineModel(feature_stages).transform(
        filter_labelled_rows(training).sortWithinPartitions(*ROW_KEY)
    )
    return assembled.select("features", F.round(LABEL, _LABEL_DECIMALS).alias("label"))


def assemble_features(training: DataFrame) -> DataFrame:
    """Assemble the feature columns into a `features` vector, dropping rows with missing features."""
    return PipelineModel(
        _build_feature_stages(feature_columns(training), keep_incomplete=False)
    ).transform(training)


@dataclass(frozen=True)
class ApprovalModel:
    """A fitted pipeline and the communities whose columns it expects. `pipeline` is None without training data."""

    communities: tuple[str, ...]
    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        params: Boosting = COMPACT_FIT,
        keep_incomplete: bool = True,
    ) -> Self:
        """Fit the model on the labelled rows.

        If `keep_incomplete` is False, rows with missing features are dropped in both training and prediction.
        """
        ensure_checkpoint_dir(training.sparkSession)
        communities = tuple(get_pivoted_communities(training))
        stages = _build_feature_stages(feature_columns(training), keep_incomplete)
        examples = _prepare_examples(training, stages).checkpoint()
        if examples.isEmpty():
            return cls(communities, None)
        regressor = GBTRegressor(
            lossType="squared",
            maxIter=params.trees,
            stepSize=params.learning_rate,
            maxDepth=params.max_depth,
            seed=params.seed,
        )
        return cls(communities, PipelineModel([*stages, regressor.fit(examples)]))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column to training-table rows. It is null if the model had no training data."""
        if self.pipeline is None:
            return df.withColumn("prediction", F.lit(None).cast("double"))
        return self.pipeline.transform(df).select(*df.columns, "prediction")

    def save(self, path: str) -> None:
        """Save the pipeline and its community list to a new directory."""
        if self.pipeline is not None:
            self.pipeline.save(f"{path}/pipeline")
        metadata = {
            "communities": F.lit(list(self.communities)),
            "fitted": F.lit(self.pipeline is not None),
        }
        SparkSession.active().range(1, numPartitions=1).withColumns(metadata).drop(
            "id"
        ).write.json(f"{path}/about")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from a directory written by `save`."""
        metadata = spark.read.json(
            literal_path(f"{path}/about"), "communities array<string>, fitted boolean"
        ).first()
        return cls(
            tuple(metadata.communities),
            PipelineModel.load(f"{path}/pipeline") if metadata.fitted else None,
        )


def _error_reductions(pipeline: PipelineModel, training: DataFrame) -> np.ndarray:
    """Return the reduction in mean squared error from the splits on each model input.

    MLlib's built-in importances ignore that later trees are scaled down by the learning rate, so each tree is
    weighted by its actual error reduction instead.
    """
    *stages, gbt_model = pipeline.stages
    examples = _prepare_examples(training, stages)
    errors = [
        examples.agg(F.var_pop("label")).first()[0],
        *gbt_model.evaluateEachIteration(examples, "squared"),
    ]
    return np.maximum(-np.diff(errors), 0) @ np.array(
        [tree.featureImportances.toArray() for tree in gbt_model.trees]
    )


def feature_importance(
    training: DataFrame, params: Boosting = COMPACT_FIT
) -> DataFrame:
    """Fit a model and return each feature's share of the error reduction, including its missing-value indicator."""
    columns = feature_columns(training)
    pipeline = ApprovalModel.fit(training, params).pipeline
    reductions = np.zeros(len(columns))
    if pipeline is not None:
        reductions = (
            _error_reductions(pipeline, training).reshape(len(columns), 2).sum(axis=1)
        )
    importances = (reductions / (reductions.sum() or 1)).tolist()
    features = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n_present"),
            F.lit(importance).alias("importance"),
        )
        for name, importance in zip(columns, importances, strict=True)
    )
    return (
        filter_labelled_rows(training)
        .agg(F.array(*features).alias("features"))
        .select(F.inline("features"))
    )

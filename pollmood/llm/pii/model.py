"""Gradient-boosted trees that classify uncertain candidates, trained with MLlib and scored as a SQL expression."""

import json
import math
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from importlib import resources
from pathlib import Path

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollmood.llm.batches import whole_text
from pollmood.llm.pii.candidates import KINDS, find_candidates
from pollmood.llm.pii.features import features
from pollmood.sources.scratch import ScratchTable

_CALIBRATION_FOLDS = 4


def _label_candidates(examples: DataFrame, max_candidates: int) -> DataFrame:
    """Label uncertain candidates 1 if they exactly match an annotated span, and 0 otherwise.

    Inexact matches contained in an annotated span are dropped because they provide no training signal.
    """
    candidates = examples.select(
        F.xxhash64("text").alias("draw"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.explode_outer(find_candidates(whole_text("text"))).alias("candidate"),
    )
    candidate = F.col("candidate")
    kind, start, end = (candidate[name] for name in ("kind", "start", "end"))
    is_exact = F.exists(
        "spans",
        lambda span: (span["kind"] == kind)
        & (span["start"] == start)
        & (span["end"] == end),
    )
    is_contained = F.exists(
        "spans", lambda span: (span["start"] <= start) & (end <= span["end"])
    )
    labelled = candidates.filter(
        ~candidate["certain"] & (is_exact | ~is_contained)
    ).select(
        "draw",
        kind.alias("kind"),
        features(candidate).alias("features"),
        is_exact.cast("double").alias("label"),
    )
    return labelled.orderBy(*labelled.columns).limit(max_candidates)


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of an MLlib tree's debug string into nested SQL conditionals on the feature array `x`."""
    line = next(lines).strip()
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        left = _tree_to_sql(lines)
        _else = next(lines)
        right = _tree_to_sql(lines)
        return f"if(x[{split[1]}] <= {split[2]}D, {left}, {right})"
    return f"{float(line.removeprefix('Predict: ')):.4g}D"


def _weighted_trees_to_sql(model: GBTClassificationModel) -> list[str]:
    trees = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return [
        f"{weight}D * {tree}"
        for weight, tree in zip(model.treeWeights, trees, strict=True)
    ]


def _calibrate_thresholds(
    scored: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """For each kind, return the threshold between two held-out margins that minimizes misclassification cost."""
    row_gain = F.when(F.col("label") == 1, false_negative_cost).otherwise(-1.0)
    window = Window.partitionBy("kind").orderBy(F.desc("margin"))
    next_margin = F.coalesce(F.lead("margin").over(window), -F.abs("margin"))
    thresholds = (
        scored.groupBy("kind", "margin")
        .agg(F.sum(row_gain).alias("worth"))
        .select(
            "kind",
            F.sum("worth").over(window).alias("gain"),
            ((F.col("margin") + next_margin) / 2).alias("cut"),
        )
    )
    best_thresholds = thresholds.groupBy("kind").agg(F.max(F.struct("gain", "cut")))
    return {
        kind: threshold if gain > 0 else math.inf
        for kind, (gain, threshold) in best_thresholds.collect()
    }


@dataclass(frozen=True)
class PiiModel:
    """A classifier for PII candidates.

    `votes` holds each tree's weighted prediction as SQL over the feature array `x`. Their sum is the margin, and
    `thresholds` holds the minimum margin at which each kind is redacted.
    """

    votes: list[str]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        num_trees: int = 16,
        max_depth: int = 5,
        false_negative_cost: float = 2.0,
        max_candidates: int = 50_000,
    ) -> "PiiModel":
        """Train on rows with a `text` and its PII `spans` (`kind`, `start`, `end`). Null spans are treated as empty.

        At most `max_candidates` candidates are used, sampled by a hash of their text. Three quarters train the trees.
        The rest calibrate the thresholds, with one false negative costing as much as `false_negative_cost` false
        positives. If the training set lacks either class, the model rejects all uncertain candidates.
        """
        with ScratchTable(_label_candidates(examples, max_candidates)) as labelled:
            is_holdout = F.col("draw") % _CALIBRATION_FOLDS == 0
            training = labelled.filter(~is_holdout).withColumn(
                "features", array_to_vector("features")
            )
            if training.select("label").distinct().count() < 2:
                return cls(["0D"], dict.fromkeys(KINDS, math.inf))
            gbt = GBTClassifier(
                maxIter=num_trees,
                maxDepth=max_depth,
                stepSize=0.5,
                checkpointInterval=-1,
                seed=0,
            )
            model = cls(
                _weighted_trees_to_sql(gbt.fit(training)), dict.fromkeys(KINDS, 0.0)
            )
            scored = labelled.filter(is_holdout).withColumn(
                "margin", model.margin(F.col("features"))
            )
            return replace(
                model,
                thresholds=model.thresholds
                | _calibrate_thresholds(scored, false_negative_cost),
            )

    @classmethod
    def load(cls, path: Path | None = None) -> "PiiModel":
        """Load a saved model. Defaults to the pretrained one, fitted by `train` on `generate_synthetic_examples`."""
        return cls(
            **json.loads(
                (path or resources.files(__package__) / "ready_made.json").read_text()
            )
        )

    def save(self, path: Path) -> None:
        path.write_text(json.dumps(asdict(self), indent=2) + "\n")

    def margin(self, feature_array: Column) -> Column:
        margin_lambda = F.expr(
            f"x -> aggregate(array({', '.join(self.votes)}), 0D, (total, vote) -> total + vote)"
        )
        return F.call_function("transform", F.array(feature_array), margin_lambda)[0]

    def accepts(self, candidate: Column) -> Column:
        threshold = F.coalesce(
            *(
                F.when(candidate["kind"] == kind, cutoff)
                for kind, cutoff in self.thresholds.items()
            )
        )
        return candidate["certain"] | (self.margin(features(candidate)) >= threshold)

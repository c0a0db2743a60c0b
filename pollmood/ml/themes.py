"""Cluster comments into themes with spherical k-means over hashed TF-IDF vectors (Dhillon and Modha, 2001).

Every iteration uses all documents. MLlib's online LDA would sample them, even at a subsampling rate of 1.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood.operators.sampling import DEFAULT_SEED
from pollmood.operators.scoring import LexiconScorer
from pollmood.operators.weekly import with_week
from pollmood.sources.scratch import ScratchTable

_MIN_WORD_LENGTH = 3
_LABEL_WORDS = 6


def _with_content_words(comments: DataFrame, lexicon: LexiconScorer) -> DataFrame:
    """Tokenize into `_words`, dropping short words, stop words and sentiment words, which do not indicate a theme."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    tokens = F.filter(
        "_words",
        lambda word: (F.length(word) >= _MIN_WORD_LENGTH) & ~word.isin(stop_words),
    )
    return lexicon.with_unlisted_tokens(comments, "body", "_words").withColumn(
        "_words", F.coalesce(tokens, F.array())
    )


def _build_theme_labels(
    centroids: list[np.ndarray], hashing_tf: HashingTF, documents: DataFrame
) -> list[str]:
    """Label each theme with its highest-weighted features, using the most frequent word that hashes to each."""
    top_indices = [
        [int(i) for i in np.argsort(-centroid)[:_LABEL_WORDS] if centroid[i] > 0]
        for centroid in centroids
    ]
    words = documents.select(F.explode("_words").alias("word")).groupBy("word").count()
    index = F.unwrap_udt("_counts")["indices"][0]
    matches = hashing_tf.transform(words.withColumn("_words", F.array("word"))).filter(
        index.isin(sum(top_indices, []))
    )
    word_by_index = dict(
        matches.groupBy(index).agg(F.max(F.struct("count", "word"))["word"]).collect()
    )
    return [" ".join(map(word_by_index.get, indices)) for indices in top_indices]


@dataclass(frozen=True)
class ThemeModel:
    """A fitted clustering pipeline and its theme labels. `stages` is None if no training comment had content words."""

    lexicon: LexiconScorer
    stages: PipelineModel | None
    labels: list[str]

    @classmethod
    def fit(
        cls,
        comments: DataFrame,
        lexicon: LexiconScorer,
        themes: int = 8,
        n_features: int = 1 << 16,
        max_iter: int = 20,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit `themes` clusters on all distinct documents in at most `max_iter` iterations.

        Words are hashed into `n_features` buckets.
        """
        tokenized = _with_content_words(comments.select("body"), lexicon).select(
            "_words"
        )
        # Deduplicate so that text posted repeatedly by a bot does not form its own theme.
        with ScratchTable(
            tokenized.distinct().sortWithinPartitions("_words")
        ) as deduplicated:
            documents = deduplicated.filter(F.size("_words") > 0)
            if documents.isEmpty():
                return cls(lexicon, None, [])
            hashing_tf = HashingTF(
                numFeatures=n_features, inputCol="_words", outputCol="_counts"
            )
            idf = IDF(inputCol="_counts").fit(hashing_tf.transform(documents)).idf
            # Add 1 so that words appearing in every document keep a nonzero weight.
            idf_scaler = ElementwiseProduct(
                scalingVec=idf + 1, inputCol="_counts", outputCol="_weights"
            )
            kmeans = KMeans(
                k=themes, maxIter=max_iter, distanceMeasure="cosine", seed=seed
            )
            kmeans.setFeaturesCol("_weights").setPredictionCol("_theme")
            kmeans_model = kmeans.fit(
                idf_scaler.transform(hashing_tf.transform(documents))
            )
            labels = _build_theme_labels(
                kmeans_model.clusterCenters(), hashing_tf, documents
            )
        return cls(
            lexicon, PipelineModel([hashing_tf, idf_scaler, kmeans_model]), labels
        )

    def assign(self, comments: DataFrame) -> DataFrame:
        """Add the nearest theme's `topic_id` and `top_words`. Both are null for comments without content words."""
        if self.stages is None:
            return comments.withColumns(
                {
                    "topic_id": F.lit(None).cast("int"),
                    "top_words": F.lit(None).cast("string"),
                }
            )
        # Cosine distance is undefined for a zero vector, so pad empty token arrays with an empty string.
        tokenized = _with_content_words(comments, self.lexicon)
        padded = tokenized.withColumn(
            "_words",
            F.when(F.size("_words") > 0, F.col("_words")).otherwise(F.lit([""])),
        )
        topic_id = F.when(F.col("_words")[0] != "", F.col("_theme") + 1).alias(
            "topic_id"
        )
        clustered = self.stages.transform(padded).select(*comments.columns, topic_id)
        return clustered.withColumn(
            "top_words", F.get(F.lit(self.labels), F.col("topic_id") - 1)
        )


def weekly_themes(scored_comments: DataFrame, model: ThemeModel) -> DataFrame:
    """Compute comment count and mean sentiment per theme and Monday-start week, counting each dated comment once."""
    return (
        model.assign(with_week(scored_comments))
        .groupBy("week", "topic_id", "top_words")
        .agg(
            F.count("*").alias("n_comments"), F.avg("sentiment").alias("avg_sentiment")
        )
    )

"""Queries for discussion structure: replies, reply trees, author influence and themes."""

from pyspark.sql import DataFrame, SparkSession

from pollmood.execution import spread
from pollmood.ml.themes import ThemeModel, weekly_themes
from pollmood.operators import authors, profiles, replies
from pollmood.operators.latest import COMMENTS, get_latest_values
from pollmood.queries.inputs import Inputs


def post_reception(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each post's title sentiment with the sentiment of its comments."""
    inputs = Inputs(spark, folder)
    return profiles.post_reception(inputs.posts, inputs.comments, inputs.scorer)


def reply_sentiment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment category transitions from parent comments to their replies."""
    columns = ["parent_id", "score", "sentiment_category"]
    return replies.sentiment_transitions(
        get_latest_values(Inputs(spark, folder).scored_comments, COMMENTS, columns)
    )


def resolve_thread_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find each comment's root ancestor and the number of hops to it."""
    return replies.resolve_thread_roots(
        get_latest_values(Inputs(spark, folder).comments, COMMENTS, ["parent_id"])
    )


def subtree_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, maximum depth and mean sentiment of each comment's descendants."""
    scored = Inputs(spark, folder).scored_comments
    return replies.subtree_sentiment(
        get_latest_values(scored, COMMENTS, ["parent_id", "sentiment"])
    )


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's PageRank in the reply graph."""
    return authors.author_influence(
        get_latest_values(
            Inputs(spark, folder).comments, COMMENTS, ["parent_id", "author"]
        )
    )


def author_panel_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose weekly sentiment change into opinion change among returning authors and author turnover."""
    scored = Inputs(spark, folder).scored_comments
    return authors.decompose_sentiment_change(
        get_latest_values(scored, COMMENTS, ["author", "created_utc", "sentiment"])
    )


def discover_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a topic model with eight themes to the comments and return weekly volume and sentiment per theme."""
    inputs = Inputs(spark, folder)
    return weekly_themes(
        inputs.scored_comments, ThemeModel.fit(spread(inputs.comments), inputs.scorer)
    )

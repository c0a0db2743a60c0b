"""Queries for comment vote scores, sentiment and authors by community."""

from pyspark.sql import DataFrame, SparkSession

from pollmood.operators import authors, correlations, engagement, profiles
from pollmood.operators.approval import weekly_approval
from pollmood.queries.inputs import Inputs

_COMMENT_COLUMNS = ("post_id", "comment_id", "created_utc", "collected_at", "score")


def enrich_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each comment with its post's community."""
    inputs = Inputs(spark, folder)
    return engagement.enrich_comments(
        inputs.comments.select(*_COMMENT_COLUMNS), inputs.posts
    )


def group_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize each collected post's vote score within its community and year."""
    posts = engagement.with_year(Inputs(spark, folder).posts).select(
        "post_id", "subreddit", "year", "score"
    )
    return engagement.group_zscore(posts, "score", ["subreddit", "year"])


def engagement_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each comment's sentiment by its vote z-score within its community and year."""
    inputs = Inputs(spark, folder)
    weighted = engagement.engagement_sentiment(inputs.scored_comments, inputs.posts)
    return weighted.select(
        *_COMMENT_COLUMNS, "subreddit", "sentiment", "score_z", "engagement"
    )


def weekly_community_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean weighted sentiment per community and week, shifted forward one week to align with polls."""
    return Inputs(spark, folder).community_weeks


def past_only_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time weekly community features without using future data."""
    inputs = Inputs(spark, folder)
    return engagement.point_in_time_engagement(inputs.scored_comments, inputs.posts)


def sentiment_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect weeks in which a community's sentiment deviates sharply from its rolling baseline."""
    inputs = Inputs(spark, folder)
    return engagement.detect_sentiment_spikes(inputs.scored_comments, inputs.posts)


def topic_sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate comment sentiment by topic, community and year, with subtotals."""
    inputs = Inputs(spark, folder)
    return profiles.topic_sentiment_rollup(inputs.scored_comments, inputs.posts)


def community_approval_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate sentiment with the following week's approval for each community and party."""
    inputs = Inputs(spark, folder)
    return correlations.community_approval_correlation(
        inputs.community_weeks, weekly_approval(inputs.daily)
    )


def community_author_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap in comment authors between pairs of communities."""
    inputs = Inputs(spark, folder)
    return authors.community_author_overlap(inputs.comments, inputs.posts)


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct comment authors in each community, per month and overall."""
    inputs = Inputs(spark, folder)
    return authors.estimate_distinct_authors(inputs.comments, inputs.posts)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate vote score quantiles per community and year."""
    inputs = Inputs(spark, folder)
    return profiles.score_quantiles(inputs.comments, inputs.posts)

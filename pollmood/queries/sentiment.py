"""Sentiment scoring and aggregation queries."""

import math

from pyspark.sql import DataFrame, SparkSession

from pollmood.execution import spread
from pollmood.functions.calendars import LEGACY
from pollmood.operators import frames, profiles, weekly, words
from pollmood.operators.scoring import FunctionScorer
from pollmood.queries.inputs import Inputs

_SCORE_COLUMNS = ("sentiment", "sentiment_category", "day_of_week")


def score_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return every collected comment with its lexicon sentiment, category and weekday."""
    scored = Inputs(spark, folder).scored_comments
    return scored.select(
        "post_id", "comment_id", "created_utc", "collected_at", "score", *_SCORE_COLUMNS
    )


def score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every collected post with its title's lexicon sentiment, category and weekday."""
    scored = Inputs(spark, folder).scored_posts
    return scored.select(
        "post_id", "subreddit", "title", "created_utc", "collected_at", *_SCORE_COLUMNS
    )


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score each collected post's full `selftext` with the lexicon. The weekly metrics exclude this text."""
    inputs = Inputs(spark, folder)
    return inputs.scorer(spread(inputs.posts), "selftext").select(
        "post_id", "collected_at", "sentiment"
    )


def emphasis(text: str) -> float:
    """Return the normalized difference between the exclamation mark and question mark counts.

    Return NaN if the text contains "...". Otherwise, raise ZeroDivisionError if it contains neither mark.
    """
    if "..." in text:
        return math.nan
    exclamations = text.count("!")
    questions = text.count("?")
    return (exclamations - questions) / (exclamations + questions)


def score_with_custom_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Score each comment using `emphasis` as a UDF, defaulting to 0 on failure."""
    scored = FunctionScorer(emphasis)(Inputs(spark, folder).comments, "body")
    return scored.select("post_id", "comment_id", "collected_at", "sentiment")


def score_with_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Score each post title using `emphasis` as a UDF."""
    return FunctionScorer(emphasis)(Inputs(spark, folder).posts, "title").select(
        "post_id", "collected_at", "sentiment"
    )


def weekly_post_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate post title sentiment, vote scores and category shares by week."""
    return weekly.weekly_stats(Inputs(spark, folder).scored_posts, "post")


def weekly_comment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate comment sentiment, vote scores and category shares by week."""
    return weekly.weekly_stats(Inputs(spark, folder).scored_comments, "comment")


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each collected post's vote score and comment count, filling nulls with 0."""
    count_columns = ["score", "num_comments"]
    return frames.fill_nulls(
        Inputs(spark, folder).posts.select("post_id", "collected_at", *count_columns),
        count_columns,
    )


def combine_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute post and comment metrics and both sentiment indices by calendar year and week number."""
    inputs = Inputs(spark, folder)
    return weekly.weekly_sentiment(inputs.scored_posts, inputs.scored_comments, LEGACY)


def weekly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute post and comment metrics and both sentiment indices by week."""
    return Inputs(spark, folder).weekly


def deduplicated_weekly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekly comment sentiment before and after deduplicating across collection runs."""
    return profiles.deduplicated_weekly_sentiment(Inputs(spark, folder).scored_comments)


def weekday_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment and vote scores by day of the week."""
    inputs = Inputs(spark, folder)
    return profiles.weekday_sentiment(inputs.scored_posts, inputs.scored_comments)


def sampled_yearly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly comment sentiment from a 10% random sample stratified by year."""
    inputs = Inputs(spark, folder)
    indexed_comments = inputs.comments.select(
        "created_utc", "body", "_metadata.file_name", "_metadata.row_index"
    )
    return profiles.sampled_yearly_sentiment(
        indexed_comments, inputs.scorer, ["file_name", "row_index", "created_utc"]
    )


def weekly_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five lexicon words with the largest absolute contribution to each week's comment sentiment."""
    inputs = Inputs(spark, folder)
    return words.weekly_top_words(spread(inputs.comments), inputs.scorer)


def unscored_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find each topic's frequent out-of-vocabulary words as candidates for extending the lexicon."""
    inputs = Inputs(spark, folder)
    return words.frequent_unscored_words(
        spread(inputs.comments), inputs.lexicon
    ).withColumnRenamed("n_uses", "approx_count")


def words_tracking_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the weekly frequency of every word, in the lexicon or not, with the following week's approval."""
    inputs = Inputs(spark, folder)
    return words.correlate_words_with_approval(spread(inputs.comments), inputs.daily)

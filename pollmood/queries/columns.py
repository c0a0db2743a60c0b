"""Queries that apply each column function to a table and return the result with its input columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood.functions import calendars, dates, measures
from pollmood.operators.reports import SHARE_COLUMNS
from pollmood.queries.inputs import Inputs


def to_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each poll's end date if it is in ISO format."""
    polls = Inputs(spark, folder).table("poll_rows")
    return polls.select(
        "poll_id",
        "end_date",
        dates.to_event_date(F.col("end_date")).alias("event_date"),
    )


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day of the week on which each comment was created."""
    weekday = dates.day_of_week(F.col("created_utc"))
    return Inputs(spark, folder).comments.select(
        "comment_id", "created_utc", weekday.alias("day_of_week")
    )


def monday_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comment's week and the following week, which is the join key for polls."""
    day = dates.utc_date(F.col("created_utc"))
    week_columns = dates.monday_week(day).alias("week"), dates.monday_week(
        day, shift_weeks=1
    ).alias("poll_week")
    return Inputs(spark, folder).comments.select(
        "comment_id", "created_utc", *week_columns
    )


def year_week_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar year and week number of each poll date."""
    return (
        Inputs(spark, folder)
        .daily.select("poll_date")
        .withColumns(calendars.year_week_key(F.col("poll_date")))
    )


def shift_year_week(spark: SparkSession, folder: str) -> DataFrame:
    """Shift each poll date's year-week key forward by one week."""
    return year_week_key(spark, folder).withColumns(
        calendars.shift_year_week(F.col("year"), F.col("week"))
    )


def week_start_from_key(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a week start date from each poll date's year-week key."""
    week_start = calendars.week_start_from_key(F.col("year"), F.col("week"))
    return year_week_key(spark, folder).withColumn("week_start_date", week_start)


def assign_era(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each poll date to an era (term of office)."""
    return Inputs(spark, folder).daily.select(
        "poll_date", measures.assign_era(F.col("poll_date")).alias("era")
    )


def encode_party(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each poll date's party as a numeric model feature."""
    return Inputs(spark, folder).daily.select(
        "poll_date", "party", measures.encode_party(F.col("party")).alias("code")
    )


def classify_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each post title using both the default threshold and a stricter threshold of 0.25."""
    strict_category = measures.classify_sentiment(
        F.col("sentiment"), threshold=0.25
    ).alias("strict_category")
    return Inputs(spark, folder).scored_posts.select(
        "post_id", "sentiment", "sentiment_category", strict_category
    )


def weighted_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly sentiment index with posts and comments weighted by their mean vote scores."""
    return Inputs(spark, folder).weekly.select(
        "week", "avg_post_score", "avg_comment_score", "weighted_sentiment"
    )


def sentiment_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly sentiment index with posts and comments weighted equally."""
    return Inputs(spark, folder).weekly.select(
        "week", "avg_post_sentiment", "avg_comment_sentiment", "sentiment_index"
    )


def approval_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gap between each week's approval and the previous week's sentiment index."""
    return Inputs(spark, folder).combined.select(
        "week_start_date", "sentiment_index", "approving", "approval_diff"
    )


def to_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the four weekly sentiment shares to percentages to match the poll scale."""
    percentages = (
        measures.to_percent(F.col(share)).alias(share) for share in SHARE_COLUMNS
    )
    return Inputs(spark, folder).weekly.select("week", *percentages)

"""Select archived posts using a collector's criteria: community, search query, time period and post limit."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pollmood.functions.dates import (
    PERIODS,
    from_epoch_seconds,
    in_period,
    in_range,
    timestamp_literal,
    period_start,
)
from pollmood.functions.text import contains_all, search_terms, searchable_text
from pollmood.operators.ordering import Order, top_n_rows

FORUM_URL = "https://forum.example"


def with_created_timestamp(archive_posts: DataFrame) -> DataFrame:
    """Convert the archive's `created_utc` from epoch seconds to a timestamp."""
    return archive_posts.withColumn(
        "created_utc", from_epoch_seconds(F.col("created_utc"))
    )


def normalize_posts(archive_posts: DataFrame, base_url: str = FORUM_URL) -> DataFrame:
    """Convert archived posts to the collected format: timestamp, absolute URL and empty `selftext` unless `is_self`."""
    return with_created_timestamp(archive_posts).withColumns(
        {
            "permalink": F.concat(F.lit(base_url), "permalink"),
            "selftext": F.when(F.col("is_self"), F.col("selftext")).otherwise(""),
        }
    )


def post_text() -> Column:
    """Return a post's searchable text, built from `title` and the stored `selftext`."""
    return searchable_text(F.col("title"), F.col("selftext"))


def search_posts(posts: DataFrame, communities: Sequence[str], query: str) -> DataFrame:
    """Return posts in `communities` that contain every query term, using case-insensitive substring matching."""
    matches_query = contains_all(post_text(), search_terms(F.lit(query)))
    return posts.filter(F.col("subreddit").isin(list(communities)) & matches_query)


def created_between(start: datetime | None, end: datetime) -> Column:
    """Check whether `created_utc` is between the optional `start` and `end`, inclusive."""
    return in_range(
        F.col("created_utc"),
        timestamp_literal(start) if start else F.lit(None),
        timestamp_literal(end),
    )


def _filter_created_range(df: DataFrame, start: Column, end: Column) -> DataFrame:
    created = F.col("created_utc")
    if isinstance(df.schema["created_utc"].dataType, NumericType):
        # Predicate pushdown requires comparing the raw epoch seconds. Pad the bounds to allow for rounding.
        df = df.filter(
            in_range(created, start.cast("double") - 1, end.cast("double") + 1)
        )
        created = from_epoch_seconds(created)
    return df.filter(in_range(created, start, end))


def filter_date_range(
    df: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Keep rows created between the optional `start` and `end`. Rows with a null `created_utc` are dropped.

    `created_utc` may be a timestamp or epoch seconds. Filter the archive before normalizing it so that the predicate
    is pushed down to the file scan.
    """
    return _filter_created_range(
        df, timestamp_literal(start) if start else F.lit(None), timestamp_literal(end)
    )


def filter_recent(df: DataFrame, period: str, as_of: datetime) -> DataFrame:
    """Keep rows created in the trailing hour, day, week, month or year up to `as_of`. 'all' has no lower bound."""
    if period not in PERIODS:
        raise ValueError(
            f"The period must be one of {', '.join(PERIODS)}, not {period!r}"
        )
    return _filter_created_range(
        df,
        period_start(F.lit(period), timestamp_literal(as_of)),
        timestamp_literal(as_of),
    )


def filter_posts_with_comments(posts: DataFrame) -> DataFrame:
    """Drop posts with a reported comment count of zero. Posts with a null count are kept, as they may have comments."""
    return posts.filter(~F.col("num_comments").eqNullSafe(0))


def post_priority_order(priority: Column) -> Order:
    """Return the sort order for applying a post limit: community priority, then newest first."""
    return [priority, F.col("created_utc").desc_nulls_last(), "post_id"]


def limit_posts(
    posts: DataFrame, communities: Sequence[str], max_posts: int
) -> DataFrame:
    """Select up to `max_posts` posts in total, prioritizing communities in list order, and add `post_rank`."""
    priority = F.array_position(F.lit(list(communities)), F.col("subreddit"))
    community_posts = posts.filter(F.col("subreddit").isin(list(communities)))
    return top_n_rows(
        community_posts, post_priority_order(priority), max_posts, "post_rank"
    )


def recent_post_counts(posts: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the post count, earliest creation time and total vote score for each trailing period in one scan."""

    def summarize_period(period: str) -> Column:
        is_in_period = in_period(
            F.col("created_utc"), F.lit(period), timestamp_literal(as_of)
        )
        return F.struct(
            F.lit(period).alias("period"),
            F.count_if(is_in_period).alias("n_posts"),
            F.min(F.when(is_in_period, F.col("created_utc"))).alias("first_created"),
            F.sum(F.when(is_in_period, F.col("score"))).alias("score_sum"),
        )

    return posts.agg(F.array(*map(summarize_period, PERIODS)).alias("periods")).select(
        F.inline("periods")
    )

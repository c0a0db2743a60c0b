"""Aggregate sentiment by week and align it with the following week's approval."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollmood.functions.calendars import ISO, Calendar
from pollmood.functions.dates import utc_date
from pollmood.functions.measures import (
    approval_gap,
    category_share,
    sentiment_index,
    weighted_sentiment,
)
from pollmood.operators.frames import drop_null_rows, fill_nulls
from pollmood.schemas import PERCENTAGE_COLUMNS

ContentType = Literal["post", "comment"]
Grain = Literal["week", "day"]


def _measure_names(content_type: ContentType) -> tuple[str, ...]:
    return (
        f"avg_{content_type}_sentiment",
        f"avg_{content_type}_score",
        f"pct_positive_{content_type}s",
        f"pct_negative_{content_type}s",
    )


CONTENT_MEASURES = (*_measure_names("post"), *_measure_names("comment"))
MEASURES = (*CONTENT_MEASURES, "weighted_sentiment", "sentiment_index")


def content_measures(content_type: ContentType) -> list[Column]:
    """Build aggregate expressions for mean sentiment, mean vote score, and the positive and negative shares."""
    sentiment, score, category = map(
        F.col, ("sentiment", "score", "sentiment_category")
    )
    agg_exprs = (
        F.avg(sentiment),
        F.avg(score),
        category_share(category, "positive"),
        category_share(category, "negative"),
    )
    return [
        expr.alias(name)
        for expr, name in zip(agg_exprs, _measure_names(content_type), strict=True)
    ]


def with_week(df: DataFrame, calendar: Calendar = ISO) -> DataFrame:
    """Add the week key derived from `created_utc`, dropping rows with a null timestamp."""
    return drop_null_rows(df, ["created_utc"]).withColumns(
        calendar.key_of(utc_date(F.col("created_utc")))
    )


def weekly_stats(
    scored: DataFrame, content_type: ContentType, calendar: Calendar = ISO
) -> DataFrame:
    """Aggregate the four measures of one content type for each week that has data."""
    return (
        with_week(scored, calendar)
        .groupBy(*calendar.columns)
        .agg(*content_measures(content_type))
    )


def with_indices(stats: DataFrame) -> DataFrame:
    """Fill null measures with 0 and add both indices. A missing content type therefore halves the unweighted index."""
    post_sentiment, post_score, comment_sentiment, comment_score = map(
        F.col,
        (
            "avg_post_sentiment",
            "avg_post_score",
            "avg_comment_sentiment",
            "avg_comment_score",
        ),
    )
    return fill_nulls(stats, CONTENT_MEASURES).withColumns(
        {
            "weighted_sentiment": weighted_sentiment(
                post_sentiment, post_score, comment_sentiment, comment_score
            ),
            "sentiment_index": sentiment_index(post_sentiment, comment_sentiment),
        }
    )


def combine_weekly(
    post_stats: DataFrame, comment_stats: DataFrame, calendar: Calendar = ISO
) -> DataFrame:
    """Full outer join the weekly post and comment stats and add both sentiment indices."""
    return with_indices(post_stats.join(comment_stats, list(calendar.columns), "full"))


def weekly_sentiment(
    scored_posts: DataFrame, scored_comments: DataFrame, calendar: Calendar = ISO
) -> DataFrame:
    """Aggregate scored posts and comments by week. Only partial aggregates are shuffled, never text."""
    return combine_weekly(
        weekly_stats(scored_posts, "post", calendar),
        weekly_stats(scored_comments, "comment", calendar),
        calendar,
    )


def approval_by_week(
    daily_approval: DataFrame, calendar: Calendar = ISO, grain: Grain = "week"
) -> DataFrame:
    """Add the week key to dated poll rows and average by week across all parties, or keep each row at 'day' grain."""
    if grain not in ("week", "day"):
        raise ValueError(f"The grain must be 'week' or 'day', not {grain!r}")
    keyed = drop_null_rows(daily_approval, ["poll_date"]).withColumns(
        calendar.key_of(F.col("poll_date"))
    )
    if grain == "day":
        return keyed.select(
            *calendar.columns, "poll_date", *PERCENTAGE_COLUMNS, "party"
        )
    return keyed.groupBy(*calendar.columns).agg(
        *(F.avg(name).alias(name) for name in PERCENTAGE_COLUMNS)
    )


def join_lagged_sentiment(
    approval: DataFrame, weekly_measures: DataFrame, calendar: Calendar = ISO
) -> DataFrame:
    """Left join `approval_by_week` rows to the previous week's measures, which are null if that week had no content."""
    lagged = weekly_measures.withColumns(
        calendar.following(*map(F.col, calendar.columns))
    )
    # Safe to broadcast: there is only one row per week.
    return approval.join(F.broadcast(lagged), list(calendar.columns), "left")


def sentiment_vs_approval(
    weekly_measures: DataFrame,
    daily_approval: DataFrame,
    calendar: Calendar = ISO,
    grain: Grain = "week",
) -> DataFrame:
    """Build the combined table of approval, the previous week's `weekly_sentiment`, and the gap between them."""
    joined = join_lagged_sentiment(
        approval_by_week(daily_approval, calendar, grain), weekly_measures, calendar
    )
    week_start = calendar.start_date(*map(F.col, calendar.columns)).alias(
        "week_start_date"
    )
    gap = approval_gap(F.col("sentiment_index"), F.col("approving")).alias(
        "approval_diff"
    )
    return (
        joined.select(week_start, *PERCENTAGE_COLUMNS, *MEASURES, gap)
        if grain == "week"
        else joined.select("*", week_start, gap)
    )

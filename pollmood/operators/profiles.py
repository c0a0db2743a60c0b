"""Descriptive statistics for scored posts and comments by weekday, topic, year, post and poll."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollmood.functions.dates import utc_date
from pollmood.functions.measures import category_share
from pollmood.operators import latest
from pollmood.operators.engagement import comments_in_communities, with_year
from pollmood.operators.frames import (
    drop_null_rows,
    fill_nulls,
    union_with_source,
    union_tables,
)
from pollmood.operators.joins import as_of_join
from pollmood.operators.sampling import stratified_sample
from pollmood.operators.scoring import Scorer, score_comments, score_posts
from pollmood.operators.weekly import with_week
from pollmood.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _category_shares() -> list[Column]:
    category = F.col("sentiment_category")
    return [
        category_share(category, label).alias(f"pct_{label}")
        for label in ("positive", "negative")
    ]


def weekday_sentiment(scored_posts: DataFrame, scored_comments: DataFrame) -> DataFrame:
    """Aggregate post and comment sentiment and vote scores by day of week, excluding rows without a date."""
    columns = ("day_of_week", "sentiment", "sentiment_category", "score")
    df = union_with_source(
        "side",
        posts=scored_posts.select(*columns),
        comments=scored_comments.select(*columns),
    )
    return (
        drop_null_rows(df, ["day_of_week"])
        .groupBy("side", "day_of_week")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("sentiment").alias("avg_sentiment"),
            F.avg("score").alias("avg_score"),
            *_category_shares(),
        )
    )


def topic_sentiment_rollup(scored_comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Roll up comment sentiment by topic, community and year. Rolled-up columns are null in subtotal rows."""
    return (
        with_year(
            comments_in_communities(
                drop_null_rows(scored_comments, ["created_utc"]), posts
            )
        )
        .rollup("search_query", "subreddit", "year")
        .agg(
            F.count("*").alias("n_comments"),
            F.count_distinct("post_id").alias("n_posts"),
            F.avg("sentiment").alias("avg_sentiment"),
            *_category_shares(),
        )
    )


def score_quantiles(
    comments: DataFrame, posts: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Approximate vote score quantiles per community and year. The relative rank error is at most 1/`accuracy`."""
    estimates = F.percentile_approx("score", list(QUANTILES.values()), accuracy)
    return (
        with_year(
            comments_in_communities(
                drop_null_rows(comments, ["created_utc", "score"]), posts
            )
        )
        .groupBy("subreddit", "year")
        .agg(
            F.count("*").alias("n_scores"),
            F.min("score").alias("min_score"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max("score").alias("max_score"),
        )
    )


def sampled_yearly_sentiment(
    comments: DataFrame,
    scorer: Scorer,
    row_key: Sequence[str],
    fraction: float = 0.1,
    min_rows: int = 30,
) -> DataFrame:
    """Estimate each year's mean sentiment by scoring a random sample stratified by year.

    `row_key` must be unique even across exact duplicates; otherwise they would be sampled together.
    """
    sample = stratified_sample(
        with_year(drop_null_rows(comments, ["created_utc"])),
        "year",
        row_key,
        fraction,
        min_rows,
    )
    return (
        scorer(sample, "body")
        .groupBy("year")
        .agg(
            F.max("stratum_rows").alias("n_comments"),
            F.count("*").alias("n_sampled"),
            F.avg("sentiment").alias("est_sentiment"),
        )
    )


def deduplicated_weekly_sentiment(scored_comments: DataFrame) -> DataFrame:
    """Compare weekly sentiment before and after deduplicating to the latest version of each comment.

    Text is scored in the scan stage, and only the scores are passed downstream.
    """
    columns = ["created_utc", "sentiment"]
    scores = materialize(
        scored_comments.select("comment_id", "collected_at", "score", *columns)
    )
    latest_scores = latest.get_latest_values(
        scored_comments, latest.COMMENTS, columns, narrow_rows=scores
    )
    combined = union_tables(
        scores, latest_scores.withColumnRenamed("sentiment", "current")
    )
    return (
        with_week(combined)
        .groupBy("week")
        .agg(
            F.count("sentiment").alias("n_rows"),
            F.avg("sentiment").alias("avg_all"),
            F.count("current").alias("n_current"),
            F.avg("current").alias("avg_current"),
        )
    )


def post_reception(posts: DataFrame, comments: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each post's title sentiment, comment sentiment and comment coverage, using the latest records."""
    comment_stats = (
        score_comments(latest.get_latest_records(comments, latest.COMMENTS), scorer)
        .groupBy("post_id")
        .agg(
            F.count("*").alias("n_collected"),
            F.avg("sentiment").alias("avg_comment_sentiment"),
            *_category_shares(),
        )
    )
    joined = score_posts(latest.get_latest_records(posts, latest.POSTS), scorer).join(
        comment_stats, "post_id", "left"
    )
    return fill_nulls(joined, ["n_collected"]).select(
        "post_id",
        "subreddit",
        F.col("sentiment").alias("title_sentiment"),
        *comment_stats.drop("post_id").columns,
        F.when(
            F.col("num_comments") > 0, F.col("n_collected") / F.col("num_comments")
        ).alias("coverage"),
    )


def sentiment_before_polls(
    polls: DataFrame, scored_comments: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Add the comment sentiment from `lookback_days` before each poll's `start_date` through its `end_date`.

    Polls overlap heavily, so a range join to comments would fan out. Instead, comments are aggregated into daily
    running totals, and each poll takes the difference between the totals at its two bounds.
    """
    category = F.col("sentiment_category")
    totals = {
        "n_comments": F.count("*"),
        # Cast to decimal to avoid losing precision when subtracting two large running totals.
        "avg_sentiment": F.sum("sentiment").cast("decimal(28,15)"),
        "pct_positive": F.count_if(category == "positive"),
        "pct_negative": F.count_if(category == "negative"),
    }
    cumulative_sums = F.struct(
        *(F.sum(name).over(Window.orderBy("day")).alias(name) for name in totals)
    )
    running_totals = materialize(
        drop_null_rows(scored_comments, ["created_utc"])
        .groupBy(utc_date(F.col("created_utc")).alias("day"))
        .agg(*(total.alias(name) for name, total in totals.items()))
        .select("day", cumulative_sums.alias("so_far"))
    )
    joined = polls
    for bound, day in {
        "before": F.date_sub("start_date", lookback_days + 1),
        "through": F.col("end_date"),
    }.items():
        joined = (
            as_of_join(joined, day, running_totals, "day")
            .drop("day")
            .withColumnRenamed("so_far", bound)
        )

    def sum_range(name: str) -> Column:
        return F.coalesce(f"through.{name}", F.lit(0)) - F.coalesce(
            f"before.{name}", F.lit(0)
        )

    count = sum_range("n_comments")
    means = (
        F.try_divide(sum_range(name).cast("double"), count).alias(name)
        for name in totals
        if name != "n_comments"
    )
    return joined.select(*polls.columns, count.alias("n_comments"), *means)

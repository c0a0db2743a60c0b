"""Comment sentiment by community, weighted by the z-score of each comment's vote score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pollmood.execution import fits_broadcast
from pollmood.functions import measures
from pollmood.functions.dates import monday_week, utc_date
from pollmood.functions.statistics import integer_divide, sample_std
from pollmood.operators.frames import drop_null_rows
from pollmood.operators.joins import lookup_join
from pollmood.sources.scratch import materialize

# Sentiment * score is summed in fixed point, in units of 1/_SENTIMENT_SCALE. The sums are exact, so they can be
# mean-centered afterwards without losing precision, and the features are bit-for-bit reproducible across runs.
_SENTIMENT_SCALE = 1e15


def post_communities(posts: DataFrame) -> DataFrame:
    """Return one row per post id with its community, taking the minimum name if spellings differ between runs."""
    return posts.groupBy("post_id").agg(
        F.min("subreddit").alias("subreddit"), F.count("*").alias("n_post_rows")
    )


def enrich_comments(
    comments: DataFrame, posts: DataFrame, dedupe: bool = True
) -> DataFrame:
    """Add the `subreddit` of each comment's post (null if unmatched) and that post's row count.

    With `dedupe=False`, a comment appears once per matching post row, as in a plain join.
    """
    communities = post_communities(posts)
    if not dedupe:
        communities = lookup_join(
            posts.select("post_id", "subreddit"),
            communities.drop("subreddit"),
            ["post_id"],
        )
    return lookup_join(comments, communities, ["post_id"]).fillna(0, ["n_post_rows"])


def comments_in_communities(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Keep comments that have a matching post and add its `subreddit`."""
    return lookup_join(
        comments, post_communities(posts).drop("n_post_rows"), ["post_id"], "inner"
    )


def with_year(df: DataFrame) -> DataFrame:
    """Add the calendar `year` of `created_utc`."""
    return df.withColumn("year", F.year(utc_date(F.col("created_utc"))))


def group_zscore(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Add `<column>_z`, the z-score within each group, using the sample standard deviation.

    The z-score is null for null keys and zero-variance groups. Group statistics are aggregated and joined back
    because a window would put an entire group into a single task.
    """
    group_stats = (
        drop_null_rows(df, [*keys, column])
        .groupBy(*keys)
        .agg(
            F.avg(column).alias("_mean"),
            F.when(F.min(column) < F.max(column), F.stddev_samp(column)).alias("_std"),
        )
    )
    zscore = F.try_divide(F.col(column) - F.col("_mean"), F.col("_std"))
    return lookup_join(df, materialize(group_stats), keys).select(
        *df.columns, zscore.alias(f"{column}_z")
    )


def engagement_sentiment(scored_comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Add each comment's `subreddit`, its `score_z` within community and year, and its `engagement`."""
    standardized = group_zscore(
        with_year(enrich_comments(scored_comments, posts)),
        "score",
        ["subreddit", "year"],
    )
    return standardized.withColumn(
        "engagement",
        measures.engagement_sentiment(F.col("sentiment"), F.col("score_z")),
    )


def community_week_totals(
    scored_comments: DataFrame,
    posts: DataFrame,
    split_years: bool = False,
    dedupe: bool = True,
) -> DataFrame:
    """Aggregate the sums needed for weekly means and vote statistics by community and Monday `week`.

    If the posts are too large to broadcast, comments are pre-aggregated by post to avoid join skew from busy
    threads. With `split_years`, a week that spans a year boundary has one row per `year`. With `dedupe=False`,
    a comment is counted once per matching post row, under that row's community.
    """
    score = F.col("score").cast("decimal(19,0)")
    scaled_sentiment = (
        F.rint(F.col("sentiment") * _SENTIMENT_SCALE).cast("long").cast("decimal(19,0)")
    )
    sum_inputs = {
        "n_comments": F.lit(1),
        "sentiment_sum": F.col("sentiment"),
        "n_scores": score.isNotNull().cast("int"),
        "score_sum": score,
        "score_squares": score * score,
        "voted_sentiment_sum": F.when(score.isNotNull(), scaled_sentiment),
        "product_sum": scaled_sentiment * score,
    }
    day = utc_date(F.col("created_utc"))
    period_columns = (
        {"week": monday_week(day), "year": F.year(day)}
        if split_years
        else {"week": monday_week(day)}
    )
    sums = [F.sum(name).alias(name) for name in sum_inputs]

    df = drop_null_rows(scored_comments, ["post_id", "created_utc"]).withColumns(
        period_columns | sum_inputs
    )
    communities = (post_communities(posts) if dedupe else posts).select(
        "post_id", "subreddit"
    )
    if not fits_broadcast(communities):
        df = df.groupBy("post_id", *period_columns).agg(*sums)
    # Downstream windows and aggregations are all keyed by community, so they can reuse this one shuffle.
    return (
        df.join(communities, "post_id")
        .groupBy("subreddit", *period_columns)
        .agg(*sums)
        .repartition("subreddit")
    )


def _weighted_sentiment_sum(window: WindowSpec) -> Column:
    """Sum sentiment * (score - mean) / std over a row's comments, with the mean and std computed over `window`."""
    count, total, sum_squares = (
        F.sum(name).over(window) for name in ("n_scores", "score_sum", "score_squares")
    )
    sentiment_sum = F.col("voted_sentiment_sum")
    int_centered_sum = (
        F.col("product_sum") - integer_divide(total, count) * sentiment_sum
    )
    centered_sum = (
        int_centered_sum - (total % count).cast("double") / count * sentiment_sum
    )
    return centered_sum / _SENTIMENT_SCALE / sample_std(count, total, sum_squares)


def weekly_community_sentiment(
    scored_comments: DataFrame, posts: DataFrame, dedupe: bool = True
) -> DataFrame:
    """Compute the mean `engagement_sentiment` per community and week in a single pass over the comments.

    `week` is the Monday after the comments were written, aligning them with the polls they may predict. For
    `dedupe`, see `community_week_totals`.
    """
    return (
        community_week_totals(scored_comments, posts, split_years=True, dedupe=dedupe)
        .withColumn(
            "engagement_sum",
            _weighted_sentiment_sum(Window.partitionBy("subreddit", "year")),
        )
        .withColumn(
            "n_weighted", F.when(F.col("engagement_sum").isNotNull(), F.col("n_scores"))
        )
        .groupBy(F.date_add("week", 7).alias("week"), "subreddit")
        .agg(
            F.sum("n_comments").alias("n_comments"),
            (F.sum("engagement_sum") / F.sum("n_weighted")).alias("avg_engagement"),
        )
    )


def _prior_weeks_window(weeks: int) -> WindowSpec:
    return (
        Window.partitionBy("subreddit")
        .orderBy(F.unix_date("week"))
        .rangeBetween(-7 * weeks, -7)
    )


def point_in_time_engagement(
    scored_comments: DataFrame, posts: DataFrame, lookback_weeks: int = 52
) -> DataFrame:
    """Like `weekly_community_sentiment`, but standardize votes against prior weeks only to avoid data leakage."""
    window = _prior_weeks_window(lookback_weeks)
    weekly = community_week_totals(
        drop_null_rows(scored_comments, ["score"]), posts
    ).withColumns(
        {
            "n_history": F.coalesce(F.sum("n_scores").over(window), F.lit(0)),
            "avg_engagement": _weighted_sentiment_sum(window) / F.col("n_comments"),
        }
    )
    return weekly.select(
        F.date_add("week", 7).alias("week"),
        "subreddit",
        "n_comments",
        "n_history",
        "avg_engagement",
    )


def detect_sentiment_spikes(
    scored_comments: DataFrame,
    posts: DataFrame,
    lookback_weeks: int = 12,
    min_weeks: int = 4,
    threshold: float = 3.0,
) -> DataFrame:
    """Find weeks where a community's mean sentiment is at least `threshold` standard deviations from its recent mean."""
    window = _prior_weeks_window(lookback_weeks)
    avg_sentiment = F.col("avg_sentiment")
    std = F.stddev_samp(avg_sentiment).over(window)
    has_baseline = (F.count(avg_sentiment).over(window) >= min_weeks) & (std > 1e-9)
    return (
        community_week_totals(scored_comments, posts)
        .withColumn("avg_sentiment", F.col("sentiment_sum") / F.col("n_comments"))
        .select("subreddit", "week", "n_comments", "avg_sentiment")
        .withColumn("baseline", F.avg(avg_sentiment).over(window))
        .withColumn(
            "deviation",
            F.when(has_baseline, F.try_divide(avg_sentiment - F.col("baseline"), std)),
        )
        .filter(F.abs("deviation") >= threshold)
    )

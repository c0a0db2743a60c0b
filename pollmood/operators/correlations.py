"""Correlation and regression analysis of weekly sentiment and approval."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollmood.functions.measures import approval_gap
from pollmood.functions.statistics import clip, pearson, slope, has_variance
from pollmood.operators.frames import drop_null_rows, append_null_row
from pollmood.operators.reports import SHARE_COLUMNS
from pollmood.operators.weekly import approval_by_week

DASHBOARD_METRICS = ("approving", "sentiment_index", *SHARE_COLUMNS)
SENTIMENT_METHODS = (
    "sentiment_index",
    "weighted_sentiment",
    "avg_post_sentiment",
    "avg_comment_sentiment",
)

# Two predictors are treated as collinear when 1 - r^2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] = DASHBOARD_METRICS
) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair over the `n` rows where both are non-null."""
    column_pairs = [
        F.struct(
            F.lit(a).alias("col_a"),
            F.lit(b).alias("col_b"),
            F.col(a).alias("x"),
            F.col(b).alias("y"),
        )
        for a, b in product(columns, repeat=2)
    ]
    x, y = F.col("x"), F.col("y")
    corr = F.when((F.col("col_a") == F.col("col_b")) & has_variance(x), 1.0).otherwise(
        pearson(x, y)
    )
    return (
        append_null_row(df.select(*columns))
        .select(F.inline(F.array(*column_pairs)))
        .groupBy("col_a", "col_b")
        .agg(F.regr_count(x, y).alias("n"), corr.alias("corr"))
    )


def compare_sentiment_methods(
    combined: DataFrame, measures: Sequence[str] = SENTIMENT_METHODS
) -> DataFrame:
    """Compute each sentiment measure's mean gap to approval and its correlation with approval."""
    value = F.col("value")
    approving = F.col("approving")
    gap = approval_gap(value, approving)
    return (
        append_null_row(combined.select("approving", *measures))
        .unpivot("approving", list(measures), "measure", "value")
        .groupBy("measure")
        .agg(
            F.count(gap).alias("n_weeks"),
            F.avg(gap).alias("mean_gap"),
            F.avg(F.abs(gap)).alias("mean_abs_gap"),
            pearson(value, approving).alias("corr"),
        )
    )


def lead_lag_correlation(
    weekly: DataFrame, daily: DataFrame, lags: Sequence[int] = range(-4, 9)
) -> DataFrame:
    """Correlate approval with the sentiment index at each lag in calendar weeks. Negative lags use later sentiment."""
    lag_weeks = F.explode(F.lit(list(lags))).alias("lag_weeks")
    sentiment = F.col("sentiment_index")
    approving = F.col("approving")
    return (
        append_null_row(weekly.select("week", sentiment))
        .select("*", lag_weeks)
        .withColumn("week", F.date_add("week", 7 * F.col("lag_weeks")))
        # Safe to broadcast: there is only one row per week.
        .join(F.broadcast(approval_by_week(daily)), "week", "left")
        .groupBy("lag_weeks")
        .agg(
            F.regr_count(sentiment, approving).alias("n_weeks"),
            pearson(sentiment, approving).alias("corr"),
        )
    )


def rolling_correlation(
    combined: DataFrame, window_weeks: int = 26, min_weeks: int = 8
) -> DataFrame:
    """Correlate approval with the sentiment index over a trailing window of calendar weeks ending at each week."""
    window = Window.orderBy(F.unix_date("week_start_date")).rangeBetween(
        -7 * (window_weeks - 1), 0
    )
    n_weeks = F.count("*").over(window)
    corr = pearson(F.col("approving"), F.col("sentiment_index"), window)
    return drop_null_rows(combined, ["approving", "sentiment_index"]).select(
        "week_start_date",
        n_weeks.alias("n_weeks"),
        F.when(n_weeks >= min_weeks, corr).alias("corr"),
    )


def community_approval_correlation(
    community_weeks: DataFrame, party_weeks: DataFrame
) -> DataFrame:
    """Compute the correlation and slope of `weekly_approval` on `weekly_community_sentiment` by community and party."""
    engagement = F.col("avg_engagement")
    approving = F.col("approving")
    return (
        drop_null_rows(
            community_weeks.join(party_weeks, "week"), ["avg_engagement", "approving"]
        )
        .groupBy("subreddit", "party")
        .agg(
            F.count("*").alias("n_weeks"),
            pearson(engagement, approving).alias("corr"),
            slope(approving, engagement).alias("slope"),
        )
    )


def fit_linear_approval_model(combined: DataFrame) -> DataFrame:
    """Fit an OLS regression of approval on the previous week's approval and sentiment, using one row of covariances.

    `r2_without_sentiment` is the variance explained by the previous week's approval alone. The coefficients and
    R-squared values are null if there is no unique solution.
    """
    previous_week_window = Window.orderBy(F.unix_date("week_start_date")).rangeBetween(
        -7, -7
    )
    observations = combined.select(
        F.col("approving").alias("y"),
        F.max("approving").over(previous_week_window).alias("p"),
        F.col("sentiment_index").alias("s"),
    )
    covariance_pairs = ("pp", "ps", "ss", "py", "sy", "yy")
    moments = drop_null_rows(observations, observations.columns).agg(
        F.count("*").alias("n_weeks"),
        (
            has_variance(F.col("y"))
            & has_variance(F.col("p"))
            & has_variance(F.col("s"))
        ).alias("all_vary"),
        *(F.avg(name).alias(name) for name in observations.columns),
        *(F.covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )
    pp, ps, ss, py, sy, yy = map(F.col, covariance_pairs)
    determinant = pp * ss - ps * ps
    coef_previous = F.try_divide(py * ss - sy * ps, determinant)
    coef_sentiment = F.try_divide(sy * pp - py * ps, determinant)
    baseline_r2 = F.least(F.try_divide(py * py, pp * yy), F.lit(1.0))
    estimates = {
        "intercept": F.col("y")
        - coef_previous * F.col("p")
        - coef_sentiment * F.col("s"),
        "coef_previous": coef_previous,
        "coef_sentiment": coef_sentiment,
        "r2": clip(
            F.try_divide(coef_previous * py + coef_sentiment * sy, yy),
            baseline_r2,
            F.lit(1.0),
        ),
        "r2_without_sentiment": baseline_r2,
    }
    has_unique_fit = F.col("all_vary") & (
        determinant > _COLLINEARITY_TOLERANCE * pp * ss
    )
    return moments.select(
        "n_weeks",
        *(
            F.when(has_unique_fit, value).alias(name)
            for name, value in estimates.items()
        ),
    )

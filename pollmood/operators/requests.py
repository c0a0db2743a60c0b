"""Process a batch of stored search requests in a single pass over the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood import schemas
from pollmood.functions.dates import PERIODS, in_period, in_range, parse_timestamp
from pollmood.functions.text import contains_all, search_terms
from pollmood.operators.frames import union_tables
from pollmood.operators.joins import lookup_join
from pollmood.operators.ordering import number_rows_per_group
from pollmood.operators.posts import (
    post_priority_order,
    normalize_posts,
    post_text,
    filter_posts_with_comments,
)
from pollmood.operators.threads import limit_comments_per_post

_PASSTHROUGH_COLUMNS = ("request_id", *schemas.RUN_KEY, "comment_limit")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add search `terms`, `start` and `end` timestamps, and `problem`, the first validation error (null if valid)."""
    start, end = (
        parse_timestamp(F.concat(name, F.lit(" 00:00:00")))
        for name in ("start_date", "end_date")
    )
    terms = search_terms(F.col("search_query"))
    time_filter = F.col("time_filter")
    validation_error = (
        F.when(F.coalesce(F.array_size(terms), F.lit(0)) == 0, "no search query")
        .when(F.coalesce(F.array_size("subreddits"), F.lit(0)) == 0, "no communities")
        .when(
            time_filter.isNotNull() & F.col("start_date").isNotNull(),
            "both a time filter and a start date",
        )
        .when(~time_filter.isin(*PERIODS), "unknown time filter")
        .when(F.col("start_date").isNotNull() & start.isNull(), "unreadable start date")
        .when(F.col("end_date").isNotNull() & end.isNull(), "unreadable end date")
    )
    return requests.withColumns(
        {
            "terms": terms,
            "start": start,
            "end": F.coalesce(end, "run_at"),
            "problem": validation_error,
        }
    )


def match_posts_to_requests(
    validated: DataFrame, archive_posts: DataFrame
) -> DataFrame:
    """Return one row per valid request and matching post. `in_dates` flags posts within the request's date range."""
    subreddit_requests = (
        validated.filter(F.col("problem").isNull())
        .withColumn("subreddit", F.explode(F.array_distinct("subreddits")))
        .withColumn("priority", F.array_position("subreddits", F.col("subreddit")))
        .withColumnRenamed("run_at", "collected_at")
    )
    created_at = F.col("created_utc")
    time_filter = F.col("time_filter")
    return (
        lookup_join(
            normalize_posts(archive_posts.withColumn("text", post_text())),
            subreddit_requests,
            ["subreddit"],
            "inner",
        )
        .filter(
            time_filter.isNull()
            | in_period(created_at, time_filter, F.col("collected_at"))
        )
        .filter(contains_all(F.col("text"), F.col("terms")))
        .withColumn("in_dates", in_range(created_at, F.col("start"), F.col("end")))
        .select(
            *_PASSTHROUGH_COLUMNS,
            "post_limit",
            "priority",
            "in_dates",
            *schemas.POST.names,
        )
    )


def select_requested_posts(matches: DataFrame) -> DataFrame:
    """Select the matching posts within each request's date range, up to its post limit."""
    eligible = matches.filter("in_dates")
    has_limit = F.col("post_limit").isNotNull()
    ranked = number_rows_per_group(
        eligible.filter(has_limit),
        ["request_id"],
        post_priority_order(F.col("priority")),
        "rank",
    )
    selected = union_tables(
        eligible.filter(~has_limit), ranked.filter(F.col("rank") <= F.col("post_limit"))
    )
    return selected.select(*_PASSTHROUGH_COLUMNS, *schemas.POST.names)


def select_requested_comments(posts: DataFrame, threads: DataFrame) -> DataFrame:
    """Select comments for the posts from `select_requested_posts`, up to each request's per-post limit."""
    requested_threads = threads.join(
        filter_posts_with_comments(posts).select("post_id", *_PASSTHROUGH_COLUMNS),
        "post_id",
    )
    return limit_comments_per_post(requested_threads, F.col("comment_limit"))


def summarize_request_outcomes(
    validated: DataFrame, matches: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return one row per request with its status and either its validation error or its record counts."""
    dfs_by_metric = {
        "n_posts": posts,
        "n_comments": comments,
        "n_date_rejected": matches.filter(~F.col("in_dates")),
    }
    indicators = union_tables(
        *(
            df.select("request_id", F.lit(1).alias(name))
            for name, df in dfs_by_metric.items()
        )
    )
    is_valid = F.max("problem").isNull()
    return (
        union_tables(validated.select("request_id", "problem"), indicators)
        .groupBy("request_id")
        .agg(
            F.when(is_valid, "ok").otherwise("invalid").alias("status"),
            *(F.when(is_valid, F.count(name)).alias(name) for name in dfs_by_metric),
            F.max("problem").alias("problem"),
        )
    )

"""Summaries and data quality checks for collection runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollmood.functions.dates import DAY_SECONDS
from pollmood.functions.text import parent_comment_id
from pollmood.operators.frames import drop_null_rows, union_with_source, union_tables
from pollmood.operators.joins import lookup_join
from pollmood.operators.ordering import top_per_group
from pollmood.operators.posts import created_between
from pollmood.schemas import COMMENT_PREFIX, POST_PREFIX, RUN_KEY

EXCERPT_LENGTH = 100
LATE_AFTER_DAYS = 365

_AUDIT_COLUMNS = (
    "n_rows",
    "n_no_id",
    "n_no_time",
    "n_no_text",
    "n_repeated",
    "n_orphan",
    "n_lost_parent",
    "n_depth_conflict",
    "n_late",
)


def comments_for_posts(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the comments on the given posts. Duplicate posts do not duplicate their comments."""
    return lookup_join(
        comments, posts.select("post_id").distinct(), ["post_id"], "left_semi"
    )


def collection_counts(
    posts: DataFrame, comments: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Count runs, posts and comments per topic, along with the posts that pass and fail the date filter."""
    combined = union_with_source(
        "side",
        posts=posts.select(*RUN_KEY, "created_utc"),
        comments=comments.select(*RUN_KEY),
    )
    is_post = F.col("side") == "posts"
    in_range = created_between(start, end)
    return combined.groupBy("search_query").agg(
        F.count_distinct("collected_at").alias("n_runs"),
        F.count_if(is_post).alias("n_posts"),
        F.count_if(~is_post).alias("n_comments"),
        F.count_if(is_post & in_range).alias("n_in_range"),
        F.count_if(is_post & ~in_range).alias("n_date_rejected"),
    )


def top_comments(
    comments: DataFrame, k: int = 5, group_keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return the `k` highest-scoring comments per group (per run by default), each with a text excerpt."""
    excerpts = comments.select(
        *group_keys,
        "comment_id",
        "score",
        F.substring("body", 1, EXCERPT_LENGTH).alias("excerpt"),
    )
    order = [
        F.desc_nulls_last("score"),
        F.asc_nulls_last("comment_id"),
        F.asc_nulls_last("excerpt"),
    ]
    top_k = top_per_group(excerpts, group_keys, order, k, "comment_rank")
    return top_k.select(*group_keys, "comment_rank", "comment_id", "score", "excerpt")


def text_checksums(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute control totals per run for posts and comments, used to reconcile a copy with its source."""
    text_lengths = union_with_source(
        "side",
        posts=posts.select(*RUN_KEY, "score", F.length("selftext").alias("length")),
        comments=comments.select(*RUN_KEY, "score", F.length("body").alias("length")),
    )
    return text_lengths.groupBy("side", *RUN_KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum("score").alias("score_sum"),
        F.count_if(F.col("length").isNull()).alias("n_null_text"),
        F.count_if(F.col("length") == 0).alias("n_empty_text"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("text_chars"),
    )


def _row_level_checks() -> dict[str, Column]:
    parent_id = F.col("parent_id")
    depth = F.col("depth")
    delay_micros = F.unix_micros("collected_at") - F.unix_micros("created_utc")
    return {
        "n_no_id": F.col("post_id").isNull() | F.col("comment_id").isNull(),
        "n_no_time": F.col("created_utc").isNull(),
        "n_no_text": F.col("body").isNull() | (F.col("body") == ""),
        "n_depth_conflict": (parent_id.startswith(COMMENT_PREFIX) & (depth == 0))
        | (parent_id.startswith(POST_PREFIX) & (depth > 0)),
        "n_late": delay_micros > LATE_AFTER_DAYS * DAY_SECONDS * 1_000_000,
    }


def audit_comments(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Count comments per topic with missing fields, duplicate IDs, broken references, invalid depth or late collection.

    IDs are matched across all topics. Rows are aggregated by ID before any join, so a high-volume post or heavily
    duplicated comment does not cause skew.
    """
    id_refs = F.posexplode(
        F.array("comment_id", parent_comment_id(F.col("parent_id")))
    ).alias("as_parent", "id")
    n_occurrences = F.sum("n_own").over(Window.partitionBy("id"))
    comment_id_counts = (
        comments.select("search_query", id_refs)
        .filter(F.col("id").isNotNull())
        .groupBy("id", "search_query")
        .agg(
            F.sum(1 - F.col("as_parent")).alias("n_own"),
            F.sum("as_parent").alias("n_replies"),
        )
        .select(
            "search_query",
            F.when(n_occurrences > 1, F.col("n_own")).alias("n_repeated"),
            F.when(n_occurrences == 0, F.col("n_replies")).alias("n_lost_parent"),
        )
    )
    orphan_counts = (
        drop_null_rows(comments, ["post_id"])
        .groupBy("post_id", "search_query")
        .agg(F.count("*").alias("n_orphan"))
        .join(posts.select("post_id").distinct(), "post_id", "left_anti")
    )
    row_check_counts = comments.groupBy("search_query").agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(check).alias(name) for name, check in _row_level_checks().items()),
    )
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _AUDIT_COLUMNS)
    return (
        union_tables(row_check_counts, comment_id_counts, orphan_counts)
        .groupBy("search_query")
        .agg(*totals)
    )

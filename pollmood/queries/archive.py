"""Queries that collect posts and comments from the archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood import schemas
from pollmood.execution import spread
from pollmood.operators import frames, posts, threads
from pollmood.plans import collect
from pollmood.queries.inputs import COMMUNITIES
from pollmood.sources.scratch import create_scratch_folder
from pollmood.sources.tables import load_table

# Bounds of the study period.
STUDY_START = datetime(2025, 1, 20, tzinfo=UTC)
STUDY_END = datetime(2025, 4, 16, tzinfo=UTC)


def collect_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Export the study period's farm bill discussion as CSV, and return its comments with their community."""
    search = collect.TopicSearch(
        COMMUNITIES, "farm bill", run_at=STUDY_END, start=STUDY_START
    )
    tables = (
        load_table(spark, folder, name) for name in ("archive_posts", "archive_threads")
    )
    return collect.collect_topic(
        *tables, search, create_scratch_folder(spark, "export")
    ).comments


def collect_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, run and export all stored requests, and return counts per request."""
    tables = (
        load_table(spark, folder, name)
        for name in ("search_requests", "archive_posts", "archive_threads")
    )
    return collect.collect_requests(
        *tables, create_scratch_folder(spark, "export")
    ).drop("problem")


def normalize_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize all archive posts to the collected post schema."""
    return posts.normalize_posts(load_table(spark, folder, "archive_posts"))


def search_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return archive posts from three communities that mention both 'farm' and 'bill'."""
    communities = ["civicporch", "redgranary", "DocksideVoices"]
    matches = posts.search_posts(
        load_table(spark, folder, "archive_posts"), communities, "Farm BILL"
    )
    return matches.select("post_id", "subreddit", "title", "score")


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return archive posts created during the study period."""
    archive_posts = load_table(spark, folder, "archive_posts")
    return posts.normalize_posts(
        posts.filter_date_range(archive_posts, STUDY_START, STUDY_END)
    )


def filter_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Return archive posts from the year ending at `STUDY_END`."""
    return posts.normalize_posts(
        posts.filter_recent(
            load_table(spark, folder, "archive_posts"), "year", STUDY_END
        )
    )


def posts_with_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return archive posts with a nonzero or unknown comment count."""
    return posts.filter_posts_with_comments(normalize_posts(spark, folder))


def recent_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the archive posts in each trailing time window ending at `STUDY_END`."""
    return posts.recent_post_counts(normalize_posts(spark, folder), STUDY_END)


def cap_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to 100 archive posts from three communities, in priority order."""
    limited_posts = posts.limit_posts(
        normalize_posts(spark, folder),
        ["wonkcellar", "askrightbank", "redgranary"],
        100,
    )
    return limited_posts.select(
        F.col("post_rank").cast("int"), "post_id", "subreddit", "created_utc"
    )


def flatten_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all archived threads into valid comments with their breadth-first rank."""
    archive_threads = spread(load_table(spark, folder, "archive_threads"))
    return collect.flatten_archive(
        archive_threads, create_scratch_folder(spark, "flattened")
    )


def normalize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize all valid archive comments to the collected comment schema."""
    return threads.flatten_threads(
        spread(load_table(spark, folder, "archive_threads"))
    ).select(schemas.COMMENT.names)


def cap_comments_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five comments of each archived thread in breadth-first order."""
    limited_comments = threads.limit_comments_per_post(
        spread(load_table(spark, folder, "archive_threads")), 5, details=["score"]
    )
    return limited_comments.select(
        "post_id", "bfs_rank", "comment_id", "parent_id", "score"
    )


def union_post_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union collected and archive posts, labelled by origin."""
    collected_posts = load_table(spark, folder, "forum_posts")
    return frames.union_with_source(
        "origin", export=collected_posts, archive=normalize_posts(spark, folder)
    )


def union_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Union collected and archive comments."""
    return frames.union_tables(
        load_table(spark, folder, "forum_comments"), normalize_comments(spark, folder)
    )


def tag_source(spark: SparkSession, folder: str) -> DataFrame:
    """Tag archive posts with their origin so they can be identified after a union."""
    return frames.tag_source(normalize_posts(spark, folder), "origin", "archive")

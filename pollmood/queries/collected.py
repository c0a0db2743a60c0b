"""Queries that inspect, export and upsert collected posts and comments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood.execution import spread
from pollmood.operators import collection, latest, ordering
from pollmood.operators.posts import filter_posts_with_comments
from pollmood.plans import incremental
from pollmood.plans.reporting import report
from pollmood.queries.archive import STUDY_END, STUDY_START
from pollmood.queries.inputs import Inputs
from pollmood.sources import exports
from pollmood.sources.csv_files import COMMENTS_CSV, POSTS_CSV
from pollmood.sources.scratch import create_scratch_folder
from pollmood.sources.versioned import VersionedTable

# Rows collected at or after this timestamp arrive after the initial load.
SECOND_BATCH_START = datetime(2025, 1, 1, tzinfo=UTC)

_TIME_ORDER = ("created_utc", "comment_id", "score")


def comments_for_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return collected comments on farm bill posts in two communities."""
    inputs = Inputs(spark, folder)
    post_filter = F.col("subreddit").isin("civicporch", "bluelantern") & (
        F.col("search_query") == "farm bill"
    )
    comments = collection.comments_for_posts(
        inputs.comments, filter_posts_with_comments(inputs.posts.filter(post_filter))
    )
    return comments.select(
        "post_id", "comment_id", "created_utc", "score", "body", "collected_at"
    )


def collection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count runs, posts, comments and study-period posts per topic."""
    inputs = Inputs(spark, folder)
    return collection.collection_counts(
        inputs.posts, inputs.comments, STUDY_START, STUDY_END
    )


def top_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most upvoted comments per collection run."""
    return collection.top_comments(Inputs(spark, folder).comments)


def sort_and_preview_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Number all comments chronologically and log the first five as a preview."""
    numbered = ordering.number_rows(
        Inputs(spark, folder).comments.select(*_TIME_ORDER), _TIME_ORDER
    )
    report("The earliest comments", ordering.preview(numbered, ["row_no"]))
    return numbered


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five earliest comments without a full sort."""
    return ordering.preview(
        Inputs(spark, folder).comments.select(*_TIME_ORDER), _TIME_ORDER
    )


def audit_comment_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues in the collected comments per topic."""
    inputs = Inputs(spark, folder)
    return collection.audit_comments(inputs.comments, inputs.posts)


def export_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Export all posts and comments to CSV per run, read them back, and return checksums per folder."""
    inputs = Inputs(spark, folder)
    export_folder = create_scratch_folder(spark, "export")
    exports.export_collection(inputs.posts, inputs.comments, export_folder)
    reloaded_tables = (
        exports.read_collection(spark, export_folder, layout)
        for layout in (POSTS_CSV, COMMENTS_CSV)
    )
    return collection.text_checksums(*reloaded_tables)


def _split_into_batches(df: DataFrame) -> list[DataFrame]:
    """Return the first batch, the second batch, and a replay of the first to simulate a job restart."""
    first_batch = df.filter(F.col("collected_at") < SECOND_BATCH_START)
    return [
        first_batch,
        df.filter(F.col("collected_at") >= SECOND_BATCH_START),
        first_batch,
    ]


def upsert_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert posts in batches and return the latest record for each."""
    table = VersionedTable(spark, create_scratch_folder(spark, "posts"))
    for batch in _split_into_batches(Inputs(spark, folder).posts):
        incremental.upsert(table, batch, latest.POSTS)
    return incremental.read_current(table, latest.POSTS)


def upsert_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert comments in batches and return the latest record for each. Rows with a null ID are quarantined."""
    table, quarantine = (
        VersionedTable(spark, create_scratch_folder(spark, name))
        for name in ("comments", "quarantine")
    )
    for batch in _split_into_batches(Inputs(spark, folder).comments):
        incremental.upsert(table, batch, latest.COMMENTS, quarantine)
    return incremental.read_current(table, latest.COMMENTS)


def refresh_weekly_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekly comment sentiment before and after an incremental refresh with late-arriving rows."""
    inputs = Inputs(spark, folder)
    table = VersionedTable(spark, create_scratch_folder(spark, "weekly"))
    first_batch, second_batch, _ = map(spread, _split_into_batches(inputs.comments))
    incremental.refresh_weekly_sentiment(table, first_batch, 1, inputs.scorer)
    return incremental.refresh_weekly_sentiment(table, second_batch, 2, inputs.scorer)

"""Queries that run each streaming job to completion on a replay of the stored tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollmood.queries.inputs import Inputs
from pollmood.schemas import TABLES
from pollmood.sources.csv_files import COMMENTS_CSV
from pollmood.sources.file_archive import with_archived_paths
from pollmood.sources.scratch import create_scratch_folder
from pollmood.sources.tables import get_table_path
from pollmood.streaming import aggregates, comments
from pollmood.streaming.job import StreamJob
from pollmood.streaming.replay import BATCHES, replay_tables


def _create_stream_job(spark: SparkSession) -> StreamJob:
    return StreamJob(spark, create_scratch_folder(spark, "stream"))


def _replay_tables(
    spark: SparkSession, folder: str, **columns: Sequence[str] | None
) -> list[DataFrame]:
    """Replay the named input tables as streams, selecting the listed columns, or all columns if None."""
    schemas = {
        get_table_path(folder, name): StructType(
            [TABLES[name][column] for column in selected_columns or TABLES[name].names]
        )
        for name, selected_columns in columns.items()
    }
    return replay_tables(spark, schemas)


def stream_ingest_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all comment files in micro-batches and return the scored records."""
    inputs = Inputs(spark, folder)
    job = _create_stream_job(spark)
    landing = inputs.landing(COMMENTS_CSV)
    files_per_batch = (
        min(math.ceil(landing.files.count() / BATCHES), comments.FILES_PER_BATCH) or 1
    )
    comments.ingest_comments(job, landing, inputs.scorer, files_per_batch)
    scored = with_archived_paths(job.wait().read())
    return scored.select(
        "file_path",
        "comment_id",
        "created_utc",
        "score",
        "sentiment",
        "sentiment_category",
    )


def stream_dedupe_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the comment stream across collection runs."""
    job = _create_stream_job(spark)
    comments.dedupe_comments(job, *_replay_tables(spark, folder, forum_comments=None))
    return job.wait().read()


def stream_enrich_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Add each comment's subreddit using a stream-stream join to its post from the same collection run."""
    job = _create_stream_job(spark)
    columns = {
        "forum_comments": comments.ENRICHED_COLUMNS,
        "forum_posts": [*comments.POST_JOIN_KEY, "subreddit"],
    }
    comments.enrich_comments(job, *_replay_tables(spark, folder, **columns))
    return job.wait().read()


def stream_weekly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update weekly sentiment metrics from the post and comment streams."""
    inputs = Inputs(spark, folder)
    job = _create_stream_job(spark)
    columns = {
        "forum_posts": ["created_utc", "score", "title"],
        "forum_comments": ["created_utc", "score", "body"],
    }
    aggregates.weekly_sentiment(
        job, *_replay_tables(spark, folder, **columns), inputs.scorer
    )
    return job.wait().read()


def stream_sliding_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate comment sentiment by topic over a seven-day sliding window."""
    inputs = Inputs(spark, folder)
    job = _create_stream_job(spark)
    streams = _replay_tables(
        spark, folder, forum_comments=["search_query", "created_utc", "body"]
    )
    aggregates.sliding_topic_sentiment(job, *streams, inputs.scorer)
    return job.wait().read()


def stream_thread_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Group each post's comments into session windows and compute mean sentiment per session."""
    inputs = Inputs(spark, folder)
    job = _create_stream_job(spark)
    streams = _replay_tables(
        spark, folder, forum_comments=["post_id", "created_utc", "body"]
    )
    aggregates.thread_bursts(job, *streams, inputs.scorer)
    return job.wait().read()


def stream_weekly_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update weekly approval by party as polls arrive."""
    inputs = Inputs(spark, folder)
    job = _create_stream_job(spark)
    aggregates.weekly_approval(
        job, *_replay_tables(spark, folder, poll_rows=None), inputs.table("poll_terms")
    )
    return job.wait().read()

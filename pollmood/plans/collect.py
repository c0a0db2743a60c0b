"""Collection jobs that export archived posts and comment threads to CSV."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood import schemas
from pollmood.functions.dates import timestamp_literal
from pollmood.operators import posts as post_ops
from pollmood.operators import requests as request_ops
from pollmood.operators import threads as thread_ops
from pollmood.operators.collection import top_comments
from pollmood.plans.reporting import report
from pollmood.sources.exports import export_collection
from pollmood.sources.scratch import materialize
from pollmood.sources.tables import write_and_reload


@dataclass(frozen=True)
class TopicSearch:
    """Topic search parameters. `run_at` is the reference time: it labels the export and is the default for `end`."""

    communities: Sequence[str]
    query: str
    run_at: datetime
    start: datetime | None = None
    end: datetime | None = None
    time_filter: str | None = None
    post_limit: int | None = None
    comment_limit: int | None = None

    def __post_init__(self):
        if not self.query.strip():
            raise ValueError("The search query is blank")
        if not self.communities or isinstance(self.communities, str):
            raise ValueError("Give a list of at least one community")
        if self.time_filter and self.start:
            raise ValueError("Give either a time filter or a start, not both")


class CollectionResult(NamedTuple):
    """Posts and comments from a collection run. Comments include their post's `subreddit`."""

    posts: DataFrame
    comments: DataFrame


def _select_posts(archive_posts: DataFrame, search: TopicSearch) -> DataFrame:
    posts = post_ops.search_posts(archive_posts, search.communities, search.query)
    if search.time_filter:
        posts = post_ops.filter_recent(posts, search.time_filter, search.run_at)
    posts = post_ops.normalize_posts(
        post_ops.filter_date_range(posts, search.start, search.end or search.run_at)
    )
    if search.post_limit is not None:
        posts = post_ops.limit_posts(posts, search.communities, search.post_limit)
    return posts.select(schemas.POST.names)


def collect_topic(
    archive_posts: DataFrame, threads: DataFrame, search: TopicSearch, folder: str
) -> CollectionResult:
    """Export one topic's posts and comments, and log the five highest-scoring comments.

    A rerun overwrites its own export. Only the threads of the selected posts are parsed.
    """
    run_columns = {
        "search_query": F.lit(search.query),
        "collected_at": timestamp_literal(search.run_at),
    }
    posts = materialize(_select_posts(archive_posts, search)).withColumns(run_columns)
    selected_threads = threads.join(
        post_ops.filter_posts_with_comments(posts).select("post_id", "subreddit"),
        "post_id",
    )
    flattened = thread_ops.limit_comments_per_post(
        selected_threads, search.comment_limit
    )
    comments = materialize(
        flattened.select("subreddit", *schemas.COMMENT.names).withColumns(run_columns)
    )
    export_collection(
        posts,
        comments,
        folder,
        runs=posts.sparkSession.range(1, numPartitions=1).withColumns(run_columns),
    )
    report(
        "Highest-scoring comments",
        top_comments(comments).drop(*schemas.RUN_KEY).orderBy("comment_rank"),
    )
    return CollectionResult(posts.drop(*run_columns), comments.drop(*run_columns))


def collect_requests(
    requests: DataFrame, archive_posts: DataFrame, threads: DataFrame, folder: str
) -> DataFrame:
    """Run all valid requests in one batch and return every request's outcome, also written to `_index/outcomes`.

    Exports are partitioned by query, run time and request ID, since requests may share the first two.
    """
    validated = request_ops.validate_requests(requests)
    matches = materialize(request_ops.match_posts_to_requests(validated, archive_posts))
    posts = materialize(request_ops.select_requested_posts(matches))
    comments = materialize(request_ops.select_requested_comments(posts, threads))
    runs = validated.filter(F.col("problem").isNull()).withColumnRenamed(
        "run_at", "collected_at"
    )
    export_collection(posts, comments, folder, more_labels=["request_id"], runs=runs)
    return write_and_reload(
        request_ops.summarize_request_outcomes(validated, matches, posts, comments),
        f"{folder}/_index/outcomes",
    )


def flatten_archive(threads: DataFrame, folder: str) -> DataFrame:
    """Flatten all archived threads into the `nodes` table and return the valid comments.

    Each thread is parsed once. Invalid nodes are also written to `unreadable_nodes`.
    """
    nodes = write_and_reload(thread_ops.parse_thread_nodes(threads), f"{folder}/nodes")
    write_and_reload(
        thread_ops.filter_invalid_nodes(nodes), f"{folder}/unreadable_nodes"
    )
    return thread_ops.extract_valid_comments(nodes)

"""Row-level streaming jobs for comments: file ingestion with scoring, deduplication and subreddit enrichment."""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollmood.execution import cached, run_concurrently
from pollmood.functions.dates import utc_date
from pollmood.operators.frames import drop_null_rows, union_with_source, union_tables
from pollmood.operators.joins import lookup_join
from pollmood.operators.scoring import Scorer, score_comments
from pollmood.schemas import RUN_KEY
from pollmood.session import derive_session
from pollmood.sources.csv_files import COMMENTS_CSV
from pollmood.sources.csv_records import get_valid_records, get_rejected_records
from pollmood.sources.landing import LandingFolder
from pollmood.streaming.job import QUARANTINE, RESULT, StreamJob

# Columns that should not change when a comment is collected again.
COMMENT_DEDUP_KEY = ("comment_id", "post_id", "parent_id", "created_utc")

# Identifies a post within one collection run.
POST_JOIN_KEY = ("post_id", *RUN_KEY)
ENRICHED_COLUMNS = ("post_id", "comment_id", *RUN_KEY, "created_utc", "score")

FILES_PER_BATCH = 5000
_LISTING_TASKS = 8


def ingest_comments(
    job: StreamJob,
    landing: LandingFolder,
    scorer: Scorer,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Score each new comment file exactly once, and quarantine invalid headers and malformed records.

    The stream contains only file paths. Each batch's files are read the same way as in the batch job, so the same
    validation rules apply and a very large file is still split across tasks.

    Streams skip empty and hidden files, so finding them requires a full folder scan. An `availableNow` job scans
    once, regardless of the number of batches. A job that runs until stopped scans in every batch.
    """
    # By default, Spark launches one task per file in a batch just to look up its size.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": _LISTING_TASKS
    }
    landing = replace(landing, spark=derive_session(landing.spark, listing_conf))
    empty_df = landing.records_of([], COMMENTS_CSV)
    scored = job.table(
        RESULT, score_comments(get_valid_records(empty_df), scorer).schema
    )
    quarantine = job.table(QUARANTINE, get_rejected_records(empty_df).schema)
    folder_scanned = False

    def add_skipped_files(rejected: DataFrame, batch_id: int) -> DataFrame:
        nonlocal folder_scanned
        # Retrying an already committed batch writes nothing, so defer the scan to the next batch.
        if batch_id < quarantine.next_version() or (
            folder_scanned and not job.runs_until_stopped
        ):
            return rejected
        folder_scanned = True
        quarantined_files = quarantine.read(before=batch_id).filter(
            F.col("record_no") == 0
        )
        return rejected.unionByName(
            landing.passed_over(COMMENTS_CSV).join(
                quarantined_files, "file_path", "left_anti"
            )
        )

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        paths = [row.file_path for row in new_files.collect()]
        with cached(landing.records_of(paths, COMMENTS_CSV)) as parsed:
            run_concurrently(
                landing.spark,
                lambda: scored.append(
                    score_comments(get_valid_records(parsed), scorer), version=batch_id
                ),
                lambda: quarantine.append(
                    add_skipped_files(get_rejected_records(parsed), batch_id),
                    version=batch_id,
                ),
            )

    job.for_each_batch(landing.arrivals(COMMENTS_CSV, files_per_batch), process_batch)


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew, as streaming `dropDuplicates` shuffles all copies to one task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def dedupe_comments(job: StreamJob, comments: DataFrame) -> None:
    """Append the first occurrence of each comment, and quarantine rows without an ID.

    Duplicates can arrive years later, so every key stays in state indefinitely. Use the RocksDB state store.
    """
    has_id = F.col("comment_id").isNotNull()
    comment_keys = comments.filter(has_id).select(*COMMENT_DEDUP_KEY)
    job.append(
        comment_keys.mapInArrow(
            _deduplicate_locally, comment_keys.schema
        ).dropDuplicates()
    )
    job.append(comments.filter(~has_id), QUARANTINE)


def enrich_comments(job: StreamJob, comments: DataFrame, posts: DataFrame) -> None:
    """Append each comment with the subreddit of its post from the same run, regardless of arrival order.

    Either side may be years late, so a stream-stream join would keep every row in state, with each hot thread in a
    single state partition. Instead, both inputs are persisted to tables. Each batch joins its comments to all known
    posts, and its new posts to previous comments. Only rows from the same run can match, so the tables are
    partitioned by run month, and a batch reads only the months it contains.
    """
    comments, posts = comments.select(*ENRICHED_COLUMNS), posts.select(
        *POST_JOIN_KEY, "subreddit"
    )
    seen_comments = job.table("seen_comments", comments.schema)
    seen_posts = job.table("seen_posts", posts.schema)
    result_table = job.table(
        RESULT, StructType([*comments.schema, posts.schema["subreddit"]])
    )
    run_month = F.trunc(utc_date(F.col("collected_at")), "month").cast("string")
    is_post = F.col("side") == "post"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        month_has_posts = dict(
            batch_df.groupBy(run_month).agg(F.bool_or(is_post)).collect()
        )
        previous_comments = seen_comments.read_shelves(
            filter(month_has_posts.get, month_has_posts), before=batch_id
        )
        previous_posts = seen_posts.read_shelves(month_has_posts, before=batch_id)
        new_comments = batch_df.filter(~is_post).select(comments.columns)
        batch_posts = batch_df.filter(is_post).select(posts.columns)
        seen_posts.append(
            batch_posts.subtract(previous_posts), version=batch_id, shelf=run_month
        )
        new_posts = seen_posts.written_since(batch_id)
        enriched = union_tables(
            lookup_join(
                new_comments,
                previous_posts.unionByName(new_posts),
                POST_JOIN_KEY,
                "inner",
            ),
            lookup_join(previous_comments, new_posts, POST_JOIN_KEY, "inner"),
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: result_table.append(enriched, version=batch_id),
            lambda: seen_comments.append(
                new_comments, version=batch_id, shelf=run_month
            ),
        )

    job.for_each_batch(
        drop_null_rows(
            union_with_source("side", comment=comments, post=posts), POST_JOIN_KEY
        ),
        process_batch,
    )

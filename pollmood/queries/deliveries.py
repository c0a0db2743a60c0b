"""CSV ingestion queries. Each query first restores the archived files to a landing folder."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollmood import schemas
from pollmood.execution import run_concurrently
from pollmood.operators.frames import union_tables
from pollmood.plans import dashboard, ingest, names
from pollmood.queries.inputs import Inputs
from pollmood.sources.csv_files import APPROVAL_CSV, COMMENTS_CSV, POSTS_CSV, CsvLayout
from pollmood.sources.csv_records import get_valid_records
from pollmood.sources.file_archive import with_archived_paths
from pollmood.sources.landing import with_run_from_file_name

# Start timestamps of the second and third batches.
BATCH_START_TIMES = (datetime(2021, 1, 1, tzinfo=UTC), datetime(2025, 1, 1, tzinfo=UTC))


def _read_valid_records(inputs: Inputs, layout: CsvLayout) -> DataFrame:
    return with_archived_paths(
        get_valid_records(inputs.landing(layout).records(layout))
    )


def read_comment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid, typed records from all comment files, preserving the original text."""
    return _read_valid_records(Inputs(spark, folder), COMMENTS_CSV).drop("record_no")


def read_post_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid records from all post files, with the collection run parsed from each file name."""
    posts = with_run_from_file_name(
        _read_valid_records(Inputs(spark, folder), POSTS_CSV), POSTS_CSV
    )
    return posts.select(*schemas.POST.names, *schemas.RUN_KEY)


def ingest_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load all batches into the three raw tables and return a manifest of every file."""
    inputs = Inputs(spark, folder)
    return with_archived_paths(
        ingest.ingest_raw_tables(inputs.landing(), inputs.empty_namespace())
    )


def load_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load all approval files in one scan and one write, and return the raw approval table."""
    inputs = Inputs(spark, folder)
    namespace = inputs.empty_namespace()
    ingest.load_delivery(inputs.landing(APPROVAL_CSV), namespace, names.RAW_APPROVAL)
    return namespace.read_table(names.RAW_APPROVAL).select(schemas.APPROVAL_DAY.names)


def append_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load three batches of comment files in order, replay the last, and count loaded files and rows per batch."""
    inputs = Inputs(spark, folder)
    namespace = inputs.empty_namespace()
    batch_id = 1 + sum(
        (F.col("delivered_at") >= start).cast("int") for start in BATCH_START_TIMES
    )
    first, second, third = run_concurrently(
        spark,
        *(partial(inputs.landing, COMMENTS_CSV, batch_id == n) for n in (1, 2, 3))
    )
    for landing in (first, second, third, third):
        ingest.load_delivery(
            landing, namespace, names.RAW_COMMENTS, append=landing is not first
        )

    file_row_counts = with_archived_paths(
        namespace.read_table(names.RAW_COMMENTS).groupBy("file_path").count()
    )
    file_batches = inputs.table("export_files").select(
        "file_path", batch_id.alias("delivery")
    )
    all_batches = spark.range(1, 4, numPartitions=1).select(
        F.col("id").cast("int").alias("delivery")
    )
    return (
        union_tables(file_row_counts.join(file_batches, "file_path"), all_batches)
        .groupBy("delivery")
        .agg(
            F.count("file_path").alias("n_files"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        )
        .withColumn("rows_so_far", F.sum("n_rows").over(Window.orderBy("delivery")))
    )


def files_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three pipeline stages on the source files and return the dashboard table."""
    inputs = Inputs(spark, folder)
    return dashboard.run_dashboard_pipeline(
        inputs.landing(), inputs.empty_namespace(), inputs.scorer
    )

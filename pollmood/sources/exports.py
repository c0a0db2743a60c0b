"""CSV exports of collected posts and comments, in `<folder>/<dataset>/search_query=<query>/run=<yyyyMMdd_HHmmss>/`.

A query that is too long for a folder name uses its prefix and hash as the partition value. The full query is stored
in an index under `<folder>/_index/queries/`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollmood.execution import cluster_for_write, run_concurrently, has_rows
from pollmood.functions.dates import parse_run_stamp, run_stamp
from pollmood.operators.frames import union_tables
from pollmood.operators.joins import lookup_join
from pollmood.schemas import RUN_KEY
from pollmood.sources.csv_files import (
    COMMENTS_CSV,
    POSTS_CSV,
    CsvLayout,
    read_written_csv,
    write_csv,
)
from pollmood.sources.filesystem import Folder
from pollmood.sources.tables import read_parquet

_RUN_PARTITION_COLUMNS = ("search_query", "run")
_LONG_QUERY_INDEX_PATH = "_index/queries"

# Folder names are limited to 255 bytes, and escaping can triple the length of a query.
_MAX_PLAIN_QUERY_BYTES = 80


def _is_long_query(query_column: str) -> Column:
    return F.octet_length(query_column) > _MAX_PLAIN_QUERY_BYTES


def _to_partition_value(query_column: str) -> Column:
    """Replace a long query with its prefix and hash. At 81 bytes, the result cannot collide with a short query."""
    prefix = F.left(F.regexp_replace(query_column, "[^A-Za-z0-9]", "_"), F.lit(16))
    return F.when(
        _is_long_query(query_column),
        F.concat_ws("-", prefix, F.sha2(query_column, 256)),
    ).otherwise(F.col(query_column))


def _with_partition_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "search_query": _to_partition_value("search_query"),
            "run": run_stamp(F.col("collected_at")),
        }
    )


def _write_long_query_index(runs: DataFrame, folder: str) -> None:
    long_queries = (
        runs.filter(_is_long_query("search_query"))
        .select(F.col("search_query").alias("full_query"))
        .distinct()
    )
    if not long_queries.isEmpty():
        writer = long_queries.withColumn(
            "search_query", _to_partition_value("full_query")
        ).write.partitionBy("search_query")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{folder}/{_LONG_QUERY_INDEX_PATH}", "overwrite"
        )


def _export_side(
    rows: DataFrame,
    runs: DataFrame,
    folder: str,
    layout: CsvLayout,
    labels: Sequence[str],
) -> DataFrame:
    """Write one dataset and return its queries for indexing, or an empty DataFrame if no long query was written."""
    dataset_folder = Folder(rows.sparkSession, f"{folder}/{layout.folder}")
    if dataset_folder.exists():
        for run in (
            _with_partition_columns(runs)
            .select(*labels)
            .subtract(_with_partition_columns(rows).select(*labels))
            .toLocalIterator()
        ):
            if (stale_partition := dataset_folder.partition(run.asDict())).exists():
                write_csv(rows.limit(0), stale_partition.location, layout)
    queries = rows.select("search_query")
    if not has_rows(rows):
        return queries.limit(0)
    observation = Observation()
    long_query_count = F.count_if(_is_long_query("search_query")).alias("n_long")
    write_csv(
        cluster_for_write(_with_partition_columns(rows), labels).observe(
            observation, long_query_count
        ),
        dataset_folder.location,
        layout,
        labels,
    )
    return queries if observation.get["n_long"] else queries.limit(0)


def export_collection(
    posts: DataFrame,
    comments: DataFrame,
    folder: str,
    more_labels: Sequence[str] = (),
    runs: DataFrame | None = None,
) -> None:
    """Export posts and comments partitioned by run, which is identified by `search_query` and `collected_at`.

    Re-exporting a run overwrites it in both datasets and leaves other runs unchanged. If a dataset has no rows for a
    run, no partition is created, and an existing one is truncated to a header. Pass `runs` if some runs may have no
    rows in either dataset. `more_labels` lists additional partition columns below the run level.

    Without `runs`, the long query index is written last, so an interrupted export shows hashed partition values in
    place of long queries until it is rerun.
    """
    labels = (*_RUN_PARTITION_COLUMNS, *more_labels)
    runs_provided = runs is not None
    runs = (runs or union_tables(posts, comments)).select(*RUN_KEY, *more_labels)
    if runs_provided:
        _write_long_query_index(runs, folder)
    queries = run_concurrently(
        posts.sparkSession,
        partial(_export_side, posts, runs, folder, POSTS_CSV, labels),
        partial(_export_side, comments, runs, folder, COMMENTS_CSV, labels),
    )
    if not runs_provided:
        _write_long_query_index(union_tables(*queries), folder)


def read_collection(
    spark: SparkSession, folder: str, layout: CsvLayout, more_labels: Sequence[str] = ()
) -> DataFrame:
    """Read the posts or comments of an export, with the `search_query` and `collected_at` of each row."""
    path = f"{folder}/{layout.folder}"
    labels = (*_RUN_PARTITION_COLUMNS, *more_labels)
    if Folder(spark, path).exists():
        rows = read_written_csv(spark, path, layout, labels)
    else:
        rows = spark.createDataFrame([], layout.schema).withColumns(
            dict.fromkeys(labels, F.lit(""))
        )
    if (index_folder := Folder(spark, f"{folder}/{_LONG_QUERY_INDEX_PATH}")).exists():
        long_queries = read_parquet(
            spark,
            index_folder.location,
            StructType.fromDDL("full_query string, search_query string"),
        )
        with_full_query = lookup_join(rows, long_queries, ["search_query"])
        rows = with_full_query.withColumn(
            "search_query", F.coalesce("full_query", "search_query")
        )
    return rows.select(
        *layout.schema.names,
        # Spark reads an empty partition value back as null.
        F.coalesce("search_query", F.lit("")).alias("search_query"),
        parse_run_stamp(F.col("run")).alias("collected_at"),
        *more_labels,
    )

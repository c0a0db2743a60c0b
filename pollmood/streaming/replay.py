"""Backfill by replaying stored Parquet tables through a streaming job in several micro-batches."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollmood.execution import run_concurrently, estimated_bytes
from pollmood.session import STATE_STORE_SETTINGS, derive_session
from pollmood.sources.filesystem import count_input_files, literal_path
from pollmood.sources.scratch import create_scratch_folder
from pollmood.sources.tables import read_parquet

BATCHES = 3

_MIN_TASK_BYTES = 256 << 10
_STATE_PARTITION_BYTES = 2 << 20
_MAX_HEAP_STATE_BYTES = 64 << 20


def _derive_session_for_size(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Derive a session with streaming state settings tuned to the input size.

    Adaptive query execution cannot coalesce state partitions, and each one writes files in every batch. A small
    replay therefore uses few partitions, while a large one uses the full configured count and keeps state on disk.
    """
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    conf = {
        "spark.sql.shuffle.partitions": min(
            max_partitions, input_bytes // _STATE_PARTITION_BYTES + 1
        )
    }
    return derive_session(
        spark,
        conf | STATE_STORE_SETTINGS if input_bytes > _MAX_HEAP_STATE_BYTES else conf,
    )


def _split_into_files(table: DataFrame, batches: int) -> str:
    cores = table.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(
        1, min(cores, estimated_bytes(table) // batches // _MIN_TASK_BYTES)
    )
    rows_per_file = math.ceil(table.count() / (batches * files_per_batch))
    folder = create_scratch_folder(table.sparkSession, "replay")
    table.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        folder
    )
    return folder


def _read_stream(
    session: SparkSession, path: str, table: DataFrame, batches: int
) -> DataFrame:
    if count_input_files(table) < max(batches, 2):
        path = _split_into_files(table, batches)
    n_files = count_input_files(read_parquet(session, path, table.schema))
    reader = session.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", math.ceil(n_files / batches)
    )
    return reader.parquet(literal_path(path))


def replay_tables(
    spark: SparkSession, tables: Mapping[str, StructType], batches: int = BATCHES
) -> list[DataFrame]:
    """Return one stream per path, with the given schema. Rows arrive file by file, regardless of event time.

    Tables are read in place, except that a table with fewer files than batches is first copied into smaller files.
    """
    scans = {path: read_parquet(spark, path, schema) for path, schema in tables.items()}
    session = _derive_session_for_size(spark, sum(map(estimated_bytes, scans.values())))
    return run_concurrently(
        spark,
        *(
            partial(_read_stream, session, path, scan, batches)
            for path, scan in scans.items()
        )
    )

"""Execution helpers for size estimation, parallelism and scoped caching."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

Result = TypeVar("Result")

_MIN_REPARTITION_BYTES = 200 << 10
_MAX_REPARTITION_BYTES_PER_CORE = 8 << 20
_MAX_CONCURRENT_ACTIONS = 12


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close to the file size for scans but far too high after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `df` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def has_rows(df: DataFrame) -> bool:
    """Check whether `df` is non-empty. Stops at the first row, whereas `isEmpty` opens every partition."""
    return bool(df.select().take(1))


def _get_repartition_count(df: DataFrame) -> int:
    """Return the core count if `df` is too small to use all cores but large enough to be worth a shuffle, else 0."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        num_cores
        if _MIN_REPARTITION_BYTES
        < estimated_bytes(df)
        < num_cores * _MAX_REPARTITION_BYTES_PER_CORE
        else 0
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans already split well."""
    num_partitions = _get_repartition_count(df)
    return df.repartition(num_partitions) if num_partitions else df


def cluster_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition for a partitioned write, so small partitions go to one task and very large ones to several."""
    num_partitions = _get_repartition_count(df)
    if num_partitions:
        return df.repartitionByRange(
            num_partitions, *partition_cols, F.spark_partition_id(), F.hash(*df.columns)
        )
    return df.hint("rebalance", *partition_cols)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row by writing to the no-op sink."""
    df.write.format("noop").mode("append").save()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `df` for the actions in the `with` block and unpersist on exit. Lost partitions are recomputed."""
    try:
        force_evaluation(df.persist())
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

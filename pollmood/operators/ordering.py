"""Sorting, row numbering and top-k selection without moving a large DataFrame into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollmood.operators.joins import lookup_join
from pollmood.sources.scratch import materialize

Order = Sequence[Column | str]

# The largest k for which a single task can merge the top-k rows of every partition.
TOP_K_LIMIT = 10_000

# Number of low bits in which monotonically_increasing_id() stores the row's position within its partition.
_POSITION_BITS = 33


def sort_rows(df: DataFrame, keys: Order) -> DataFrame:
    """Sort globally by `keys`. Ties are broken by input partition id so that equal keys can span multiple tasks."""
    return (
        df.withColumn("_tie", F.spark_partition_id())
        .orderBy(*keys, "_tie")
        .drop("_tie")
    )


def number_rows(df: DataFrame, order_by: Order, column: str = "row_no") -> DataFrame:
    """Add a global 1-based row number in the given order. Ties get consecutive numbers.

    Rows are sorted into range partitions and materialized with their position in the partition. The row number is
    that position offset by the row counts of all preceding partitions.
    """
    indexed = materialize(
        sort_rows(df, order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", F.shiftright("_place", _POSITION_BITS))
    n_preceding_rows = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    # Safe to broadcast: there is only one row per sorted partition.
    offsets = F.broadcast(
        indexed.groupBy("_range")
        .count()
        .select("_range", n_preceding_rows.alias("_offset"))
    )
    row_number = F.col("_offset") + F.col("_place") % (1 << _POSITION_BITS) + 1
    return indexed.join(offsets, "_range").select(row_number.alias(column), *df.columns)


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, column: str
) -> DataFrame:
    """Add a 1-based row number within groups that may be too large for a window. Keys must be non-null."""
    numbered = number_rows(df, [*keys, *order_by], column)
    offsets = numbered.groupBy(*keys).agg(F.min(column).alias("_start"))
    return (
        lookup_join(numbered, offsets, keys)
        .withColumn(column, F.col(column) - F.col("_start") + 1)
        .drop("_start")
    )


def top_n_rows(df: DataFrame, order_by: Order, n: int, column: str) -> DataFrame:
    """Return the first `n` rows in the given order, ranked from 1."""
    if n > TOP_K_LIMIT:
        return number_rows(df, order_by, column).filter(F.col(column) <= n)
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return preview(df, order_by, n).select(rank.alias(column), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, column: str
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. Each task keeps only its local top `k` before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(column, rank).filter(F.col(column) <= k)


def preview(df: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the first `n` rows in the given order."""
    return df.orderBy(*order_by).limit(max(n, 0))

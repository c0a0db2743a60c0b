"""Split documents into contiguous, size-balanced shards using a global prefix sum of document sizes.

Rows are range-partitioned and sorted, and each partition computes a local prefix sum. Adding the totals of all
preceding partitions gives each row's byte offset in the corpus, which is then split at evenly spaced boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollmood.sources.filesystem import Folder
from pollmood.sources.scratch import ScratchTable, materialize

# Number of low bits that monotonically_increasing_id() uses for the row's position within its partition.
_POSITION_BITS = 33


def _exclusive_prefix_sum(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
    total = 0
    for batch in sizes:
        sums = np.cumsum(np.append(total, batch.to_numpy()))
        total = sums[-1]
        yield pa.array(sums[:-1])


def _with_rank_and_offset(df: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Sort the rows and add a zero-based `rank` and a byte offset `start`, computed from the `size` column."""
    # Break ties by input partition so that a skewed sort key can span multiple range partitions.
    with ScratchTable(df.withColumn("tie", F.spark_partition_id())) as staged_df:
        sorted_df = staged_df.orderBy(*sort_cols, "tie").withColumn(
            "place", F.monotonically_increasing_id()
        )
        indexed_df = materialize(
            sorted_df.withColumn(
                "start", F.arrow_udf(_exclusive_prefix_sum, "long")("size")
            )
        )
    indexed_df = indexed_df.withColumn(
        "partition", F.shiftright("place", _POSITION_BITS)
    )

    totals = indexed_df.groupBy("partition").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    offsets = {
        name: F.sum(name).over(Window.orderBy("partition")) - F.col(name)
        for name in ("bytes", "rows")
    }
    # Safe to broadcast: one row per range partition.
    joined_df = indexed_df.join(
        F.broadcast(materialize(totals.withColumns(offsets))), "partition"
    )
    rank = F.col("rows") + F.col("place") % (1 << _POSITION_BITS)
    return joined_df.select(
        *df.columns,
        rank.alias("rank"),
        (F.col("bytes") + F.col("start")).alias("start")
    )


def _with_shard_id(df: DataFrame, num_shards: int) -> DataFrame:
    """Assign `shard` by the midpoint of each row's byte range, or by its group's midpoint if the group is small."""
    total_size, max_size = df.agg(F.sum("size"), F.max("size")).fillna(0).first()
    start = F.col("start")
    end = F.col("start") + F.col("size")

    def get_shard(lower: Column, upper: Column) -> Column:
        shard = F.call_function(
            "div",
            (lower + upper).cast("decimal(20)") * num_shards,
            F.lit(2 * max(total_size, 1)),
        )
        return F.least(shard, F.lit(num_shards - 1)).cast("int")

    # Rows this close to a boundary cover any small group that crosses it, and enough of a large group to detect it.
    padded_start = start - max_size
    padded_end = end + max_size
    boundary_rows = df.filter(
        get_shard(padded_start, padded_start) != get_shard(padded_end, padded_end)
    )
    group_ranges = boundary_rows.groupBy("group").agg(
        F.min(start).alias("start"), F.sum("size").alias("size")
    )
    split_groups = group_ranges.filter(
        (F.col("size") <= max_size) & (get_shard(start, start) != get_shard(end, end))
    )
    # Safe to broadcast: at most one group per shard boundary.
    overrides = F.broadcast(
        materialize(split_groups.select("group", get_shard(start, end).alias("shard")))
    )
    return df.join(overrides, "group", "left").withColumn(
        "shard", F.coalesce("shard", get_shard(start, end))
    )


def assign_shards(
    docs: DataFrame,
    shards: int,
    overhead: int = 16,
    carry: list[Column | str] | None = None,
    by: Column | None = None,
) -> DataFrame:
    """Return the `carry` columns (default: all) with `size`, a zero-based `shard` and a consecutive `slot` within it.

    A document's size is the UTF-8 byte length of its text (0 if null) plus `overhead`. Shards are contiguous when
    sorted by `by` and then by id. `by` defaults to the text's digest, which interleaves sources and keeps identical
    texts adjacent. Rows with the same `by` value are split across shards only if their total size exceeds that of the
    largest document.

    Each shard's size differs from the mean by at most the size of the largest document, so a shard may be empty if
    documents are few or very large. Duplicate rows and rows with null ids are assigned slots like any other row.
    """
    if shards < 1 or overhead < 0:
        raise ValueError("shards must be positive, and overhead must not be negative")
    text = F.coalesce("text", F.lit(""))
    df = docs.select(
        F.struct(*(carry or ["*"])).alias("carried"),
        "doc_id",
        (F.unhex(F.md5(text)) if by is None else F.struct(by.alias("value"))).alias(
            "group"
        ),
        (F.octet_length(text).cast("long") + overhead).alias("size"),
    )
    sharded_df = _with_shard_id(_with_rank_and_offset(df, ["group", "doc_id"]), shards)
    # Safe to broadcast: one row per shard.
    min_ranks = F.broadcast(
        sharded_df.groupBy("shard").agg(F.min("rank").alias("first"))
    )
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in ("size", "shard", "slot")
    ]
    cols = (F.col("carried")[name].alias(name) for name in names)
    return sharded_df.join(min_ranks, "shard").select(
        *cols, "size", "shard", (F.col("rank") - F.col("first")).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new folder as Parquet, partitioned by `shard`."""
    location = Folder(sharded_df.sparkSession, path).location
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )

"""Join utilities that handle skewed keys."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollmood.execution import cached, estimated_bytes, fits_broadcast

ROWS_PER_SALT_BUCKET = 100_000
_MAX_SALT_BUCKETS = 4096
_SAMPLES_PER_SALT_BUCKET = 100
_MIN_SIZE_RATIO = 4

# Any key outside the top 1,000 accounts for under 0.1% of the rows and does not need salting.
_MAX_HOT_KEYS = 1000


class HotKeys:
    """Detect join keys with too many `facts` rows for one task and salt them across buckets.

    Hot keys are detected eagerly from a sample of the key columns. An inaccurate estimate affects only partition
    balance, never the join result.
    """

    def __init__(
        self,
        facts: DataFrame,
        on: Sequence[str],
        rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    ):
        # Cast first: equal keys only hash to the same value if they have the same type.
        self._hash = F.xxhash64(
            *(F.col(name).try_cast(facts.schema[name].dataType) for name in on)
        )
        fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_slice)
        counts = (
            facts.select(self._hash.alias("key"))
            .sample(fraction, seed=0)
            .groupBy("key")
            .count()
        )
        hot_keys = (
            counts.filter(F.col("count") > rows_per_slice * fraction)
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        self._slices = {
            key: min(math.ceil(n / fraction / rows_per_slice), _MAX_SALT_BUCKETS)
            for key, n in hot_keys
        }
        self.join_columns = [*on, "_salt"] if hot_keys else list(on)

    def sliced(self, facts: DataFrame) -> DataFrame:
        """Assign each row to one salt bucket. The salt comes from the partition id, so it is stable on task retry."""
        return self._salted(facts, lambda n_buckets: F.spark_partition_id() % n_buckets)

    def copied(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return self._salted(
            lookup, lambda n_buckets: F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if not self._slices:
            return df
        bucket_counts = pa.table(
            {"_key": [*self._slices], "_slices": [*self._slices.values()]}
        )
        hot_keys = F.broadcast(df.sparkSession.createDataFrame(bucket_counts))
        joined = df.withColumn("_key", self._hash).join(hot_keys, "_key", "left")
        return joined.withColumn(
            "_salt", salt_fn(F.coalesce("_slices", F.lit(1)))
        ).drop("_key", "_slices")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a skew-aware inner, left, semi or anti join against a lookup table with few rows per key.

    A `lookup` that is known to be small is broadcast. Otherwise the `HotKeys` are salted, because AQE cannot handle
    skew when the lookup side ends in an aggregate, as most of ours do. If `facts` is the small side, the lookup is
    prefiltered so that only matching rows are shuffled.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    if facts.isStreaming:
        return facts.join(lookup, list(on), how)
    fact_keys = facts.select(*on).distinct()
    if fits_broadcast(fact_keys) and estimated_bytes(
        facts
    ) * _MIN_SIZE_RATIO < estimated_bytes(lookup):
        lookup = lookup.join(F.broadcast(fact_keys), list(on), "left_semi")
    hot_keys = HotKeys(facts, on, rows_per_slice)
    return (
        hot_keys.sliced(facts)
        .join(hot_keys.copied(lookup), hot_keys.join_columns, how)
        .drop("_salt")
    )


@contextmanager
def repeated_lookups(
    facts: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that left-joins lookups to `facts`, which is salted, shuffled and sorted only once."""
    hot_keys = HotKeys(facts, on)
    join_keys = hot_keys.join_columns
    with cached(
        hot_keys.sliced(facts).repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as partitioned_facts:
        yield lambda lookup: partitioned_facts.join(
            hot_keys.copied(lookup), join_keys, "left"
        ).drop("_salt")


def as_of_join(
    facts: DataFrame, as_of_date: Column, lookup: DataFrame, date_column: str
) -> DataFrame:
    """Join each row to the latest `lookup` row on or before `as_of_date`, however old. Unmatched rows get nulls.

    `lookup` must have one row per date, so its size is bounded by the date range. It is forward-filled and
    broadcast, and `facts` is never shuffled.
    """
    date = F.col(date_column)
    valid_until = F.coalesce(
        F.date_sub(F.lead(date).over(Window.orderBy(date)), 1), date
    )
    daily_lookup = lookup.withColumn("_days", F.sequence(date, valid_until)).select(
        *lookup.columns, F.explode("_days").alias("_day")
    )
    last_date = lookup.agg(F.max(date)).scalar()
    keyed_facts = facts.withColumn(
        "_day", F.when(as_of_date.isNotNull(), F.least(as_of_date, last_date))
    )
    return keyed_facts.join(F.broadcast(daily_lookup), "_day", "left").drop("_day")

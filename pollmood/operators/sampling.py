"""Exact-size stratified sampling that is deterministic across runs and independent of partitioning."""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollmood.functions.statistics import integer_divide
from pollmood.operators.joins import lookup_join
from pollmood.sources.scratch import materialize

DEFAULT_SEED = 10

_BUCKET_BITS = 12


def _ceil_fraction(count: Column, share: float) -> Column:
    """Compute `ceil(count * share)` in integer arithmetic, since floating-point error can make it one too high."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie from 0 to 1, not {share}")
    fraction = Fraction(share).limit_denominator(1_000_000)
    return integer_divide(
        count * fraction.numerator + (fraction.denominator - 1),
        F.lit(fraction.denominator),
    )


def _find_cutoff_buckets(
    hashes: DataFrame, with_quota: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find the hash bucket where each stratum reaches its quota, and the number of rows to take from that bucket."""
    rows_before = F.sum("count").over(
        Window.partitionBy("_stratum").orderBy("band")
    ) - F.col("count")
    strata = (
        hashes.groupBy("_stratum", "band")
        .count()
        .withColumn("before", rows_before)
        .groupBy("_stratum")
        .agg(
            F.sum("count").alias("stratum_rows"),
            F.collect_list(F.struct("band", "before")).alias("bands"),
        )
    )
    cutoff_bucket = F.array_max(
        F.filter("bands", lambda bucket: bucket["before"] <= F.col("quota"))
    )
    remaining_quota = (F.col("quota") - cutoff_bucket["before"]).alias("places_left")
    return with_quota(strata).select(
        "_stratum",
        cutoff_bucket["band"].alias("band"),
        "stratum_rows",
        "quota",
        remaining_quota,
    )


def _mark_sampled_rows(
    df: DataFrame,
    stratum: str,
    keys: Sequence[str],
    seed: int,
    with_quota: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add `stratum_rows`, `quota` and `drawn`, which flags the `quota` rows with the lowest key hashes per stratum.

    Hashes are counted in 4,096 range buckets, so only one bucket per stratum has to be sorted to find the cutoff.
    `with_quota` adds `quota` to a DataFrame with one row per stratum.
    """
    # Wrap the stratum in a struct to make the join key null-safe.
    hashed = df.withColumns(
        {"_stratum": F.struct(stratum), "_ticket": F.xxhash64(F.lit(seed), *keys)}
    )
    hashes = hashed.select(
        "_stratum", "_ticket", F.shiftright("_ticket", 64 - _BUCKET_BITS).alias("band")
    )
    min_excluded_hash = F.min(
        F.when(F.col("rank") > F.col("places_left"), F.col("_ticket"))
    )
    cutoffs = materialize(
        lookup_join(
            hashes,
            materialize(_find_cutoff_buckets(hashes, with_quota)),
            ["_stratum", "band"],
            "inner",
        )
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("_stratum").orderBy("_ticket")),
        )
        .groupBy("_stratum", "stratum_rows", "quota")
        .agg(min_excluded_hash.alias("_cut"))
    )
    is_sampled = F.col("_cut").isNull() | (F.col("_ticket") < F.col("_cut"))
    with_cutoff = lookup_join(hashed, cutoffs, ["_stratum"], "inner")
    return with_cutoff.select(
        *df.columns, "stratum_rows", "quota", is_sampled.alias("drawn")
    )


def stratified_sample(
    df: DataFrame,
    stratum: str,
    keys: Sequence[str],
    share: float,
    at_least: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `share` of each stratum without replacement, rounded up, with a minimum of `at_least` rows if available.

    `keys` must uniquely identify a row. The added `stratum_rows` column is the stratum size before sampling.
    """
    stratum_size = F.col("stratum_rows")
    quota = F.least(
        stratum_size, F.greatest(_ceil_fraction(stratum_size, share), F.lit(at_least))
    )
    marked = _mark_sampled_rows(
        df, stratum, keys, seed, lambda strata: strata.withColumn("quota", quota)
    )
    return marked.filter("drawn").drop("quota", "drawn")


def stratified_split(
    df: DataFrame,
    stratum: str,
    keys: Sequence[str],
    test_size: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split` ('test' or 'train') and `<stratum>_test_rows`, the number of test rows in the row's stratum.

    The test set is the `test_size` fraction of all rows, rounded up. It is allocated across strata by the largest
    remainder method, with ties broken by ascending stratum name. `keys` must uniquely identify a row.
    """

    def allocate_by_largest_remainder(strata: DataFrame) -> DataFrame:
        global_window = Window.partitionBy()
        total = F.col("total")
        test_count = F.col("places")
        quota_numerator = test_count.cast("decimal(19,0)") * F.col("stratum_rows")
        remainder_rank = F.row_number().over(
            Window.orderBy((quota_numerator % total).desc(), "_stratum")
        )
        unallocated_count = test_count - F.sum("quota").over(global_window)
        return (
            strata.withColumn("total", F.sum("stratum_rows").over(global_window))
            .withColumn("places", _ceil_fraction(total, test_size))
            .withColumn("quota", integer_divide(quota_numerator, total))
            .withColumn(
                "quota",
                F.col("quota") + (remainder_rank <= unallocated_count).cast("long"),
            )
        )

    return _mark_sampled_rows(
        df, stratum, keys, seed, allocate_by_largest_remainder
    ).select(
        *df.columns,
        F.col("quota").alias(f"{stratum}_test_rows"),
        F.when(F.col("drawn"), "test").otherwise("train").alias("split"),
    )

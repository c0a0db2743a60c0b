"""Sessionize each post's comments into bursts separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollmood.functions.dates import HOUR_SECONDS
from pollmood.operators.frames import drop_null_rows
from pollmood.operators.joins import lookup_join

MAX_GAP_SECONDS = 6 * HOUR_SECONDS


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.withColumn("_group", group_key)
        .groupBy("post_id", "_group")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_comments").alias("n_comments"),
            F.sum("sentiment_sum").alias("sentiment_sum"),
        )
        .drop("_group")
    )


def aggregate_activity_slots(
    scored_comments: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each post's comments into time slots of `max_gap_seconds`, which cannot span two bursts.

    This leaves only a few rows per post and day to sort, regardless of comment volume.
    """
    events = drop_null_rows(scored_comments, ["post_id", "created_utc"]).select(
        "post_id",
        F.col("created_utc").alias("first_at"),
        F.col("created_utc").alias("last_at"),
        F.lit(1).alias("n_comments"),
        F.col("sentiment").alias("sentiment_sum"),
    )
    return _merge_intervals(
        events, F.floor(F.unix_seconds("first_at") / max_gap_seconds)
    )


def merge_into_bursts(
    intervals: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge slots or existing bursts that overlap or are at most `max_gap_seconds` apart."""
    post_window = Window.partitionBy("post_id").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        post_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = (
        F.unix_micros("first_at") - F.unix_micros(previous_end)
        > max_gap_seconds * 1_000_000
    )
    return _merge_intervals(
        intervals.withColumn("_break", is_new_burst),
        F.count_if("_break").over(post_window),
    )


def extend_bursts(
    bursts: DataFrame, slots: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge new slots into existing bursts, recomputing only affected posts. A late slot can bridge two bursts."""
    post_ids = slots.select("post_id").distinct()
    affected, unaffected = (
        lookup_join(bursts, post_ids, ["post_id"], how)
        for how in ("left_semi", "left_anti")
    )
    return unaffected.unionByName(
        merge_into_bursts(affected.unionByName(slots), max_gap_seconds)
    )

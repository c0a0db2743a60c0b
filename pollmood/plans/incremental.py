"""Jobs that incrementally update tables with batches from new collection runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood.execution import run_concurrently, estimated_bytes
from pollmood.operators.frames import fill_nulls, union_tables
from pollmood.operators.joins import lookup_join
from pollmood.operators.latest import (
    EntitySpec,
    get_latest_records,
    merge_latest_records,
)
from pollmood.operators.scoring import Scorer
from pollmood.operators.weekly import with_week
from pollmood.sources.versioned import VersionedTable


def _exclude_existing_rows(table: VersionedTable, df: DataFrame) -> DataFrame:
    if not table.exists() or df.isEmpty():
        return df
    row_struct = F.struct(*df.columns).alias("row")
    existing_rows = table.read().select(row_struct).distinct()
    return lookup_join(
        df.select(row_struct), existing_rows, ["row"], "left_anti"
    ).select("row.*")


def read_current(table: VersionedTable, entity: EntitySpec) -> DataFrame:
    """Return the latest record per post or comment from a table maintained by `upsert`, including pending batches."""
    base, pending = table.replaced_and_added()
    return base if pending is None else merge_latest_records(base, pending, entity)


def upsert(
    table: VersionedTable,
    batch: DataFrame,
    entity: EntitySpec,
    quarantine: VersionedTable | None = None,
    merge_at: float = 0.25,
) -> None:
    """Upsert a batch of posts or comments. Rows with a null ID go to `quarantine`, if provided.

    The batch is deduplicated and appended without scanning existing rows. If pending batches have already reached
    the fraction `merge_at` of the base table's size, the base, pending and incoming rows are compacted into a new
    version instead; 0 compacts on every batch. An older row never overwrites a newer one, and replaying a batch
    changes neither the result of `read_current` nor the quarantine.
    """

    def write_batch() -> None:
        if not table.exists():
            table.replace(get_latest_records(batch, entity))
            return
        base, pending = table.replaced_and_added()
        pending = pending or base.limit(0)
        if estimated_bytes(pending) >= merge_at * estimated_bytes(base):
            table.replace(merge_latest_records(base, pending, entity, batch))
        else:
            table.append(get_latest_records(batch, entity))

    def quarantine_null_keys() -> None:
        if quarantine is not None:
            quarantine.append(
                _exclude_existing_rows(
                    quarantine, batch.filter(F.col(entity.key).isNull())
                )
            )

    run_concurrently(batch.sparkSession, write_batch, quarantine_null_keys)


def refresh_weekly_sentiment(
    table: VersionedTable, batch: DataFrame, batch_id: int, scorer: Scorer
) -> DataFrame:
    """Merge new comments into the weekly sentiment table and return a before/after comparison per week.

    The table stores each week's count and sum, so only the new batch is read and scored, even for late-arriving rows.
    Batch IDs must increase, and replaying a recent batch is idempotent.
    """
    scored = scorer(with_week(batch), "body")
    increments = scored.select(
        "week",
        F.lit(1).cast("long").alias("n_comments"),
        F.col("sentiment").alias("sentiment_sum"),
    )
    before = (
        table.read(before=batch_id)
        if table.exists(before=batch_id)
        else increments.limit(0)
    )
    totals = (
        union_tables(before, increments)
        .groupBy("week")
        .agg(*(F.sum(name).alias(name) for name in increments.columns[1:]))
    )
    avg_sentiment = (F.col("sentiment_sum") / F.col("n_comments")).alias(
        "avg_sentiment"
    )
    table.replace(totals.select("*", avg_sentiment), version=batch_id)
    return _compare_weeks(
        *(
            df.select("week", "n_comments", avg_sentiment)
            for df in (before, table.read(batch_id + 1))
        )
    )


def _compare_weeks(before: DataFrame, after: DataFrame) -> DataFrame:
    joined = before.toDF("week", "n_before", "sentiment_before").join(
        after.toDF("week", "n_after", "sentiment_after"), "week", "right"
    )
    n_before = F.col("n_before")
    status = (
        F.when(n_before == 0, "new")
        .when(n_before == F.col("n_after"), "unchanged")
        .otherwise("revised")
    )
    return fill_nulls(joined, ["n_before"]).withColumn("status", status)

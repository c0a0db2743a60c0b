"""Operators on the daily approval series, which has one row per poll for each day of its field period.

Each operator first aggregates the series to one row per day or week. Window functions run on the aggregated rows, so
window size is bounded by the date range rather than the number of polls.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollmood.functions.dates import monday_week, utc_date
from pollmood.functions.statistics import clip, error_metrics
from pollmood.operators.frames import drop_null_rows, union_tables
from pollmood.operators.joins import as_of_join

# Summaries are also computed for the period strictly after this date.
SUMMARY_CUTOFF = date(2009, 1, 1)

_MEASURES = {"approval": "approving", "disapproval": "disapproving"}
_BREAKDOWNS = {
    "overall": (),
    "party": ("party",),
    "year": ("year",),
    "party_year": ("party", "year"),
}


def filter_after(daily: DataFrame, cutoff: date | None) -> DataFrame:
    """Return the rows dated strictly after `cutoff`, or all rows if it is None."""
    return daily.filter(F.col("poll_date") > F.lit(cutoff)) if cutoff else daily


def _mean_aggregates() -> list[Column]:
    return [F.avg(column).alias(f"avg_{name}") for name, column in _MEASURES.items()]


def _min_max_aggregates() -> list[Column]:
    return [
        agg_func(column).alias(f"{prefix}_{name}")
        for name, column in _MEASURES.items()
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]


def approval_summary(daily: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return a single row with the mean, minimum and maximum approval and disapproval."""
    return filter_after(daily, cutoff).agg(*_mean_aggregates(), *_min_max_aggregates())


def approval_by(
    daily: DataFrame, keys: Sequence[str], cutoff: date | None = None
) -> DataFrame:
    """Compute mean approval and disapproval, grouped and sorted by `keys` (`party`, `year` or both)."""
    with_year = filter_after(daily, cutoff).withColumn("year", F.year("poll_date"))
    return with_year.groupBy(*keys).agg(*_mean_aggregates()).orderBy(*keys)


def approval_summary_stats(
    daily: DataFrame, cutoff: date = SUMMARY_CUTOFF
) -> DataFrame:
    """Compute all eight summaries in one scan: each `breakdown` for each `period` ('all' and 'after_cutoff')."""
    partial_aggs = daily.groupBy(
        (F.col("poll_date") > F.lit(cutoff)).alias("recent"),
        "party",
        F.year("poll_date").alias("year"),
    ).agg(
        *(F.sum(column).alias(f"sum_{name}") for name, column in _MEASURES.items()),
        *(F.count(column).alias(f"n_{name}") for name, column in _MEASURES.items()),
        *_min_max_aggregates(),
        F.lit(list(_BREAKDOWNS)).alias("breakdowns"),
    )
    # Add a placeholder so that both overall rows exist even when their period has no data.
    placeholder = daily.sparkSession.sql(
        "SELECT true AS recent, array('overall') AS breakdowns"
    )
    periods = F.when(F.col("recent"), F.lit(["all", "after_cutoff"])).otherwise(
        F.lit(["all"])
    )
    breakdown = F.col("breakdown")
    keys = [
        F.when(
            breakdown.isin(
                [name for name, columns in _BREAKDOWNS.items() if key in columns]
            ),
            F.col(key),
        ).alias(key)
        for key in ("party", "year")
    ]
    return (
        union_tables(partial_aggs, placeholder)
        .withColumn("period", F.explode(periods))
        .withColumn("breakdown", F.explode("breakdowns"))
        .groupBy("period", "breakdown", *keys)
        .agg(
            *(
                F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(
                    f"avg_{name}"
                )
                for name in _MEASURES
            ),
            *(
                F.when(breakdown == "overall", agg_func(f"{prefix}_{name}")).alias(
                    f"{prefix}_{name}"
                )
                for name in _MEASURES
                for prefix, agg_func in (("min", F.min), ("max", F.max))
            ),
        )
    )


def weekly_approval(daily: DataFrame) -> DataFrame:
    """Compute mean approval per Monday-start week and party, weighting each poll by the days it covers."""
    return daily.groupBy(monday_week(F.col("poll_date")).alias("week"), "party").agg(
        F.count("*").alias("n_poll_days"), F.avg("approving").alias("approving")
    )


def daily_readings(daily: DataFrame) -> DataFrame:
    """Compute mean approval per date across all polls and parties, omitting dates without a value."""
    by_date = drop_null_rows(daily, ["poll_date", "approving"]).groupBy("poll_date")
    return by_date.agg(F.avg("approving").alias("approving"))


def approval_as_of(df: DataFrame, daily: DataFrame) -> DataFrame:
    """Add `poll_date`, `approving` and `age_days` from the latest reading on or before the date of `created_utc`."""
    created_date = utc_date(F.col("created_utc"))
    with_reading = as_of_join(df, created_date, daily_readings(daily), "poll_date")
    return with_reading.withColumn("age_days", F.datediff(created_date, "poll_date"))


def coverage_runs(daily: DataFrame) -> DataFrame:
    """Split the polled date range into runs of days with no poll ('gap'), one ('single') or several ('overlap')."""
    day = F.col("poll_date")
    by_day = Window.orderBy("poll_date")
    same_run = (F.lag(day).over(by_day) == F.date_sub(day, 1)) & (
        F.lag("coverage").over(by_day) == F.col("coverage")
    )
    polled_runs = (
        daily.groupBy(day)
        .count()
        .withColumn(
            "coverage", F.when(F.col("count") == 1, "single").otherwise("overlap")
        )
        .withColumn("starts_run", F.when(same_run, 0).otherwise(1))
        .withColumn("run", F.sum("starts_run").over(by_day))
        .groupBy("run", "coverage")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.sum("count").alias("n_poll_days"),
        )
        .withColumn("next_start", F.lead("first_day").over(Window.orderBy("run")))
    )
    run = F.struct("first_day", "last_day", "coverage", "n_poll_days")
    gap_after = F.struct(
        F.date_add("last_day", 1).alias("first_day"),
        F.date_sub("next_start", 1).alias("last_day"),
        F.lit("gap").alias("coverage"),
        F.lit(0).alias("n_poll_days"),
    )
    return (
        polled_runs.select(F.inline(F.array(run, gap_after)))
        .withColumn("n_days", F.datediff("last_day", "first_day") + 1)
        .filter(F.col("n_days") > 0)
        .select("first_day", "last_day", "coverage", "n_days", "n_poll_days")
    )


def smoothed_approval(daily: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Exponentially smooth approval over the polled date range, forward-filling days without a reading.

    Smoothing is linear, so each month is smoothed independently from zero. The level carried over from earlier months
    is then added, decayed by the month's number of readings so far. The history is never truncated.
    """
    if not 0 < alpha <= 1:
        raise ValueError(
            f"The weight of a new reading must be above 0 and at most 1, not {alpha}"
        )
    day = F.col("poll_date")
    by_day = Window.orderBy("poll_date")

    def decay(level: Column, n_readings: Column) -> Column:
        return level * F.pow(F.lit(1 - alpha), n_readings)

    def smooth(values: Column, initial_level: Column) -> Column:
        return F.aggregate(
            values, initial_level, lambda acc, x: acc + alpha * (x - acc)
        )

    months = (
        daily_readings(daily)
        .groupBy(F.trunc(day, "month").alias("month"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(day, F.col("approving").alias("observed")))
            ).alias("readings")
        )
        .withColumn("values", F.col("readings.observed"))
    )
    by_month = Window.orderBy("month")
    contribution = F.struct(
        F.size("values").alias("n"), smooth(F.col("values"), F.lit(0.0)).alias("added")
    )
    start_level = F.aggregate(
        "earlier",
        F.col("first"),
        lambda level, month: decay(level, month["n"]) + month["added"],
    )
    trend = smooth(F.slice("values", 1, F.col("position") + 1), F.col("level"))
    fill_end_date = F.coalesce(F.date_sub(F.lead(day).over(by_day), 1), day)
    return (
        months.withColumn("first", F.first(F.col("values")[0]).over(by_month))
        .withColumn(
            "earlier",
            F.collect_list(contribution).over(
                by_month.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("level", start_level)
        .select(
            "values", "level", F.posexplode("readings").alias("position", "reading")
        )
        .select("reading.*", trend.alias("smoothed"))
        .withColumn(
            "smoothed",
            clip(
                F.col("smoothed"),
                F.min("observed").over(by_day),
                F.max("observed").over(by_day),
            ),
        )
        .withColumn("days", F.sequence(day, fill_end_date))
        .select("observed", "smoothed", F.posexplode("days").alias("age", "poll_date"))
        .select(
            "poll_date",
            F.when(F.col("age") == 0, F.col("observed")).alias("observed"),
            "smoothed",
        )
    )


def naive_forecast(daily: DataFrame) -> DataFrame:
    """Return `weekly_approval` with each party's previous-week approval as `prediction`, where both values exist."""
    previous_week = (
        Window.partitionBy("party").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    forecasts = weekly_approval(daily).withColumn(
        "prediction", F.max("approving").over(previous_week)
    )
    return drop_null_rows(forecasts, ["approving", "prediction"])


def naive_forecast_metrics(daily: DataFrame) -> DataFrame:
    """Compute yearly error metrics for `naive_forecast`, the baseline a model must beat."""
    by_year = naive_forecast(daily).groupBy(F.year("week").alias("year"))
    return by_year.agg(
        F.count("*").alias("n"), *error_metrics(F.col("approving"), F.col("prediction"))
    )

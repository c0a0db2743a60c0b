"""Queries over poll pages, polls and the daily approval series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood import schemas
from pollmood.execution import spread
from pollmood.functions import dates
from pollmood.operators import approval, frames, ordering, polls, profiles
from pollmood.operators.approval import SUMMARY_CUTOFF
from pollmood.plans import polls as poll_jobs
from pollmood.queries.inputs import Inputs
from pollmood.sources.scratch import create_scratch_folder
from pollmood.sources.tables import load_table


def extract_html_table(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the cells and headers of the first HTML table on each stored page."""
    pages = spread(load_table(spark, folder, "poll_pages"))
    return poll_jobs.extract_page_tables(pages, create_scratch_folder(spark, "report"))


def build_daily_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily approval series from the stored pages and export it as CSV."""
    pages = spread(load_table(spark, folder, "poll_pages"))
    terms = load_table(spark, folder, "poll_terms")
    return poll_jobs.build_daily_approval(
        pages, terms, create_scratch_folder(spark, "approval")
    )


def repair_values(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the known start date typo in the raw polls."""
    return frames.replace_values(
        load_table(spark, folder, "poll_rows"), "start_date", polls.START_DATE_FIXES
    )


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw polls with a null start date or approval rating."""
    return frames.drop_null_rows(
        load_table(spark, folder, "poll_rows"), ["start_date", "approving"]
    )


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each poll's raw and parsed start date, without correcting typos."""
    raw_start_date = F.col("start_date")
    return load_table(spark, folder, "poll_rows").select(
        "poll_id",
        raw_start_date.alias("written"),
        dates.parse_mixed_dates(raw_start_date).alias("start_date"),
    )


def clean_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Return every poll with its party, parsed dates and validation status."""
    cleaned = polls.clean_polls(
        load_table(spark, folder, "poll_rows"), load_table(spark, folder, "poll_terms")
    )
    return cleaned.select(
        "poll_id",
        "party",
        "start_date",
        "end_date",
        "n_days",
        *schemas.PERCENTAGE_COLUMNS,
        "status"
    )


def expand_poll_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid poll into one row per day of its field period."""
    return polls.expand_intervals(clean_polls(spark, folder)).select(
        "poll_id", *schemas.APPROVAL_DAY.names
    )


def expand_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the polls that were active on each day."""
    poll_days = polls.expand_intervals(
        polls.parse_poll_dates(load_table(spark, folder, "poll_rows"))
    )
    return poll_days.groupBy("poll_date").agg(F.count("*").alias("n_polls"))


def filter_after(spark: SparkSession, folder: str) -> DataFrame:
    """Return the poll days after the summary cutoff date."""
    return approval.filter_after(Inputs(spark, folder).daily, SUMMARY_CUTOFF)


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the daily approval series by party and date."""
    return ordering.sort_rows(Inputs(spark, folder).daily, ["party", "poll_date"])


def approval_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize approval overall, by party, by year and by both, each with and without the cutoff."""
    return approval.approval_summary_stats(Inputs(spark, folder).daily)


def approval_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean, minimum and maximum approval and disapproval over the full series."""
    return approval.approval_summary(Inputs(spark, folder).daily)


def approval_by_party(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean approval and disapproval by party."""
    return approval.approval_by(Inputs(spark, folder).daily, ["party"])


def approval_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean approval and disapproval by year."""
    return approval.approval_by(Inputs(spark, folder).daily, ["year"])


def approval_by_party_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean approval and disapproval by party and year."""
    return approval.approval_by(Inputs(spark, folder).daily, ["party", "year"])


def weekly_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean approval by week and party, used as the model's label."""
    return approval.weekly_approval(Inputs(spark, folder).daily)


def poll_coverage_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive days by poll coverage to find gaps and overlaps."""
    return approval.coverage_runs(Inputs(spark, folder).daily)


def smoothed_daily_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Apply exponential smoothing to daily approval and forward-fill missing days."""
    return approval.smoothed_approval(Inputs(spark, folder).daily)


def baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly error metrics for the naive (no-change) forecast."""
    return approval.naive_forecast_metrics(Inputs(spark, folder).daily)


def approval_as_of_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Join each collected post to the latest approval rating as of its creation time."""
    inputs = Inputs(spark, folder)
    return approval.approval_as_of(
        inputs.posts.select("post_id", "created_utc", "collected_at"), inputs.daily
    )


def sentiment_before_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate comment sentiment over each valid poll's field period and the preceding week."""
    inputs = Inputs(spark, folder)
    valid_polls = polls.filter_valid_polls(
        polls.parse_poll_dates(inputs.table("poll_rows"))
    )
    periods = valid_polls.select("poll_id", "start_date", "end_date", "approving")
    return profiles.sentiment_before_polls(periods, inputs.scored_comments)

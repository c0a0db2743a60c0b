"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Lookback periods for the search time filter, shortest first.
PERIODS = ("hour", "day", "week", "month", "year", "all")

# Date formats used on poll pages. Two-digit years are ambiguous, so callers must opt in to them.
POLL_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd", "MMM d, yyyy")

# The regex for each date format token.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMMM": "[A-Za-z]+",
    "MMM": "[A-Za-z]{3}",
    **dict.fromkeys(("yy", "MM", "dd", "HH", "mm", "ss"), r"\d{2}"),
    **dict.fromkeys(("M", "d"), r"\d{1,2}"),
}


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return seconds.try_cast("timestamp")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def monday_week(day: Column, shift_weeks: int = 0) -> Column:
    """Return the Monday on or before `day`, offset by `shift_weeks` weeks."""
    monday = F.trunc(day, "week")
    return F.date_add(monday, 7 * shift_weeks) if shift_weeks else monday


def day_of_week(timestamp: Column) -> Column:
    """Return the abbreviated weekday name of a timestamp, 'Mon' to 'Sun'."""
    return F.dayname(utc_date(timestamp))


def _matches_format(text: Column, date_format: str) -> Column:
    """Pre-validate `text` by regex: Spark's parser accepts signs and extra digits, and is slow to reject bad input."""
    pattern = "".join(
        _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token))
        for token, _ in re.findall(r"((.)\2*)", date_format)
    )
    return text.rlike(rf"\A{pattern}\z")


def parse_date(text: Column, date_format: str = "yyyy-MM-dd") -> Column:
    """Parse `text` as a date, returning null unless it matches the format exactly."""
    return F.when(_matches_format(text, date_format), F.try_to_date(text, date_format))


def parse_mixed_dates(
    text: Column, formats: Sequence[str] = POLL_DATE_FORMATS
) -> Column:
    """Trim and parse dates whose format varies by row, using the first matching format."""
    return F.coalesce(
        *(parse_date(F.trim(text), date_format) for date_format in formats)
    )


def parse_timestamp(text: Column, time_format: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse `text` as a timestamp, returning null unless it matches the format exactly."""
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit("Z")), F.lit(f"{time_format}X")
    )
    return F.when(_matches_format(text, time_format), utc_timestamp)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def to_event_date(text: Column) -> Column:
    """Parse the date from an ISO date or datetime string."""
    return F.coalesce(
        parse_date(text), utc_date(parse_timestamp(F.translate(text, "T", " ")))
    )


def run_stamp(timestamp: Column) -> Column:
    """Format a timestamp as 'yyyyMMdd_HHmmss' for use in file and folder names."""
    return F.translate(format_timestamp(timestamp), " -:", "_")


def parse_run_stamp(text: Column) -> Column:
    """Parse a `run_stamp` string back into a timestamp."""
    return parse_timestamp(text, "yyyyMMdd_HHmmss")


def in_range(timestamp: Column, start: Column, end: Column) -> Column:
    """Check whether `start <= timestamp <= end`. A null `start` is unbounded; a null timestamp returns false."""
    return (
        timestamp.isNotNull()
        & (start.isNull() | (timestamp >= start))
        & (timestamp <= end)
    )


def period_start(period: Column, end: Column) -> Column:
    """Return the start of the lookback period ending at `end`, or null for 'all'. Uses calendar months and years."""
    end_date = utc_date(end)
    period_seconds = (
        F.when(period == "hour", HOUR_SECONDS)
        .when(period == "day", DAY_SECONDS)
        .when(period == "week", 7 * DAY_SECONDS)
        .when(
            period == "month",
            F.datediff(end_date, F.add_months(end_date, -1)) * DAY_SECONDS,
        )
        .when(
            period == "year",
            F.datediff(end_date, F.add_months(end_date, -12)) * DAY_SECONDS,
        )
    )
    return F.timestamp_micros(
        F.unix_micros(end) - period_seconds.cast("long") * 1_000_000
    )


def in_period(timestamp: Column, period: Column, end: Column) -> Column:
    """Check whether a timestamp falls within the lookback period ending at `end`."""
    return in_range(timestamp, period_start(period, end), end)

"""Parse published polls and their free-text field periods, and expand them to daily or weekly rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood.functions.dates import POLL_DATE_FORMATS, monday_week, parse_mixed_dates
from pollmood.functions.text import parse_decimal
from pollmood.operators.frames import replace_values
from pollmood.operators.html_tables import get_cell_by_header, extract_data_rows
from pollmood.operators.joins import lookup_join

# Known typos among the published start dates, with their corrections.
START_DATE_FIXES = {"12/1/2/021": "12/1/2021"}

# Output column names mapped to the table headers on a poll page.
_DATE_HEADERS = {"start_date": "Start Date", "end_date": "End Date"}
_PERCENTAGE_HEADERS = {
    "approving": "Approving",
    "disapproving": "Disapproving",
    "unsure": "Unsure/NoData",
}


def polls_from_pages(pages: DataFrame) -> DataFrame:
    """Extract one raw poll per data row of each page's first table, matching columns by header."""
    return extract_data_rows(pages).select(
        "page_id",
        "row_no",
        "term",
        *(
            get_cell_by_header(header).alias(name)
            for name, header in _DATE_HEADERS.items()
        ),
        *(
            parse_decimal(get_cell_by_header(header)).alias(name)
            for name, header in _PERCENTAGE_HEADERS.items()
        ),
    )


def parse_poll_dates(
    polls: DataFrame,
    replacements: Mapping[str, str] = START_DATE_FIXES,
    formats: Sequence[str] = POLL_DATE_FORMATS,
) -> DataFrame:
    """Fix known typos, parse `start_date` and `end_date`, and add `n_days` and `status`. No rows are dropped.

    The status is 'no_start', 'bad_date', 'reversed' or 'ok', whichever applies first; only 'ok' polls have `n_days`.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    status = (
        F.when(F.col("_no_start"), "no_start")
        .when(start.isNull() | end.isNull(), "bad_date")
        .when(end < start, "reversed")
        .otherwise("ok")
    )
    parsed_dates = F.struct(
        parse_mixed_dates(start, formats),
        parse_mixed_dates(end, formats),
        start.isNull(),
    )
    return (
        replace_values(polls, "start_date", replacements)
        # The generator blocks predicate pushdown, so dates are parsed once instead of once per status filter.
        .select(
            *polls.drop("start_date", "end_date").columns,
            F.inline(F.array(parsed_dates)).alias(
                "start_date", "end_date", "_no_start"
            ),
        )
        .withColumn("status", status)
        .withColumn(
            "n_days", F.when(F.col("status") == "ok", F.datediff(end, start) + 1)
        )
        .drop("_no_start")
    )


def clean_polls(polls: DataFrame, terms: DataFrame) -> DataFrame:
    """Apply `parse_poll_dates` and add the `party` in office during the poll's term (null if the term is unmatched)."""
    return parse_poll_dates(lookup_join(polls, terms.select("term", "party"), ["term"]))


def filter_valid_polls(cleaned_polls: DataFrame) -> DataFrame:
    """Keep polls with a valid field period."""
    return cleaned_polls.filter(F.col("status") == "ok")


def expand_intervals(
    df: DataFrame,
    start: str = "start_date",
    end: str = "end_date",
    date_column: str = "poll_date",
) -> DataFrame:
    """Explode to one row per day from `start` to `end`, inclusive. Null or reversed intervals produce no rows."""
    return df.filter(F.col(start) <= F.col(end)).withColumn(
        date_column, F.explode(F.sequence(start, end))
    )


def expand_to_weeks(polls: DataFrame) -> DataFrame:
    """Explode each valid poll to one row per Monday `week` it overlaps, with the overlap in `days_in_week`."""
    start = F.col("start_date")
    end = F.col("end_date")
    week = F.col("week")
    week_starts = F.sequence(monday_week(start), end, F.expr("INTERVAL 7 DAYS"))
    overlap_days = (
        F.datediff(F.least(end, F.date_add(week, 6)), F.greatest(start, week)) + 1
    )
    return (
        filter_valid_polls(polls)
        .withColumn("week", F.explode(week_starts))
        .withColumn("days_in_week", overlap_days)
    )

"""Poll jobs that build the daily approval series from stored web pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood import schemas
from pollmood.execution import run_concurrently
from pollmood.operators.html_tables import extract_html_table, rejected_pages
from pollmood.operators.polls import clean_polls, expand_intervals, polls_from_pages
from pollmood.sources.csv_files import APPROVAL_CSV, write_csv
from pollmood.sources.scratch import materialize
from pollmood.sources.tables import write_and_reload


def _write_rejected_pages(pages: DataFrame, folder: str) -> None:
    write_and_reload(rejected_pages(pages), f"{folder}/rejected_pages")


def extract_page_tables(pages: DataFrame, report_folder: str) -> DataFrame:
    """Return the cells of each page's first table. Pages with no usable table go to `rejected_pages` with a reason."""
    _write_rejected_pages(pages, report_folder)
    return extract_html_table(pages.select("page_id", "html"))


def build_daily_approval(pages: DataFrame, terms: DataFrame, folder: str) -> DataFrame:
    """Return one row per valid poll and fieldwork day across all pages.

    Overwrites three outputs in `folder`: the `approval_ratings` CSV export, which the ingest job can load, and the
    `rejected_pages` and `dropped_polls` reports.
    """
    polls = materialize(clean_polls(polls_from_pages(pages), terms))
    daily_approval = expand_intervals(polls).select(schemas.APPROVAL_DAY.names)
    run_concurrently(
        pages.sparkSession,
        lambda: write_csv(
            daily_approval, f"{folder}/{APPROVAL_CSV.folder}", APPROVAL_CSV
        ),
        lambda: write_and_reload(
            polls.filter(F.col("status") != "ok"), f"{folder}/dropped_polls"
        ),
        lambda: _write_rejected_pages(pages, folder),
    )
    return daily_approval

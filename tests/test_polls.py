"""Tests for poll page parsing, poll cleaning and the daily approval series."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pollmood.operators import approval
from pollmood.operators.html_tables import extract_html_table, rejected_pages
from pollmood.operators.polls import clean_polls, expand_intervals
from pollmood.plans.polls import build_daily_approval
from pollmood.sources.csv_files import APPROVAL_CSV
from pollmood.sources.csv_records import get_valid_records
from pollmood.sources.landing import LandingFolder
from tests.support import assert_rows_equal, rows, table, values


def make_pages_df(spark, *pages):
    return table(
        spark,
        "page_id bigint, term string, html string",
        [(n, "a", html) for n, html in enumerate(pages)],
    )


def make_approval_series(spark, *days):
    return table(
        spark,
        "approval_days",
        [{"poll_date": day, "approving": value, "party": "D"} for day, value in days],
    )


def test_extracts_visible_cell_text(spark):
    cells = {
        "\n <b>4</b>0&nbsp;  % ": "40 %",
        "&amp;lt; &lt;b&gt; &copy; &#39;&quot;": "&lt; <b> &copy; '\"",
        '<a title="a > b" href=O\'Neil>link</a>': "link",
        "n < 900 colspan=2 > 5": "n < 900 colspan=2 > 5",
        "<b>x</b>" * 100_000: "x" * 100_000,
        "<track><!-- <td>hidden</td> --> ": None,
    }
    page = (
        "<table><tr><th>H</th></tr>"
        + "".join(f"<tr><td>{cell}</td></tr>" for cell in cells)
        + "</table>"
    )
    assert rows(
        extract_html_table(make_pages_df(spark, page)), "row_no", "cell_text"
    ) == list(enumerate(cells.values(), 1))


def test_aligns_rows_to_headers_without_closing_tags(spark):
    page = "<TABLE><THEAD><TR><TH>A<TH></THEAD><tr><td>1<tr></tr><tr><td>2<th>3<td>4</TABLE>"
    cells = rows(
        extract_html_table(make_pages_df(spark, page)), "row_no", "header", "cell_text"
    )
    assert_rows_equal(
        cells,
        [
            (1, "A", "1"),
            (1, None, None),
            (2, "A", None),
            (2, None, None),
            (3, "A", "2"),
            (3, None, "3"),
        ],
    )


def test_rejected_pages_report_rejection_reason(spark):
    pages = {
        None: "no_html",
        "<table><tr><td>never closed": "no_table",
        "<!-- <table></table> --><tablet></tablet>": "no_table",
        "<table><tr><td><table></table></td></tr></table>": "nested_table",
        "<table><tr><td class='x'ROWSPAN = 2></td></tr></table>": "spanning_cells",
        '<table><tr><td title=" colspan=2" data-colspan=2></td></tr></table><table><td colspan=2></table>': None,
    }
    expected = [
        (page_id, reason) for page_id, reason in enumerate(pages.values()) if reason
    ]
    assert (
        rows(rejected_pages(make_pages_df(spark, *pages)), "page_id", "problem")
        == expected
    )


def test_clean_polls_assigns_first_matching_status(spark):
    periods = {
        ("12/1/2/021", "Dec 3, 2021"): ("ok", 3),
        ("12/1/2021", "12/1/2/021"): ("bad_date", None),
        (" 12/1/2/021", "12/3/2021"): ("bad_date", None),
        (None, "TBD"): ("no_start", None),
        ("", "12/3/2021"): ("bad_date", None),
        ("12/3/2021", "12/1/2021"): ("reversed", None),
    }
    polls = [(n, "A", *period, None, None, None) for n, period in enumerate(periods)]
    cleaned = clean_polls(
        table(spark, "poll_rows", polls), table(spark, "poll_terms", [("a", "D")])
    )
    expected = [(n, *outcome, None) for n, outcome in enumerate(periods.values())]
    assert rows(cleaned, "poll_id", "status", "n_days", "party") == expected


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.dates(date(1999, 1, 1), date(2030, 1, 1)), st.integers(-3, 400)),
        min_size=5,
    )
)
def test_intervals_expand_to_one_row_per_day(spark, periods):
    intervals = [(start, start + timedelta(length)) for start, length in periods] + [
        (None, date(2024, 1, 1))
    ]
    days = values(
        expand_intervals(table(spark, "start_date date, end_date date", intervals)),
        "poll_date",
    )
    assert days == sorted(
        start + timedelta(offset)
        for start, length in periods
        for offset in range(length + 1)
    )


def test_export_overwrites_previous_output_and_can_be_ingested(spark, tmp_path):
    def make_page(*polls):
        table_rows = [("Approving", "End Date", "Start Date", "Approving"), *polls]
        return (
            "<table>"
            + "".join("<tr><td>" + "<td>".join(row) for row in table_rows)
            + "</table>"
        )

    terms = table(spark, "poll_terms", [("a", "D")])
    build_daily_approval(
        make_pages_df(spark, make_page(("1", "1/1/2020", "1/1/2020"))),
        terms,
        str(tmp_path),
    )
    pages = make_pages_df(
        spark,
        make_page(("41.5", "3/1/2024", "2024-02-29", "99"), ("40", "TBD", "1/1/2024")),
        None,
    )
    daily = build_daily_approval(pages, terms, str(tmp_path))
    assert rows(daily) == [
        (date(2024, 2, 29), 41.5, None, None, "D"),
        (date(2024, 3, 1), 41.5, None, None, "D"),
    ]
    assert rows(
        get_valid_records(LandingFolder(spark, str(tmp_path)).records(APPROVAL_CSV)),
        *daily.columns,
    ) == rows(daily)
    assert rows(
        spark.read.parquet(f"{tmp_path}/dropped_polls"), "page_id", "row_no", "status"
    ) == [(0, 2, "bad_date")]
    assert rows(
        spark.read.parquet(f"{tmp_path}/rejected_pages"), "page_id", "problem"
    ) == [(1, "no_html")]


def test_summaries_exclude_cutoff_date(spark):
    daily = make_approval_series(spark, (date(2009, 1, 1), 30), (date(2009, 1, 2), 60))
    cutoff = approval.SUMMARY_CUTOFF
    assert rows(approval.approval_summary(daily), "avg_approval", "min_approval") == [
        (45, 30)
    ]
    assert rows(
        approval.approval_summary(daily, cutoff), "avg_approval", "min_approval"
    ) == [(60, 60)]
    for keys in (["party"], ["year"], ["party", "year"]):
        assert values(approval.approval_by(daily, keys, cutoff), "avg_approval") == [60]


@pytest.mark.parametrize("weight", [0.001, 0.1, 1.0])
def test_exponential_smoothing_matches_daily_recurrence(spark, weight):
    days = [date(2023, 11, 20) + timedelta(n) for n in range(300)]
    observed = {
        day: 30.0 + n * 7 % 31
        for n, day in enumerate(days)
        if n % 5 != 3 and not 60 < n < 130
    }
    level, expected = observed[days[0]], []
    for day in days:
        level = (
            weight * observed[day] + (1 - weight) * level if day in observed else level
        )
        expected.append((day, observed.get(day), level))
    daily = make_approval_series(spark, *observed.items(), (date(2020, 1, 1), None))
    assert_rows_equal(approval.smoothed_approval(daily, weight), expected)


def test_smoothing_preserves_constant_series_exactly(spark):
    daily = make_approval_series(
        spark, *((date(2024, 1, 1) + timedelta(n), 45.1) for n in range(200))
    )
    assert set(values(approval.smoothed_approval(daily), "smoothed")) == {45.1}

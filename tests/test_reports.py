"""Tests for weekly sentiment aggregation, its join with approval, and the three dashboard pipeline stages."""

from datetime import date, timedelta

import numpy as np
import pytest

from pollmood.functions.calendars import ISO, LEGACY
from pollmood.operators import correlations, reports
from pollmood.operators.scoring import score_comments, score_posts
from pollmood.operators.weekly import sentiment_vs_approval, weekly_sentiment
from pollmood.plans import names
from pollmood.plans.analysis import analyze
from pollmood.plans.dashboard import STAGES, build_dashboard, run_dashboard_pipeline
from pollmood.sources.catalog import MissingInputError
from pollmood.sources.csv_files import APPROVAL_CSV, COMMENTS_CSV
from pollmood.sources.landing import LandingFolder
from tests.support import assert_rows_equal, parse_utc, rows, table, write_files

WEEKLY_SCHEMA = "week_start_date date, approving double, sentiment_index double"


def get_week_start(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(weeks=offset)


def build_sentiment_vs_approval(
    spark, scorer, titles, poll_days, calendar=ISO, grain="week"
):
    posts = table(
        spark,
        "forum_posts",
        [
            {"created_utc": parse_utc(day), "title": text, "score": 10}
            for day, text in titles
        ],
    )
    scored = score_posts(posts, scorer), score_comments(
        table(spark, "forum_comments", []), scorer
    )
    daily = table(
        spark,
        "approval_days",
        [{"poll_date": parse_utc(day).date(), "approving": 45.0} for day in poll_days],
    )
    return sentiment_vs_approval(
        weekly_sentiment(*scored, calendar), daily, calendar, grain
    )


def test_sentiment_is_zero_for_missing_comments_and_null_for_missing_week(
    spark, scorer
):
    combined = build_sentiment_vs_approval(
        spark, scorer, [("2024-01-07 23:59:59", "great")], ["2024-01-07", "2024-01-08"]
    )
    actual = combined.select(
        "avg_comment_sentiment",
        "weighted_sentiment",
        "sentiment_index",
        "approval_diff",
    )
    assert_rows_equal(actual, [(None, None, None, None), (0.0, 0.8, 0.4, -0.05)])


@pytest.mark.parametrize(
    ("calendar", "expected"),
    [
        (ISO, [(date(2020, 12, 29), 0.35), (date(2021, 1, 12), -0.35)]),
        (
            LEGACY,
            [
                (date(2020, 12, 29), None),
                (date(2021, 1, 12), -0.35),
                (date(2021, 1, 12), 0.4),
            ],
        ),
    ],
    ids=["iso", "legacy"],
)
def test_only_legacy_calendar_misaligns_after_53_week_year(
    spark, scorer, calendar, expected
):
    titles = [("2020-12-22", "good"), ("2020-12-29", "great"), ("2021-01-05", "bad")]
    combined = build_sentiment_vs_approval(
        spark, scorer, titles, ["2020-12-29", "2021-01-12"], calendar, "day"
    )
    assert_rows_equal(combined.select("poll_date", "sentiment_index"), expected)


@pytest.mark.parametrize(("grain", "expected"), [("week", 1), ("day", 3)])
def test_dashboard_join_does_not_fan_out(spark, scorer, grain, expected):
    combined = build_sentiment_vs_approval(
        spark, scorer, [], ["2024-01-08"] * 3, grain=grain
    )
    views = reports.sentiment_approval_view(combined), reports.method_comparison_view(
        combined
    )
    assert reports.dashboard_table(*views).count() == expected


@pytest.mark.parametrize("grain", ["week", "day"])
def test_period_changes_lag_one_row_regardless_of_date_gaps(spark, grain):
    approvals = {0: 40, 1: 43, 9: 41, 10: None, 11: 50}
    weeks = table(
        spark,
        WEEKLY_SCHEMA,
        [(get_week_start(offset), value, 0.0) for offset, value in approvals.items()],
    )
    changes = rows(
        reports.period_changes(weeks, grain),
        "week_start_date",
        "approval_rating_change",
    )
    assert changes == [
        (get_week_start(1), 3),
        (get_week_start(9), -2),
        (get_week_start(10), None),
    ]


def test_linear_fit_matches_numpy_least_squares(spark):
    approving, sentiment = np.random.default_rng(3).normal((45, 0), (5, 0.1), (40, 2)).T
    weeks = table(
        spark,
        WEEKLY_SCHEMA,
        [(get_week_start(n), approving[n], sentiment[n]) for n in range(40)],
    )
    design = np.column_stack([np.ones(39), approving[:-1], sentiment[1:]])
    label = approving[1:]
    (coefficients, full_rss, *_), (_, reduced_rss, *_) = (
        np.linalg.lstsq(design[:, :n], label) for n in (3, 2)
    )
    r2 = [1 - rss[0] / 39 / label.var() for rss in (full_rss, reduced_rss)]
    assert_rows_equal(
        correlations.fit_linear_approval_model(weeks), [(39, *coefficients, *r2)]
    )


def test_linear_fit_is_null_when_features_are_collinear(spark):
    approvals = [40.1, 47.3, 43.9, 52.7, 41.3]
    weeks = table(
        spark,
        WEEKLY_SCHEMA,
        [
            (get_week_start(n), approvals[n], approvals[n - 1] / 300 - 0.1)
            for n in range(5)
        ],
    )
    assert rows(correlations.fit_linear_approval_model(weeks)) == [
        (4, None, None, None, None, None)
    ]


@pytest.fixture
def landing(spark, tmp_path):
    comments = [
        f"p,c,,{get_week_start(week)} 12:00:00,1,{body},,,,"
        for week, body in enumerate(["good", "bad"])
    ]
    poll_days = [
        f"{get_week_start(1)},40,,,D",
        f"{get_week_start(2)},43,,,D",
        ",99,,,D",
    ]
    files = {
        "comments/a.csv": "\n".join([COMMENTS_CSV.header, *comments]),
        "approval_ratings/a.csv": "\n".join([APPROVAL_CSV.header, *poll_days]),
    }
    return LandingFolder(spark, write_files(tmp_path / "landing", files))


DASHBOARD_ROWS = [
    (get_week_start(1), 40, 35, 0, 0, 100, 0),
    (get_week_start(2), 43, -35, 0, 0, 0, 100),
]


def test_pipeline_resumes_from_failed_stage(landing, namespace, scorer):
    def failing_scorer(df, column):
        raise ConnectionError

    with pytest.raises(ConnectionError):
        run_dashboard_pipeline(landing, namespace, failing_scorer)
    assert_rows_equal(
        run_dashboard_pipeline(landing, namespace, scorer, first_stage="analyze"),
        DASHBOARD_ROWS,
    )

    combined = namespace.read_table(names.COMBINED)
    published = {
        names.SENTIMENT_VIEW: reports.sentiment_approval_view,
        names.COMPARISON_VIEW: reports.method_comparison_view,
        names.CHANGES_VIEW: reports.period_changes,
        names.CORRELATIONS: correlations.correlation_matrix,
    }
    for name, operator in published.items():
        assert_rows_equal(namespace.read_table(name), operator(combined))
    scored = rows(
        namespace.read_table(names.SCORED_COMMENTS),
        "body",
        "sentiment",
        "sentiment_category",
        "day_of_week",
    )
    assert scored == [
        ("bad", -0.7, "negative", "Mon"),
        ("good", 0.7, "positive", "Mon"),
    ]


def test_rerun_overwrites_rows_and_schemas(spark, landing, namespace, scorer):
    for name in (names.RAW_COMMENTS, names.COMBINED, names.DASHBOARD):
        namespace.overwrite_table(spark.range(3), name)
    for _ in range(2):
        assert_rows_equal(
            run_dashboard_pipeline(landing, namespace, scorer), DASHBOARD_ROWS
        )


def test_pipeline_resumes_from_any_stage_with_new_catalog(landing, new_catalog, scorer):
    for stage in ("ingest", *STAGES):
        assert_rows_equal(
            run_dashboard_pipeline(landing, new_catalog(), scorer, first_stage=stage),
            DASHBOARD_ROWS,
        )


def test_stage_reports_missing_inputs_and_writes_nothing(spark, namespace, scorer):
    namespace.publish_view(names.SENTIMENT_VIEW, "SELECT 1 AS one")
    with pytest.raises(MissingInputError, match=names.COMPARISON_VIEW):
        build_dashboard(namespace)
    with pytest.raises(
        MissingInputError, match="raw_posts.*raw_comments.*raw_approval"
    ):
        analyze(namespace, scorer)
    assert [
        entry.name
        for entry in spark.catalog.listTables(namespace.name)
        if not entry.isTemporary
    ] == [names.SENTIMENT_VIEW]

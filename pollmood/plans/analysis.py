"""Analysis (stage 2): score the raw text, then build the combined table and its views."""

from pyspark.sql import DataFrame

from pollmood.execution import run_concurrently, spread
from pollmood.functions.calendars import LEGACY, Calendar
from pollmood.operators.reports import (
    METHOD_COMPARISON_COLUMNS,
    SENTIMENT_APPROVAL_COLUMNS,
)
from pollmood.operators.scoring import Scorer, score_comments, score_posts
from pollmood.operators.weekly import sentiment_vs_approval, weekly_sentiment
from pollmood.plans import names
from pollmood.sources.catalog import Namespace

_INPUTS = (names.RAW_POSTS, names.RAW_COMMENTS, names.RAW_APPROVAL)
_VIEWS = {
    names.SENTIMENT_VIEW: SENTIMENT_APPROVAL_COLUMNS,
    names.COMPARISON_VIEW: METHOD_COMPARISON_COLUMNS,
}


def analyze(namespace: Namespace, scorer: Scorer) -> DataFrame:
    """Score all text, join each week's approval to the previous week's sentiment, and return the combined table.

    Text is scored once: the weekly aggregation reads a few narrow columns from the persisted scored tables. A rerun
    overwrites all three tables and both views.
    """
    posts, comments, daily_approval = namespace.read_tables(*_INPUTS)
    scored_tables = run_concurrently(
        namespace.spark,
        lambda: namespace.overwrite_table(
            score_posts(spread(posts), scorer), names.SCORED_POSTS
        ),
        lambda: namespace.overwrite_table(
            score_comments(spread(comments), scorer), names.SCORED_COMMENTS
        ),
    )
    combined = namespace.overwrite_table(
        sentiment_vs_approval(weekly_sentiment(*scored_tables), daily_approval),
        names.COMBINED,
    )
    publish_views(namespace)
    return combined


def publish_views(namespace: Namespace, suffix: str = "") -> None:
    """Publish the sentiment and comparison views over a combined table, ordered by date."""
    source_table = namespace.qualified(names.COMBINED + suffix)
    for view, columns in _VIEWS.items():
        namespace.publish_view(
            view + suffix,
            f"SELECT {', '.join(columns)} FROM {source_table} ORDER BY week_start_date",
        )


def analyze_by_poll_day(
    namespace: Namespace, scorer: Scorer | None = None, calendar: Calendar = LEGACY
) -> DataFrame:
    """Write and return the combined table with one row per poll day, and publish both views.

    Uses numbered weeks by default. If no `scorer` is given, reuses the scores written by `analyze`.
    """
    if scorer:
        posts, comments, daily_approval = namespace.read_tables(*_INPUTS)
        posts = score_posts(spread(posts), scorer)
        comments = score_comments(spread(comments), scorer)
    else:
        posts, comments, daily_approval = namespace.read_tables(
            names.SCORED_POSTS, names.SCORED_COMMENTS, names.RAW_APPROVAL
        )
    by_day = sentiment_vs_approval(
        weekly_sentiment(posts, comments, calendar), daily_approval, calendar, "day"
    )
    combined = namespace.overwrite_table(by_day, names.COMBINED + names.POLL_DAY_SUFFIX)
    publish_views(namespace, names.POLL_DAY_SUFFIX)
    return combined

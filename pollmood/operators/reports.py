"""Dashboard views and tables derived from the combined table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollmood.functions.measures import to_percent
from pollmood.operators.ordering import number_rows
from pollmood.operators.weekly import Grain

SHARE_COLUMNS = (
    "pct_positive_posts",
    "pct_negative_posts",
    "pct_positive_comments",
    "pct_negative_comments",
)

SENTIMENT_APPROVAL_COLUMNS = (
    "week_start_date",
    "approving",
    "avg_post_sentiment",
    "avg_comment_sentiment",
    "sentiment_index",
    "weighted_sentiment",
    *SHARE_COLUMNS,
    "approval_diff",
)
METHOD_COMPARISON_COLUMNS = (
    "week_start_date",
    "approving",
    "sentiment_index",
    "weighted_sentiment",
    "approval_diff",
)

_LAG_COLUMNS = ("approving", "sentiment_index")

# Written as SQL so that the published view and the DataFrame operator can share these definitions.
_CHANGE_COLUMNS = (
    "week_start_date",
    "approving",
    "100 * sentiment_index AS sentiment_score",
    "100 * prev_sentiment_index AS prev_sentiment_score",
    "prev_approving AS prev_approval_rating",
    "approving - prev_approving AS approval_rating_change",
    "100 * sentiment_index - 100 * prev_sentiment_index AS sentiment_change",
)
_HAS_CHANGE = "prev_approving IS NOT NULL"


def sentiment_approval_view(combined: DataFrame) -> DataFrame:
    """Select approval, mean sentiments, both indices, category shares and the approval gap, ordered by date."""
    return combined.select(*SENTIMENT_APPROVAL_COLUMNS).orderBy("week_start_date")


def method_comparison_view(combined: DataFrame) -> DataFrame:
    """Select approval with the unweighted and weighted sentiment indices, ordered by date."""
    return combined.select(*METHOD_COMPARISON_COLUMNS).orderBy("week_start_date")


def dashboard_table(sentiment_view: DataFrame, comparison_view: DataFrame) -> DataFrame:
    """Convert the sentiment index and shares to the polls' percentage scale for weeks in both views, ordered by date.

    The semi join never duplicates rows.
    """
    # Safe to broadcast: there is only one row per week.
    comparison_weeks = F.broadcast(comparison_view.select("week_start_date").distinct())
    matched = sentiment_view.join(comparison_weeks, "week_start_date", "left_semi")
    return matched.orderBy("week_start_date").select(
        "week_start_date",
        "approving",
        to_percent(F.col("sentiment_index")).alias("sentiment_score"),
        *(
            to_percent(F.col(name)).alias(f"{name.removeprefix('pct_')}_pct")
            for name in SHARE_COLUMNS
        ),
    )


def lag_features(
    view: DataFrame, columns: Sequence[str] = _LAG_COLUMNS, grain: Grain = "week"
) -> DataFrame:
    """Add `prev_<column>` from the previous row, even across gaps. Poll days in a week are ordered by `columns`."""
    sort_columns = ["week_start_date", *columns]
    if grain == "week":
        return view.withColumns(
            {
                f"prev_{name}": F.lag(name).over(Window.orderBy(*sort_columns))
                for name in columns
            }
        )
    # Unlike weekly rows, poll-day rows grow with the data, so avoid a single-partition window.
    numbered = number_rows(view, sort_columns, "_row")
    previous = numbered.select(
        (F.col("_row") + 1).alias("_row"),
        *(F.col(n).alias(f"prev_{n}") for n in columns),
    )
    return numbered.join(previous, "_row", "left").drop("_row")


def period_changes(view: DataFrame, grain: Grain = "week") -> DataFrame:
    """Compute row-over-row approval and sentiment changes in date order, dropping rows with no previous approval."""
    return (
        lag_features(view, _LAG_COLUMNS, grain)
        .filter(_HAS_CHANGE)
        .selectExpr(*_CHANGE_COLUMNS)
        .orderBy("week_start_date")
    )


def period_changes_sql(weekly_view: str) -> str:
    """Build the SQL view definition equivalent to `period_changes` over the named weekly view."""
    lag_exprs = ", ".join(
        f"lag({name}) OVER (ORDER BY week_start_date) AS prev_{name}"
        for name in _LAG_COLUMNS
    )
    lag_query = f"SELECT *, {lag_exprs} FROM {weekly_view}"
    return f"SELECT {', '.join(_CHANGE_COLUMNS)} FROM ({lag_query}) WHERE {_HAS_CHANGE} ORDER BY week_start_date"

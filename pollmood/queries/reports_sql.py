"""DuckDB SQL for the queries in `reports`."""

from pollmood.queries.archive_sql import REQUESTED_COMMENTS, REQUESTED_POSTS
from pollmood.queries.communities_sql import (
    WEEKLY_COMMUNITY_SENTIMENT,
    WEEKLY_COMMUNITY_SENTIMENT_PER_POST_ROW,
)
from pollmood.queries.inputs import COMMUNITIES
from pollmood.queries.inputs_sql import (
    correlation,
    week_start_sql,
    score_text_sql,
    has_variance_sql,
)
from pollmood.queries.polls_sql import DAILY_APPROVAL_FROM_PAGES, WEEKLY_APPROVAL
from pollmood.queries.sentiment_sql import (
    NUMBERED_WEEK_SENTIMENT,
    WEEKLY_SENTIMENT,
    weekly,
)


def combined(weekly_sentiment_sql: str, poll_days_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (week), sentiment_index - approving / 100 AS approval_diff
    FROM (SELECT {week_start_sql("poll_date")} AS week_start_date,
                 avg(approving) AS approving, avg(disapproving) AS disapproving, avg(unsure) AS unsure
          FROM ({poll_days_sql}) WHERE poll_date IS NOT NULL GROUP BY ALL)
    LEFT JOIN ({weekly_sentiment_sql}) ON week = week_start_date - 7"""


def dashboard(combined_sql: str) -> str:
    return f"""
    SELECT week_start_date, approving, 100 * sentiment_index AS sentiment_score,
           100 * pct_positive_posts AS positive_posts_pct, 100 * pct_negative_posts AS negative_posts_pct,
           100 * pct_positive_comments AS positive_comments_pct, 100 * pct_negative_comments AS negative_comments_pct
    FROM ({combined_sql})"""


SENTIMENT_VS_APPROVAL = combined(WEEKLY_SENTIMENT, "SELECT * FROM approval_days")

_PAIRED_WEEKS = (
    f"SELECT * FROM ({SENTIMENT_VS_APPROVAL}) WHERE approval_diff IS NOT NULL"
)

SENTIMENT_VS_APPROVAL_BY_POLL_DAY = f"""
SELECT *, make_date(year, 1, 1) + 7 * (week - 1) AS week_start_date, sentiment_index - approving / 100 AS approval_diff
FROM (SELECT year(poll_date)::INT AS year, week(poll_date)::INT AS week, * FROM approval_days)
LEFT JOIN (SELECT * REPLACE (if(week < 52, year, year + 1) AS year, if(week < 52, week + 1, week - 51) AS week)
           FROM ({NUMBERED_WEEK_SENTIMENT})) USING (year, week)"""

POLL_DAYS_WITH_SENTIMENT = f"""
SELECT * FROM (SELECT {week_start_sql("poll_date")} AS week, * FROM approval_days)
LEFT JOIN (SELECT * REPLACE (week + 7 AS week) FROM ({WEEKLY_SENTIMENT})) USING (week)"""

DASHBOARD = dashboard(SENTIMENT_VS_APPROVAL)

DASHBOARD_FROM_REQUESTS = dashboard(
    combined(
        weekly(
            score_text_sql(REQUESTED_POSTS, "title"),
            score_text_sql(REQUESTED_COMMENTS, "body"),
        ),
        DAILY_APPROVAL_FROM_PAGES,
    )
)


def _approval_correlations_sql(combined_sql: str, community_sentiment_sql: str) -> str:
    return f"""
    SELECT measure, count(*) AS n, {correlation("x", "approving")} AS corr
    FROM (
        SELECT measure, x, approving
        FROM (UNPIVOT ({combined_sql}) ON COLUMNS('^(sentiment_index|pct_)') INTO NAME measure VALUE x)
        UNION ALL
        SELECT 'sentiment_' || subreddit, avg_engagement, approving
        FROM ({community_sentiment_sql}) JOIN ({WEEKLY_APPROVAL}) USING (week) WHERE party IN ('D', 'R')
    ) WHERE x IS NOT NULL AND approving IS NOT NULL GROUP BY measure"""


SETTINGS_IMPACT = f"""
SELECT measure, coalesce(original.n, 0) AS n_original, original.corr AS corr_original,
       coalesce(corrected.n, 0) AS n_corrected, corrected.corr AS corr_corrected
FROM (SELECT unnest(['sentiment_index', 'pct_positive_posts', 'pct_negative_posts', 'pct_positive_comments',
                     'pct_negative_comments'] || {[f"sentiment_{name}" for name in COMMUNITIES]}) AS measure)
LEFT JOIN ({_approval_correlations_sql(SENTIMENT_VS_APPROVAL_BY_POLL_DAY, WEEKLY_COMMUNITY_SENTIMENT_PER_POST_ROW)}) original
    USING (measure)
LEFT JOIN ({_approval_correlations_sql(SENTIMENT_VS_APPROVAL, WEEKLY_COMMUNITY_SENTIMENT)}) corrected USING (measure)"""

SENTIMENT_APPROVAL_VIEW = f"""
SELECT week_start_date, approving, COLUMNS('^avg_.*_sentiment$'), sentiment_index, weighted_sentiment,
       COLUMNS('^pct_'), approval_diff
FROM ({SENTIMENT_VS_APPROVAL})"""

METHOD_COMPARISON_VIEW = f"""
SELECT week_start_date, approving, sentiment_index, weighted_sentiment, approval_diff FROM ({SENTIMENT_VS_APPROVAL})"""

WEEKLY_LAG_FEATURES = f"""
WITH weeks AS ({SENTIMENT_VS_APPROVAL})
SELECT this.week_start_date, this.approving, this.sentiment_index,
       earlier.approving AS prev_approving, earlier.sentiment_index AS prev_sentiment_index
FROM weeks this ASOF LEFT JOIN weeks earlier ON this.week_start_date > earlier.week_start_date"""

PERIOD_CHANGES = f"""
SELECT week_start_date, approving, 100 * sentiment_index AS sentiment_score,
       100 * prev_sentiment_index AS prev_sentiment_score, prev_approving AS prev_approval_rating,
       approving - prev_approving AS approval_rating_change, sentiment_score - prev_sentiment_score AS sentiment_change
FROM ({WEEKLY_LAG_FEATURES}) WHERE prev_approving IS NOT NULL"""

CORRELATION_MATRIX = f"""
WITH metrics AS (
    SELECT unnest(['approving', 'sentiment_index', 'pct_positive_posts', 'pct_negative_posts',
                   'pct_positive_comments', 'pct_negative_comments']) AS metric
), present AS (
    UNPIVOT ({SENTIMENT_VS_APPROVAL}) ON COLUMNS(* EXCLUDE (week_start_date)) INTO NAME metric VALUE x
), pairs AS (
    SELECT a.metric AS col_a, b.metric AS col_b, count(*) AS n, {correlation("a.x", "b.x")} AS corr
    FROM present a JOIN present b USING (week_start_date) GROUP BY ALL
)
SELECT col_a, col_b, coalesce(n, 0) AS n, corr
FROM (SELECT metric AS col_a, unnest(list(metric) OVER ()) AS col_b FROM metrics)
LEFT JOIN pairs USING (col_a, col_b)"""

SENTIMENT_METHOD_GAPS = f"""
WITH present AS (
    UNPIVOT ({_PAIRED_WEEKS}) ON COLUMNS(* EXCLUDE (week_start_date, approving)) INTO NAME measure VALUE x
)
SELECT measure, count(x) AS n_weeks, avg(x - approving / 100) AS mean_gap,
       avg(abs(x - approving / 100)) AS mean_abs_gap, {correlation("x", "approving")} AS corr
FROM (SELECT unnest(['sentiment_index', 'weighted_sentiment',
                     'avg_post_sentiment', 'avg_comment_sentiment']) AS measure)
LEFT JOIN present USING (measure) GROUP BY measure"""

LEAD_LAG_CORRELATION = f"""
WITH pairs AS (
    SELECT (week_start_date - w.week) // 7 AS lag_weeks, approving, w.sentiment_index AS x
    FROM ({SENTIMENT_VS_APPROVAL})
    JOIN ({WEEKLY_SENTIMENT}) w ON w.week BETWEEN week_start_date - 56 AND week_start_date + 28
    WHERE approving IS NOT NULL
)
SELECT lag_weeks::INT AS lag_weeks, count(x) AS n_weeks, {correlation("x", "approving")} AS corr
FROM range(-4, 9) AS lags(lag_weeks) LEFT JOIN pairs USING (lag_weeks) GROUP BY 1"""

ROLLING_CORRELATION = f"""
WITH weeks AS ({_PAIRED_WEEKS})
SELECT this.week_start_date, count(*) AS n_weeks,
       CASE WHEN n_weeks >= 8 THEN {correlation("span.approving", "span.sentiment_index")} END AS corr
FROM weeks this JOIN weeks span ON span.week_start_date BETWEEN this.week_start_date - 175 AND this.week_start_date
GROUP BY this.week_start_date"""

# Fit in two steps: partial out the previous week's approval from the other two variables, then regress the residuals.
LINEAR_APPROVAL_FIT = f"""
WITH weeks AS (
    SELECT this.approving AS y, earlier.approving AS p, this.sentiment_index AS s
    FROM ({_PAIRED_WEEKS}) this
    JOIN ({SENTIMENT_VS_APPROVAL}) earlier ON earlier.week_start_date = this.week_start_date - 7
    WHERE earlier.approving IS NOT NULL
), residuals AS (
    SELECT *, s - p * regr_slope(s, p) OVER () AS s_left FROM weeks
), partial AS (
    SELECT *, regr_slope(y, s_left) OVER () AS b FROM residuals WHERE isfinite(s_left)
), fit AS (
    SELECT regr_intercept(y - b * s, p) AS intercept, regr_slope(y - b * s, p) AS coef_previous,
           max(b) AS coef_sentiment,
           (covar_pop(y, p) ^ 2 / var_pop(p) + covar_pop(y, s_left) ^ 2 / var_pop(s_left)) / var_pop(y) AS r2,
           covar_pop(y, p) ^ 2 / var_pop(p) / var_pop(y) AS r2_without_sentiment
    FROM partial WHERE isfinite(b)
    HAVING {has_variance_sql("y")} AND {has_variance_sql("p")} AND {has_variance_sql("s")} AND var_pop(s_left) > 1e-12 * var_pop(s)
)
SELECT * FROM (SELECT count(*) AS n_weeks FROM weeks) POSITIONAL JOIN fit"""

"""DuckDB SQL for the queries in `columns`."""

from pollmood.queries.inputs_sql import COMMENTS, SCORED_POSTS, week_start_sql
from pollmood.queries.model_sql import PARTY_CODE, era
from pollmood.queries.reports_sql import SENTIMENT_VS_APPROVAL
from pollmood.queries.sentiment_sql import WEEKLY_SENTIMENT

ISO_END_DATES = r"""
SELECT poll_id, end_date,
       TRY_CAST(regexp_extract(end_date, '^\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?$') AS TIMESTAMP)::DATE AS event_date
FROM poll_rows"""

COMMENT_WEEKDAYS = f"SELECT comment_id, created_utc, strftime(created_utc, '%a') AS day_of_week FROM ({COMMENTS})"

COMMENT_WEEKS = f"""
SELECT comment_id, created_utc, {week_start_sql("created_utc")} AS week, week + 7 AS poll_week FROM ({COMMENTS})"""

WEEK_KEYS = "SELECT poll_date, year(poll_date)::INT AS year, week(poll_date)::INT AS week FROM approval_days"

SHIFTED_WEEK_KEYS = f"""
SELECT poll_date, if(k.week < 52, k.year, k.year + 1) AS year, if(k.week < 52, k.week + 1, k.week - 51) AS week
FROM ({WEEK_KEYS}) k"""

WEEK_KEY_LABELS = f"SELECT *, make_date(year, 1, 1) + 7 * (week - 1) AS week_start_date FROM ({WEEK_KEYS})"

POLL_DAY_ERAS = f"SELECT poll_date, {era('poll_date')} AS era FROM approval_days"

PARTY_CODES = f"SELECT poll_date, party, {PARTY_CODE} AS code FROM approval_days"

TITLE_CATEGORIES = f"""
SELECT post_id, sentiment, sentiment_category,
       CASE WHEN abs(sentiment) < 0.25 THEN 'neutral' WHEN sentiment > 0 THEN 'positive'
            ELSE 'negative' END AS strict_category
FROM ({SCORED_POSTS})"""

WEIGHTED_INDEX = f"SELECT week, avg_post_score, avg_comment_score, weighted_sentiment FROM ({WEEKLY_SENTIMENT})"

PLAIN_INDEX = f"SELECT week, avg_post_sentiment, avg_comment_sentiment, sentiment_index FROM ({WEEKLY_SENTIMENT})"

APPROVAL_GAPS = f"SELECT week_start_date, sentiment_index, approving, approval_diff FROM ({SENTIMENT_VS_APPROVAL})"

PERCENT_SHARES = f"SELECT week, 100 * COLUMNS('^pct_') FROM ({WEEKLY_SENTIMENT})"

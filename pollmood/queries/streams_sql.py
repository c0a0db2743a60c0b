"""DuckDB SQL for the final results of the queries in `streams`."""

from pollmood.queries.deliveries_sql import INGESTED_COMMENTS
from pollmood.queries.inputs_sql import (
    COMMENTS,
    POSTS,
    SCORED_COMMENTS,
    week_start_sql,
    score_text_sql,
    category_share_sql,
)
from pollmood.queries.polls_sql import POLL_DAYS
from pollmood.queries.sentiment_sql import WEEKLY_SENTIMENT

SCORED_DELIVERED_COMMENTS = f"""
SELECT file_path, comment_id, created_utc, score, sentiment, sentiment_category
FROM ({score_text_sql(INGESTED_COMMENTS, "body")})"""

DISTINCT_COMMENTS = f"""
SELECT DISTINCT comment_id, post_id, parent_id, created_utc FROM ({COMMENTS}) WHERE comment_id IS NOT NULL"""

COMMENTS_WITH_RUN_COMMUNITY = f"""
SELECT post_id, comment_id, search_query, collected_at, created_utc, score, subreddit
FROM ({COMMENTS}) JOIN (SELECT DISTINCT post_id, search_query, collected_at, subreddit FROM ({POSTS}))
    USING (post_id, search_query, collected_at)"""

WEEKLY_SENTIMENT_WITH_COUNTS = f"""
SELECT week, (SELECT count(*) FROM ({POSTS}) WHERE {week_start_sql("created_utc")} = week) AS n_posts,
       (SELECT count(*) FROM ({COMMENTS}) WHERE {week_start_sql("created_utc")} = week) AS n_comments, * EXCLUDE (week)
FROM ({WEEKLY_SENTIMENT})"""

SLIDING_TOPIC_SENTIMENT = f"""
SELECT search_query, window_start, count(*) AS n_comments, avg(sentiment) AS avg_sentiment,
       {category_share_sql("negative")} AS pct_negative
FROM (SELECT *, created_utc::DATE - unnest(range(7))::INT AS window_start FROM ({SCORED_COMMENTS}))
WHERE window_start IS NOT NULL GROUP BY ALL"""

THREAD_BURSTS = f"""
WITH marked AS (
    SELECT post_id, created_utc, sentiment,
           created_utc > lag(created_utc) OVER (PARTITION BY post_id ORDER BY created_utc) + INTERVAL 6 HOURS AS fresh
    FROM ({SCORED_COMMENTS}) WHERE post_id IS NOT NULL AND created_utc IS NOT NULL
)
SELECT post_id, min(created_utc) AS first_at, max(created_utc) AS last_at, count(*) AS n_comments,
       avg(sentiment) AS avg_sentiment
FROM (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY post_id ORDER BY created_utc) AS burst FROM marked)
GROUP BY post_id, burst"""

WEEKLY_APPROVAL_FROM_POLLS = f"""
SELECT {week_start_sql("poll_date")} AS week, party, count(DISTINCT poll_id) AS n_polls, count(*) AS n_poll_days,
       avg(approving) AS approving
FROM ({POLL_DAYS}) WHERE party IS NOT NULL GROUP BY ALL"""

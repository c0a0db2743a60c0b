"""DuckDB SQL for the queries in `collected`."""

from pollmood.queries.inputs_sql import COMMENTS, POSTS, SCORED_COMMENTS, week_start_sql

COMMENTS_FOR_POSTS = f"""
SELECT post_id, comment_id, created_utc, score, body, collected_at FROM ({COMMENTS})
WHERE post_id IN (
    SELECT post_id FROM forum_posts
    WHERE subreddit IN ('civicporch', 'bluelantern') AND search_query = 'farm bill'
      AND num_comments IS DISTINCT FROM 0)"""

_POSTS_AND_COMMENTS = f"""
SELECT 'posts' AS side, search_query, collected_at, created_utc, score, selftext AS txt FROM ({POSTS})
UNION ALL SELECT 'comments', search_query, collected_at, created_utc, score, body FROM ({COMMENTS})"""

COLLECTION_COUNTS = f"""
SELECT search_query, count(DISTINCT collected_at) AS n_runs,
       count(*) FILTER (side = 'posts') AS n_posts, count(*) FILTER (side = 'comments') AS n_comments,
       count(*) FILTER (side = 'posts' AND created_utc BETWEEN '2025-01-20' AND '2025-04-16') AS n_in_range,
       n_posts - n_in_range AS n_date_rejected
FROM ({_POSTS_AND_COMMENTS}) GROUP BY search_query"""

TOP_COMMENTS = f"""
SELECT search_query, collected_at,
       row_number() OVER (
           PARTITION BY search_query, collected_at
           ORDER BY score DESC NULLS LAST, comment_id NULLS LAST, excerpt NULLS LAST)::INT AS comment_rank,
       comment_id, score, excerpt
FROM (SELECT *, left(body, 100) AS excerpt FROM ({COMMENTS}))
QUALIFY comment_rank <= 5"""

NUMBERED_COMMENTS = f"""
SELECT row_number() OVER (ORDER BY created_utc NULLS FIRST, comment_id NULLS FIRST, score NULLS FIRST) AS row_no,
       created_utc, comment_id, score
FROM ({COMMENTS})"""

EARLIEST_COMMENTS = f"SELECT created_utc, comment_id, score FROM ({NUMBERED_COMMENTS}) WHERE row_no <= 5"

COMMENT_QUALITY_COUNTS = f"""
SELECT search_query, count(*) AS n_rows,
       count(*) FILTER (post_id IS NULL OR comment_id IS NULL) AS n_no_id,
       count(*) FILTER (created_utc IS NULL) AS n_no_time,
       count(*) FILTER (coalesce(body, '') = '') AS n_no_text,
       count(*) FILTER (comment_id IS NOT NULL AND copies > 1) AS n_repeated,
       count(post_id) FILTER (post_id NOT IN (SELECT post_id FROM forum_posts)) AS n_orphan,
       count(*) FILTER (starts_with(parent_id, 't1_') AND parent_id[4:] NOT IN (
           SELECT comment_id FROM forum_comments WHERE comment_id IS NOT NULL)) AS n_lost_parent,
       count(*) FILTER (starts_with(parent_id, 't1_') AND depth = 0
                        OR starts_with(parent_id, 't3_') AND depth > 0) AS n_depth_conflict,
       count(*) FILTER (collected_at > created_utc + INTERVAL 365 DAYS) AS n_late
FROM (SELECT *, count(*) OVER (PARTITION BY comment_id) AS copies FROM ({COMMENTS}))
GROUP BY search_query"""

EXPORT_CHECKSUMS = f"""
SELECT side, search_query, collected_at, count(*) AS n_rows, sum(score)::BIGINT AS score_sum,
       count(*) FILTER (txt IS NULL) AS n_null_text, count(*) FILTER (txt = '') AS n_empty_text,
       coalesce(sum(length(txt)), 0)::BIGINT AS text_chars
FROM ({_POSTS_AND_COMMENTS}) GROUP BY ALL"""

REFRESHED_WEEKS = f"""
SELECT {week_start_sql("created_utc")} AS week,
       count(*) FILTER (collected_at < '2025-01-01') AS n_before,
       avg(sentiment) FILTER (collected_at < '2025-01-01') AS sentiment_before,
       count(*) AS n_after, avg(sentiment) AS sentiment_after,
       CASE n_before WHEN 0 THEN 'new' WHEN n_after THEN 'unchanged' ELSE 'revised' END AS status
FROM ({SCORED_COMMENTS}) WHERE created_utc IS NOT NULL GROUP BY week"""

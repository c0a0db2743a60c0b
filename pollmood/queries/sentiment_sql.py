"""DuckDB SQL for the queries in `sentiment`."""

from pollmood.queries.inputs_sql import (
    COMMENTS,
    POSTS,
    SCORED_COMMENTS,
    SCORED_CURRENT_COMMENTS,
    SCORED_POSTS,
    CATEGORY_SHARES,
    correlation,
    week_start_sql,
    polar_tokens_sql,
    score_text_sql,
    category_share_sql,
)

_MONDAY_WEEK = {"week": week_start_sql("created_utc")}
_NUMBERED_WEEK = {"year": "year(created_utc)::INT", "week": "week(created_utc)::INT"}


def _weekly_stats_sql(scored_sql: str, entity: str, group_keys: dict[str, str]) -> str:
    return f"""
    SELECT {", ".join(f"{expr} AS {name}" for name, expr in group_keys.items())},
           avg(sentiment) AS avg_{entity}_sentiment, avg(score) AS avg_{entity}_score,
           {category_share_sql("positive")} AS pct_positive_{entity}s, {category_share_sql("negative")} AS pct_negative_{entity}s
    FROM ({scored_sql}) WHERE created_utc IS NOT NULL GROUP BY ALL"""


def weekly(
    scored_posts_sql: str,
    scored_comments_sql: str,
    group_keys: dict[str, str] = _MONDAY_WEEK,
) -> str:
    return f"""
    SELECT *, coalesce((avg_post_sentiment * avg_post_score + avg_comment_sentiment * avg_comment_score)
                       / nullif(avg_post_score + avg_comment_score, 0), 0) AS weighted_sentiment,
           (avg_post_sentiment + avg_comment_sentiment) / 2 AS sentiment_index
    FROM (
        SELECT {", ".join(group_keys)}, coalesce(COLUMNS('^(avg|pct)_'), 0)
        FROM ({_weekly_stats_sql(scored_posts_sql, "post", group_keys)})
        FULL JOIN ({_weekly_stats_sql(scored_comments_sql, "comment", group_keys)}) USING ({", ".join(group_keys)}))"""


def _emphasis_score_sql(text_column: str) -> str:
    exclamations, questions = (
        f"len(regexp_extract_all({text_column}, '[{mark}]'))" for mark in "!?"
    )
    return f"""coalesce(CASE WHEN NOT contains({text_column}, '...')
        THEN ({exclamations} - {questions}) / nullif({exclamations} + {questions}, 0) END, 0) AS sentiment"""


COMMENT_SCORES = f"""
SELECT post_id, comment_id, created_utc, collected_at, score, sentiment, sentiment_category, day_of_week
FROM ({SCORED_COMMENTS})"""

TITLE_SCORES = f"""
SELECT post_id, subreddit, title, created_utc, collected_at, sentiment, sentiment_category, day_of_week
FROM ({SCORED_POSTS})"""

SELFTEXT_SCORES = f"SELECT post_id, collected_at, sentiment FROM ({score_text_sql(POSTS, 'selftext')})"

COMMENT_EMPHASIS = f"SELECT post_id, comment_id, collected_at, {_emphasis_score_sql('body')} FROM ({COMMENTS})"
TITLE_EMPHASIS = (
    f"SELECT post_id, collected_at, {_emphasis_score_sql('title')} FROM ({POSTS})"
)

FILLED_POST_COUNTS = f"""
SELECT post_id, collected_at, coalesce(score, 0) AS score, coalesce(num_comments, 0) AS num_comments FROM ({POSTS})"""

WEEKLY_POST_STATS = _weekly_stats_sql(SCORED_POSTS, "post", _MONDAY_WEEK)
WEEKLY_COMMENT_STATS = _weekly_stats_sql(SCORED_COMMENTS, "comment", _MONDAY_WEEK)
WEEKLY_SENTIMENT = weekly(SCORED_POSTS, SCORED_COMMENTS)
NUMBERED_WEEK_SENTIMENT = weekly(SCORED_POSTS, SCORED_COMMENTS, _NUMBERED_WEEK)

DEDUPLICATED_WEEKLY_SENTIMENT = f"""
SELECT week, n_rows, avg_all, coalesce(n_current, 0) AS n_current, avg_current
FROM (SELECT {week_start_sql("created_utc")} AS week, count(*) AS n_rows, avg(sentiment) AS avg_all
      FROM ({SCORED_COMMENTS}) WHERE created_utc IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT {week_start_sql("created_utc")} AS week, count(*) AS n_current, avg(sentiment) AS avg_current
           FROM ({SCORED_CURRENT_COMMENTS}) GROUP BY ALL) USING (week)"""

WEEKDAY_SENTIMENT = f"""
SELECT side, day_of_week, count(*) AS n_rows, avg(sentiment) AS avg_sentiment, avg(score) AS avg_score, {CATEGORY_SHARES}
FROM (SELECT 'posts' AS side, * FROM ({SCORED_POSTS})
      UNION ALL BY NAME SELECT 'comments' AS side, * FROM ({SCORED_COMMENTS}))
WHERE created_utc IS NOT NULL GROUP BY ALL"""

WEEKLY_TOP_WORDS = f"""
SELECT week, row_number() OVER (PARTITION BY week ORDER BY abs(units) DESC, word)::INT AS word_rank,
       word, n_uses, (units / 20000)::DOUBLE AS total_worth
FROM (SELECT {week_start_sql("created_utc")} AS week, word, count(*) AS n_uses, sum(worth) AS units
      FROM ({COMMENTS}) JOIN ({polar_tokens_sql(COMMENTS, "body")}) ON txt = body WHERE created_utc IS NOT NULL GROUP BY ALL)
QUALIFY word_rank <= 5"""

UNSCORED_WORDS = r"""
SELECT search_query, word, sum(count(*)) OVER (PARTITION BY search_query)::BIGINT AS n_tokens, count(*) AS approx_count
FROM (SELECT search_query, unnest(regexp_extract_all(lower(replace(body, '’', '''')), '[\p{L}'']+')) AS word
      FROM forum_comments)
ANTI JOIN sentiment_lexicon USING (word)
GROUP BY search_query, word QUALIFY approx_count >= 0.002 * n_tokens"""

WORDS_TRACKING_APPROVAL = rf"""
WITH dated AS (
    SELECT {week_start_sql("created_utc")} AS week, lower(replace(body, '’', '''')) AS body FROM ({COMMENTS})
), paired AS (
    SELECT * FROM (SELECT week, count(*) AS total FROM dated GROUP BY ALL)
    JOIN (SELECT {week_start_sql("poll_date")} - 7 AS week, avg(approving) AS approving FROM approval_days GROUP BY ALL)
        USING (week)
    WHERE approving IS NOT NULL
), uses AS (
    SELECT week, word, count(*) AS n
    FROM (SELECT week, unnest(list_distinct(regexp_extract_all(body, '[\p{{L}}'']+'))) AS word
          FROM dated SEMI JOIN paired USING (week))
    GROUP BY ALL
)
SELECT word, sum(n)::BIGINT AS n_comments, count(n) AS n_weeks_used,
       {correlation("coalesce(n, 0) / total", "approving")} AS corr
FROM (SELECT word, unnest((SELECT list(week) FROM paired)) AS week FROM (SELECT DISTINCT word FROM uses))
JOIN paired USING (week) LEFT JOIN uses USING (week, word)
GROUP BY word"""

"""DuckDB SQL for the queries in `communities`."""

from pollmood.queries.inputs_sql import (
    COMMENTS,
    POST_COMMUNITIES,
    POSTS,
    SCORED_COMMENTS,
    CATEGORY_SHARES,
    correlation,
    week_start_sql,
    has_variance_sql,
)
from pollmood.queries.polls_sql import WEEKLY_APPROVAL

_COMMENTS_WITH_COMMUNITY = f"""
SELECT *, {week_start_sql("created_utc")} AS own_week FROM ({SCORED_COMMENTS}) JOIN ({POST_COMMUNITIES}) USING (post_id)
WHERE created_utc IS NOT NULL"""

_SCORE_Z = """CASE WHEN subreddit IS NOT NULL AND created_utc IS NOT NULL
    THEN (score - avg(score) OVER peers) / nullif(stddev_samp(score) OVER peers, 0) END AS score_z"""
_COMMUNITY_YEAR_WINDOW = "WINDOW peers AS (PARTITION BY subreddit, year(created_utc))"

ENRICHED_COMMENTS = f"""
SELECT post_id, comment_id, created_utc, collected_at, score, subreddit, coalesce(n_post_rows, 0) AS n_post_rows
FROM ({COMMENTS}) LEFT JOIN ({POST_COMMUNITIES}) USING (post_id)"""

POST_SCORE_Z = f"SELECT post_id, subreddit, year(created_utc)::INT AS year, score, {_SCORE_Z} FROM ({POSTS}) {_COMMUNITY_YEAR_WINDOW}"


def _engagement_sql(post_communities: str) -> str:
    return f"""
    SELECT post_id, comment_id, created_utc, collected_at, score, subreddit, sentiment, {_SCORE_Z},
           sentiment * score_z AS engagement
    FROM ({SCORED_COMMENTS}) LEFT JOIN ({post_communities}) USING (post_id) {_COMMUNITY_YEAR_WINDOW}"""


def _weekly_engagement_sql(engagement: str) -> str:
    return f"""
    SELECT {week_start_sql("created_utc")} + 7 AS week, subreddit, count(*) AS n_comments, avg(engagement) AS avg_engagement
    FROM ({engagement}) WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL GROUP BY ALL"""


COMMENT_ENGAGEMENT = _engagement_sql(POST_COMMUNITIES)

WEEKLY_COMMUNITY_SENTIMENT = _weekly_engagement_sql(COMMENT_ENGAGEMENT)

WEEKLY_COMMUNITY_SENTIMENT_PER_POST_ROW = _weekly_engagement_sql(
    _engagement_sql("SELECT post_id, subreddit FROM forum_posts")
)

PAST_ONLY_ENGAGEMENT = f"""
SELECT own_week + 7 AS week, subreddit, count(*) AS n_comments, max(n_history) AS n_history,
       avg(sentiment * z) AS avg_engagement
FROM (
    SELECT *, count(*) OVER past AS n_history,
           (score - avg(score) OVER past) / nullif(stddev_samp(score) OVER past, 0)
           * CASE WHEN min(score) OVER past < max(score) OVER past THEN 1 END AS z
    FROM ({_COMMENTS_WITH_COMMUNITY}) WHERE score IS NOT NULL
    WINDOW past AS (PARTITION BY subreddit ORDER BY own_week
                    RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING))
GROUP BY ALL"""

SENTIMENT_SPIKES = f"""
WITH weeks AS (
    SELECT subreddit, own_week AS week, count(*) AS n_comments, avg(sentiment) AS avg_sentiment
    FROM ({_COMMENTS_WITH_COMMUNITY}) GROUP BY ALL
), judged AS (
    SELECT this.*, avg(past.avg_sentiment) AS baseline, stddev_samp(past.avg_sentiment) AS std, count(*) AS n_past
    FROM weeks this JOIN weeks past
        ON past.subreddit = this.subreddit AND past.week BETWEEN this.week - 84 AND this.week - 7
    GROUP BY ALL
)
SELECT * EXCLUDE (std, n_past), (avg_sentiment - baseline) / std AS deviation
FROM judged WHERE n_past >= 4 AND std > 1e-9 AND abs(deviation) >= 3"""

TOPIC_SENTIMENT_ROLLUP = f"""
SELECT search_query, subreddit, year, count(*) AS n_comments, count(DISTINCT post_id) AS n_posts,
       avg(sentiment) AS avg_sentiment, {CATEGORY_SHARES}
FROM (SELECT *, year(created_utc)::INT AS year FROM ({_COMMENTS_WITH_COMMUNITY}))
GROUP BY ROLLUP (search_query, subreddit, year) HAVING count(*) > 0"""

COMMUNITY_APPROVAL_CORRELATION = f"""
SELECT subreddit, party, count(*) AS n_weeks, {correlation("avg_engagement", "approving")} AS corr,
       CASE WHEN {has_variance_sql("avg_engagement")} THEN regr_slope(approving, avg_engagement) END AS slope
FROM ({WEEKLY_COMMUNITY_SENTIMENT}) JOIN ({WEEKLY_APPROVAL}) USING (week)
WHERE avg_engagement IS NOT NULL AND approving IS NOT NULL GROUP BY ALL"""

COMMUNITY_AUTHOR_OVERLAP = f"""
WITH members AS (
    SELECT subreddit, author, count(*) OVER (PARTITION BY subreddit) AS n_authors
    FROM forum_comments JOIN ({POST_COMMUNITIES}) USING (post_id) WHERE author <> 'None' GROUP BY subreddit, author
)
SELECT *, n_shared / (n_authors_a + n_authors_b - n_shared) AS jaccard
FROM (SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b,
             a.n_authors AS n_authors_a, b.n_authors AS n_authors_b, count(*) AS n_shared
      FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY ALL)"""

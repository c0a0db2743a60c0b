"""DuckDB SQL for the queries in `discussion`."""

from pollmood.queries.inputs_sql import (
    CURRENT_COMMENTS,
    CURRENT_POSTS,
    SCORED_CURRENT_COMMENTS,
    CATEGORY_SHARES,
    week_start_sql,
    score_text_sql,
)

# Pair each comment with itself and all its ancestors. Traversal stops at visited comments to guard against cycles.
_ANCESTORS = f"""
WITH RECURSIVE nodes AS ({CURRENT_COMMENTS}), walk AS (
    SELECT comment_id, comment_id AS ancestor, parent_id, [comment_id] AS seen FROM nodes
    UNION ALL
    SELECT walk.comment_id, up.comment_id, up.parent_id, list_append(seen, up.comment_id)
    FROM walk JOIN nodes up ON walk.parent_id = 't1_' || up.comment_id WHERE NOT list_contains(seen, up.comment_id)
)
SELECT comment_id, ancestor, parent_id, (len(seen) - 1)::INT AS hops FROM walk"""

POST_RECEPTION = f"""
SELECT post_id, subreddit, sentiment AS title_sentiment, coalesce(n, 0) AS n_collected,
       avg_comment_sentiment, pct_positive, pct_negative,
       CASE WHEN num_comments > 0 THEN n_collected / num_comments END AS coverage
FROM ({score_text_sql(CURRENT_POSTS, "title")})
LEFT JOIN (SELECT post_id, count(*) AS n, avg(sentiment) AS avg_comment_sentiment, {CATEGORY_SHARES}
           FROM ({SCORED_CURRENT_COMMENTS}) GROUP BY post_id) USING (post_id)"""

REPLY_SENTIMENT_TRANSITIONS = f"""
WITH nodes AS ({SCORED_CURRENT_COMMENTS})
SELECT up.sentiment_category AS parent_category, reply.sentiment_category AS reply_category, count(*) AS n_replies,
       (count(*) / sum(count(*)) OVER (PARTITION BY up.sentiment_category))::DOUBLE AS share,
       avg(reply.score) AS avg_reply_score
FROM nodes reply JOIN nodes up ON reply.parent_id = 't1_' || up.comment_id GROUP BY 1, 2"""

THREAD_ROOTS = f"""
WITH nodes AS ({CURRENT_COMMENTS}), tops AS (
    SELECT * FROM ({_ANCESTORS}) walk ANTI JOIN nodes ON walk.parent_id = 't1_' || nodes.comment_id
)
SELECT comment_id, ancestor AS top_id, hops, coalesce(starts_with(tops.parent_id, 't3_'), false) AS reaches_post
FROM nodes LEFT JOIN tops USING (comment_id)"""

SUBTREE_SENTIMENT = f"""
WITH nodes AS ({SCORED_CURRENT_COMMENTS}), below AS (
    SELECT ancestor, hops, sentiment FROM ({_ANCESTORS}) JOIN nodes USING (comment_id) WHERE hops > 0
)
SELECT comment_id, count(hops) AS n_descendants, coalesce(max(hops), 0) AS levels_below,
       avg(below.sentiment) AS avg_sentiment
FROM nodes LEFT JOIN below ON ancestor = comment_id GROUP BY comment_id"""

AUTHOR_INFLUENCE = f"""
WITH RECURSIVE nodes AS (SELECT * FROM ({CURRENT_COMMENTS}) WHERE author <> 'None'), links AS (
    SELECT reply.author AS source, up.author AS target, count(*) OVER (PARTITION BY reply.author) AS n_sent
    FROM nodes reply JOIN nodes up ON reply.parent_id = 't1_' || up.comment_id AND reply.author <> up.author
), authors AS (
    SELECT author, count(*) OVER () AS n FROM (SELECT source AS author FROM links UNION SELECT target FROM links)
), ranks AS (
    SELECT 0 AS step, author, 1 / n AS influence FROM authors
    UNION ALL (
        WITH sent AS (
            SELECT step, target, sum(influence / coalesce(n_sent, 1)) AS amount
            FROM ranks LEFT JOIN links ON source = author WHERE step < 20 GROUP BY ALL
        )
        SELECT (SELECT max(step) + 1 FROM sent), author,
               0.15 / n + 0.85 * (coalesce(amount, 0) + coalesce((SELECT amount FROM sent WHERE target IS NULL), 0) / n)
        FROM authors LEFT JOIN sent ON target = author WHERE EXISTS (SELECT * FROM sent)
    )
)
SELECT author, count(target) AS n_replies_received, influence
FROM ranks LEFT JOIN links ON target = author WHERE step = 20 GROUP BY ALL"""

AUTHOR_PANEL_SHIFT = f"""
WITH tones AS (
    SELECT author, {week_start_sql("created_utc")} AS week, avg(sentiment) AS tone FROM ({SCORED_CURRENT_COMMENTS})
    WHERE author <> 'None' AND created_utc IS NOT NULL GROUP BY ALL
)
SELECT this.week, count(*) AS n_authors, avg(this.tone) AS avg_tone, count(earlier.tone) AS n_returning,
       avg(this.tone) - (SELECT avg(tone) FROM tones WHERE week = this.week - 7) AS total_change,
       avg(this.tone - earlier.tone) AS opinion_change,
       avg(this.tone) - (SELECT avg(tone) FROM tones WHERE week = this.week - 7) - opinion_change AS turnover_change
FROM tones this LEFT JOIN tones earlier ON earlier.author = this.author AND earlier.week = this.week - 7
GROUP BY this.week"""

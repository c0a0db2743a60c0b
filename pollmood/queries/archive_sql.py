"""DuckDB SQL for the queries in `archive`."""

from pollmood.queries.inputs_sql import COMMENTS, POSTS


def _matches_query(query: str) -> str:
    return rf"""list_bool_and(list_transform(regexp_extract_all(lower({query}), '\S+'), lambda term:
        contains(lower(coalesce(title, '')), term) OR contains(lower(coalesce(selftext, '')), term)))"""


def _in_period(period: str, end: str) -> str:
    return f"""created_utc <= {end}
        AND ({period} = 'all' OR created_utc >= {end} - TRY_CAST('1 ' || {period} AS INTERVAL))"""


_DATED_POSTS = "SELECT * REPLACE (make_timestamp((created_utc * 1e6)::BIGINT) AS created_utc) FROM archive_posts"
_IN_STUDY_PERIOD = (
    "created_utc BETWEEN TIMESTAMP '2025-01-20' AND TIMESTAMP '2025-04-16'"
)

NORMALIZED_POSTS = f"""
SELECT * REPLACE ('https://forum.example' || permalink AS permalink,
                  CASE WHEN is_self THEN selftext ELSE '' END AS selftext)
FROM ({_DATED_POSTS})"""

MATCHING_POSTS = f"""
SELECT post_id, subreddit, title, score FROM archive_posts
WHERE subreddit IN ('civicporch', 'redgranary', 'DocksideVoices') AND {_matches_query("'Farm BILL'")}"""

POSTS_IN_STUDY_PERIOD = f"SELECT * FROM ({NORMALIZED_POSTS}) WHERE {_IN_STUDY_PERIOD}"

POSTS_OF_LAST_YEAR = f"""
SELECT * FROM ({NORMALIZED_POSTS}) WHERE created_utc BETWEEN TIMESTAMP '2024-04-16' AND TIMESTAMP '2025-04-16'"""

POSTS_WITH_COMMENTS = (
    f"SELECT * FROM ({NORMALIZED_POSTS}) WHERE num_comments IS DISTINCT FROM 0"
)

RECENT_POST_COUNTS = f"""
SELECT period, count(post_id) AS n_posts, min(created_utc) AS first_created, sum(score)::BIGINT AS score_sum
FROM (SELECT unnest(['hour', 'day', 'week', 'month', 'year', 'all']) AS period)
LEFT JOIN ({_DATED_POSTS}) ON {_in_period("period", "TIMESTAMP '2025-04-16'")}
GROUP BY period"""

CAPPED_POSTS = f"""
SELECT row_number() OVER (ORDER BY priority, created_utc DESC NULLS LAST, post_id)::INT AS post_rank,
       post_id, subreddit, created_utc
FROM ({_DATED_POSTS})
JOIN (VALUES ('wonkcellar', 1), ('askrightbank', 2), ('redgranary', 3)) AS listed(subreddit, priority) USING (subreddit)
QUALIFY post_rank <= 100"""

FLATTENED_THREADS = """
WITH RECURSIVE roots AS (
    SELECT post_id, (CASE WHEN json_valid(comments_json) THEN comments_json END) -> '$[*]' AS nodes FROM archive_threads
), tree AS (
    SELECT post_id, [generate_subscripts(nodes, 1)] AS place, unnest(nodes) AS node FROM roots
    UNION ALL
    SELECT post_id, list_append(place, generate_subscripts(nodes, 1)), unnest(nodes)
    FROM (SELECT post_id, place, node -> '$.replies[*]' AS nodes FROM tree WHERE (node ->> 'kind') = 'comment')
)
SELECT post_id, node ->> 'comment_id' AS comment_id, node ->> 'author' AS author,
       make_timestamp((TRY_CAST(node ->> 'created_utc' AS DOUBLE) * 1e6)::BIGINT) AS created_utc,
       TRY_CAST(node ->> 'score' AS BIGINT) AS score, node ->> 'body' AS body,
       'https://forum.example' || (node ->> 'permalink') AS permalink, node ->> 'parent_id' AS parent_id,
       starts_with(node ->> 'parent_id', 't3_') AS is_root, coalesce(TRY_CAST(node ->> 'depth' AS INT), 0) AS depth,
       row_number() OVER (PARTITION BY post_id ORDER BY len(place), place)::INT AS bfs_rank
FROM tree
WHERE (node ->> 'kind') = 'comment' AND (node ->> 'comment_id') IS NOT NULL AND (node ->> 'parent_id') IS NOT NULL
  AND json_type(node, '$.created_utc') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"""

ARCHIVE_COMMENTS = f"SELECT * EXCLUDE (bfs_rank) FROM ({FLATTENED_THREADS})"

FIRST_COMMENTS_PER_POST = f"""
SELECT post_id, bfs_rank, comment_id, parent_id, score FROM ({FLATTENED_THREADS}) WHERE bfs_rank <= 5"""

TOPIC_COMMENTS = f"""
SELECT subreddit, c.* FROM ({ARCHIVE_COMMENTS}) c
JOIN (
    SELECT post_id, subreddit FROM ({_DATED_POSTS})
    WHERE subreddit IN ('civicporch', 'bluelantern', 'redgranary', 'askleftbank', 'askrightbank', 'wonkcellar')
      AND {_matches_query("'farm bill'")} AND {_IN_STUDY_PERIOD} AND num_comments IS DISTINCT FROM 0
) USING (post_id)"""

_REQUEST_CTES = rf"""
WITH dated AS (
    SELECT * REPLACE (make_timestamp(epoch_us(run_at)) AS run_at),
           TRY_CAST(regexp_extract(start_date, '^\d{{4}}-\d\d-\d\d$') AS TIMESTAMP) AS since,
           TRY_CAST(regexp_extract(end_date, '^\d{{4}}-\d\d-\d\d$') AS TIMESTAMP) AS till
    FROM search_requests
), valid AS (
    SELECT * FROM dated
    WHERE regexp_matches(search_query, '\S') AND len(subreddits) > 0
      AND (time_filter IS NULL
           OR (start_date IS NULL AND time_filter IN ('hour', 'day', 'week', 'month', 'year', 'all')))
      AND (start_date IS NULL) = (since IS NULL) AND (end_date IS NULL) = (till IS NULL)
), hits AS (
    SELECT *, coalesce(created_utc BETWEEN coalesce(since, created_utc) AND coalesce(till, run_at), false) AS in_dates
    FROM valid JOIN ({_DATED_POSTS}) ON list_contains(subreddits, subreddit)
    WHERE {_matches_query("search_query")} AND (time_filter IS NULL OR ({_in_period("time_filter", "run_at")}))
), kept AS (
    SELECT * FROM hits WHERE in_dates
    QUALIFY post_limit IS NULL OR post_limit >= row_number() OVER (
        PARTITION BY request_id ORDER BY list_position(subreddits, subreddit), created_utc DESC, post_id)
), fetched AS (
    SELECT request_id, c.* FROM kept JOIN ({FLATTENED_THREADS}) c USING (post_id)
    WHERE num_comments IS DISTINCT FROM 0 AND (comment_limit IS NULL OR bfs_rank <= comment_limit)
)"""

REQUESTED_POSTS = f"{_REQUEST_CTES} SELECT title, created_utc, score FROM kept"

REQUESTED_COMMENTS = f"{_REQUEST_CTES} SELECT body, created_utc, score FROM fetched"

REQUEST_OUTCOMES = f"""{_REQUEST_CTES}
SELECT request_id, 'ok' AS status,
       (SELECT count(*) FROM kept WHERE request_id = v.request_id) AS n_posts,
       (SELECT count(*) FROM fetched WHERE request_id = v.request_id) AS n_comments,
       (SELECT count(*) FROM hits WHERE request_id = v.request_id AND NOT in_dates) AS n_date_rejected
FROM valid v
UNION ALL
SELECT request_id, 'invalid', NULL, NULL, NULL FROM search_requests ANTI JOIN valid USING (request_id)"""

TAGGED_ARCHIVE_POSTS = f"SELECT 'archive' AS origin, * FROM ({NORMALIZED_POSTS})"

COMBINED_POSTS = f"SELECT 'export' AS origin, * FROM ({POSTS}) UNION ALL BY NAME {TAGGED_ARCHIVE_POSTS}"

COMBINED_COMMENTS = f"{COMMENTS} UNION ALL BY NAME {ARCHIVE_COMMENTS}"

"""DuckDB SQL for the queries in `storage`."""

from pollmood.queries.inputs_sql import COMMENTS, POSTS

COMMENT_RECORDS = f"SELECT * EXCLUDE (search_query, collected_at) FROM ({COMMENTS})"

APPROVAL_DAYS = "SELECT * FROM approval_days"

POST_RECORDS_WITHOUT_EMPTY_TEXT = f"""
SELECT nullif(subreddit, '') AS subreddit, nullif(post_id, '') AS post_id, nullif(title, '') AS title,
       nullif(author, '') AS author, created_utc, score, upvote_ratio, num_comments, nullif(url, '') AS url,
       nullif(permalink, '') AS permalink, is_self, nullif(selftext, '') AS selftext
FROM ({POSTS})"""

NET_APPROVAL = (
    "SELECT poll_date, party, approving - disapproving AS net FROM approval_days"
)

"""DuckDB SQL for the intermediate results in `inputs`. Timestamps are returned as timezone-naive UTC."""


def _select_in_utc(table: str) -> str:
    return f"""
    SELECT * REPLACE (make_timestamp(epoch_us(created_utc)) AS created_utc,
                      make_timestamp(epoch_us(collected_at)) AS collected_at)
    FROM {table}"""


def week_start_sql(expr: str) -> str:
    return f"date_trunc('week', {expr})::DATE"


def has_variance_sql(expr: str, over: str = "") -> str:
    return f"max({expr}) {over} - min({expr}) {over} > 1e-11 * max(abs({expr})) {over}"


def correlation(x: str, y: str, over: str = "") -> str:
    """Build a correlation expression that is null if either input is constant. Assumes both inputs are non-null."""
    return f"CASE WHEN {has_variance_sql(x, over)} AND {has_variance_sql(y, over)} THEN corr({x}, {y}) {over} END"


def category_share_sql(category: str) -> str:
    return f"avg((sentiment_category = '{category}')::INT)"


def polar_tokens_sql(source: str, text_column: str) -> str:
    """Build SQL that returns one row per polar token in each distinct text, scored in units of 1/20,000."""
    return rf"""
    WITH texts AS (
        SELECT txt, regexp_extract_all(lower(replace(txt, '’', '''')), '[\p{{L}}'']+') AS words
        FROM (SELECT DISTINCT {text_column} AS txt FROM ({source}))
    ), in_context AS (
        SELECT txt, word, kind, strength::BIGINT AS strength,
               lag(kind) OVER w AS kind_1, lag(strength) OVER w AS strength_1, lag(kind, 2) OVER w AS kind_2
        FROM (SELECT txt, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        LEFT JOIN sentiment_lexicon USING (word)
        WINDOW w AS (PARTITION BY txt ORDER BY place)
    )
    SELECT txt, word,
           CASE WHEN kind_1 = 'intensifier' THEN greatest(-10000, least(10000, strength * strength_1))
                ELSE strength * 100 END
           * CASE WHEN kind_1 = 'negator' OR (kind_1 = 'intensifier' AND kind_2 = 'negator') THEN -1 ELSE 2 END AS worth
    FROM in_context WHERE kind = 'polar'"""


def score_text_sql(source: str, text_column: str) -> str:
    return f"""
    SELECT r.*, coalesce(total / (20000 * n), 0)::DOUBLE AS sentiment,
           CASE WHEN total >= 1000 * n THEN 'positive' WHEN total <= -1000 * n THEN 'negative'
                ELSE 'neutral' END AS sentiment_category,
           strftime(created_utc, '%a') AS day_of_week
    FROM ({source}) r
    LEFT JOIN (SELECT txt, sum(worth) AS total, count(*) AS n FROM ({polar_tokens_sql(source, text_column)}) GROUP BY txt)
        ON txt = r.{text_column}"""


def _latest_records_sql(source: str, key: str, order_columns: str) -> str:
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in order_columns.split(", ")
    )
    return f"""
    SELECT {key}, {order_columns}, min(collected_at) OVER (PARTITION BY {key}) AS first_collected_at
    FROM ({source}) WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"""


POSTS = _select_in_utc("forum_posts")
COMMENTS = _select_in_utc("forum_comments")
SCORED_POSTS = score_text_sql(POSTS, "title")
SCORED_COMMENTS = score_text_sql(COMMENTS, "body")
CURRENT_POSTS = _latest_records_sql(
    POSTS,
    "post_id",
    "collected_at, score, num_comments, subreddit, title, created_utc, search_query",
)
CURRENT_COMMENTS = _latest_records_sql(
    COMMENTS,
    "comment_id",
    "collected_at, score, body, author, parent_id, post_id, created_utc",
)
SCORED_CURRENT_COMMENTS = score_text_sql(CURRENT_COMMENTS, "body")
POST_COMMUNITIES = "SELECT post_id, min(subreddit) AS subreddit, count(*) AS n_post_rows FROM forum_posts GROUP BY ALL"
CATEGORY_SHARES = f"{category_share_sql('positive')} AS pct_positive, {category_share_sql('negative')} AS pct_negative"

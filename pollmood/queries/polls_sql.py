"""DuckDB SQL for the queries in `polls`."""

from pollmood.queries.inputs_sql import (
    POSTS,
    SCORED_COMMENTS,
    CATEGORY_SHARES,
    week_start_sql,
    has_variance_sql,
)


def _parse_date_sql(expr: str) -> str:
    date_pattern = r"\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d|[A-Za-z]{3} \d\d?, \d{4}"
    return f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{date_pattern}')
        THEN try_strptime(trim({expr}, ' '), ['%m/%d/%Y', '%Y-%m-%d', '%b %d, %Y'])::DATE END"""


_REPAIRED_START = (
    "CASE start_date WHEN '12/1/2/021' THEN '12/1/2021' ELSE start_date END"
)
_FIELD_DAY = "unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE"
_MEANS = "avg(approving) AS avg_approval, avg(disapproving) AS avg_disapproval"
_EXTREMES = """min(approving) AS min_approval, max(approving) AS max_approval,
       min(disapproving) AS min_disapproval, max(disapproving) AS max_disapproval"""
_DAILY_READINGS = """
SELECT poll_date, avg(approving) AS approving FROM approval_days WHERE approving IS NOT NULL GROUP BY poll_date"""

TABLE_CELLS = r"""
WITH first_tables AS (
    SELECT page_id, regexp_extract(html, '(?is)<table\b(.*?)</table\s*>', 1) AS markup FROM poll_pages
), grids AS (
    SELECT page_id, list_transform(regexp_extract_all(markup, '(?is)<tr\b.*?</tr\s*>'), lambda tr:
        list_transform(regexp_extract_all(tr, '(?is)<t[dh]\b.*?</t[dh]\s*>'), lambda cell:
            nullif(cell.regexp_replace('<[^>]*>', '', 'g')
                       .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
                       .replace('&nbsp;', ' ').replace('&amp;', '&')
                       .regexp_replace('[\s\p{Z}]+', ' ', 'g').trim(), ''))) AS grid
    FROM first_tables WHERE NOT regexp_matches(markup, '(?i)<table\b|<[^>]*\s(col|row)span\b')
), data_rows AS (
    SELECT page_id, grid[1] AS headers, unnest(grid[2:]) AS cells, generate_subscripts(grid[2:], 1) AS row_no FROM grids
)
SELECT page_id, row_no::INT AS row_no, place::INT AS column_no, headers[place] AS header, cells[place] AS cell_text
FROM (SELECT *, generate_subscripts(headers, 1) AS place FROM data_rows)"""

DAILY_APPROVAL_FROM_PAGES = rf"""
WITH leftmost AS (
    SELECT *, TRY_CAST(regexp_extract(cell_text, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS number FROM ({TABLE_CELLS})
    QUALIFY column_no = min(column_no) OVER (PARTITION BY page_id, header)
), polls AS (
    SELECT page_id, row_no,
           max(cell_text) FILTER (header = 'Start Date') AS start_date,
           max(cell_text) FILTER (header = 'End Date') AS end_date,
           max(number) FILTER (header = 'Approving') AS approving,
           max(number) FILTER (header = 'Disapproving') AS disapproving,
           max(number) FILTER (header = 'Unsure/NoData') AS unsure
    FROM leftmost GROUP BY ALL
)
SELECT {_FIELD_DAY} AS poll_date, approving, disapproving, unsure, party
FROM (SELECT * REPLACE ({_parse_date_sql(_REPAIRED_START)} AS start_date, {_parse_date_sql("end_date")} AS end_date) FROM polls)
JOIN poll_pages USING (page_id) LEFT JOIN poll_terms USING (term)
WHERE start_date <= end_date"""

REPAIRED_POLLS = f"SELECT * REPLACE ({_REPAIRED_START} AS start_date) FROM poll_rows"

POLLS_WITH_START_AND_APPROVAL = (
    "SELECT * FROM poll_rows WHERE start_date IS NOT NULL AND approving IS NOT NULL"
)

PARSED_START_DATES = f"SELECT poll_id, start_date AS written, {_parse_date_sql('start_date')} AS start_date FROM poll_rows"

CLEANED_POLLS = f"""
SELECT poll_id, party, first_day AS start_date, last_day AS end_date,
       CASE WHEN first_day <= last_day THEN last_day - first_day + 1 END::INT AS n_days,
       approving, disapproving, unsure,
       CASE WHEN polls.start_date IS NULL THEN 'no_start' WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
            WHEN last_day < first_day THEN 'reversed' ELSE 'ok' END AS status
FROM (SELECT *, {_parse_date_sql(_REPAIRED_START)} AS first_day, {_parse_date_sql("end_date")} AS last_day FROM poll_rows) polls
LEFT JOIN poll_terms USING (term)"""

POLL_DAYS = f"""
SELECT poll_id, {_FIELD_DAY} AS poll_date, approving, disapproving, unsure, party
FROM ({CLEANED_POLLS}) WHERE status = 'ok'"""

POLLS_PER_DAY = f"SELECT poll_date, count(*) AS n_polls FROM ({POLL_DAYS}) GROUP BY ALL"

DAYS_AFTER_CUTOFF = "SELECT * FROM approval_days WHERE poll_date > DATE '2009-01-01'"

SORTED_DAYS = "SELECT * FROM approval_days ORDER BY party, poll_date"

APPROVAL_SUMMARY = f"SELECT {_MEANS}, {_EXTREMES} FROM approval_days"
APPROVAL_BY_PARTY = f"SELECT party, {_MEANS} FROM approval_days GROUP BY ALL"
APPROVAL_BY_YEAR = (
    f"SELECT year(poll_date)::INT AS year, {_MEANS} FROM approval_days GROUP BY ALL"
)
APPROVAL_BY_PARTY_YEAR = f"SELECT party, year(poll_date)::INT AS year, {_MEANS} FROM approval_days GROUP BY ALL"


def _approval_summaries_sql(period: str, poll_days_sql: str) -> str:
    return f"""
    WITH days AS (SELECT *, year(poll_date)::INT AS year FROM ({poll_days_sql}))
    SELECT '{period}' AS period, * FROM (
        SELECT 'party_year' AS breakdown, party, year, {_MEANS} FROM days GROUP BY party, year
        UNION ALL BY NAME SELECT 'party' AS breakdown, party, {_MEANS} FROM days GROUP BY party
        UNION ALL BY NAME SELECT 'year' AS breakdown, year, {_MEANS} FROM days GROUP BY year
        UNION ALL BY NAME SELECT 'overall' AS breakdown, {_MEANS}, {_EXTREMES} FROM days)"""


ALL_APPROVAL_SUMMARIES = f"""
SELECT * FROM ({_approval_summaries_sql("all", "SELECT * FROM approval_days")})
UNION ALL SELECT * FROM ({_approval_summaries_sql("after_cutoff", DAYS_AFTER_CUTOFF)})"""

WEEKLY_APPROVAL = f"""
SELECT {week_start_sql("poll_date")} AS week, party, count(*) AS n_poll_days, avg(approving) AS approving
FROM approval_days GROUP BY ALL"""

COVERAGE_RUNS = f"""
WITH days AS (
    SELECT day, count(poll_date) AS n, CASE n WHEN 0 THEN 'gap' WHEN 1 THEN 'single' ELSE 'overlap' END AS coverage
    FROM (SELECT {_FIELD_DAY} AS day
          FROM (SELECT min(poll_date) AS start_date, max(poll_date) AS end_date FROM approval_days))
    LEFT JOIN approval_days ON poll_date = day GROUP BY day
)
SELECT min(day) AS first_day, max(day) AS last_day, coverage, count(*)::INT AS n_days, sum(n)::BIGINT AS n_poll_days
FROM (SELECT *, day - row_number() OVER (PARTITION BY coverage ORDER BY day)::INT AS run FROM days)
GROUP BY coverage, run"""

SMOOTHED_APPROVAL = f"""
WITH readings AS ({_DAILY_READINGS}), trend AS (
    SELECT poll_date, approving,
           list_reduce(list(approving) OVER (ORDER BY poll_date), lambda level, x: 0.1 * x + 0.9 * level) AS smoothed
    FROM readings
), days AS (
    SELECT {_FIELD_DAY} AS day FROM (SELECT min(poll_date) AS start_date, max(poll_date) AS end_date FROM readings)
)
SELECT day AS poll_date, CASE WHEN day = trend.poll_date THEN approving END AS observed, smoothed
FROM days ASOF JOIN trend ON day >= trend.poll_date"""

NAIVE_FORECAST = f"""
WITH labels AS (SELECT * FROM ({WEEKLY_APPROVAL}) WHERE approving IS NOT NULL)
SELECT this.week, this.approving, earlier.approving - this.approving AS miss
FROM labels this JOIN labels earlier ON this.party = earlier.party AND this.week = earlier.week + 7"""

ERROR_METRICS = f"""avg(miss * miss) AS mse, avg(abs(miss)) AS mae, sqrt(mse) AS rmse,
       CASE WHEN {has_variance_sql("approving")} THEN 1 - mse / var_pop(approving) END AS r2"""

YEARLY_NAIVE_FORECAST_ERRORS = f"""
SELECT year(week)::INT AS year, count(*) AS n, {ERROR_METRICS} FROM ({NAIVE_FORECAST}) GROUP BY 1"""

APPROVAL_AS_OF_POSTS = f"""
SELECT post_id, created_utc, collected_at, poll_date, approving, (created_utc::DATE - poll_date)::INT AS age_days
FROM ({POSTS}) ASOF LEFT JOIN ({_DAILY_READINGS}) ON created_utc::DATE >= poll_date"""

SENTIMENT_BEFORE_POLLS = f"""
SELECT poll_id, start_date, end_date, approving,
       count(sentiment) AS n_comments, avg(sentiment) AS avg_sentiment, {CATEGORY_SHARES}
FROM ({CLEANED_POLLS}) LEFT JOIN ({SCORED_COMMENTS}) ON created_utc::DATE BETWEEN start_date - 7 AND end_date
WHERE status = 'ok' GROUP BY ALL"""

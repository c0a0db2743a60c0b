"""DuckDB SQL for the queries in `deliveries`."""

from pollmood.queries.inputs_sql import score_text_sql
from pollmood.queries.reports_sql import combined, dashboard
from pollmood.queries.sentiment_sql import weekly
from pollmood.sources.csv_files import APPROVAL_CSV, COMMENTS_CSV, POSTS_CSV, CsvLayout

_TYPE_PATTERNS = {
    "string": "(?s).+",
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "boolean": "(?i)true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d",
}


def _files_sql(layout: CsvLayout) -> str:
    return rf"""
    SELECT *, regexp_matches(file_text, '^\x{{FEFF}}?{layout.header}\r?(\n|$)') AS header_ok
    FROM export_files WHERE regexp_full_match(file_path, '{layout.folder}/[^/]*\.csv')"""


def _records_sql(layout: CsvLayout) -> str:
    """Build SQL that parses typed records from files with a valid header. The `sound` column flags valid records."""
    types = {
        pos: field.dataType.simpleString() for pos, field in enumerate(layout.schema, 1)
    }
    cast_exprs = {
        pos: f"TRY_CAST(CASE WHEN regexp_full_match(f[{pos}], '{_TYPE_PATTERNS[dtype]}') THEN f[{pos}] END AS {dtype})"
        for pos, dtype in types.items()
    }
    select_list = ", ".join(
        f"{expr} AS {name}"
        for expr, name in zip(cast_exprs.values(), layout.schema.names, strict=True)
    )
    type_checks = " AND ".join(
        f"(f[{pos}] = '' OR {expr} IS NOT NULL)" for pos, expr in cast_exprs.items()
    )
    return rf"""
    WITH records AS (
        SELECT file_path, unnest(regexp_extract_all(file_text, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
        FROM ({_files_sql(layout)}) WHERE header_ok
    ), fields AS (
        SELECT file_path, list_transform(regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1), lambda field:
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END) AS f
        FROM records
    )
    SELECT file_path, {select_list}, len(f) = {len(types)} AND {type_checks} AS sound FROM fields"""


def _valid_records_sql(layout: CsvLayout) -> str:
    return f"SELECT * EXCLUDE (sound) FROM ({_records_sql(layout)}) WHERE sound"


_LAYOUTS = (POSTS_CSV, COMMENTS_CSV, APPROVAL_CSV)

INGESTED_COMMENTS = _valid_records_sql(COMMENTS_CSV)

INGESTED_APPROVAL = (
    f"SELECT * EXCLUDE (file_path) FROM ({_valid_records_sql(APPROVAL_CSV)})"
)

INGESTED_POSTS = rf"""
SELECT post_id, * EXCLUDE (file_path, post_id, run_time),
       CASE WHEN run_time IS NOT NULL THEN regexp_extract(file_path, '^posts/(.+)_posts_', 1) END AS search_query,
       run_time AS collected_at
FROM (
    SELECT *, try_strptime(regexp_extract(file_path, '/.+_posts_(\d{{8}}_\d{{6}})\.csv$', 1),
                           '%Y%m%d_%H%M%S') AS run_time
    FROM ({_valid_records_sql(POSTS_CSV)}))"""

FILE_MANIFEST = f"""
SELECT file_path, CASE header_ok WHEN true THEN 'loaded' WHEN false THEN 'bad_header' ELSE 'ignored' END AS status,
       count(*) FILTER (sound) AS n_loaded, count(*) FILTER (NOT sound) AS n_rejected
FROM export_files
LEFT JOIN ({" UNION ALL ".join(f"SELECT file_path, header_ok FROM ({_files_sql(layout)})" for layout in _LAYOUTS)})
    USING (file_path)
LEFT JOIN ({" UNION ALL ".join(f"SELECT file_path, sound FROM ({_records_sql(layout)})" for layout in _LAYOUTS)})
    USING (file_path)
GROUP BY ALL"""

BATCH_COUNTS = f"""
WITH loaded AS (
    SELECT file_path, CASE WHEN delivered_at < TIMESTAMPTZ '2021-01-01 00:00:00+00' THEN 1
                           WHEN delivered_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 2 ELSE 3 END AS delivery
    FROM ({INGESTED_COMMENTS}) JOIN export_files USING (file_path)
)
SELECT delivery, count(DISTINCT file_path) AS n_files, count(file_path) AS n_rows,
       sum(count(file_path)) OVER (ORDER BY delivery)::BIGINT AS rows_so_far
FROM (VALUES (1), (2), (3)) AS deliveries(delivery) LEFT JOIN loaded USING (delivery)
GROUP BY delivery"""

DASHBOARD_FROM_FILES = dashboard(
    combined(
        weekly(
            score_text_sql(INGESTED_POSTS, "title"),
            score_text_sql(INGESTED_COMMENTS, "body"),
        ),
        INGESTED_APPROVAL,
    )
)

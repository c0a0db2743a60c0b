"""Table and view names within a namespace, in pipeline order."""

RAW_POSTS = "raw_posts"
RAW_COMMENTS = "raw_comments"
RAW_APPROVAL = "raw_approval"
INGEST_MANIFEST = "ingest_manifest"

SCORED_POSTS = "scored_posts"
SCORED_COMMENTS = "scored_comments"
COMBINED = "sentiment_vs_approval"
SENTIMENT_VIEW = "sentiment_approval_view"
COMPARISON_VIEW = "method_comparison_view"
# Suffix for the variants of the combined table and its two views with one row per poll day.
POLL_DAY_SUFFIX = "_by_poll_day"

DASHBOARD = "dashboard"
CHANGES_VIEW = "period_changes"
CORRELATIONS = "correlation_matrix"


def quarantine_table_name(raw_table: str) -> str:
    """Return the name of the table holding a raw table's rejected files and records."""
    return f"{raw_table}_quarantine"

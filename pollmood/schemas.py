"""Explicit schemas for records and input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_DATE = DateType()
_TIME = TimestampType()


def _schema(base: StructType | None = None, /, **field_types: DataType) -> StructType:
    """Build a schema from `base`, using `field_types` to override existing types or append new fields."""
    base_types = {field.name: field.dataType for field in base or ()}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_types | field_types).items()
        ]
    )


POST = _schema(
    post_id=_TEXT,
    subreddit=_TEXT,
    title=_TEXT,
    author=_TEXT,
    created_utc=_TIME,
    score=_LONG,
    upvote_ratio=_DOUBLE,
    num_comments=_LONG,
    url=_TEXT,
    permalink=_TEXT,
    is_self=_FLAG,
    selftext=_TEXT,
)

COMMENT = _schema(
    post_id=_TEXT,
    comment_id=_TEXT,
    author=_TEXT,
    created_utc=_TIME,
    score=_LONG,
    body=_TEXT,
    permalink=_TEXT,
    parent_id=_TEXT,
    is_root=_FLAG,
    depth=_INT,
)

APPROVAL_DAY = _schema(
    poll_date=_DATE,
    approving=_DOUBLE,
    disapproving=_DOUBLE,
    unsure=_DOUBLE,
    party=_TEXT,
)

LEXICON = _schema(word=_TEXT, kind=_TEXT, strength=_INT)

# A collection run is identified by its search query and collection timestamp.
RUN_KEY = ("search_query", "collected_at")

PERCENTAGE_COLUMNS = ("approving", "disapproving", "unsure")

# A comment's parent_id is one of these prefixes followed by the id of a post or of another comment.
POST_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"

# Sentinel author value for rows collected from deleted accounts.
DELETED_AUTHOR = "None"

TABLES = {
    "forum_posts": _schema(POST, search_query=_TEXT, collected_at=_TIME),
    "forum_comments": _schema(COMMENT, search_query=_TEXT, collected_at=_TIME),
    "archive_posts": _schema(POST, created_utc=_DOUBLE),
    "archive_threads": _schema(post_id=_TEXT, comments_json=_TEXT),
    "search_requests": _schema(
        request_id=_LONG,
        search_query=_TEXT,
        subreddits=ArrayType(_TEXT),
        post_limit=_LONG,
        comment_limit=_LONG,
        time_filter=_TEXT,
        start_date=_TEXT,
        end_date=_TEXT,
        run_at=_TIME,
    ),
    "export_files": _schema(file_path=_TEXT, delivered_at=_TIME, file_text=_TEXT),
    "poll_pages": _schema(page_id=_LONG, term=_TEXT, url=_TEXT, html=_TEXT),
    "poll_rows": _schema(
        poll_id=_LONG,
        term=_TEXT,
        start_date=_TEXT,
        end_date=_TEXT,
        approving=_DOUBLE,
        disapproving=_DOUBLE,
        unsure=_DOUBLE,
    ),
    "approval_days": APPROVAL_DAY,
    "poll_terms": _schema(term=_TEXT, party=_TEXT),
    "sentiment_lexicon": LEXICON,
}

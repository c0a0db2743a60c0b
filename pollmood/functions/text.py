"""Tokenization, search term matching and strict parsing of strings into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from pollmood.functions.dates import parse_date, parse_timestamp
from pollmood.schemas import COMMENT_PREFIX

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"


def tokenize(text: Column) -> Column:
    """Extract lowercase tokens of Unicode letters and apostrophes, normalizing curly apostrophes to straight ones."""
    return F.regexp_extract_all(
        F.lower(F.replace(text, F.lit("’"), F.lit("'"))), F.lit(r"[\p{L}']+"), 0
    )


def search_terms(query: Column) -> Column:
    """Lowercase a search query and split it on whitespace."""
    return F.regexp_extract_all(F.lower(query), F.lit(r"(?U)\S+"), 0)


def searchable_text(*fields: Column) -> Column:
    """Lowercase the fields and join them with newlines, so a search term cannot match across fields."""
    return F.lower(F.concat_ws("\n", *fields))


def contains_all(text: Column, terms: Column) -> Column:
    """Check whether every term is a literal substring of `text`."""
    return F.forall(terms, lambda term: text.contains(term))


def _cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string such as '42' or '42.5' as a double, or return null if invalid."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, DoubleType())


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, or return null. Unlike a cast, this rejects ' 7', 'NaN', 'yes' and partial dates."""
    match data_type:
        case StringType():
            return text
        case IntegerType() | LongType():
            return _cast_if_matches(text, _INTEGER_PATTERN, data_type)
        case DoubleType():
            number = _cast_if_matches(
                text, rf"{_DECIMAL_PATTERN}(?:[eE]{_INTEGER_PATTERN})?", data_type
            )
            return F.when(F.abs(number) < float("inf"), number)
        case BooleanType():
            return _cast_if_matches(text, "(?i)true|false", data_type)
        case DateType():
            return parse_date(text)
        case TimestampType():
            return parse_timestamp(text)
    raise TypeError(f"Cannot read {data_type.simpleString()} values from text")


def parent_comment_id(parent_id: Column) -> Column:
    """Return the ID of a reply's parent comment, or null for top-level comments."""
    return F.when(
        parent_id.startswith(COMMENT_PREFIX),
        F.substr(parent_id, F.lit(len(COMMENT_PREFIX) + 1)),
    )

"""Regex-based parsing of flat HTML tables with one header row, inline markup and common entities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG_NAME_END = r"(?=[\s/>])"
_TAG_PIECE = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])"""
_TAG_REST = rf"{_TAG_PIECE}*+>"
_SPAN_ATTRIBUTE = r"""(?<=[\s"'/])(?:col|row)span(?=[\s=/>])"""
_NON_CONTENT_PATTERN = rf"(?is)<!--.*?-->|<(script|style){_TAG_NAME_END}.*?</\1\s*>"

# HTML entities to decode. `&amp;` comes last to avoid double decoding.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def extract_first_table(html: Column) -> Column:
    """Extract a page's first table, excluding its closing tag. Returns an empty string if there is no closed table."""
    content = F.regexp_replace(html, _NON_CONTENT_PATTERN, "")
    return F.regexp_extract(content, rf"(?is)(<table{_TAG_NAME_END}.*?)</table\s*>", 1)


def get_table_error(table_html: Column) -> Column:
    """Return an error code if the output of `extract_first_table` cannot be parsed as a flat table, else null."""
    return (
        F.when(table_html.isNull(), "no_html")
        .when(table_html == "", "no_table")
        .when(table_html.rlike(rf"(?i)(?!\A)<table{_TAG_NAME_END}"), "nested_table")
        .when(
            table_html.rlike(
                rf"(?i)<[a-z](?:(?!{_SPAN_ATTRIBUTE}){_TAG_PIECE})*+{_SPAN_ATTRIBUTE}"
            ),
            "spanning_cells",
        )
    )


def _extract_inner_html(html: Column, tag: str) -> Column:
    """Extract the inner HTML of each `tag` element. As in HTML, an unclosed element ends where the next one starts."""
    pattern = rf"(?is)<{tag}{_TAG_NAME_END}{_TAG_REST}((?:[^<]++|<(?!/?{tag}{_TAG_NAME_END}))*+)"
    return F.regexp_extract_all(html, F.lit(pattern), 1)


def extract_table_rows(table_html: Column) -> Column:
    """Extract the inner HTML of each table row."""
    return _extract_inner_html(table_html, "tr")


def visible_text(html: Column) -> Column:
    """Strip tags, decode entities and collapse whitespace."""
    text = F.regexp_replace(html, rf"<[A-Za-z/!]{_TAG_REST}", "")
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def extract_row_cells(row_html: Column) -> Column:
    """Extract the text of each cell in a row, with null for empty cells."""
    return F.transform(
        F.transform(_extract_inner_html(row_html, "t[dh]"), visible_text),
        lambda text: F.nullif(text, F.lit("")),
    )

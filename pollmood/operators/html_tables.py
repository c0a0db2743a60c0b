"""The first table of each stored web page, read with native expressions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollmood.functions import html


def rejected_pages(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The pages that give no rows, with the `problem`: 'no_html', 'no_table', 'nested_table' or 'spanning_cells'."""
    return (
        _extract_first_tables(pages, html_column)
        .filter(F.col("problem").isNotNull())
        .drop("table")
    )


def _extract_first_tables(pages: DataFrame, html_column: str) -> DataFrame:
    # Behind a generator the page is searched once, not again by every filter on the result.
    tables = pages.withColumn(
        "table", F.explode(F.array(html.extract_first_table(F.col(html_column))))
    ).drop(html_column)
    return tables.withColumn("problem", html.get_table_error(F.col("table")))


def extract_data_rows(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """One row per table row after the first: the page's other columns, `row_no` from 1, `headers` and `cells`."""
    page_columns = pages.drop(html_column).columns
    return (
        _extract_first_tables(pages, html_column)
        .filter(F.col("problem").isNull())
        .withColumn("rows", html.extract_table_rows(F.col("table")))
        .withColumn("headers", html.extract_row_cells(F.get("rows", 0)))
        .select(
            *page_columns, "headers", F.posexplode_outer("rows").alias("row_no", "row")
        )
        .filter(F.col("row_no") > 0)
        .select(
            *page_columns,
            "row_no",
            "headers",
            html.extract_row_cells(F.col("row")).alias("cells"),
        )
    )


def get_cell_by_header(header: str) -> Column:
    """The cell of a `data_rows` row in the leftmost column with this header; null if there is none."""
    return F.get("cells", (F.array_position("headers", header) - 1).cast("int"))


def extract_html_table(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """One row per data row and header, with the cell's text. Short rows give nulls and surplus cells go."""
    cells = extract_data_rows(pages, html_column).select(
        "*", F.posexplode_outer("headers").alias("position", "header")
    )
    return cells.filter(F.col("position").isNotNull()).select(
        *pages.drop(html_column).columns,
        "row_no",
        (F.col("position") + 1).alias("column_no"),
        "header",
        F.get("cells", "position").alias("cell_text"),
    )

"""General-purpose DataFrame utilities."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tag_source(df: DataFrame, column: str, value: str) -> DataFrame:
    """Prepend a literal column that identifies the source of each row."""
    return df.select(F.lit(value).alias(column), "*")


def union_with_source(column: str, **sources: DataFrame) -> DataFrame:
    """Union DataFrames, tagging each row with the keyword argument name of its source."""
    return union_tables(
        *(tag_source(df, column, label) for label, df in sources.items())
    )


def replace_values(
    df: DataFrame, column: str, replacements: Mapping[str, str]
) -> DataFrame:
    """Replace exact-match values in `column`, such as known typos."""
    return df.replace(dict(replacements), subset=[column]) if replacements else df


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the file scan."""
    return reduce(
        lambda acc, column: acc.filter(F.col(column).isNotNull()), columns, df
    )


def fill_nulls(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Fill nulls in the given numeric columns with `value`."""
    return df.withColumns(
        {column: F.coalesce(column, F.lit(value)) for column in columns}
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates ignore it, but reports with fixed rows still emit them on empty input."""
    return union_tables(df, df.sparkSession.range(1, numPartitions=1).select())

"""Queries that round-trip a full table through each source and sink in isolation."""

from pyspark.sql import DataFrame, SparkSession

from pollmood.plans import names
from pollmood.queries.inputs import Inputs
from pollmood.sources import csv_files
from pollmood.sources.csv_files import APPROVAL_CSV, COMMENTS_CSV, POSTS_CSV, CsvLayout
from pollmood.sources.scratch import create_scratch_folder


def _export_to_csv(df: DataFrame, layout: CsvLayout) -> str:
    path = f"{create_scratch_folder(df.sparkSession, 'export')}/{layout.folder}"
    csv_files.write_csv(df, path, layout)
    return path


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write all comments to CSV and read them back. The round trip is lossless."""
    return csv_files.read_written_csv(
        spark,
        _export_to_csv(Inputs(spark, folder).comments, COMMENTS_CSV),
        COMMENTS_CSV,
    )


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the approval series to CSV with its published headers and read it back."""
    return csv_files.read_csv(
        spark, _export_to_csv(Inputs(spark, folder).daily, APPROVAL_CSV), APPROVAL_CSV
    )


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Export all posts to a CSV folder and read them with the standard reader, which treats empty strings as null."""
    return csv_files.read_csv_folder(
        spark, _export_to_csv(Inputs(spark, folder).posts, POSTS_CSV), POSTS_CSV
    )


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw posts table by name from a namespace."""
    return Inputs(spark, folder).raw_namespace().read_table(names.RAW_POSTS)


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the approval series to a catalog table partitioned by party and return it."""
    inputs = Inputs(spark, folder)
    return inputs.empty_namespace().overwrite_table(
        inputs.daily, names.RAW_APPROVAL, partition_by=["party"]
    )


def publish_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view of net approval per poll day and read it back."""
    namespace = Inputs(spark, folder).raw_namespace()
    source_table = namespace.qualified(names.RAW_APPROVAL)
    namespace.publish_view(
        "net_approval",
        f"SELECT poll_date, party, approving - disapproving AS net FROM {source_table}",
    )
    return namespace.read_table("net_approval")

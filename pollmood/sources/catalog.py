"""Catalog tables and views used to pass results between the stages of a job."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollmood.sources.filesystem import Folder


class MissingInputError(LookupError):
    """Raised when a stage runs before the upstream stage has produced its inputs."""


class Namespace:
    """A catalog database, created if it does not exist.

    With a `location`, each table is stored in a subfolder of it, and later sessions can recover it even if the catalog
    itself is not persistent. Without one, tables are managed by the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        table_format: str = "parquet",
    ):
        if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
            raise ValueError(f"Not a valid namespace name: {name!r}")
        self.spark = spark
        self.name = name
        self._location = location and Folder(spark, location).location
        self._format = table_format
        location_clause = "LOCATION :location" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} {location_clause}",
            {"location": self._location},
        )
        if location:
            self._recover_tables()

    def qualified(self, table: str) -> str:
        return f"{self.name}.{table}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read_tables(self, *tables: str) -> list[DataFrame]:
        """Read tables or views, or raise a `MissingInputError` that lists all the missing ones."""
        missing = [self.qualified(table) for table in tables if not self.has(table)]
        if missing:
            raise MissingInputError(
                f"Missing input: {', '.join(missing)}. Run the earlier stage first."
            )
        return [self.spark.table(self.qualified(table)) for table in tables]

    def read_table(self, table: str) -> DataFrame:
        """Read a table or view, or raise `MissingInputError` if it does not exist."""
        return self.read_tables(table)[0]

    def overwrite_table(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the saved table."""
        writer = (
            df.write.format(self._format).mode("overwrite").partitionBy(*partition_by)
        )
        if self._location:
            folder = Folder(self.spark, f"{self._location}/{table}")
            folder.refuse_foreign_files()
            writer = writer.option("path", folder.location)
        writer.saveAsTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def append_table(self, df: DataFrame, table: str) -> None:
        """Append rows to an existing table, matching columns by name."""
        df.select(self.read_table(table).columns).write.insertInto(
            self.qualified(table)
        )

    def attach_table(self, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as an external table, without copying it."""
        self.spark.catalog.createTable(
            self.qualified(table), Folder(self.spark, path).location, "parquet", schema
        )

    def publish_view(self, view: str, select_sql: str) -> None:
        """Create or replace a view that every user of the catalog can read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {select_sql}")

    def _recover_tables(self) -> None:
        """Register fully written tables under the location that are missing from the catalog."""
        catalog = self.spark.catalog
        for table in Folder(self.spark, self._location).finished_outputs():
            if table.isascii() and table.isidentifier() and not self.has(table):
                qualified_name = self.qualified(table)
                catalog.createTable(
                    qualified_name, f"{self._location}/{table}", self._format
                )
                if any(
                    column.isPartition for column in catalog.listColumns(qualified_name)
                ):
                    catalog.recoverPartitions(qualified_name)

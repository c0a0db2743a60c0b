"""Read the landing folder, where collectors deliver CSV files to `posts/`, `comments/` and `approval_ratings/`."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood.execution import estimated_bytes
from pollmood.functions.dates import parse_run_stamp
from pollmood.session import derive_session
from pollmood.sources.csv_files import CsvLayout
from pollmood.sources.csv_records import (
    parse_records,
    split_files_into_records,
    assemble_records_from_lines,
)
from pollmood.sources.filesystem import Folder, list_input_files, literal_path

MAX_WHOLE_FILE_BYTES = 32 << 20

# Spark bin-packs files into partitions by size, adding a default open cost of 4 MB each. Small files would then be
# grouped by count, a few dozen per task (and per output file), with all the largest in the first partition.
_FILE_PARTITION_SETTINGS = {
    "spark.sql.files.openCostInBytes": 4 << 10,
    "spark.sql.files.maxPartitionBytes": MAX_WHOLE_FILE_BYTES,
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path, without converting plus signs to spaces."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def with_run_from_file_name(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add `search_query` and `collected_at` from file names like `<query>_posts_<yyyyMMdd_HHmmss>.csv`, else nulls."""
    pattern = rf"([^/]+)_{re.escape(layout.folder)}_(\d{{8}}_\d{{6}})\.csv\z"
    query, timestamp = (
        F.regexp_extract("file_path", pattern, group) for group in (1, 2)
    )
    return records.withColumn("collected_at", parse_run_stamp(timestamp)).withColumn(
        "search_query", F.when(F.col("collected_at").isNotNull(), query)
    )


def _read_whole_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.load(
        [*map(literal_path, paths)], "binaryFile", recursiveFileLookup=True
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(
        [*map(literal_path, paths)], lineSep="\n", recursiveFileLookup=True
    )


@dataclass
class LandingFolder:
    """A landing folder whose files are identified by their path relative to `root`.

    Input files are the `.csv` files directly in a layout's folder. With `include_exports`, files in the run partitions
    written by the collection jobs are also included. Spark cannot read files whose names start with `_` or `.`, so
    these are reported as 'hidden_name' and must be renamed. Files of up to `whole_file_bytes` are read whole; larger
    files are split across tasks, with the same result.
    """

    spark: SparkSession
    root: str
    include_exports: bool = False
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES

    def __post_init__(self):
        folder = Folder(self.spark, self.root)
        if not folder.exists():
            raise FileNotFoundError(f"The landing folder {self.root} does not exist")
        self.root = folder.location
        self._prefix_length = len(folder.absolute_path.rstrip("/")) + 1

    def is_delivery(self, file_path: Column, layout: CsvLayout) -> Column:
        """Check whether a relative path is an input file for `layout`."""
        partition_pattern = (
            "(search_query=[^/]+/run=[^/]+/([^/=]+=[^/]+/)*)?"
            if self.include_exports
            else ""
        )
        return file_path.rlike(
            rf"\A{re.escape(layout.folder)}/{partition_pattern}[^/]*\.csv\z"
        )

    @cached_property
    def files(self) -> DataFrame:
        """The `file_path` of every file, taken from file listings because scans skip empty and hidden files."""
        return self._all_paths(_read_whole_files(self.spark, [self.root]))

    def passed_over(
        self, layout: CsvLayout, scanned_paths: DataFrame | None = None
    ) -> DataFrame:
        """Return rejection records for the layout's empty and hidden files, i.e. those missing from `scanned_paths`.

        If `scanned_paths` is omitted, the whole folder is listed again.
        """
        if scanned_paths is None:
            root_scan = _read_whole_files(self._small_file_session, [self.root])
            files = self._all_paths(root_scan)
            scanned_paths = root_scan.select(
                self._relative_path("_metadata.file_path").alias("file_path")
            )
        else:
            files = self.files
        file_path = F.col("file_path")
        status = F.when(file_path.rlike(r"/[._][^/]*\z"), "hidden_name").otherwise(
            "bad_header"
        )
        skipped_files = files.filter(self.is_delivery(file_path, layout)).join(
            scanned_paths, "file_path", "left_anti"
        )
        rejection_columns = {
            "record_no": F.lit(0).cast("long"),
            "status": status,
            "record": F.lit(None).cast("string"),
        }
        return skipped_files.withColumns(rejection_columns)

    def records(self, layout: CsvLayout) -> DataFrame:
        """Parse all input files for `layout`. See `parse_records` for the output columns."""
        subfolder = Folder(self.spark, f"{self.root}/{layout.folder}")
        return self.records_of([layout.folder] if subfolder.exists() else [], layout)

    def records_of(self, relative_paths: Sequence[str], layout: CsvLayout) -> DataFrame:
        """Parse the input files for `layout` found at the given file or folder paths."""
        empty_df = self.spark.sql("SELECT '' AS file_path, '' AS text LIMIT 0")
        if not relative_paths:
            return parse_records(split_files_into_records(empty_df, layout), layout)
        paths = [f"{self.root}/{path}" for path in relative_paths]
        file_path = self._relative_path("_metadata.file_path")
        is_input_file = self.is_delivery(file_path, layout)
        is_small = F.col("_metadata.file_size") <= self.whole_file_bytes
        content_columns = (file_path.alias("file_path"), F.col("value").alias("text"))

        files = _read_whole_files(self._small_file_session, paths)
        small_files = files.filter(is_input_file & is_small).withColumn(
            "value", F.col("content").cast("string")
        )
        # The union binds the result to the caller's session, while the scan keeps its own session's settings.
        records = split_files_into_records(
            empty_df.union(small_files.select(*content_columns)), layout
        )
        # File sizes come from the listing, so checking for large files does not open any.
        if (
            estimated_bytes(files) > self.whole_file_bytes
            and not files.filter(~is_small & is_input_file).isEmpty()
        ):
            block = F.col("_metadata.file_block_start")
            position = F.monotonically_increasing_id()
            large_files = _read_lines(self.spark, paths).filter(
                is_input_file & ~is_small
            )
            lines = large_files.select(
                *content_columns, block.alias("block"), position.alias("position")
            )
            records = records.unionByName(assemble_records_from_lines(lines, layout))
        return parse_records(records, layout)

    def arrivals(self, layout: CsvLayout, max_files_per_trigger: int) -> DataFrame:
        """Stream the `file_path` of each new non-empty input file for `layout`, without reading file contents."""
        reader = self._small_file_session.readStream.format("binaryFile").schema(
            _BINARY_FILE_SCHEMA
        )
        files = reader.load(
            # Use a glob pattern so that the subfolder does not have to exist yet.
            f"{literal_path(self.root)}/{{{layout.folder}}}",
            recursiveFileLookup=True,
            maxFilesPerTrigger=max_files_per_trigger,
            # By default, Spark ignores files more than a week older than the latest file it has seen.
            maxFileAge="36500d",
        )
        paths = files.select(
            self._relative_path("_metadata.file_path").alias("file_path")
        )
        return paths.filter(self.is_delivery(F.col("file_path"), layout))

    def _all_paths(self, root_scan: DataFrame) -> DataFrame:
        visible = list_input_files(root_scan).select(
            self._relative_path("uri").alias("file_path")
        )
        hidden = Folder(self.spark, self.root).find("*/[._]*.csv")
        return (
            visible.union(self.spark.createDataFrame(pa.table({"file_path": hidden})))
            if hidden
            else visible
        )

    @cached_property
    def _small_file_session(self) -> SparkSession:
        return derive_session(self.spark, _FILE_PARTITION_SETTINGS)

    def _relative_path(self, uri_column: str) -> Column:
        absolute_path = percent_decode(
            F.regexp_replace(uri_column, r"\A[^/]+:(//[^/]*)?", "")
        )
        return F.substr(absolute_path, F.lit(self._prefix_length + 1))

"""CSV layouts for posts, comments and approval ratings, with basic readers and writers."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pollmood import schemas
from pollmood.sources.filesystem import Folder, literal_path

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
RFC_4180 = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_FILE_OPTIONS = {
    **RFC_4180,
    "header": True,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}

# Most readers cannot split multiline CSV files, so limit the size of each exported file.
_RECORDS_PER_FILE = 200_000


@dataclass(frozen=True)
class CsvLayout:
    """The layout of a CSV dataset: its folder, its header line, and its schema in header order."""

    folder: str
    header: str
    schema: StructType

    @property
    def headings(self) -> dict[str, str]:
        """A mapping from schema column names to CSV header names."""
        return dict(zip(self.schema.names, self.header.split(","), strict=True))


def _build_layout(folder: str, header: str, schema: StructType) -> CsvLayout:
    return CsvLayout(
        folder, header, StructType([schema[name] for name in header.split(",")])
    )


# The folders and header lines that collectors and poll exports use.
POSTS_CSV = _build_layout(
    "posts",
    "subreddit,post_id,title,author,created_utc,score,upvote_ratio,num_comments,url,permalink,is_self,selftext",
    schemas.POST,
)
COMMENTS_CSV = _build_layout(
    "comments",
    "post_id,comment_id,author,created_utc,score,body,permalink,parent_id,is_root,depth",
    schemas.COMMENT,
)
APPROVAL_CSV = CsvLayout(
    "approval_ratings",
    "date,Approving,Disapproving,Unsure/NoData,party",
    schemas.APPROVAL_DAY,
)


def write_csv(
    df: DataFrame, path: str, layout: CsvLayout, partition_by: Sequence[str] = ()
) -> None:
    """Write CSV with a header, overwriting any previous export. Nulls become empty fields and empty strings `""`.

    With `partition_by`, only the partitions present in `df` are overwritten (dynamic partition overwrite).
    """
    if not partition_by:
        Folder(df.sparkSession, path).refuse_foreign_files()
    (
        df.select(*layout.schema.names, *partition_by)
        .withColumnsRenamed(layout.headings)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
        .options(
            **_FILE_OPTIONS,
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )
        .csv(
            path,
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def read_csv(
    spark: SparkSession, path: str, layout: CsvLayout, **options: str
) -> DataFrame:
    """Read trusted multiline CSV, failing fast on a header mismatch or a malformed record.

    For input files that may be malformed, see `pollmood.sources.landing`.
    """
    header_names = layout.headings
    file_schema = StructType(
        [
            StructField(header_names[field.name], field.dataType)
            for field in layout.schema
        ]
    )
    reader = spark.read.schema(file_schema).options(**_FILE_OPTIONS, **options)
    df = reader.csv(
        literal_path(path), multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return df.withColumnsRenamed(
        {header_name: name for name, header_name in header_names.items()}
    )


def read_csv_folder(
    spark: SparkSession, folder: str, layout: CsvLayout, **options: str
) -> DataFrame:
    """Read all `*.csv` files in a folder or its partitions into one DataFrame, without deduplicating."""
    return read_csv(spark, folder, layout, pathGlobFilter="*.csv", **options)


def read_written_csv(
    spark: SparkSession, path: str, layout: CsvLayout, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read `write_csv` output losslessly, distinguishing nulls from empty strings. Partition values are strings."""
    full_schema = StructType(
        [*layout.schema, *(StructField(name, StringType()) for name in partition_by)]
    )
    partitioned_layout = CsvLayout(
        layout.folder, ",".join([layout.header, *partition_by]), full_schema
    )
    # Spark reads `""` as null when `nullValue` is empty, so use a random sentinel that matches no real value.
    return read_csv_folder(
        spark, path, partitioned_layout, lineSep="\n", nullValue=uuid.uuid4().hex
    )

"""Path and folder utilities for any file system accessible to the Spark session."""

import re
from collections.abc import Mapping, Sequence

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def count_input_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return `df.inputFiles()` as a `uri` column. The paths stay in the JVM, which already listed them for the scan."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    java_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("uri")


def resolve_arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use in Python workers."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


class Folder:
    """A folder accessed through the same Hadoop FileSystem and credentials as the session's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._as_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(self._as_path(path))
        self._made_here = False

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The location with special characters percent-encoded."""
        return self._path.toUri().toASCIIString()

    @property
    def absolute_path(self) -> str:
        """The location without scheme and host."""
        return self._path.toUri().getPath()

    def partition(self, spec: Mapping[str, object]) -> "Folder":
        """Return the Hive-style partition folder for a mapping of partition columns to values."""
        catalog_utils = (
            self._spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        values = ("" if value is None else str(value) for value in spec.values())
        return Folder(
            self._spark,
            "/".join(
                [
                    self.location,
                    *map(catalog_utils.getPartitionPathString, spec, values),
                ]
            ),
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def create_new(self) -> None:
        """Create the folder, raising if it already exists. Only folders created this way can be removed."""
        if self.exists():
            raise FileExistsError(self.location)
        self.create()
        self._made_here = True

    def remove(self, at_exit: bool = False) -> None:
        """Delete a folder created by `create_new`, either immediately or on application exit."""
        if not self._made_here:
            raise PermissionError(f"{self.location} was not made by this run")
        if at_exit:
            self._fs.deleteOnExit(self._path)
        else:
            self._fs.delete(self._path, True)

    def refuse_foreign_files(self) -> None:
        """Raise if the folder contains anything other than Spark output, to prevent data loss on overwrite."""
        if len(self._matching("*")) > len(
            self._matching("{part-*,_*,.spark-staging-*,*=*}")
        ):
            raise FileExistsError(
                f"{self.location} holds files that Spark did not write; choose another folder"
            )

    def finished_outputs(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the subfolders that contain a `_SUCCESS` marker."""
        return sorted(
            marker.getPath().getParent().getName()
            for marker in self._matching(f"{prefix}*/_SUCCESS")
        )

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, including those that Spark treats as hidden."""
        return [
            status.getPath().toString().removeprefix(self.location).lstrip("/")
            for status in self._matching(pattern)
        ]

    def _matching(self, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(
                self._as_path(f"{literal_path(self.location)}/{pattern}")
            )
            or ()
        )

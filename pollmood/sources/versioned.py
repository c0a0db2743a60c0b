"""A versioned Parquet table with atomic commits."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollmood.execution import cluster_for_write
from pollmood.sources.filesystem import Folder, literal_path

_FULL, _ADDED = "full", "added"

# Retain several snapshots because concurrent readers may still be using a recent one.
RETAINED_SNAPSHOTS = 5


class VersionedTable:
    """A table stored as one numbered folder per commit, visible only once Spark marks the write as successful.

    Commits are immutable, so a new version can be computed from the table itself and an interrupted write loses no
    data. Writes are idempotent when the caller supplies a version, such as a streaming batch ID.

    Only one writer at a time is supported. It deletes its own expired snapshots so that a long-running stream does
    not exhaust storage. Data from previous runs must be expired by a separate retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, path)
        self._own_replacements: dict[int, Folder] = {}
        # The single writer lists the folder once and caches the result, since all later commits are its own.
        self._known_changes: dict[int, str] | None = None

    def exists(self, before: int | None = None) -> bool:
        return bool(self._in_force(before))

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return max(self._changes(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state `before` a given version. An empty table requires an explicit schema."""
        return self._scan(self._in_force(before))

    def read_shelves(
        self, partition_values: Iterable[str], before: int | None = None
    ) -> DataFrame:
        """Like `read`, but prune the scan to files appended to the given `shelf` partitions."""
        path_pattern = (
            rf"/shelf=(?:{'|'.join(map(re.escape, partition_values))})/[^/]+\z"
        )
        return self.read(before).filter(
            F.col("_metadata.file_path").rlike(path_pattern)
        )

    def replaced_and_added(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot and the rows appended since (None if there were no appends)."""
        snapshot, *appends = self._in_force(None)
        return self._scan([snapshot]), self._scan(appends) if appends else None

    def written_since(self, start_version: int) -> DataFrame:
        """Return the rows written at or after `start_version`."""
        return self._scan(
            [
                name
                for version, name in self._changes().items()
                if version >= start_version
            ]
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `df`, unless this version is already committed."""
        self._write(df, _FULL, version)

    def append(
        self, df: DataFrame, version: int | None = None, shelf: Column | None = None
    ) -> None:
        """Append `df`, unless this version is already committed. Partition the output by `shelf` if given."""
        self._write(df, _ADDED, version, shelf)

    def _changes(self) -> dict[int, str]:
        if self._known_changes is not None:
            return self._known_changes
        return {
            int(name.partition("-")[0]): name
            for name in self._folder.finished_outputs()
        }

    def _in_force(self, before: int | None) -> list[str]:
        commits = sorted(
            name
            for version, name in self._changes().items()
            if before is None or version < before
        )
        return commits[
            max(
                (i for i, name in enumerate(commits) if name.endswith(_FULL)), default=0
            ) :
        ]

    def _scan(self, commits: list[str]) -> DataFrame:
        if not commits and not self._schema:
            raise FileNotFoundError(
                f"Nothing has been written to {self._folder.location}"
            )
        location = literal_path(self._folder.location)
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(
            *(f"{location}/{name}" for name in commits), recursiveFileLookup=True
        )

    def _write(
        self,
        df: DataFrame,
        commit_type: str,
        version: int | None,
        shelf: Column | None = None,
    ) -> None:
        commits = self._known_changes = self._changes()
        version = self.next_version() if version is None else version
        if version in commits:
            return
        if version < self.next_version():
            raise ValueError(
                f"Version {version} is too late for {self._folder.location}, which has a later one"
            )
        name = f"{version:010d}-{uuid.uuid4().hex[:8]}-{commit_type}"
        commit_dir = Folder(self._spark, f"{self._folder.location}/{name}")
        commit_dir.create_new()
        writer = df.write
        if shelf is not None:
            writer = cluster_for_write(
                df.withColumn("shelf", shelf), ["shelf"]
            ).write.partitionBy("shelf")
        writer.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(commit_dir.location)
        self._known_changes, self._schema = (
            commits | {version: name},
            self._schema or df.schema,
        )
        if commit_type == _FULL:
            self._own_replacements[version] = commit_dir
            if len(self._own_replacements) > RETAINED_SNAPSHOTS:
                expired_version = min(self._own_replacements)
                del self._known_changes[expired_version]
                self._own_replacements.pop(expired_version).remove()

"""Restore a landing folder from an archive table with one row per file."""

import posixpath
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood.execution import force_evaluation
from pollmood.sources.filesystem import Folder, resolve_arrow_file_system
from pollmood.sources.landing import LandingFolder, percent_decode

# Characters that are unsafe for file systems or Spark's readers, plus the escape character itself.
_UNSAFE_CHARS_PATTERN = re.compile(r"[%:\\*?\[\]{}\x00-\x1f]")

# Path segments that are empty, hidden from Spark or allow path traversal get a prefix that no valid name contains.
_NEEDS_ESCAPE_PREFIX_PATTERN = re.compile(r"(?:\A|(?<=/))(?=[._/]|\Z)")
_ESCAPE_PREFIX = "%00"


def _escape_path(file_path: str) -> str:
    return _NEEDS_ESCAPE_PREFIX_PATTERN.sub(
        _ESCAPE_PREFIX,
        _UNSAFE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", file_path),
    )


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_file_system(root_uri)
    for batch in batches:
        for file_path, text in zip(
            batch["file_path"].to_pylist(), batch["file_text"], strict=True
        ):
            target_path = f"{root}/{_escape_path(file_path)}"
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(
                target_path, compression=None
            ) as stream:
                stream.write(text.as_buffer())
        yield batch.select(["file_path"])


def restore_files(archive: DataFrame, root: str) -> LandingFolder:
    """Write each `file_text` to its `file_path` under `root` on the executors. Task retries are idempotent.

    Unsafe path characters are percent-encoded; use `with_archived_paths` to recover the original paths.
    """
    folder = Folder(archive.sparkSession, root)
    folder.create()
    files = archive.select("file_path", "file_text")
    force_evaluation(
        files.mapInArrow(partial(_write_files, folder.uri), "file_path string")
    )
    return LandingFolder(archive.sparkSession, root)


def with_archived_paths(df: DataFrame) -> DataFrame:
    """Decode the `file_path` of rows read from a restored folder to the original path in the archive."""
    return df.withColumn(
        "file_path", percent_decode(F.replace("file_path", F.lit(_ESCAPE_PREFIX)))
    )

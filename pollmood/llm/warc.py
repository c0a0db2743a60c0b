"""Write pages to WARC files with payload deduplication, and read WARC files one record at a time.

Executors open the files directly, so the folder must be on a file system that Arrow supports: a shared mount, HDFS, S3,
GCS or Azure. Archives on other Hadoop file systems can still be read, but each file must fit in memory.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pollmood.execution import force_evaluation
from pollmood.llm.batches import BLOCK_SIZE, iter_block_slices
from pollmood.llm.warc_format import encode_record, format_digest, read_records
from pollmood.operators.joins import lookup_join
from pollmood.sources.filesystem import Folder, resolve_arrow_file_system, literal_path
from pollmood.sources.scratch import ScratchTable, materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_ARROW_SCHEMES = ("file", "hdfs", "s3", "s3a", "s3n", "gs", "abfs", "abfss")
_BUFFER_BYTES = 4 << 20
_RECORDS_PER_BATCH = 1024

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def _record_id(page_id: int | None, sha1: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{sha1.hex()}').urn}>"


def _encode_page_record(page: dict, date: str, level: int) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": format_digest(page["sha1"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    if is_revisit:
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original_id"], page["sha1"]),
        }
        return encode_record(headers | revisit_headers, http_headers, level)
    return encode_record(headers, http_headers + page["payload"], level)


def _write_archive(
    uri: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a temporary file and rename it on completion. A retried task overwrites the output."""
    pages = (
        page
        for batch in batches
        for block in iter_block_slices(batch["payload"])
        for page in batch[block].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_system, folder = resolve_arrow_file_system(uri)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{folder}/_{file_name}.{TaskContext.get().taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_encode_page_record(page, date, level))
    file_system.move(temp_path, f"{folder}/{file_name}")
    yield pa.record_batch({"name": [file_name]})


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 6,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc.gz` files in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes the `response`, and
    the others become `revisit` records without a payload. Null ids sort lowest, and duplicate rows produce duplicate
    records. Null HTML is treated as empty, a missing URL becomes `about:blank`, and ASCII whitespace and control
    characters in URLs are percent-encoded.
    """
    folder = Folder(pages.sparkSession, path)
    folder.create_new()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sha1 = F.unhex(F.sha1(payload)).alias("sha1")
    hashed_pages = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), payload.alias("payload"), sha1
    )
    by_digest = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    duplicates = by_digest.agg(
        F.max("page_id").alias("original_id"), F.count("*").alias("count")
    ).where("count > 1")
    write_partition = partial(
        _write_archive,
        folder.uri,
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        level,
    )
    with ScratchTable(duplicates.drop("count")) as originals:
        force_evaluation(
            lookup_join(hashed_pages, originals, ["sha1"]).mapInArrow(
                write_partition, "name string"
            )
        )


def _open_archive(file: dict) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    file_system, path = resolve_arrow_file_system(file["file_path"])
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        with _open_archive(file) as stream:
            for offset, length, record in read_records(stream):
                rows.append(
                    {
                        "file": file["file_path"],
                        "offset": offset,
                        "length": length,
                        **record._asdict(),
                    }
                )
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= BLOCK_SIZE or len(rows) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _get_header(headers_col: str, name: str) -> Column:
    return F.try_element_at(headers_col, F.lit(name))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.gz` files under `path` into one row per record. Each task reads whole files, record by record.

    The output columns are `file`, the gzip member's `offset` and `length`, the `headers` and `http_headers` maps,
    `payload`, `fault`, and the header fields `record_type`, `record_id`, `target_uri` and `payload_digest` (without
    its algorithm prefix).

    `fault` is null for valid records. Rows with `wrong_block_digest` or `wrong_payload_digest` keep their parsed data;
    `bad_gzip`, `truncated`, `bad_header` and `wrong_length` mark byte ranges that could not be parsed. A corrupt
    record does not affect other records.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    content_cols = (
        []
        if urlsplit(Folder(spark, path).uri).scheme in _ARROW_SCHEMES
        else ["content"]
    )
    files = reader.load(literal_path(path)).select("_metadata.file_path", *content_cols)
    return files.mapInArrow(
        _read_archives, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "record_type": _get_header("headers", "warc-type"),
            "record_id": _get_header("headers", "warc-record-id"),
            "target_uri": _get_header("headers", "warc-target-uri"),
            "payload_digest": F.substring_index(
                _get_header("headers", "warc-payload-digest"), ":", -1
            ),
        }
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index the records written by `write_archives`, resolving each revisit's `refers_to` to the original `page_id`.

    `payload_bytes` and `payload_digest` describe the full payload, even for revisit records.
    """
    is_revisit = F.col("record_type") == "revisit"
    content_length = _get_header("http_headers", "content-length").try_cast("long")
    entries = materialize(
        records.select(
            _get_header("headers", "page-id").try_cast("long").alias("page_id"),
            F.when(is_revisit, content_length)
            .otherwise(F.length("payload"))
            .alias("payload_bytes"),
            "payload_digest",
            "record_type",
            "fault",
            F.when(is_revisit, _get_header("headers", "warc-refers-to"))
            .otherwise(F.col("record_id"))
            .alias("response_id"),
        )
    )
    responses = entries.where(F.col("record_type") == "response").groupBy("response_id")
    originals = materialize(responses.agg(F.max("page_id").alias("refers_to")))
    revisits = lookup_join(entries.where(is_revisit), originals, ["response_id"])
    resolved_df = entries.where(~is_revisit.eqNullSafe(True)).unionByName(
        revisits, allowMissingColumns=True
    )
    return resolved_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )

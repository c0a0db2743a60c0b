import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from pollmood.llm import queries, queries_sql
from pollmood.llm.warc import index_pages, read_archives, write_archives
from pollmood.llm.warc_format import read_records
from tests.support import assert_matches_sql, assert_rows_equal, rows, table

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, tzinfo=UTC)


def make_warc_member(block: bytes, *headers: str, length: int | None = None) -> bytes:
    """Build a gzipped WARC record as a third-party tool might write it."""
    lines = [
        "WARC/1.0",
        "warc-type: resource",
        *headers,
        f"Content-Length: {length or len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0
    )


def test_records_are_framed_by_length_not_by_content():
    blocks = [
        b"",
        b"a\r\n\r\nWARC/1.0\r\n\r\n",
        random.Random(0).randbytes(300_000),
        b"z" * 30_000_000,
    ]
    members = [
        make_warc_member(
            block, f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"
        )
        for block in blocks
    ]
    data = b"".join(members)
    parsed_records = list(read_records(io.BytesIO(data)))
    assert [(record.payload, record.fault) for _, _, record in parsed_records] == [
        (block, None) for block in blocks
    ]
    assert [
        data[offset : offset + length] for offset, length, _ in parsed_records
    ] == members


# Deliberately corrupted records, keyed by the expected fault.
CORRUPT_RECORDS = {
    "wrong_block_digest": make_warc_member(
        b"text", "WARC-Block-Digest: sha1:" + "A" * 32
    ),
    "wrong_payload_digest": make_warc_member(
        b"text", "WARC-Payload-Digest:\r\n sha1:" + "A" * 32
    ),
    "wrong_length": make_warc_member(b"text", length=3),
    "bad_header": gzip.compress(b"no record"),
    "bad_gzip": make_warc_member(b"text")[:-8] + bytes(8),
}


@pytest.mark.parametrize("fault", CORRUPT_RECORDS)
def test_corrupt_record_does_not_affect_other_records(fault):
    data = (
        make_warc_member(b"first")
        + CORRUPT_RECORDS[fault]
        + make_warc_member(b"third")
        + make_warc_member(b"cut off")[:-12]
    )
    assert [record.fault for _, _, record in read_records(io.BytesIO(data))] == [
        None,
        fault,
        None,
        "truncated",
    ]


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcast):
    large_html = "ü" * 3_000_000
    delimiter_html = "\r\n\r\nWARC/1.1\r\n"
    pages = [
        (1, None, None),
        (2, "http://example.org/a b\r\nX: y", ""),
        (3, "u", large_html),
        (None, "u", large_html),
    ]
    pages += [
        (4, "u", delimiter_html),
        (5, "u", delimiter_html),
        (5, "u", delimiter_html),
        (None, "u", "alone"),
    ]
    path = str(tmp_path / "odd [1] 100%")
    write_archives(
        table(spark, PAGE_SCHEMA, pages).selectExpr("*", "1 AS payload", "2 AS sha1"),
        path,
        CAPTURED_AT,
    )
    records = read_archives(spark, path)
    expected = [
        (1, 0, "revisit", 2),
        (2, 0, "response", None),
        (3, 6_000_000, "response", None),
    ]
    expected += [
        (None, 6_000_000, "revisit", 3),
        (4, 14, "revisit", 5),
        (None, 5, "response", None),
    ]
    assert_rows_equal(
        index_pages(records).drop("payload_digest", "fault"),
        expected + [(5, 14, "response", None)] * 2,
    )
    expected_payloads = {
        ("about:blank", ""),
        ("http://example.org/a%20b%0D%0AX:%20y", ""),
    }
    expected_payloads |= {
        ("u", payload) for payload in ("", large_html, delimiter_html, "alone")
    }
    assert set(rows(records, "target_uri", "payload", "fault")) == {
        (uri, html.encode(), None) for uri, html in expected_payloads
    }


def test_small_payloads_are_not_deduplicated_and_output_is_not_overwritten(
    spark, tmp_path
):
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    ).coalesce(1)
    write_archives(pages, str(tmp_path / "crawl"), CAPTURED_AT, min_revisit_bytes=3)
    index = index_pages(read_archives(spark, str(tmp_path / "crawl")))
    assert rows(index, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]
    [archive] = (tmp_path / "crawl").iterdir()
    assert (
        gzip.decompress(archive.read_bytes()).count(
            b"\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n"
        )
        == 4
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path / "crawl"), CAPTURED_AT)


def test_reads_archives_from_hadoop_filesystem(spark, tmp_path):
    (tmp_path / "other.warc.gz").write_bytes(
        make_warc_member(b"one") + make_warc_member(b"two")
    )
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.crawls.link./in", tmp_path.as_uri())
    assert rows(read_archives(session, "viewfs://crawls/in"), "payload") == [
        (b"one",),
        (b"two",),
    ]


def test_archived_pages_query_matches_sql(spark, generated_tables):
    result = queries.archived_pages(spark, generated_tables).toArrow()
    assert_matches_sql(result, queries_sql.ARCHIVED_PAGES, generated_tables)

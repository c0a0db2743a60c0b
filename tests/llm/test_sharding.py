import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pollmood.llm import queries
from pollmood.llm.sharding import assign_shards, write_shards
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_records,
    generate_prose,
)
from tests.support import assert_rows_equal, rows, table


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


def assert_balanced(sharded_df, num_shards: int) -> None:
    sizes_by_shard = [[] for _ in range(num_shards)]
    for shard, slot, size in rows(sharded_df, "shard", "slot", "size"):
        assert shard >= 0 and slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    mean_shard_size = sum(map(sum, sizes_by_shard)) / num_shards
    max_row_size = max(max(row_sizes, default=0) for row_sizes in sizes_by_shard)
    assert all(
        abs(sum(row_sizes) - mean_shard_size) <= max_row_size
        for row_sizes in sizes_by_shard
    )


def test_shard_assignment_matches_reference_cumulative_sum(spark, many_partitions):
    texts = [generate_prose(n, 5 + n % 40) for n in range(300)]
    total_size = sum(len(text) + 16 for text in texts)
    offset = 0
    expected = []
    for text in sorted(texts, key=lambda text: hashlib.md5(text.encode()).digest()):
        expected.append(((2 * offset + len(text) + 16) * 7 // (2 * total_size), text))
        offset += len(text) + 16
    sharded_rows = rows(
        assign_shards(make_documents(spark, texts), 7), "shard", "slot", "text"
    )
    assert [(shard, text) for shard, _, text in sharded_rows] == expected


def test_supports_range_sharding_by_id(spark):
    sharded_df = assign_shards(
        make_documents(spark, ["a" * size for size in (6, 1, 2, 3, 3, 3)]),
        3,
        0,
        by=F.col("doc_id"),
    )
    assert rows(sharded_df, "doc_id", "shard") == [*enumerate([0, 1, 1, 1, 2, 2])]


def test_duplicates_are_colocated_unless_they_cause_skew(spark, many_partitions):
    texts = (
        [generate_prose(n % 100, 5) for n in range(800)]
        + [generate_prose(500, 80)]
        + ["hot"] * 1500
    )
    sharded_df = assign_shards(make_documents(spark, texts), 20)
    assert_balanced(sharded_df, 20)
    shards_by_text = defaultdict(set)
    for text, shard in rows(sharded_df, "text", "shard"):
        shards_by_text[text].add(shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot"
    ]


@pytest.mark.parametrize(("shards", "overhead"), [(3, 16), (40, 0)])
def test_writes_edge_case_rows_once_and_preserves_columns(
    spark, tmp_path, shards, overhead
):
    docs = table(spark, DOCUMENT_SCHEMA, make_edge_case_records()).selectExpr(
        "*", "'old' AS Shard", "1 AS start", "2 AS `a.b`"
    )
    write_shards(assign_shards(docs, shards, overhead), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced(written_df, shards)
    expected = [
        (doc_id, text, 1, 2, len((text or "").encode()) + overhead)
        for doc_id, text in make_edge_case_records()
    ]
    assert_rows_equal(written_df.drop("shard", "slot"), expected)


def test_document_shards_query_is_balanced_and_complete(
    spark, generated_tables, generated_documents
):
    sharded_df = queries.document_shards(spark, generated_tables)
    assert_balanced(sharded_df, 40)
    encoded_texts = {
        doc_id: document["text"].encode()
        for doc_id, document in generated_documents.items()
    }
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_texts.items()
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)

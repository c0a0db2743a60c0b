"""Tests for CSV ingestion and export. All malformed files here are synthetic."""

import csv
import io
import random
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from pollmood import schemas
from pollmood.plans import names
from pollmood.plans.ingest import ingest_raw_tables, load_delivery
from pollmood.queries.inputs import Inputs
from pollmood.sources import csv_records
from pollmood.sources.csv_files import (
    APPROVAL_CSV,
    COMMENTS_CSV,
    POSTS_CSV,
    read_csv,
    read_csv_folder,
    write_csv,
)
from pollmood.sources.csv_records import get_valid_records, get_rejected_records
from pollmood.sources.exports import export_collection, read_collection
from pollmood.sources.file_archive import restore_files, with_archived_paths
from pollmood.sources.landing import LandingFolder
from tests.support import (
    parse_utc,
    count_tasks,
    listings,
    rows,
    table,
    values,
    write_files,
)

TEXT_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    "\n",
    "\r",
    "\r\n",
    "\\",
    "#",
    "\t",
    "é",
    "🙂",
    "\\N",
    "null",
    "\x00",
    "\ufeff",
    '","',
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 2, 3, 5, 200])))
        for _ in range(count)
    ]


def make_comment_csv(*comment_ids: str) -> str:
    return "\n".join(
        [
            COMMENTS_CSV.header,
            *(f"p,{comment_id},,,1,text,,,True,0" for comment_id in comment_ids),
        ]
    )


@pytest.fixture(autouse=True)
def few_tasks(spark):
    """Cap the partition count to speed up tests and exercise block and file boundaries within a task."""
    spark.conf.set("spark.sql.files.maxPartitionNum", 5)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionNum")


@pytest.fixture(params=["whole", "in blocks"])
def landing_of(request, spark, tmp_path, configure):
    """Return a LandingFolder factory using either whole-file reads or the block reads used for large files."""
    if request.param == "whole":
        return lambda files: LandingFolder(
            spark, write_files(tmp_path / "a b[1]", files)
        )
    configure("spark.sql.files.maxPartitionBytes", 700)
    return lambda files: LandingFolder(
        spark, write_files(tmp_path, files), whole_file_bytes=0
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reader_preserves_special_characters(landing_of, line_end):
    texts = generate_edge_case_texts(400)
    buffer = io.StringIO()
    buffer.write("\ufeff" + POSTS_CSV.header + line_end)
    csv.writer(buffer, lineterminator=line_end).writerows(
        [text, "p", text, *[""] * 8, text] for text in texts
    )
    records = (
        landing_of({"posts/a.csv": buffer.getvalue()})
        .records(POSTS_CSV)
        .filter("record_no > 0")
    )
    expected = [
        (record_no, *[text or None] * 3, "ok")
        for record_no, text in enumerate(texts, 1)
    ]
    assert (
        rows(records, "record_no", "subreddit", "title", "selftext", "status")
        == expected
    )


def test_invalid_records_are_retained_with_rejection_reason(landing_of):
    lines = [
        APPROVAL_CSV.header,
        "2024-01-01,40,,,D",
        "",
        "2024-01-02,40",
        " ",
        ",hidden,,,D",
        ",,,,,",
        ",,,,",
    ]
    files = {
        "approval_ratings/a.csv": "\r\n".join(lines),
        "approval_ratings/b.csv": "day,value\n2024-01-01,40,,,D",
    }
    records = landing_of(files).records(APPROVAL_CSV)
    assert rows(get_valid_records(records), "record_no", "approving", "party") == [
        (1, 40.0, "D"),
        (7, None, None),
    ]
    assert rows(get_rejected_records(records), "record_no", "status", "record") == [
        (0, "bad_header", "day,value"),
        (3, "wrong_field_count", lines[3]),
        (4, "wrong_field_count", " "),
        (5, "bad_value", lines[5]),
        (6, "wrong_field_count", lines[6]),
    ]


def test_quote_in_unquoted_field_does_not_merge_records(landing_of):
    comment_ids = ['5" nail', 'a nail of 5"', *["b"] * 100]
    records = landing_of({"comments/a.csv": make_comment_csv(*comment_ids)}).records(
        COMMENTS_CSV
    )
    assert values(get_valid_records(records), "comment_id") == comment_ids


def test_record_with_thousands_of_fields_is_rejected_once(landing_of):
    records = landing_of(
        {"comments/a.csv": make_comment_csv("a", "x," * 21_000, "b")}
    ).records(COMMENTS_CSV)
    assert rows(records, "record_no", "status") == [
        *enumerate(["header", "ok", "wrong_field_count", "ok"])
    ]


@pytest.mark.parametrize("block_bytes", [151, 1 << 20])
def test_block_and_whole_file_reads_match_on_malformed_quotes(
    spark, tmp_path, configure, block_bytes
):
    rng = random.Random(block_bytes)
    fragments = [
        '"',
        '""',
        ',"',
        '",',
        ",",
        "a",
        "\n",
        "\n",
        "\r\n",
        "\np,c,,,1,text,,,True,0\n",
    ]
    prefixes = [COMMENTS_CSV.header + "\n"] * 5 + [
        '"',
        "",
        COMMENTS_CSV.header + "\r\n",
    ]
    texts = (
        prefixes[n % 8] + "".join(rng.choices(fragments, k=rng.randrange(1, 150)))
        for n in range(12)
    )
    root = write_files(
        tmp_path, {f"comments/{n}.csv": text for n, text in enumerate(texts)}
    )
    expected = rows(LandingFolder(spark, root).records(COMMENTS_CSV))
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    assert (
        rows(LandingFolder(spark, root, whole_file_bytes=0).records(COMMENTS_CSV))
        == expected
    )


def test_oversized_record_is_rejected_without_parsing(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(csv_records, "LONGEST_RECORD_BYTES", 1000)
    configure("spark.sql.files.maxPartitionBytes", 700)
    root = write_files(
        tmp_path,
        {"comments/a.csv": make_comment_csv("a", '"' + "line\n" * 400 + '"', "b")},
    )
    records = LandingFolder(spark, root, whole_file_bytes=0).records(COMMENTS_CSV)
    assert rows(records, "record_no", "status") == [
        *enumerate(["header", "ok", "too_long", "ok"])
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 30])
def test_multi_megabyte_field_is_not_truncated(spark, tmp_path, whole_file_bytes):
    root = write_files(
        tmp_path,
        {"comments/a.csv": make_comment_csv('"' + 'say ""so"",\n' * 200_000 + '"')},
    )
    records = LandingFolder(spark, root, whole_file_bytes=whole_file_bytes).records(
        COMMENTS_CSV
    )
    assert values(get_valid_records(records), "comment_id") == ['say "so",\n' * 200_000]


@pytest.mark.parametrize("block_bytes", [97, 1000])
def test_block_and_whole_file_reads_return_same_records(
    spark, awkward_tables, configure, block_bytes
):
    landing = Inputs(spark, awkward_tables).landing()
    expected = rows(landing.records(POSTS_CSV))
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    assert rows(replace(landing, whole_file_bytes=0).records(POSTS_CSV)) == expected


def test_small_files_are_listed_once_regardless_of_total_size(spark, tmp_path):
    files = {f"comments/{name}.csv": make_comment_csv(name) for name in "abc"}
    landing = LandingFolder(
        spark, write_files(tmp_path, files), whole_file_bytes=len(make_comment_csv("a"))
    )
    with listings() as listed_paths:
        records = landing.records_of(list(files), COMMENTS_CSV)
    assert listed_paths == [f"{landing.root}/{name}" for name in files]
    assert values(get_valid_records(records), "comment_id") == ["a", "b", "c"]


def test_small_files_with_skewed_sizes_are_balanced_across_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.conf.unset("spark.sql.files.maxPartitionNum")
    rows_per_file = [2000] * 4 * cores + [1] * 28 * cores
    root = write_files(
        tmp_path,
        {
            f"comments/{n}.csv": make_comment_csv(*"a" * row_count)
            for n, row_count in enumerate(rows_per_file)
        },
    )
    records = get_valid_records(LandingFolder(spark, root).records(COMMENTS_CSV))
    rows_per_task = values(
        records.select(F.spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
    )
    assert sum(rows_per_task) == sum(rows_per_file)
    assert max(rows_per_task) <= 2 * sum(rows_per_file) / cores
    assert len(rows_per_task) <= 2 * cores
    assert records.sparkSession is spark


def test_missing_landing_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        LandingFolder(spark, f"{tmp_path}/nowhere")


def test_ingest_lists_every_file_in_manifest_and_is_idempotent(
    spark, namespace, tmp_path
):
    files = {
        "comments/.net %20.csv": make_comment_csv("x"),
        "comments/_a.csv": make_comment_csv("x"),
        "comments/a b.csv": make_comment_csv("a", "a", "too,many"),
        "comments/empty.csv": "",
        "comments/header.csv": make_comment_csv(),
        "comments/old/a.csv": make_comment_csv("x"),
        "posts/swapped.csv": make_comment_csv("x"),
    }
    landing = LandingFolder(spark, write_files(tmp_path / "landing", files))
    for _ in range(2):
        manifest = ingest_raw_tables(landing, namespace)
    outcomes = [("hidden_name", 0, 0)] * 2
    outcomes += [
        ("loaded", 2, 1),
        ("bad_header", 0, 0),
        ("loaded", 0, 0),
        ("ignored", 0, 0),
        ("bad_header", 0, 0),
    ]
    assert rows(manifest) == [
        (name, *outcome) for name, outcome in zip(files, outcomes, strict=True)
    ]
    assert values(namespace.read_table(names.RAW_COMMENTS), "comment_id") == ["a", "a"]
    assert namespace.read_table(names.RAW_APPROVAL).isEmpty()
    quarantined_paths = values(
        namespace.read_table(names.quarantine_table_name(names.RAW_COMMENTS)),
        "file_path",
    )
    assert quarantined_paths == list(files)[:4]


def test_retry_completes_partial_load_without_duplicates(spark, namespace, tmp_path):
    first_delivery = LandingFolder(
        spark,
        write_files(tmp_path / "first", {"comments/1.csv": make_comment_csv("a")}),
    )
    second_delivery = LandingFolder(
        spark,
        write_files(
            tmp_path / "second", {"comments/2.csv": make_comment_csv("a", "b", "x,y")}
        ),
    )
    load_delivery(first_delivery, namespace, names.RAW_COMMENTS)
    namespace.append_table(
        get_valid_records(second_delivery.records(COMMENTS_CSV)).filter(
            "record_no = 1"
        ),
        names.RAW_COMMENTS,
    )
    for _ in range(2):
        load_delivery(second_delivery, namespace, names.RAW_COMMENTS, append=True)
    assert values(namespace.read_table(names.RAW_COMMENTS), "comment_id") == [
        "a",
        "a",
        "b",
    ]
    assert (
        namespace.read_table(names.quarantine_table_name(names.RAW_COMMENTS)).count()
        == 1
    )


def test_append_from_new_catalog_preserves_existing_rows(spark, new_catalog, tmp_path):
    for name in "ab":
        landing = LandingFolder(
            spark,
            write_files(
                tmp_path / name, {f"comments/{name}.csv": make_comment_csv(name)}
            ),
        )
        load_delivery(landing, new_catalog(), names.RAW_COMMENTS, append=True)
    assert values(new_catalog().read_table(names.RAW_COMMENTS), "comment_id") == [
        "a",
        "b",
    ]


def test_restore_files_prevents_path_traversal_and_preserves_names(spark, tmp_path):
    paths = sorted(
        ["../out.csv", "/abs.csv", "comments/_hidden.csv", "comments/a+b %20:[é]*.csv"]
    )
    archive = table(
        spark, "export_files", [{"file_path": path, "file_text": "x"} for path in paths]
    )
    landing = restore_files(archive, f"{tmp_path}/in here")
    assert [folder.name for folder in tmp_path.iterdir()] == ["in here"]
    assert values(with_archived_paths(landing.files), "file_path") == paths


def test_read_csv_accepts_bom_and_rejects_mismatched_header(spark, tmp_path):
    files = {
        "a.csv": "\ufeff" + make_comment_csv('"two\nlines"'),
        "b.csv": make_comment_csv("b"),
        "c.txt": "not read",
    }
    folder = write_files(tmp_path, files)
    assert values(read_csv_folder(spark, folder, COMMENTS_CSV), "comment_id") == [
        "b",
        "two\nlines",
    ]
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, f"{folder}/b.csv", POSTS_CSV).collect()


def test_export_does_not_overwrite_external_files(spark, tmp_path):
    folder = write_files(tmp_path, {"delivered.csv": make_comment_csv("a")})
    with pytest.raises(FileExistsError):
        write_csv(table(spark, "forum_comments", []), folder, COMMENTS_CSV)
    assert (tmp_path / "delivered.csv").exists()


def test_export_round_trip_is_lossless(spark, tmp_path):
    queries = [
        "farm bill",
        "a/b=c%20",
        "007",
        "CAFÉ",
        "",
        "/" * 80,
        "é" * 200 + "a",
        "é" * 200 + "b",
    ]
    records = [
        {
            "body": text,
            "post_id": text,
            "subreddit": text,
            "selftext": text,
            "search_query": queries[n % 8],
        }
        | {
            "created_utc": parse_utc("2025-09-28 03:00"),
            "collected_at": parse_utc("2025-09-28 03:00"),
            "upvote_ratio": 1e-5,
        }
        for n, text in enumerate([None, *generate_edge_case_texts(400)])
    ]
    posts = table(spark, "forum_posts", records)
    comments = table(spark, "forum_comments", records)
    export_collection(posts, comments, str(tmp_path))
    assert rows(
        read_collection(spark, str(tmp_path), POSTS_CSV), *posts.columns
    ) == rows(posts)
    assert rows(
        read_collection(spark, str(tmp_path), COMMENTS_CSV), *comments.columns
    ) == rows(comments)


def test_export_does_not_rescan_rows_to_find_long_queries(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_reads(query):
        read_count.add(1)
        return query

    records = [
        {"search_query": "farm bill", "collected_at": parse_utc("2024-01-01")}
    ] * 10
    input_dfs = (
        table(spark, name, records) for name in ("forum_posts", "forum_comments")
    )
    export_collection(
        *(
            df.withColumn("search_query", count_reads("search_query"))
            for df in input_dfs
        ),
        str(tmp_path),
    )
    assert read_count.value == 2 * len(records)
    assert not (tmp_path / "_index").exists()


@pytest.mark.parametrize(
    "post_queries, comment_queries",
    [
        (["a" * 81] * 2, []),
        (["a" * 80], ["a" * 81, "", None]),
        (["a" * 81], ["🙂" * 21]),
        ([None], [None]),
        ([], []),
    ],
)
def test_export_preserves_long_queries_in_posts_or_comments(
    spark, tmp_path, post_queries, comment_queries
):
    posts, comments = (
        table(
            spark,
            name,
            [
                {"search_query": query, "collected_at": parse_utc("2024-01-01")}
                for query in queries
            ],
        )
        for name, queries in (
            ("forum_posts", post_queries),
            ("forum_comments", comment_queries),
        )
    )
    export_collection(posts, comments, str(tmp_path))
    for layout, queries in ((POSTS_CSV, post_queries), (COMMENTS_CSV, comment_queries)):
        exported_queries = values(
            read_collection(spark, str(tmp_path), layout), "search_query"
        )
        assert exported_queries == sorted(query or "" for query in queries)
        assert (tmp_path / layout.folder).exists() == bool(queries)


def make_one_comment_per_partition(spark, num_partitions: int):
    ids_df = spark.range(num_partitions, numPartitions=num_partitions).select(
        F.col("id").cast("string").alias("comment_id")
    )
    run_columns = {
        "search_query": F.lit("q"),
        "collected_at": F.lit(parse_utc("2024-01-01")),
    }
    return ids_df.withColumns(run_columns).to(schemas.TABLES["forum_comments"])


def test_export_emptiness_check_does_not_scan_every_partition(spark, tmp_path):
    posts = table(spark, "forum_posts", [])
    comments = make_one_comment_per_partition(spark, 20)
    assert (
        20
        < count_tasks(spark, lambda: export_collection(posts, comments, str(tmp_path)))
        < 2 * 20
    )


@pytest.mark.parametrize("kept", [["19"], []])
def test_export_skips_dataset_only_if_all_partitions_are_empty(spark, tmp_path, kept):
    comments = make_one_comment_per_partition(spark, 20).filter(
        F.col("comment_id").isin("absent", *kept)
    )
    export_collection(table(spark, "forum_posts", []), comments, str(tmp_path))
    assert (
        values(read_collection(spark, str(tmp_path), COMMENTS_CSV), "comment_id")
        == kept
    )
    assert (tmp_path / "comments").exists() == bool(kept)


def test_reexport_overwrites_only_matching_run_partition(spark, tmp_path):
    def export_comments(*comments):
        records = [
            {
                "comment_id": comment_id,
                "search_query": "q",
                "collected_at": parse_utc(day),
            }
            for comment_id, day in comments
        ]
        export_collection(
            table(spark, "forum_posts", []),
            table(spark, "forum_comments", records),
            str(tmp_path),
        )

    export_comments(("kept", "2024-01-01"), ("old", "2024-01-02"))
    export_comments(("new", "2024-01-02"))
    assert values(
        read_collection(spark, str(tmp_path), COMMENTS_CSV), "comment_id"
    ) == ["kept", "new"]
    assert (
        rows(read_collection(spark, str(tmp_path), POSTS_CSV), *schemas.RUN_KEY) == []
    )

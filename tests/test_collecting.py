"""Tests for thread flattening, post selection and the collection jobs."""

import json
from dataclasses import replace
from datetime import datetime

import pytest

from pollmood import schemas
from pollmood.operators.threads import flatten_threads, parse_thread_nodes
from pollmood.plans.collect import (
    TopicSearch,
    collect_requests,
    collect_topic,
    flatten_archive,
)
from pollmood.sources.csv_files import COMMENTS_CSV, POSTS_CSV
from pollmood.sources.exports import read_collection
from tests.support import parse_utc, rows, table, values

NOW = parse_utc("2025-04-16")


def make_comment_node(name, *replies, **fields):
    return {
        "kind": "comment",
        "comment_id": name,
        "parent_id": "t3_p",
        "created_utc": 60,
        "replies": replies,
    } | fields


def flatten_test_thread(spark, thread):
    thread_json = thread if isinstance(thread, str) else json.dumps(thread)
    return flatten_threads(table(spark, "archive_threads", [("p", thread_json)]))


def test_flatten_ranks_breadth_first_and_skips_placeholders(spark):
    thread = [
        make_comment_node("a", make_comment_node("c", make_comment_node("e"))),
        make_comment_node("x", make_comment_node("y"), kind="more"),
        make_comment_node("b", make_comment_node("d"), make_comment_node("d")),
    ]
    assert rows(flatten_test_thread(spark, thread), "bfs_rank", "comment_id") == list(
        enumerate("abcdde", 1)
    )


def test_flatten_skips_invalid_comments_but_ranks_their_replies(spark):
    invalid_overrides = [
        {"created_utc": "60"},
        {"created_utc": True},
        {"parent_id": None},
    ]
    thread = [
        make_comment_node(None, make_comment_node("a")),
        *(make_comment_node("x", **overrides) for overrides in invalid_overrides),
    ]
    assert rows(flatten_test_thread(spark, thread), "bfs_rank", "comment_id") == [
        (1, "a")
    ]


def test_flatten_applies_defaults_and_builds_absolute_permalink(spark):
    comments = flatten_test_thread(
        spark,
        [
            make_comment_node(
                "a",
                permalink="/r/a",
                parent_id="t1_z",
                score=-4.0,
                body="é🙂",
                replies="",
            )
        ],
    )
    created_at = parse_utc("1970-01-01 00:01")
    assert rows(comments) == [
        (
            "p",
            "a",
            None,
            created_at,
            -4,
            "é🙂",
            "https://forum.example/r/a",
            "t1_z",
            False,
            0,
            1,
        )
    ]


def test_flatten_tolerates_invalid_unicode_and_numeric_overflow(spark):
    # Synthetic malformed input: an unpaired surrogate and numbers that overflow their column types.
    thread = [
        make_comment_node("a", body="\ud83d!", score=10**30, depth=2**31),
        make_comment_node("b", created_utc=1e300),
    ]
    assert rows(
        flatten_test_thread(spark, thread), "comment_id", "body", "score", "depth"
    ) == [("a", "\ufffd!", None, 0)]


def test_parser_handles_nesting_beyond_python_recursion_limit(spark):
    opening = (
        "[" + json.dumps(make_comment_node('a "]} NaN')).removesuffix("]}") * 20_000
    )
    closing = "]}" * 20_000 + "]"
    assert (
        values(flatten_test_thread(spark, opening + closing), "comment_id")
        == ['a "]} NaN'] * 20_000
    )
    # Synthetic malformed input: a missing bracket, an extra bracket, and NaN, which is not valid JSON.
    malformed_threads = [
        opening + closing[:-1],
        opening + closing + "]",
        opening + "NaN, []" + closing,
    ]
    nodes = parse_thread_nodes(
        table(spark, "archive_threads", [("p", text) for text in malformed_threads])
    )
    assert values(nodes, "status") == ["unreadable_thread"] * 3


def test_parser_stops_at_limit_and_reads_only_requested_fields(spark):
    thread = json.dumps(
        [
            make_comment_node("a", make_comment_node(None), body="text", score=3),
            make_comment_node("b"),
            make_comment_node(None),
        ]
    )
    nodes = parse_thread_nodes(
        table(spark, "archive_threads", [("p", thread)]), limit=2, details=["score"]
    )
    assert rows(nodes, "status", "comment_id", "score") == [
        ("ok", "a", 3),
        ("ok", "b", None),
    ]
    assert "body" not in nodes.columns


def test_ranks_are_contiguous_across_batches(spark):
    thread = [make_comment_node(str(number)) for number in range(25_000)]
    assert rows(flatten_test_thread(spark, thread), "bfs_rank", "comment_id") == [
        (n + 1, str(n)) for n in range(25_000)
    ]


def test_flatten_archive_reports_invalid_nodes(spark, tmp_path):
    # Synthetic malformed input: values that are not a single complete JSON array.
    malformed_threads = [None, "", "{}", "[{", "[] []", "[NaN]"]
    threads = [
        *((f"b{n}", text) for n, text in enumerate(malformed_threads)),
        ("p", json.dumps([make_comment_node("a"), make_comment_node(None)])),
    ]
    assert values(
        flatten_archive(table(spark, "archive_threads", threads), str(tmp_path)),
        "comment_id",
    ) == ["a"]
    statuses = values(spark.read.parquet(f"{tmp_path}/unreadable_nodes"), "status")
    assert statuses == ["unreadable_comment"] + ["unreadable_thread"] * len(
        malformed_threads
    )


@pytest.fixture
def archive(spark):
    def make_post(post_id, community, timestamp, **fields):
        created_utc = timestamp and parse_utc(timestamp).timestamp()
        return {
            "post_id": post_id,
            "subreddit": community,
            "created_utc": created_utc,
            "title": "Farm bill",
        } | fields

    posts = [
        make_post(
            "split",
            "second",
            "2025-04-16",
            title="FARMLAND",
            selftext="billboards",
            is_self=False,
        ),
        make_post("silent", "first", "2025-02-01", num_comments=0),
        make_post("late", "first", "2025-04-16 00:00:01"),
        make_post("undated", "first", None),
        make_post("elsewhere", "First", "2025-02-01"),
        make_post("straddling", "first", "2025-02-01", title="farm bi", selftext="ll"),
    ]
    threads = [
        (
            post["post_id"],
            json.dumps(
                [
                    make_comment_node("a", make_comment_node("c", score=9)),
                    make_comment_node("b"),
                ]
            ),
        )
        for post in posts
    ]
    return table(spark, "archive_posts", posts), table(
        spark, "archive_threads", threads
    )


SEARCH = TopicSearch(["first", "second"], "bill FARM", run_at=NOW)


def test_collect_topic_is_idempotent_and_logs_top_comments(
    spark, archive, tmp_path, caplog
):
    caplog.set_level("INFO", "pollmood")
    for _ in range(2):
        posts, comments = collect_topic(*archive, SEARCH, str(tmp_path))
    assert values(posts, "post_id") == ["silent", "split"]
    assert rows(comments, "subreddit", "comment_id") == [
        ("second", comment_id) for comment_id in "abc"
    ]
    assert rows(
        read_collection(spark, str(tmp_path), POSTS_CSV), *schemas.POST.names
    ) == rows(posts)
    exported_rows = rows(read_collection(spark, str(tmp_path), COMMENTS_CSV))
    assert exported_rows == [
        (*comment[1:], "bill FARM", NOW) for comment in rows(comments)
    ]
    assert "comment_rank=1, comment_id='c'" in caplog.text


def test_post_limit_prioritizes_first_community_and_empty_export_is_skipped(
    archive, tmp_path
):
    posts, _ = collect_topic(*archive, replace(SEARCH, post_limit=1), str(tmp_path))
    assert values(posts, "post_id") == ["silent"]
    assert [folder.name for folder in tmp_path.iterdir()] == ["posts"]


def test_rerun_with_fewer_results_removes_stale_rows(spark, archive, tmp_path):
    def read_exported_queries(layout):
        return values(read_collection(spark, str(tmp_path), layout), "search_query")

    for search in (
        SEARCH,
        replace(SEARCH, query="farmland"),
        replace(SEARCH, comment_limit=0),
    ):
        collect_topic(*archive, search, str(tmp_path))
    assert read_exported_queries(COMMENTS_CSV) == [
        "farmland"
    ] * 3 and read_exported_queries(POSTS_CSV) == ["bill FARM"] * 2 + ["farmland"]
    collect_topic(*archive, replace(SEARCH, post_limit=0), str(tmp_path))
    assert read_exported_queries(COMMENTS_CSV) == [
        "farmland"
    ] * 3 and read_exported_queries(POSTS_CSV) == ["farmland"]


def test_long_query_is_exported_alongside_other_requests(spark, archive, tmp_path):
    queries = ["farm bill", "farm " * 50]
    base_request = {"subreddits": ["second"], "run_at": NOW}
    requests = [
        base_request | {"request_id": request_id, "search_query": query}
        for request_id, query in enumerate(queries)
    ]
    collect_requests(table(spark, "search_requests", requests), *archive, str(tmp_path))
    assert (
        values(
            read_collection(spark, str(tmp_path), POSTS_CSV, ["request_id"]),
            "search_query",
        )
        == queries
    )
    assert values(spark.read.parquet(f"{tmp_path}/_index/outcomes"), "n_posts") == [
        1,
        1,
    ]


def test_collect_topic_applies_time_filter_and_comment_limit(archive, tmp_path):
    search = replace(
        SEARCH, run_at=datetime(2025, 4, 16), time_filter="week", comment_limit=2
    )
    posts, comments = collect_topic(*archive, search, str(tmp_path))
    assert values(posts, "post_id") == ["split"] and values(comments, "comment_id") == [
        "a",
        "b",
    ]


@pytest.mark.parametrize(
    "fault", [{"query": " "}, {"communities": []}, {"time_filter": "day", "start": NOW}]
)
def test_invalid_search_raises_value_error(fault):
    with pytest.raises(ValueError):
        replace(SEARCH, **fault)


def test_requests_with_same_query_and_run_time_export_separately(
    spark, archive, tmp_path
):
    base_request = {
        "search_query": "farm bill",
        "subreddits": ["second", "first"],
        "run_at": NOW,
    }
    request_overrides = [
        {},
        {"post_limit": 1, "comment_limit": 1},
        {"end_date": "2025-02-30"},
    ]
    requests = table(
        spark,
        "search_requests",
        [
            base_request | overrides | {"request_id": n}
            for n, overrides in enumerate(request_overrides)
        ],
    )
    for _ in range(2):
        outcomes = collect_requests(requests, *archive, str(tmp_path))
    assert rows(outcomes) == [
        (0, "ok", 2, 3, 2, None),
        (1, "ok", 1, 1, 2, None),
        (2, "invalid", None, None, None, "unreadable end date"),
    ]
    exported_comments = read_collection(
        spark, str(tmp_path), COMMENTS_CSV, ["request_id"]
    )
    assert rows(exported_comments, "request_id", "comment_id") == [
        ("0", "a"),
        ("0", "b"),
        ("0", "c"),
        ("1", "a"),
    ]

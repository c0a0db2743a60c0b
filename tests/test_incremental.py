"""Tests for versioned tables, upserts and incremental refreshes."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pollmood.operators.latest import (
    COMMENTS,
    get_latest_records,
    get_latest_values,
    merge_latest_records,
)
from pollmood.operators.scoring import FunctionScorer
from pollmood.plans.incremental import read_current, refresh_weekly_sentiment, upsert
from pollmood.sources.filesystem import Folder
from pollmood.sources.scratch import materialize
from pollmood.sources.versioned import RETAINED_SNAPSHOTS, VersionedTable
from tests.support import (
    assert_rows_equal,
    parse_utc,
    get_physical_plan,
    rows,
    table,
    unreadable,
    values,
    write_files,
)


def make_comment_versions(spark, *records):
    columns = ("comment_id", "collected_at", "score", "body")
    return table(
        spark,
        "forum_comments",
        [dict(zip(columns, record, strict=True)) for record in records],
    )


EARLY = parse_utc("2024-01-01")
LATE = parse_utc("2025-01-01")


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/table")


def test_versions_are_write_once_and_replace_starts_new_snapshot(spark, stored):
    stored.append(spark.range(0, 1), version=0)
    stored.append(spark.range(8, 9), version=0)
    stored.append(spark.range(1, 2))
    stored.replace(spark.range(2, 3))
    stored.append(spark.range(3, 4))
    assert values(stored.read(), "id") == [2, 3]
    assert values(stored.read(before=2), "id") == [0, 1]


def test_writer_removes_only_its_own_expired_versions(spark, stored, tmp_path):
    VersionedTable(spark, f"{tmp_path}/table").replace(spark.range(1))
    for version in range(1, RETAINED_SNAPSHOTS + 3):
        stored.replace(spark.range(version, version + 1))
    retained = sorted(
        int(folder.name.partition("-")[0]) for folder in (tmp_path / "table").iterdir()
    )
    assert (
        retained == [0, *range(3, RETAINED_SNAPSHOTS + 3)]
        and values(stored.read(), "id") == retained[-1:]
    )
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove()


def test_read_ignores_uncommitted_files(spark, stored, tmp_path):
    stored.replace(spark.range(1))
    write_files(
        tmp_path,
        {"table/0000000001-full/part-0.parquet": "made-up remains of a stopped write"},
    )
    assert values(stored.read(), "id") == [0]
    stored.replace(spark.range(5, 6))
    assert values(stored.read(), "id") == [5]


def test_partitioned_table_is_readable_from_new_catalog(spark, new_catalog):
    new_catalog().overwrite_table(
        spark.range(3).selectExpr("id", "id % 2 AS half"),
        "numbers",
        partition_by=["half"],
    )
    assert rows(new_catalog().read_table("numbers")) == [(0, 0), (1, 1), (2, 0)]


def test_merge_is_independent_of_batch_order(spark):
    records = [
        ("a", EARLY, 99, "first"),
        ("a", LATE, None, "zzz"),
        ("a", LATE, -1, None),
    ]
    for first, *rest in permutations(records):
        merged = merge_latest_records(
            *(
                get_latest_records(make_comment_versions(spark, *batch), COMMENTS)
                for batch in ([first], rest)
            ),
            COMMENTS,
        )
        assert rows(merged, "collected_at", "score", "body", "first_collected_at") == [
            (LATE, -1, None, EARLY)
        ]


def test_upsert_is_idempotent_for_table_and_quarantine(spark, stored, tmp_path):
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine")
    first = make_comment_versions(
        spark,
        ("a", EARLY, 1, "old"),
        ("b", EARLY, 1, "kept"),
        *[(None, EARLY, 1, "no id")] * 2,
    )
    for batch in (
        first,
        make_comment_versions(
            spark, ("a", LATE, 1, "[deleted]"), ("c", LATE, 1, "new")
        ),
        first,
    ):
        upsert(stored, batch, COMMENTS, quarantine)
    current = rows(read_current(stored, COMMENTS), "comment_id", "body")
    assert current == [("a", "[deleted]"), ("b", "kept"), ("c", "new")]
    assert values(quarantine.read(), "body") == ["no id"] * 2


def test_body_breaks_ties_even_when_not_selected(spark):
    records = [
        ("a", 1, "x", "p2"),
        ("a", 1, "y", "p1"),
        ("a", 0, "z", "p3"),
        ("b", 1, None, "p1"),
        ("b", 1, "", None),
    ]
    schema = "comment_id string, score long, body string, parent_id string"
    comments = table(spark, "forum_comments", []).unionByName(
        table(spark, schema, [*records, ("c", 1, "x", "p")]), True
    )
    assert rows(get_latest_values(comments, COMMENTS, ["parent_id"])) == [
        ("a", "p1"),
        ("b", None),
        ("c", "p"),
    ]


def test_small_upsert_does_not_read_or_rewrite_existing_files(spark, stored, tmp_path):
    upsert(
        stored,
        make_comment_versions(
            spark, *((str(n), EARLY, n, str(n**5)) for n in range(5000))
        ),
        COMMENTS,
    )
    with unreadable(tmp_path.glob("table/*/*.parquet")):
        upsert(
            stored,
            make_comment_versions(
                spark, ("7", LATE, 1, "edited"), ("8", EARLY, 0, "outvoted")
            ),
            COMMENTS,
        )
    assert len(list(tmp_path.glob("table/*-full"))) == 1
    bodies = dict(rows(read_current(stored, COMMENTS), "comment_id", "body"))
    assert bodies == {str(n): str(n**5) for n in range(5000)} | {"7": "edited"}


def list_change_types(tmp_path) -> list[str]:
    return [
        marker.parent.name.rpartition("-")[2]
        for marker in sorted(tmp_path.glob("table/*/_SUCCESS"))
    ]


@pytest.mark.parametrize(
    "merge_at, changes", [(0.25, ["full", "added", "full"]), (0, ["full"] * 3)]
)
def test_batch_that_triggers_merge_is_not_appended_first(
    spark, stored, tmp_path, merge_at, changes
):
    for comment_id in "abc":
        upsert(
            stored,
            make_comment_versions(spark, (comment_id, EARLY, 1, "text")),
            COMMENTS,
            merge_at=merge_at,
        )
    assert list_change_types(tmp_path) == changes
    assert values(stored.read(), "comment_id") == ["a", "b", "c"]


def test_merge_with_batch_scans_and_shuffles_each_row_once(spark):
    batch = materialize(make_comment_versions(spark, ("a", EARLY, 1, "text")))
    state = materialize(get_latest_records(batch, COMMENTS))
    plan = get_physical_plan(merge_latest_records(state, state, COMMENTS, batch))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 1)


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 0, 1, 1), (1, 2, 0, 2)])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_edge_case_upserts_match_full_recompute(
    spark, stored, tmp_path, configure, broadcast_limit, order
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    batches = [
        [
            ("a", EARLY, 9, "old"),
            ("b", LATE, None, None),
            ("", None, 1, ""),
            *[(None, EARLY, None, None)] * 2,
        ],
        [
            *[("a", LATE, None, None)] * 2,
            ("b", LATE, None, ""),
            ("", EARLY, 0, None),
            (None, EARLY, None, ""),
        ],
        [],
    ]
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine")
    for count, batch_index in enumerate(order, 1):
        upsert(
            stored,
            make_comment_versions(spark, *batches[batch_index]),
            COMMENTS,
            quarantine,
        )
        ingested = make_comment_versions(
            spark, *(row for index in set(order[:count]) for row in batches[index])
        )
        assert rows(read_current(stored, COMMENTS)) == rows(
            get_latest_records(ingested, COMMENTS)
        )
        assert rows(quarantine.read()) == rows(ingested.filter("comment_id IS NULL"))


def test_failed_merge_preserves_pending_batches(spark, stored):
    for comment_id in "ab":
        upsert(
            stored,
            make_comment_versions(spark, (comment_id, EARLY, 1, "old")),
            COMMENTS,
        )
    batch = make_comment_versions(spark, ("b", LATE, 1, "new"))
    with pytest.raises(PySparkException):
        upsert(
            stored,
            batch.repartition(2).withColumn(
                "body", F.raise_error("stop").cast("string")
            ),
            COMMENTS,
        )
    assert rows(read_current(stored, COMMENTS), "comment_id", "body") == [
        ("a", "old"),
        ("b", "old"),
    ]
    upsert(stored, batch, COMMENTS)
    assert rows(read_current(stored, COMMENTS), "comment_id", "body") == [
        ("a", "old"),
        ("b", "new"),
    ]


def test_failed_merge_preserves_existing_rows(spark, stored):
    upsert(stored, make_comment_versions(spark, ("a", EARLY, 1, "old")), COMMENTS)
    batch = make_comment_versions(spark, ("a", LATE, 1, "new"))
    with pytest.raises(PySparkException):
        upsert(
            stored,
            batch.repartition(2).withColumn(
                "body", F.raise_error("stop").cast("string")
            ),
            COMMENTS,
        )
    assert values(read_current(stored, COMMENTS), "body") == ["old"]
    upsert(stored, batch, COMMENTS)
    assert values(read_current(stored, COMMENTS), "body") == ["new"]


def test_refresh_scores_only_new_batch_and_is_idempotent(spark, stored, scorer):
    def make_comments(*days):
        return table(
            spark,
            "forum_comments",
            [{"created_utc": day and parse_utc(day), "body": "good"} for day in days],
        )

    refresh_weekly_sentiment(
        stored, make_comments("2024-01-01", "2024-01-08"), 1, scorer
    )
    late_rows = make_comments("2024-01-09", "2015-01-05", None)
    changes = refresh_weekly_sentiment(
        stored, late_rows, 2, FunctionScorer(lambda text: -1)
    )
    expected = [
        (date(2015, 1, 5), 0, None, 1, -1.0, "new"),
        (date(2024, 1, 1), 1, 0.7, 1, 0.7, "unchanged"),
        (date(2024, 1, 8), 1, 0.7, 2, -0.15, "revised"),
    ]
    assert_rows_equal(changes, expected)
    refreshed = rows(stored.read())
    assert_rows_equal(refresh_weekly_sentiment(stored, late_rows, 2, scorer), expected)
    assert rows(stored.read()) == refreshed

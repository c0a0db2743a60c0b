"""Scalability tests: skew handling in joins and sorts, efficient query plans, and shared scratch storage."""

import re
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pollmood.operators import engagement, ordering
from pollmood.operators.authors import community_author_overlap
from pollmood.operators.joins import lookup_join, repeated_lookups
from pollmood.operators.scoring import score_comments
from pollmood.queries import (
    archive,
    collected,
    discussion,
    model,
    polls,
    reports,
    sentiment,
)
from pollmood.queries.inputs import Inputs
from pollmood.session import build_session, derive_session
from pollmood.sources.scratch import ScratchTable, ensure_checkpoint_dir, materialize
from tests.support import (
    assert_rows_equal,
    parse_utc,
    get_physical_plan,
    rows,
    table,
    values,
)


def get_max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


@pytest.fixture
def skewed(spark, no_broadcast, configure):
    """Return 16,000 rows where half have key 0 and an eighth have a null key."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 8 != 1 THEN int(id) END AS key"
    return spark.range(16_000, numPartitions=32).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = spark.range(9000).selectExpr("id % 8000 AS key", "id AS value")
    assert rows(lookup_join(skewed, lookup, ["key"], how, rows_per_slice=250)) == rows(
        skewed.join(lookup, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    lookup = spark.range(8000).toDF("key")
    assert get_max_partition_size(skewed.join(lookup, "key", "left")) > 8000
    assert (
        get_max_partition_size(lookup_join(skewed, lookup, ["key"], rows_per_slice=250))
        < 4000
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_fact_table_prefilters_large_lookup_before_shuffle(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    facts = table(spark, "id bigint", [(1,), (1,), (-1,), (None,)])
    lookup = spark.range(9000).selectExpr("id", "-id")
    joined = lookup_join(facts, lookup, ["id"], how)
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(joined))
    assert rows(joined) == rows(facts.join(lookup, "id", how))


def test_repeated_lookups_shuffle_only_the_lookup(spark, skewed):
    with repeated_lookups(skewed, ["key"]) as join_lookup:
        joined = join_lookup(
            spark.range(10).selectExpr("int(id) AS key", "id AS value")
        )
        assert (
            "Exchange"
            not in get_physical_plan(joined).partition("InMemoryTableScan")[0]
        )
        assert joined.filter("value = 0").count() == 8000


def test_row_numbering_spreads_ties_across_partitions(skewed):
    numbered = ordering.number_rows(skewed.select("key"), ["key"])
    assert rows(numbered) == list(enumerate(values(skewed, "key"), 1))
    assert get_max_partition_size(numbered) < 6000


def test_top_n_is_exact_above_single_task_limit(skewed):
    limit = ordering.TOP_K_LIMIT + 1
    top_rows = ordering.top_n_rows(skewed, [F.desc("id")], limit, "rank")
    assert rows(top_rows, "rank", "id") == [
        (rank, 16_000 - rank) for rank in range(1, limit + 1)
    ]


def test_z_scores_avoid_window_and_are_null_without_variance(spark):
    groups = {"spread": [1, 2, 3, None], "single": [5], "flat": [4, 4], None: [1, 9]}
    scores = table(
        spark,
        "name string, score int",
        [(name, score) for name in groups for score in groups[name]],
    )
    standardized = engagement.group_zscore(scores, "score", ["name"])
    assert values(standardized, "score_z") == [None] * 6 + [-1, 0, 1]
    assert "Window" not in get_physical_plan(standardized)


@pytest.mark.parametrize("offset", [0, 10**9, 10**14])
def test_weekly_engagement_is_numerically_stable_for_large_vote_counts(
    spark, scorer, offset
):
    votes = {"good": 3, "bad": 1, "okay": 2}
    comments = [
        {
            "post_id": "p",
            "created_utc": parse_utc("2024-01-01"),
            "body": b,
            "score": offset + votes[b],
        }
        for b in votes
    ]
    posts = table(spark, "forum_posts", [{"post_id": "p", "subreddit": "town"}] * 2)
    weekly = engagement.weekly_community_sentiment(
        scorer(table(spark, "forum_comments", comments), "body"), posts
    )
    assert_rows_equal(weekly.select("n_comments", "avg_engagement"), [(3, 1.4 / 3)])


@pytest.mark.parametrize(
    ("dedupe", "communities"), [(True, ["Town"]), (False, ["Town", "town"])]
)
def test_duplicate_posts_fan_out_comments_only_without_dedupe(
    spark, dedupe, communities
):
    posts = table(
        spark,
        "forum_posts",
        [{"post_id": "p", "subreddit": name} for name in ("town", "Town")],
    )
    comments = table(spark, "forum_comments", [{"post_id": "p"}, {"post_id": None}])
    enriched = rows(
        engagement.enrich_comments(comments, posts, dedupe), "subreddit", "n_post_rows"
    )
    assert enriched == [(None, 0), *((name, 2) for name in communities)]


def test_author_overlap_pairs_communities_across_blocks(spark):
    names = [f"{number:03}" for number in range(300)]
    posts = table(
        spark, "forum_posts", [{"post_id": name, "subreddit": name} for name in names]
    )
    comments = table(
        spark, "forum_comments", [{"post_id": name, "author": "bot"} for name in names]
    )
    assert rows(community_author_overlap(comments, posts)) == [
        (*pair, 1, 1, 1, 1) for pair in combinations(names, 2)
    ]


def test_scoring_does_not_shuffle(spark, generated_tables):
    inputs = Inputs(spark, generated_tables)
    assert "Exchange" not in get_physical_plan(
        score_comments(inputs.comments, inputs.scorer)
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.correlation_matrix,
        reports.linear_approval_fit,
        model.build_training_table,
    ],
)
def test_plan_prunes_columns_and_scores_comments_once_without_python_udfs(
    spark, generated_tables, query
):
    plan = get_physical_plan(query(spark, generated_tables))
    assert plan.count("regexp_extract_all(lower(replace(body") == 1
    assert not re.search("Python|permalink|selftext|CartesianProduct|NestedLoop", plan)


def test_filters_are_pushed_down(spark, generated_tables):
    assert "PushedFilters: [In(subreddit" in get_physical_plan(
        archive.search_posts(spark, generated_tables)
    )
    assert "GreaterThan(poll_date,2009-01-01)" in get_physical_plan(
        polls.filter_after(spark, generated_tables)
    )


@pytest.fixture
def plans_of(spark, generated_tables, configure, monkeypatch):
    """Return a function that captures the plans of a query's intermediate tables, followed by its final plan."""
    configure("spark.sql.maxMetadataStringLength", 2000)
    plans, original_init = [], ScratchTable.__init__

    def recording_init(self, df, replacing=None):
        plans.append(df._jdf.queryExecution())
        original_init(self, df, replacing)

    monkeypatch.setattr(ScratchTable, "__init__", recording_init)

    def capture_plans(query):
        result = query(spark, generated_tables)
        return [*plans, result._jdf.queryExecution()]

    return capture_plans


@pytest.mark.parametrize(
    "query", [archive.filter_date_range, archive.filter_recent, archive.collect_topic]
)
def test_both_date_bounds_are_pushed_down(plans_of, query):
    pushed_filters = re.search(
        r"PushedFilters: (.*?), ReadSchema",
        plans_of(query)[0].executedPlan().toString(),
    )[1]
    assert (
        "GreaterThanOrEqual(created_utc" in pushed_filters
        and "LessThanOrEqual(created_utc" in pushed_filters
    )


@pytest.mark.parametrize(
    "query",
    [
        sentiment.deduplicated_weekly_sentiment,
        discussion.resolve_thread_roots,
        discussion.author_influence,
    ],
)
def test_aggregates_bodies_only_for_duplicate_ids_and_deletes_stale_scratch_tables(
    spark, plans_of, query
):
    scratch_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    tables_before = set(scratch_dir.rglob("step-*"))
    for plan in (execution.optimizedPlan().toString() for execution in plans_of(query)):
        assert not re.search(r"Aggregate.*body#", plan) or "LeftSemi" in plan
    assert len(set(scratch_dir.rglob("step-*")) - tables_before) <= 6


def test_top_comments_applies_group_limit_before_shuffle(spark, generated_tables):
    plan = get_physical_plan(collected.top_comments(spark, generated_tables))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = ensure_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)


def test_sessions_preserve_user_config(spark, configure):
    configure("spark.sql.shuffle.partitions", 37)
    assert build_session().conf.get("spark.sql.shuffle.partitions") == "37"
    derived = derive_session(spark, {"spark.sql.files.maxRecordsPerFile": 5})
    assert derived.conf.get("spark.sql.shuffle.partitions") == "37"
    assert [
        session.conf.get("spark.sql.files.maxRecordsPerFile")
        for session in (derived, spark)
    ] == ["5", "0"]

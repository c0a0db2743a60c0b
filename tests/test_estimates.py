"""Tests that validate sampling and sketch-based estimates against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from pollmood.operators.authors import estimate_distinct_authors
from pollmood.operators.profiles import QUANTILES, score_quantiles
from pollmood.operators.sampling import stratified_sample, stratified_split
from pollmood.queries import communities
from pollmood.queries.inputs_sql import COMMENTS, POST_COMMUNITIES
from pollmood.queries.sentiment import sampled_yearly_sentiment
from tests.support import (
    assert_rows_equal,
    parse_utc,
    rows,
    fetch_sql_rows,
    table,
    values,
)


def make_strata_df(spark, **sizes):
    labels = [
        None if name == "unknown" else name
        for name, size in sizes.items()
        for _ in range(size)
    ]
    return table(spark, "id int, era string", enumerate(labels))


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({"a": 50, "b": 30, "c": 21}, {"a": 11, "b": 6, "c": 4}),
        ({"c": 1, "b": 1, "a": 1}, {"a": 1, "b": 0, "c": 0}),
        ({"a": 10, "unknown": 5}, {"a": 2, None: 1}),
        ({"a": 40_000, "b": 5}, {"a": 8000, "b": 1}),
    ],
)
def test_split_allocates_test_rows_by_largest_remainder(spark, sizes, quotas):
    split_rows = rows(stratified_split(make_strata_df(spark, **sizes), "era", ["id"]))
    assert [row[0] for row in split_rows] == list(range(sum(sizes.values())))
    assert {era: quota for _, era, quota, _ in split_rows} == quotas
    assert Counter(
        era for _, era, _, split in split_rows if split == "test"
    ) == Counter(quotas)


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def get_test_ids(population, seed=10):
        return values(
            stratified_split(population, "era", ["id"], seed=seed).filter(
                "split = 'test'"
            ),
            "id",
        )

    population = make_strata_df(spark, a=1000)
    test_ids = get_test_ids(population)
    assert (
        test_ids
        == get_test_ids(population.orderBy(F.desc("id")).repartition(7))
        != get_test_ids(population, seed=11)
    )
    assert 400 < fmean(test_ids) < 600


def test_sample_has_exact_size_per_stratum(spark):
    sample = rows(
        stratified_sample(
            make_strata_df(spark, a=7, b=100, c=310, d=311),
            "era",
            ["id"],
            share=0.1,
            at_least=30,
        )
    )
    assert len(set(sample)) == len(sample)
    sample_counts = Counter((era, size) for _, era, size in sample)
    assert sample_counts == {
        ("a", 7): 7,
        ("b", 100): 30,
        ("c", 310): 31,
        ("d", 311): 32,
    }


def test_duplicate_rows_are_sampled_individually(spark, lexicon, tmp_path):
    dated_texts = (
        [("2023-12-31 23:59:59", "good")] * 4000
        + [("2023-06-01", "bad")] * 2000
        + [("2024-01-01", "great")] * 3
    )
    comments = [
        {"created_utc": parse_utc(timestamp), "body": body}
        for timestamp, body in dated_texts
    ] + [{"body": "undated"}]
    table(spark, "forum_comments", comments).write.parquet(
        f"{tmp_path}/forum_comments.parquet"
    )
    lexicon.write.parquet(f"{tmp_path}/sentiment_lexicon.parquet")
    large_stratum, small_stratum = estimates = rows(
        sampled_yearly_sentiment(spark, str(tmp_path))
    )
    assert large_stratum == (
        2023,
        6000,
        600,
        pytest.approx(0.7 / 3, abs=5 * 0.66 / math.sqrt(600)),
    )
    assert small_stratum == (2024, 3, 3, pytest.approx(0.8))
    assert rows(sampled_yearly_sentiment(spark, str(tmp_path))) == estimates


@pytest.fixture
def posts(spark):
    return table(
        spark,
        "forum_posts",
        [{"post_id": "p", "subreddit": name} for name in ("town", "Town")],
    )


def test_author_estimates_are_within_tolerance_and_deduplicated_across_months(
    spark, posts
):
    authors_by_month = {
        "2024-01-31 23:59:59": range(30_000),
        "2024-02-01": range(20_000, 50_000),
        "2024-03-01": [1, 1, ""],
    }
    comments = [
        {"post_id": "p", "author": author, "created_utc": parse_utc(timestamp)}
        for timestamp, authors in authors_by_month.items()
        for author in [*map(str, authors), "None", None]
    ]
    undated_comment = {"post_id": "p", "author": "x"}
    author_counts = rows(
        estimate_distinct_authors(
            table(spark, "forum_comments", [*comments, undated_comment]), posts
        )
    )
    assert [
        (community, month and month.month, n)
        for community, month, n, _ in author_counts
    ] == [
        ("Town", None, 60_003),
        ("Town", 1, 30_000),
        ("Town", 2, 30_000),
        ("Town", 3, 3),
    ]
    assert [estimate for *_, estimate in author_counts] == pytest.approx(
        [50_001, 30_000, 30_000, 2], rel=0.03
    )


def test_quantiles_are_observed_scores_within_rank_tolerance(spark, posts):
    rng = random.Random(4)
    scores_by_year = {
        year: sorted(int(rng.paretovariate(0.7) * 50) - 60 for _ in range(size))
        for year, size in {2020: 1, 2021: 2, 2022: 101, 2023: 60_000}.items()
    }
    comments = [
        {"post_id": "p", "score": score, "created_utc": parse_utc(f"{year}-01-01")}
        for year in scores_by_year
        for score in [*scores_by_year[year], None]
    ]
    rng.shuffle(comments)
    summaries = rows(score_quantiles(table(spark, "forum_comments", comments), posts))
    for (_, _, count, min_score, *estimates, max_score), sorted_scores in zip(
        summaries, scores_by_year.values(), strict=True
    ):
        assert (count, min_score, max_score) == (
            len(sorted_scores),
            sorted_scores[0],
            sorted_scores[-1],
        )
        for estimate, quantile in zip(estimates, QUANTILES.values(), strict=True):
            min_rank = bisect_left(sorted_scores, estimate) + 1
            max_rank = bisect_right(sorted_scores, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approximate_queries_return_exact_counts_on_edge_case_data(
    spark, awkward_tables
):
    joined_comments_sql = f"({COMMENTS}) JOIN ({POST_COMMUNITIES}) USING (post_id) WHERE created_utc IS NOT NULL"
    cases = [
        (
            communities.approx_distinct_authors(spark, awkward_tables)
            .filter("month IS NULL")
            .drop("month"),
            f"SELECT subreddit, count(*), count(DISTINCT author) FROM {joined_comments_sql} AND author <> 'None' GROUP BY ALL",
        ),
        (
            communities.approx_score_quantiles(spark, awkward_tables).drop(*QUANTILES),
            f"""SELECT subreddit, year(created_utc), count(*), min(score), max(score)
                FROM {joined_comments_sql} AND score IS NOT NULL GROUP BY ALL""",
        ),
        (
            sampled_yearly_sentiment(spark, awkward_tables).select(
                "year", "n_comments"
            ),
            f"SELECT year(created_utc), count(*) FROM ({COMMENTS}) WHERE created_utc IS NOT NULL GROUP BY ALL",
        ),
    ]
    for result, sql in cases:
        assert_rows_equal(result, fetch_sql_rows(sql, awkward_tables))

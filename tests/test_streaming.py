"""Test streaming jobs by restarting them between inputs, each time with the last micro-batch uncommitted."""

from datetime import date
from pathlib import Path

import pytest

from pollmood.operators.scoring import MAX_EMBEDDED_WORDS, LexiconScorer
from pollmood.schemas import TABLES
from pollmood.sources.csv_files import COMMENTS_CSV
from pollmood.sources.landing import LandingFolder
from pollmood.sources.tables import write_and_reload
from pollmood.streaming import aggregates, comments
from pollmood.streaming.job import QUARANTINE, StreamJob
from pollmood.streaming.replay import replay_tables
from tests.support import (
    LEXICON,
    assert_rows_equal,
    parse_utc,
    listings,
    rows,
    table,
    unreadable,
    values,
    write_files,
)

RUN = {"search_query": "q", "collected_at": parse_utc("2025-01-01")}


class StreamHarness:
    """Append test rows to source directories and restart a streaming job that reads them."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root

    def stream(self, name):
        (self.root / name).mkdir(exist_ok=True)
        return self.spark.readStream.schema(TABLES[name]).parquet(str(self.root / name))

    def run(self, start, **records_by_table) -> StreamJob:
        for name, records in records_by_table.items():
            table(self.spark, name, records).coalesce(1).write.mode("append").parquet(
                str(self.root / name)
            )
        self._forget_last_commits()
        job = StreamJob(self.spark, str(self.root / "job"))
        start(job)
        return job.wait()

    def _forget_last_commits(self):
        """Delete each query's latest commit marker to simulate a crash between writing and committing a batch."""
        for commits_dir in self.root.glob("job/checkpoints/*/commits"):
            for marker in sorted(commits_dir.glob("[0-9]*"))[-1:]:
                marker.unlink()
                marker.with_name(f".{marker.name}.crc").unlink()


@pytest.fixture
def feed(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return StreamHarness(spark, tmp_path)


def test_each_file_is_scored_once_when_landing_dir_is_created_late(
    feed, scorer, tmp_path
):
    landing_dir = tmp_path / "landing"
    file_batches = [
        {},
        {
            "comments/a [b].csv": f"{COMMENTS_CSV.header}\np,a,,,1,good,,,,\nshort",
            "comments/wrong.csv": "x,y\n1,2",
        },
        {
            "comments/late.csv": f"{COMMENTS_CSV.header}\np,a,,,1,bad,,,,",
            "comments/old/x.csv": "not read",
        },
        {"comments/empty.csv": "", "comments/_hidden.csv": COMMENTS_CSV.header},
        {"comments/header.csv": COMMENTS_CSV.header},
    ]
    for files in file_batches:
        write_files(landing_dir, files)
        job = feed.run(
            lambda job: comments.ingest_comments(
                job, LandingFolder(feed.spark, str(landing_dir)), scorer
            )
        )
    assert rows(job.read(), "file_path", "sentiment") == [
        ("comments/a [b].csv", 0.7),
        ("comments/late.csv", -0.7),
    ]
    assert rows(job.read(QUARANTINE), "file_path", "status", "record") == [
        ("comments/_hidden.csv", "hidden_name", None),
        ("comments/a [b].csv", "wrong_field_count", "short"),
        ("comments/empty.csv", "bad_header", None),
        ("comments/wrong.csv", "bad_header", "x,y"),
    ]


def test_landing_root_is_listed_once_regardless_of_batch_count(feed, scorer, tmp_path):
    # Synthetic input: three valid files, one empty file and one hidden file.
    valid_files = {
        f"comments/{name}.csv": f"{COMMENTS_CSV.header}\np,{name},,,1,good,,,,"
        for name in "abc"
    }
    root = write_files(
        tmp_path / "landing",
        valid_files | {"comments/empty.csv": "", "comments/_hidden.csv": "x"},
    )
    landing = LandingFolder(feed.spark, root)
    listing_counts = {}
    for files_per_batch in (4, 1):
        job = StreamJob(feed.spark, f"{tmp_path}/job{files_per_batch}")
        with listings() as listed_paths:
            comments.ingest_comments(job, landing, scorer, files_per_batch)
            job.wait()
        listing_counts[len(job.queries[0].recentProgress)] = listed_paths.count(
            landing.root
        )
        assert values(job.read(), "comment_id") == ["a", "b", "c"]
        assert rows(job.read(QUARANTINE), "file_path", "status") == [
            ("comments/_hidden.csv", "hidden_name"),
            ("comments/empty.csv", "bad_header"),
        ]
    assert listing_counts == {1: 1, 4: 1}


def test_file_discovery_uses_few_partitions_for_many_files(feed, tmp_path):
    cores = feed.spark.sparkContext.defaultParallelism
    partition_counts = []
    root = write_files(
        tmp_path / "landing",
        {f"comments/{n}.csv": COMMENTS_CSV.header for n in range(100 * cores)},
    )
    job = StreamJob(feed.spark, f"{tmp_path}/job")
    file_stream = LandingFolder(feed.spark, root).arrivals(COMMENTS_CSV, 100 * cores)
    job.for_each_batch(
        file_stream,
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions()),
    )
    job.wait()
    assert 0 < sum(partition_counts) <= 2 * cores


def test_running_job_quarantines_new_empty_files(feed, scorer, tmp_path):
    root = write_files(tmp_path / "landing", {"comments/first.csv": ""})
    job = StreamJob(feed.spark, f"{tmp_path}/job", "100 milliseconds")
    comments.ingest_comments(job, LandingFolder(feed.spark, root), scorer)
    try:
        job.queries[0].processAllAvailable()
        write_files(tmp_path / "landing", {"comments/second.csv": ""})
        # The first call may return based on a directory listing that started before the file was written.
        for _ in range(2):
            job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert values(job.read(QUARANTINE), "file_path") == [
        "comments/first.csv",
        "comments/second.csv",
    ]


def test_duplicate_arriving_years_later_is_dropped(feed):
    def start(job):
        comments.dedupe_comments(job, feed.stream("forum_comments"))

    feed.run(
        start,
        forum_comments=[
            {"comment_id": "a", "collected_at": parse_utc("2015-01-01")},
            {"body": "no id"},
        ],
    )
    second_batch = [
        RUN | {"comment_id": "a", "body": "edited"},
        {"comment_id": "b", "created_utc": parse_utc("2001-01-01")},
    ]
    job = feed.run(start, forum_comments=second_batch)
    assert values(job.read(), "comment_id") == ["a", "b"]
    assert values(job.read(QUARANTINE), "body") == ["no id"]


def test_comments_join_posts_regardless_of_arrival_order(feed):
    def start(job):
        comments.enrich_comments(
            job, feed.stream("forum_comments"), feed.stream("forum_posts")
        )

    def make_row(**fields):
        return RUN | {"post_id": "p"} | fields

    feed.run(
        start,
        forum_comments=[make_row(comment_id="early")] * 2
        + [make_row(comment_id="other run", search_query="z")],
    )
    feed.run(
        start,
        forum_posts=[make_row(subreddit="one")] * 2,
        forum_comments=[make_row(comment_id="together")],
    )
    feed.run(start, forum_posts=[make_row(subreddit="one"), make_row(subreddit="One")])
    job = feed.run(
        start,
        forum_comments=[
            make_row(comment_id="late"),
            make_row(comment_id="no post", post_id=None),
        ],
    )
    expected = [
        (name, community)
        for name in ("early", "early", "together", "late")
        for community in ("one", "One")
    ]
    assert_rows_equal(job.read().select("comment_id", "subreddit"), expected)


def test_late_row_does_not_scan_intervening_month_partitions(feed):
    def start(job):
        comments.enrich_comments(
            job, feed.stream("forum_comments"), feed.stream("forum_posts")
        )

    def make_rows(*years):
        return [
            RUN
            | {
                "post_id": "p",
                "subreddit": "one",
                "collected_at": parse_utc(f"{year}-01-01"),
            }
            for year in years
        ]

    feed.run(
        start, forum_comments=make_rows(2015, 2020, 2025), forum_posts=make_rows(2020)
    )
    with unreadable(feed.root.glob("job/seen_comments/*/shelf=2020-*/*.parquet")):
        job = feed.run(start, forum_posts=make_rows(2015, 2025))
    assert job.read().count() == 3


@pytest.fixture(params=["embedded", "joined"])
def any_scorer(request, spark, scorer):
    if request.param == "embedded":
        return scorer
    filler_entries = [
        (f"filler{number}", "polar", 1) for number in range(MAX_EMBEDDED_WORDS)
    ]
    return LexiconScorer(table(spark, "sentiment_lexicon", [*LEXICON, *filler_entries]))


def test_late_row_is_aggregated_into_its_event_time_week(feed, any_scorer):
    def start(job):
        aggregates.weekly_sentiment(
            job, feed.stream("forum_posts"), feed.stream("forum_comments"), any_scorer
        )

    old = {"created_utc": parse_utc("2015-01-05")}
    new = {"created_utc": parse_utc("2025-01-06")}
    feed.run(
        start,
        forum_comments=[
            old | {"body": "good"},
            new | {"body": "bad"},
            {"body": "undated"},
        ],
    )
    job = feed.run(start, forum_posts=[old | {"title": "great"}])
    weekly = job.read().select("week", "n_posts", "n_comments", "sentiment_index")
    assert_rows_equal(
        weekly, [(date(2015, 1, 5), 1, 1, 0.75), (date(2025, 1, 6), 0, 1, -0.35)]
    )


def test_each_comment_is_counted_in_seven_sliding_windows(feed, any_scorer):
    def start(job):
        aggregates.sliding_topic_sentiment(
            job, feed.stream("forum_comments"), any_scorer
        )

    feed.run(
        start,
        forum_comments=[RUN | {"created_utc": parse_utc("2024-01-08"), "body": "bad"}],
    )
    job = feed.run(
        start, forum_comments=[RUN | {"created_utc": parse_utc("2024-01-07 23:59:59")}]
    )
    expected = [
        (date(2024, 1, 1), 1, 0),
        *((date(2024, 1, n), 2, 0.5) for n in range(2, 8)),
        (date(2024, 1, 8), 1, 1),
    ]
    assert rows(job.read(), "window_start", "n_comments", "pct_negative") == expected


@pytest.mark.parametrize(
    ("merge_at", "rewrites"), [(0.1, 2), (100, 1)], ids=["merged", "waiting"]
)
def test_late_comment_merges_two_bursts(feed, scorer, merge_at, rewrites):
    def start(job):
        aggregates.thread_bursts(job, feed.stream("forum_comments"), scorer, merge_at)

    def make_comments(post_id, *times):
        return [
            {
                "post_id": post_id,
                "created_utc": parse_utc(f"2024-01-01 {time}"),
                "body": "good",
            }
            for time in times
        ]

    job = feed.run(
        start,
        forum_comments=make_comments("p", "00:00", "12:00", "18:00:01")
        + make_comments("quiet", "01:00"),
    )
    assert job.read().count() == 4
    job = feed.run(start, forum_comments=make_comments("p", "06:00"))
    assert rows(job.read(), "post_id", "first_at", "last_at", "n_comments") == [
        ("p", parse_utc("2024-01-01 00:00"), parse_utc("2024-01-01 12:00"), 3),
        ("p", parse_utc("2024-01-01 18:00:01"), parse_utc("2024-01-01 18:00:01"), 1),
        ("quiet", parse_utc("2024-01-01 01:00"), parse_utc("2024-01-01 01:00"), 1),
    ]
    assert len(list(feed.root.glob("job/bursts/*"))) == rewrites


def test_weekly_approval_weights_by_poll_days_and_quarantines_invalid_polls(
    spark, feed
):
    def start(job):
        aggregates.weekly_approval(
            job, feed.stream("poll_rows"), table(spark, "poll_terms", [("a", "D")])
        )

    def make_poll(poll_id, term, start_day, end_day, approving):
        return (
            poll_id,
            term,
            f"1/{start_day}/2024",
            f"1/{end_day}/2024",
            approving,
            None,
            None,
        )

    feed.run(
        start,
        poll_rows=[make_poll(1, "a", 5, 8, 40.0), make_poll(2, "unlisted", 5, 8, 99.0)],
    )
    job = feed.run(
        start,
        poll_rows=[
            make_poll(3, "a", 1, 1, 60.0),
            make_poll(4, "a", 1, 2, None),
            make_poll(5, "a", 9, 8, 99.0),
        ],
    )
    assert rows(job.read()) == [
        (date(2024, 1, 1), "D", 3, 6, 45.0),
        (date(2024, 1, 8), "D", 1, 1, 40.0),
    ]
    assert values(job.read(QUARANTINE), "poll_id") == [2, 5]


@pytest.mark.parametrize("files", [1, 20])
def test_replay_emits_all_rows_across_multiple_batches(spark, tmp_path, files):
    numbers = write_and_reload(
        spark.range(100, numPartitions=files), f"{tmp_path}/numbers"
    )
    job = StreamJob(spark, f"{tmp_path}/job")
    job.append(
        *replay_tables(spark, {f"{tmp_path}/numbers": numbers.schema}, batches=4)
    )
    assert values(job.wait().read(), "id") == list(range(100))
    assert [batch.numInputRows for batch in job.queries[0].recentProgress] == [25] * 4

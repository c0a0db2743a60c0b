"""Queries on a few made-up rows whose results were worked out by hand, mostly at the edges of their rules.

In the test lexicon "good" is worth 0.7, "great" 0.8, "okay" 0.05 and "bad" -0.7. 2024-01-01 was a Monday.
"""

from datetime import date, timedelta
from math import sqrt

import pyarrow.parquet as pq
import pytest

from pollmood.queries import (
    archive,
    collected,
    communities,
    discussion,
    model,
    polls,
    reports,
    sentiment,
)
from pollmood.queries.inputs import COMMUNITIES
from pollmood.schemas import TABLES
from tests.support import (
    LEXICON,
    make_arrow_table,
    assert_rows_equal,
    parse_utc,
    running,
)


def get_week_start(week: int) -> date:
    return date(2024, 1, 1) + timedelta(weeks=week)


def poll_day(
    day: date | str, approving: float | None = None, party: str = "D", **fields
) -> dict:
    return {
        "poll_date": date.fromisoformat(str(day)),
        "approving": approving,
        "party": party,
    } | fields


def comment(time: date | str | None = None, body: str | None = None, **fields) -> dict:
    run = {"search_query": "q", "collected_at": parse_utc("2025-01-01")}
    return (
        run
        | {"post_id": "p", "created_utc": time and parse_utc(str(time)), "body": body}
        | fields
    )


def post(time: date | str | None = None, title: str | None = None, **fields) -> dict:
    return comment(time) | {"subreddit": "town", "title": title} | fields


def make_reply(
    comment_id: str, parent_id: str | None, body: str | None = None, **fields
) -> dict:
    return comment(body=body, comment_id=comment_id, parent_id=parent_id, **fields)


# Votes of 1, 2 and 3 have the z-scores -1, 0 and 1. The weeks after these comments have an engagement of -0.7, 0, 0.7.
RISING_SCORE_COMMENTS = [
    comment(get_week_start(week), "good", score=week + 1) for week in range(3)
]

# Three weeks on both sides of a change of office. The last of the six communities has no sentiment in the third.
TERM_TRANSITION_TABLES = {
    "forum_posts": [post(post_id=name, subreddit=name) for name in COMMUNITIES],
    "forum_comments": [
        comment(
            day, "great" if name == "civicporch" else "good", post_id=name, score=score
        )
        for name in COMMUNITIES
        for day, score in [
            ("2017-01-09", 1),
            ("2017-01-16", 2),
            ("2017-01-09" if name[0] == "w" else "2017-01-29", 3),
        ]
    ],
    "approval_days": [
        poll_day("2017-01-16", 58),
        poll_day("2017-01-22", 45, "R"),
        poll_day("2017-01-30", 44, "R"),
    ],
}

EXAMPLES = {
    polls.approval_summary_stats: (
        {
            "approval_days": [
                poll_day("2009-01-01", 30, "R", disapproving=60),
                *[poll_day("2009-01-02", 60)] * 2,
            ]
        },
        [
            ("all", "overall", None, None, 50, 60, 30, 60, 60, 60),
            ("all", "year", None, 2009, 50, 60, *[None] * 4),
            ("all", "party", "R", None, 30, 60, *[None] * 4),
            ("all", "party_year", "R", 2009, 30, 60, *[None] * 4),
            *(
                (period, "party", "D", None, 60, *[None] * 5)
                for period in ("all", "after_cutoff")
            ),
            *(
                (period, "party_year", "D", 2009, 60, *[None] * 5)
                for period in ("all", "after_cutoff")
            ),
            ("after_cutoff", "overall", None, None, 60, None, 60, 60, None, None),
            ("after_cutoff", "year", None, 2009, 60, *[None] * 5),
        ],
    ),
    polls.approval_as_of_posts: (
        {
            "forum_posts": [
                post(),
                post("2023-12-31 23:59:59"),
                post("2024-01-01"),
                post("2025-01-01"),
            ],
            "approval_days": [
                poll_day(get_week_start(0), 40),
                poll_day(get_week_start(0), 50, "R"),
                poll_day(get_week_start(1)),
            ],
        },
        [
            ("p", None, parse_utc("2025-01-01"), None, None, None),
            (
                "p",
                parse_utc("2023-12-31 23:59:59"),
                parse_utc("2025-01-01"),
                None,
                None,
                None,
            ),
            (
                "p",
                parse_utc("2024-01-01"),
                parse_utc("2025-01-01"),
                get_week_start(0),
                45,
                0,
            ),
            (
                "p",
                parse_utc("2025-01-01"),
                parse_utc("2025-01-01"),
                get_week_start(0),
                45,
                366,
            ),
        ],
    ),
    polls.poll_coverage_runs: (
        {
            "approval_days": [
                poll_day(f"2024-01-0{day}") for day in (1, 2, 3, 3, 4, 4, 4, 7)
            ]
        },
        [
            (date(2024, 1, 1), date(2024, 1, 2), "single", 2, 2),
            (date(2024, 1, 3), date(2024, 1, 4), "overlap", 2, 5),
            (date(2024, 1, 5), date(2024, 1, 6), "gap", 2, 0),
            (date(2024, 1, 7), date(2024, 1, 7), "single", 1, 1),
        ],
    ),
    polls.baseline_metrics: (
        {
            "approval_days": [
                *(
                    poll_day(get_week_start(week), value)
                    for week, value in {-2: 39, -1: 40, 0: 42, 1: 46, 3: 99}.items()
                ),
                poll_day(get_week_start(2), 10, "R"),
            ]
        },
        [(2023, 1, 1, 1, 1, None), (2024, 2, 10, 3, sqrt(10), 1 - 10 / 4)],
    ),
    polls.sentiment_before_polls: (
        {
            "poll_rows": [
                {
                    "poll_id": 1,
                    "start_date": "1/8/2024",
                    "end_date": "1/9/2024",
                    "approving": 40,
                },
                {"poll_id": 2, "start_date": "1/8/2020", "end_date": "1/9/2020"},
                {"poll_id": 3, "start_date": "1/9/2024", "end_date": "1/8/2024"},
            ],
            "forum_comments": [
                *(
                    comment(time, "great")
                    for time in (None, "2023-12-31 23:59:59", "2024-01-10")
                ),
                *[comment("2024-01-01", "good")] * 3,
                comment("2024-01-09 23:59:59", "bad"),
            ],
        },
        [
            (1, date(2024, 1, 8), date(2024, 1, 9), 40, 4, 0.35, 0.75, 0.25),
            (2, date(2020, 1, 8), date(2020, 1, 9), None, 0, None, None, None),
        ],
    ),
    collected.audit_comment_exports: (
        {
            "forum_posts": [post(search_query="other")],
            "forum_comments": [
                make_reply(
                    "a", "t3_p", "", depth=1, created_utc=parse_utc("2024-01-02")
                ),
                make_reply(
                    "a",
                    "t1_gone",
                    " ",
                    depth=0,
                    created_utc=parse_utc("2024-01-01 23:59:59"),
                    search_query="r",
                ),
                make_reply("b", "t1_a", post_id="unknown"),
                make_reply("c", None, "text", post_id=None),
            ],
        },
        [("q", 3, 1, 2, 2, 1, 1, 0, 1, 0), ("r", 1, 0, 0, 0, 1, 0, 1, 1, 1)],
    ),
    collected.collection_counts: (
        {
            "forum_posts": [
                post(time)
                for time in ("2025-01-20", "2025-04-16", "2025-04-16 00:00:01", None)
            ],
            "forum_comments": [
                comment(),
                comment(collected_at=parse_utc("2020-01-01")),
                comment(search_query="Q"),
            ],
        },
        [("q", 2, 4, 2, 2, 2), ("Q", 1, 0, 1, 0, 0)],
    ),
    collected.comments_for_posts: (
        {
            "forum_posts": [
                *[post(subreddit="civicporch", search_query="farm bill")] * 3,
                post(
                    post_id="silent",
                    subreddit="civicporch",
                    search_query="farm bill",
                    num_comments=0,
                ),
                post(post_id="cased", subreddit="CivicPorch", search_query="farm bill"),
            ],
            "forum_comments": [
                comment(post_id=post_id)
                for post_id in ("p", "p", "silent", "cased", None)
            ],
        },
        [("p", None, None, None, None, parse_utc("2025-01-01"))] * 2,
    ),
    archive.recent_post_counts: (
        {
            "archive_posts": [
                {"post_id": "undated", "score": 100},
                {
                    "post_id": "late",
                    "created_utc": parse_utc("2025-04-16 00:00:01").timestamp(),
                    "score": 100,
                },
                {"post_id": "day", "created_utc": parse_utc("2025-04-15").timestamp()},
                {
                    "post_id": "month",
                    "created_utc": parse_utc("2025-03-16").timestamp(),
                    "score": 2,
                },
                {
                    "post_id": "old",
                    "created_utc": parse_utc("2024-04-15 23:59:59").timestamp(),
                    "score": 5,
                },
            ]
        },
        [
            ("hour", 0, None, None),
            *((period, 1, parse_utc("2025-04-15"), None) for period in ("day", "week")),
            *((period, 2, parse_utc("2025-03-16"), 2) for period in ("month", "year")),
            ("all", 3, parse_utc("2024-04-15 23:59:59"), 7),
        ],
    ),
    communities.past_only_engagement: (
        {
            "forum_posts": [post()],
            "forum_comments": [
                *(
                    comment(get_week_start(0), "bad", score=score)
                    for score in (1, 2, 3, None)
                ),
                *(comment(get_week_start(week), "good", score=4) for week in (52, 53)),
            ],
        },
        [
            (get_week_start(1), "town", 3, 0, None),
            (get_week_start(53), "town", 1, 3, 1.4),
            (get_week_start(54), "town", 1, 1, None),
        ],
    ),
    communities.sentiment_spikes: (
        {
            "forum_posts": [post(), post(post_id="r", subreddit="port")],
            "forum_comments": [
                *(
                    comment(get_week_start(week), "okay" * (week % 2), post_id=name)
                    for week in range(4)
                    for name in "pr"
                ),
                comment(get_week_start(12), "bad"),
                comment(get_week_start(13), "bad", post_id="r"),
            ],
        },
        [("town", get_week_start(12), 1, -0.7, 0.025, -0.725 / (0.05 / sqrt(3)))],
    ),
    communities.topic_sentiment_rollup: (
        {
            "forum_posts": [post(), post(subreddit="Town")],
            "forum_comments": [
                *[comment("2023-12-31 23:59:59", "good")] * 3,
                *(
                    comment("2024-01-01", "bad", post_id=post_id)
                    for post_id in ("p", "unknown")
                ),
                comment(None, "bad"),
            ],
        },
        [
            ("q", "Town", 2023, 3, 1, 0.7, 1, 0),
            ("q", "Town", 2024, 1, 1, -0.7, 0, 1),
            *(
                (*group, None, 4, 1, 0.35, 0.75, 0.25)
                for group in [("q", "Town"), ("q", None), (None, None)]
            ),
        ],
    ),
    communities.community_approval_correlation: (
        {
            "forum_posts": [post()],
            "forum_comments": RISING_SCORE_COMMENTS,
            "approval_days": [
                *(poll_day(get_week_start(n), 57 - 7 * n) for n in range(4)),
                poll_day(get_week_start(1), 9, "R"),
            ],
        },
        [("town", "D", 3, -1, -10), ("town", "R", 1, None, None)],
    ),
    sentiment.weekday_sentiment: (
        {
            "forum_posts": [
                post("2024-01-07 23:59:59", "okay", selftext="bad"),
                post(None, "bad"),
            ],
            "forum_comments": [
                comment(get_week_start(1), "bad", score=4),
                comment(get_week_start(2)),
            ],
        },
        [
            ("posts", "Sun", 1, 0.05, None, 1, 0),
            ("comments", "Mon", 2, -0.35, 4, 0, 0.5),
        ],
    ),
    sentiment.deduplicated_weekly_sentiment: (
        {
            "forum_comments": [
                comment(
                    get_week_start(0),
                    "great",
                    comment_id="a",
                    collected_at=parse_utc("2024-06-01"),
                    score=9,
                ),
                *(
                    comment(get_week_start(1), body, comment_id="a")
                    for body in ("bad", "good", "bad")
                ),
                comment(get_week_start(1), "bad"),
            ]
        },
        [(get_week_start(0), 1, 0.8, 0, None), (get_week_start(1), 4, -0.35, 1, 0.7)],
    ),
    sentiment.weekly_top_words: (
        {
            "forum_comments": [
                comment(get_week_start(0), "GOOD bad, very great and not great"),
                *(comment(get_week_start(1), "not very"), comment(None, "good")),
            ]
        },
        [
            (get_week_start(0), 1, "bad", 1, -0.7),
            (get_week_start(0), 2, "good", 1, 0.7),
            (get_week_start(0), 3, "great", 2, 1 - 0.4),
        ],
    ),
    sentiment.unscored_words: (
        {
            "forum_comments": [
                comment(None, "Farm " * 997 + "bill BILL rare not very good"),
                comment(),
            ]
        },
        [("q", "farm", 1000, 997), ("q", "bill", 1000, 2)],
    ),
    discussion.post_reception: (
        {
            "forum_posts": [
                post(title="bad", num_comments=9, collected_at=parse_utc("2024-01-01")),
                post(title="good", num_comments=1),
                post(post_id="quiet", num_comments=0),
            ],
            "forum_comments": [
                *[make_reply("a", None, "great")] * 2,
                make_reply("b", None),
                comment(None, "bad"),
            ],
        },
        [
            ("p", "town", 0.7, 2, 0.4, 0.5, 0, 2),
            ("quiet", "town", 0, 0, None, None, None, None),
        ],
    ),
    discussion.reply_sentiment_transitions: (
        {
            "forum_comments": [
                make_reply("a", "t3_a", "good"),
                *[make_reply("b", "t1_a", "bad", score=4)] * 2,
                *(
                    make_reply("c", "t1_a", "bad"),
                    make_reply("d", "t1_a"),
                    make_reply("e", "t1_gone", "bad"),
                ),
            ]
        },
        [
            ("positive", "negative", 2, 2 / 3, 4),
            ("positive", "neutral", 1, 1 / 3, None),
        ],
    ),
    reports.lead_lag_correlation: (
        {
            "forum_comments": [
                comment(get_week_start(0), "bad"),
                comment(get_week_start(2), "good"),
            ],
            "approval_days": [
                poll_day(get_week_start(1), 40),
                poll_day(get_week_start(3), 50),
                poll_day(get_week_start(5), 45),
            ],
        },
        [
            (
                lag,
                *{-1: (1, None), 1: (2, 1), 3: (2, -1), 5: (1, None)}.get(
                    lag, (0, None)
                ),
            )
            for lag in range(-4, 9)
        ],
    ),
    reports.rolling_correlation: (
        {
            "forum_comments": [
                comment(get_week_start(week - 1), "good" * (week % 2))
                for week in [*range(7), 25, 27]
            ],
            "approval_days": [
                poll_day(get_week_start(week), 50 - week % 2) for week in range(28)
            ],
        },
        [
            *((get_week_start(week), week + 1, None) for week in range(7)),
            (get_week_start(25), 8, -1),
            (get_week_start(27), 7, None),
        ],
    ),
    reports.compare_sentiment_methods: (
        {
            "forum_comments": [
                comment(get_week_start(0), "bad", score=2),
                comment(get_week_start(1), "great", score=2),
            ],
            "approval_days": [
                poll_day(get_week_start(1), 50),
                poll_day(get_week_start(2), 30),
                poll_day(get_week_start(3), 99),
            ],
        },
        [
            ("sentiment_index", 2, -0.375, 0.475, -1),
            *(
                (measure, 2, -0.35, 0.85, -1)
                for measure in ("weighted_sentiment", "avg_comment_sentiment")
            ),
            ("avg_post_sentiment", 2, -0.4, 0.4, None),
        ],
    ),
    model.era_counts: (
        TERM_TRANSITION_TABLES,
        [("era1", 2, 2, 2, 1), ("era2", 2, 1, 0, 2)],
    ),
    model.assemble_features: (
        TERM_TRANSITION_TABLES,
        [
            (date(2017, 1, 16), 0, [-0.7, -0.7, -0.7, -0.8, -0.7, 0, 0], 58),
            (date(2017, 1, 16), 1, [-0.7, -0.7, -0.7, -0.8, -0.7, 0, 1], 45),
        ],
    ),
}

SORT_KEYS = {
    polls.sort_rows: ["party", "poll_date"],
    polls.approval_by_year: ["year"],
    polls.approval_by_party_year: ["party", "year"],
    reports.sentiment_approval_view: ["week_start_date"],
    reports.method_comparison_view: ["week_start_date"],
    reports.dashboard_table: ["week_start_date"],
    reports.period_changes: ["week_start_date"],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def on_own_tables(query):
        folder = tmp_path_factory.mktemp(query.__name__)
        given = {"sentiment_lexicon": LEXICON} | EXAMPLES[query][0]
        for name, schema in TABLES.items():
            pq.write_table(
                make_arrow_table(schema, given.get(name, [])),
                folder / f"{name}.parquet",
            )
        return lambda session, _: query(session, str(folder))

    with running(spark, list(map(on_own_tables, EXAMPLES)), "") as futures:
        yield dict(zip(EXAMPLES, futures.values(), strict=True))


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_a_query_gives_the_result_worked_out_by_hand(results, query):
    assert_rows_equal(
        [tuple(row.values()) for row in results[query].result().to_pylist()],
        EXAMPLES[query][1],
    )


@pytest.mark.parametrize("query", SORT_KEYS, ids=lambda query: query.__name__)
def test_rows_come_in_order(spark, generated_tables, query):
    keys = [
        [row[name] for name in SORT_KEYS[query]]
        for row in query(spark, generated_tables).collect()
    ]
    assert len(keys) > 10 and keys == sorted(keys)

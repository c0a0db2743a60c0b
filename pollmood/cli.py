"""Run a job from the command line: `python -m pollmood <job> --help`. Input tables are Parquet paths."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pollmood.functions.dates import PERIODS
from pollmood.operators.english import english_lexicon
from pollmood.operators.scoring import LexiconScorer, Scorer
from pollmood.plans import analysis, collect, dashboard, modelling, polls, study
from pollmood.plans.ingest import RAW_LAYOUTS, ingest_raw_tables, load_delivery
from pollmood.plans.reporting import report
from pollmood.schemas import TABLES
from pollmood.session import build_session
from pollmood.sources.catalog import MissingInputError, Namespace
from pollmood.sources.landing import LandingFolder
from pollmood.sources.tables import read_parquet, write_and_reload
from pollmood.streaming.comments import ingest_comments
from pollmood.streaming.job import StreamJob

Arguments = argparse.Namespace

_TIMESTAMP_OPTION = {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
_CLI_OPTIONS = {
    "archive-posts": {"required": True, "help": "posts as the forum serves them"},
    "archive-threads": {"required": True, "help": "their reply trees as JSON"},
    "search-requests": {"required": True, "help": "stored search requests"},
    "poll-pages": {"required": True, "help": "stored web pages of poll results"},
    "poll-terms": {"required": True, "help": "the party of each term of office"},
    "sentiment-lexicon": {
        "help": "a lexicon table; without it, a small built-in English word list is used"
    },
    "landing": {
        "required": True,
        "help": "the folder that holds posts/, comments/ and approval_ratings/",
    },
    "include-exports": {
        "action": "store_true",
        "help": "also read the run folders that collect and requests wrote",
    },
    "namespace": {
        "required": True,
        "help": "the catalog database for tables and views",
    },
    "location": {
        "help": "the folder for the namespace's tables, unless the catalog is to choose"
    },
    "table-format": {
        "default": "parquet",
        "help": "any table format that the session knows, such as orc or delta",
    },
    "by-poll-day": {
        "action": "store_true",
        "help": "also combine and publish per poll day, in numbered weeks",
    },
    "repeated-posts": {
        "action": "store_true",
        "help": "count a comment once for every delivered row of its post",
    },
    "output": {"required": True, "help": "the folder to write to"},
    "communities": {
        "required": True,
        "nargs": "+",
        "metavar": "NAME",
        "help": "where to search, in order of priority",
    },
    "features": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "the communities to predict from, by default all",
    },
    "query": {"required": True, "help": "terms that a post must all contain"},
    "run-at": {
        "required": True,
        "help": "the run's time; give the same one to repeat a run",
        **_TIMESTAMP_OPTION,
    },
    "start": {"help": "the earliest post time", **_TIMESTAMP_OPTION},
    "end": {"help": "the latest post time, by default the run's", **_TIMESTAMP_OPTION},
    "time-filter": {
        "choices": PERIODS,
        "help": "a trailing period, instead of a start",
    },
    "post-limit": {
        "type": int,
        "help": "the overall budget, filled from the communities in order",
    },
    "comment-limit": {"type": int, "help": "comments per post, breadth-first"},
    "append": {
        "action": "store_true",
        "help": "add files not yet loaded under their path, instead of replacing all",
    },
    "first-stage": {
        "choices": dashboard.STAGES,
        "default": "ingest",
        "help": "where to resume after a stop",
    },
    "interval": {
        "help": 'keep watching, for instance every "1 minute"; by default, stop when caught up'
    },
    "name": {
        "required": True,
        "help": "a function in pollmood.queries, such as polls.approval_summary_stats",
    },
    "tables": {"required": True, "help": "the folder that holds <table>.parquet"},
}


def _read_table(spark: SparkSession, args: Arguments, name: str) -> DataFrame:
    return read_parquet(spark, getattr(args, name), TABLES[name])


def _build_landing_folder(spark: SparkSession, args: Arguments) -> LandingFolder:
    return LandingFolder(spark, args.landing, args.include_exports)


def _build_namespace(spark: SparkSession, args: Arguments) -> Namespace:
    return Namespace(spark, args.namespace, args.location, args.table_format)


def _build_scorer(spark: SparkSession, args: Arguments) -> Scorer:
    if args.sentiment_lexicon:
        return LexiconScorer(_read_table(spark, args, "sentiment_lexicon"))
    return LexiconScorer(english_lexicon(spark))


def _collect(spark: SparkSession, args: Arguments) -> None:
    """Export one topic's posts and comments from the archive as CSV."""
    search = collect.TopicSearch(
        communities=args.communities,
        query=args.query,
        run_at=args.run_at,
        start=args.start,
        end=args.end,
        time_filter=args.time_filter,
        post_limit=args.post_limit,
        comment_limit=args.comment_limit,
    )
    archive_tables = (
        _read_table(spark, args, name) for name in ("archive_posts", "archive_threads")
    )
    collect.collect_topic(*archive_tables, search, args.output)


def _requests(spark: SparkSession, args: Arguments) -> None:
    """Validate, run and export all stored search requests."""
    tables = (
        _read_table(spark, args, name)
        for name in ("search_requests", "archive_posts", "archive_threads")
    )
    report(
        "Outcomes",
        collect.collect_requests(*tables, args.output).orderBy("status", "request_id"),
    )


def _polls(spark: SparkSession, args: Arguments) -> None:
    """Build the daily approval series from stored poll pages."""
    polls.build_daily_approval(
        _read_table(spark, args, "poll_pages"),
        _read_table(spark, args, "poll_terms"),
        args.output,
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files from the landing folder into the raw tables."""
    landing = _build_landing_folder(spark, args)
    namespace = _build_namespace(spark, args)
    if args.append:
        for raw_table in RAW_LAYOUTS:
            load_delivery(landing, namespace, raw_table, append=True)
    else:
        report("Files", ingest_raw_tables(landing, namespace).groupBy("status").count())


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Build the dashboard table from CSV files in the landing folder."""
    landing = _build_landing_folder(spark, args)
    namespace = _build_namespace(spark, args)
    dashboard_df = dashboard.run_dashboard_pipeline(
        landing, namespace, _build_scorer(spark, args), args.first_stage
    )
    if args.by_poll_day:
        analysis.analyze_by_poll_day(namespace)
    report(
        "The latest weeks",
        dashboard_df.orderBy("week_start_date", ascending=False).limit(5),
    )


def _study(spark: SparkSession, args: Arguments) -> None:
    """Build the dashboard table from the archive, stored search requests and poll pages."""
    sources = study.Sources(
        *(_read_table(spark, args, name) for name in study.Sources._fields)
    )
    df = study.collect_and_report(
        sources, args.output, _build_namespace(spark, args), _build_scorer(spark, args)
    )
    report("The latest weeks", df.orderBy("week_start_date", ascending=False).limit(5))


def _model(spark: SparkSession, args: Arguments) -> None:
    """Train the approval model on CSV files in the landing folder and compute its holdout metrics."""
    landing = _build_landing_folder(spark, args)
    scorer = _build_scorer(spark, args)
    modelling.run_model_pipeline(
        landing, scorer, args.features, args.output, dedupe=not args.repeated_posts
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Score each new comment file in the landing folder exactly once."""
    job = StreamJob(spark, args.output, args.interval)
    ingest_comments(job, _build_landing_folder(spark, args), _build_scorer(spark, args))
    job.wait()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and write its result as Parquet."""
    try:
        query = pkgutil.resolve_name(f"pollmood.queries.{args.name}")
    except AttributeError:
        query = None
    if not callable(query):
        raise ValueError(f"There is no query named {args.name}")
    report(
        "The first rows",
        write_and_reload(
            query(spark, args.tables), f"{args.output}/{query.__name__}"
        ).limit(20),
    )


_JOBS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "collect": (
        _collect,
        "archive-posts archive-threads output communities query run-at start end time-filter post-limit comment-limit",
    ),
    "requests": (_requests, "search-requests archive-posts archive-threads output"),
    "polls": (_polls, "poll-pages poll-terms output"),
    "ingest": (
        _ingest,
        "landing include-exports namespace location table-format append",
    ),
    "dashboard": (
        _dashboard,
        "landing include-exports namespace location table-format sentiment-lexicon first-stage by-poll-day",
    ),
    "study": (
        _study,
        "search-requests archive-posts archive-threads poll-pages poll-terms sentiment-lexicon output namespace "
        "location table-format",
    ),
    "model": (
        _model,
        "landing include-exports features sentiment-lexicon repeated-posts output",
    ),
    "watch": (_watch, "landing include-exports sentiment-lexicon output interval"),
    "query": (_query, "name tables output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pollmood", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", required=True)
    for name, (handler, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        for option in options.split():
            job_parser.add_argument(f"--{option}", **_CLI_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pollmood").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileExistsError, FileNotFoundError, MissingInputError, ValueError) as error:
        parser.exit(1, f"pollmood: {error}\n")

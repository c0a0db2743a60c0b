"""Tests for CLI job dispatch and error messages."""

import shlex

import pytest

from pollmood.cli import main
from pollmood.plans import names
from pollmood.queries.inputs import Inputs
from pollmood.queries.polls_sql import DAILY_APPROVAL_FROM_PAGES
from pollmood.sources.csv_files import COMMENTS_CSV
from pollmood.sources.exports import read_collection
from pollmood.sources.versioned import VersionedTable
from tests.support import run_sql, values, write_files


@pytest.fixture
def run(spark, awkward_tables):
    def run_job(command: str, *tables: str):
        table_args = [
            f"--{name.replace('_', '-')}={awkward_tables}/{name}.parquet"
            for name in tables
        ]
        main([*shlex.split(command), *table_args])

    return run_job


def test_collect_writes_partitioned_export_and_ingestion_is_opt_in(
    run, namespace, tmp_path
):
    command = f"collect --output {tmp_path}/in --communities civicporch --query 'farm bill' --run-at 2025-04-16T10:30"
    run(command, "archive_posts", "archive_threads")
    assert list(
        tmp_path.glob("in/posts/search_query=farm bill/run=20250416_103000/*.csv")
    )
    exported_ids = values(
        read_collection(namespace.spark, f"{tmp_path}/in", COMMENTS_CSV), "comment_id"
    )
    assert exported_ids
    for option, expected in {"": [], "--include-exports": exported_ids}.items():
        run(
            f"ingest --landing {tmp_path}/in --namespace {namespace.name} --location {tmp_path}/tables {option}"
        )
        assert (
            values(namespace.read_table(names.RAW_COMMENTS), "comment_id") == expected
        )


def test_requests_logs_reason_for_invalid_request(run, tmp_path, caplog):
    run(
        f"requests --output {tmp_path}",
        "search_requests",
        "archive_posts",
        "archive_threads",
    )
    assert "unknown time filter" in caplog.text


def test_exported_polls_are_ingested_and_populate_dashboard(
    run, namespace, awkward_tables, tmp_path
):
    location_args = f"--landing {tmp_path}/landing --namespace {namespace.name} --location {tmp_path}/tables"
    run(f"polls --output {tmp_path}/landing", "poll_pages", "poll_terms")
    run(f"ingest {location_args}")
    run(f"ingest {location_args} --append")
    run(f"dashboard {location_args} --first-stage analyze")
    assert (
        namespace.read_table(names.RAW_APPROVAL).count()
        == run_sql(DAILY_APPROVAL_FROM_PAGES, awkward_tables).num_rows
    )
    assert not namespace.read_table(names.DASHBOARD).isEmpty()


def test_dashboard_supports_poll_day_views_and_orc_format(
    run, namespace, awkward_tables, tmp_path
):
    landing = Inputs(namespace.spark, awkward_tables).landing().root
    location_args = (
        f"--landing {landing} --namespace {namespace.name} --location {tmp_path}/tables"
    )
    run(
        f"dashboard {location_args} --table-format orc --by-poll-day",
        "sentiment_lexicon",
    )
    assert list(tmp_path.glob("tables/dashboard/*.orc")) and not list(
        tmp_path.glob("tables/*/*.parquet")
    )
    poll_day_count = (
        namespace.read_table(names.RAW_APPROVAL).filter("poll_date IS NOT NULL").count()
    )
    for view in (names.SENTIMENT_VIEW, names.COMPARISON_VIEW):
        weeks = [
            row.week_start_date
            for row in namespace.read_table(view + names.POLL_DAY_SUFFIX).collect()
        ]
        assert len(weeks) >= poll_day_count > 0 and weeks == sorted(weeks)


def test_model_logs_metrics_without_training_rows(
    spark, run, awkward_tables, tmp_path, caplog
):
    landing = Inputs(spark, awkward_tables).landing().root
    run(
        f"model --landing {landing} --features nowhere --output {tmp_path}",
        "sentiment_lexicon",
    )
    assert "n_train=0, n_test=0, mse=None" in caplog.text


def test_watch_scores_available_files_and_exits(spark, run, tmp_path):
    landing = write_files(
        tmp_path / "landing",
        {"comments/a.csv": f"{COMMENTS_CSV.header}\np,a,,,1,good,,,,"},
    )
    run(f"watch --landing {landing} --output {tmp_path}/job", "sentiment_lexicon")
    assert values(
        VersionedTable(spark, f"{tmp_path}/job/result").read(), "sentiment"
    ) == [0.7]


def test_query_runs_by_name_and_rejects_unknown_name(
    spark, run, awkward_tables, tmp_path, capsys
):
    run(
        f"query --name polls.approval_by_party --tables {awkward_tables} --output {tmp_path}"
    )
    assert values(spark.read.parquet(f"{tmp_path}/approval_by_party"), "party") == [
        "D",
        "R",
        "d",
    ]
    with pytest.raises(SystemExit):
        run(f"query --name polls.unknown --tables {awkward_tables} --output {tmp_path}")
    assert "no query named" in capsys.readouterr().err


def test_missing_folder_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(f"ingest --landing {tmp_path}/nowhere --namespace unused")
    assert "does not exist" in capsys.readouterr().err

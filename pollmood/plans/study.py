"""Jobs that run the full study from sources to dashboard and compare results across settings."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood.execution import run_concurrently
from pollmood.operators.correlations import compare_sentiment_methods
from pollmood.operators.engagement import weekly_community_sentiment
from pollmood.operators.reports import SHARE_COLUMNS
from pollmood.operators.scoring import Scorer
from pollmood.operators.training import build_training_table, community_columns
from pollmood.plans import names
from pollmood.plans.analysis import analyze, analyze_by_poll_day
from pollmood.plans.collect import collect_requests
from pollmood.plans.dashboard import run_dashboard_pipeline
from pollmood.plans.polls import build_daily_approval
from pollmood.sources.catalog import Namespace
from pollmood.sources.landing import LandingFolder


class Sources(NamedTuple):
    search_requests: DataFrame
    archive_posts: DataFrame
    archive_threads: DataFrame
    poll_pages: DataFrame
    poll_terms: DataFrame


def collect_and_report(
    sources: Sources, folder: str, namespace: Namespace, scorer: Scorer
) -> DataFrame:
    """Export all request results and daily approval to CSV, ingest the files, and return the dashboard table.

    Each set of requests gets its own subfolder, so exports from removed requests are never reloaded. The subfolder
    also holds the request, page and poll reports. Every stage overwrites its outputs, so the job is safe to retry.
    """
    requests = sources.search_requests
    spark = namespace.spark
    requests_hash = requests.agg(
        F.hex(F.bit_xor(F.xxhash64(F.to_json(F.struct("*")))))
    ).first()[0]
    landing_path = f"{folder}/requests-{requests_hash or 0}"
    run_concurrently(
        spark,
        lambda: collect_requests(
            requests, sources.archive_posts, sources.archive_threads, landing_path
        ),
        lambda: build_daily_approval(
            sources.poll_pages, sources.poll_terms, landing_path
        ),
    )
    return run_dashboard_pipeline(
        LandingFolder(spark, landing_path, include_exports=True), namespace, scorer
    )


def compare_settings(
    namespace: Namespace, scorer: Scorer, communities: Sequence[str]
) -> DataFrame:
    """Correlate each sentiment measure and community feature with approval, under original and corrected settings.

    The original settings use numbered weeks, weight each week by its poll days, and do not deduplicate posts before
    joining comments. The corrected settings are this library's defaults. Text is scored once for both.
    """
    by_week = analyze(namespace, scorer)
    by_poll_day = analyze_by_poll_day(namespace)
    posts, comments, daily_approval = namespace.read_tables(
        names.SCORED_POSTS, names.SCORED_COMMENTS, names.RAW_APPROVAL
    )

    def compute_correlations(
        combined: DataFrame, dedupe: bool, suffix: str
    ) -> DataFrame:
        training_df = build_training_table(
            weekly_community_sentiment(comments, posts, dedupe),
            daily_approval,
            communities,
        )
        measure_corrs = compare_sentiment_methods(
            combined, ["sentiment_index", *SHARE_COLUMNS]
        )
        feature_corrs = compare_sentiment_methods(
            training_df, list(community_columns(communities).values())
        )
        return measure_corrs.union(feature_corrs).selectExpr(
            "measure", f"n_weeks AS n_{suffix}", f"corr AS corr_{suffix}"
        )

    return compute_correlations(by_poll_day, False, "original").join(
        compute_correlations(by_week, True, "corrected"), "measure"
    )

"""Reporting (stage 3): build dashboard tables from the published views. Also defines the three-stage pipeline."""

from pyspark.sql import DataFrame

from pollmood.execution import run_concurrently
from pollmood.operators.correlations import correlation_matrix
from pollmood.operators.reports import dashboard_table, period_changes_sql
from pollmood.operators.scoring import Scorer
from pollmood.plans import names
from pollmood.plans.analysis import analyze, publish_views
from pollmood.plans.ingest import ingest_raw_tables
from pollmood.sources.catalog import Namespace
from pollmood.sources.landing import LandingFolder

STAGES = ("ingest", "analyze", "report")


def build_dashboard(namespace: Namespace) -> DataFrame:
    """Overwrite the dashboard and correlation tables, publish the changes view, and return the dashboard table.

    Nothing is written if either analysis view is missing.
    """
    sentiment_view, comparison_view = namespace.read_tables(
        names.SENTIMENT_VIEW, names.COMPARISON_VIEW
    )
    dashboard, _ = run_concurrently(
        namespace.spark,
        lambda: namespace.overwrite_table(
            dashboard_table(sentiment_view, comparison_view), names.DASHBOARD
        ),
        lambda: namespace.overwrite_table(
            correlation_matrix(sentiment_view), names.CORRELATIONS
        ),
    )
    namespace.publish_view(
        names.CHANGES_VIEW,
        period_changes_sql(namespace.qualified(names.SENTIMENT_VIEW)),
    )
    return dashboard


def run_dashboard_pipeline(
    landing: LandingFolder,
    namespace: Namespace,
    scorer: Scorer,
    first_stage: str = "ingest",
) -> DataFrame:
    """Run the ingest, analyze and report stages in order, and return the dashboard table.

    Each stage validates its inputs and overwrites its outputs. After an interruption, rerun the whole job or resume
    it by setting `first_stage` to the first incomplete stage.
    """
    if first_stage not in STAGES:
        raise ValueError(
            f"The first stage must be one of {', '.join(STAGES)}, not {first_stage!r}"
        )
    stages = STAGES[STAGES.index(first_stage) :]
    if "ingest" in stages:
        ingest_raw_tables(landing, namespace)
    if "analyze" in stages:
        analyze(namespace, scorer)
    elif namespace.has(names.COMBINED):
        # Recreate the views: unlike tables, they are lost on restart with a non-persistent catalog.
        publish_views(namespace)
    return build_dashboard(namespace)

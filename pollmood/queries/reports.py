"""Queries that join sentiment to approval and build reports from the result."""

from pyspark.sql import DataFrame, SparkSession

from pollmood.operators import correlations, reports, weekly
from pollmood.plans import analysis, dashboard, study
from pollmood.queries.inputs import COMMUNITIES, Inputs
from pollmood.sources.scratch import create_scratch_folder


def sentiment_vs_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis stage and return weekly approval joined to the previous week's sentiment."""
    inputs = Inputs(spark, folder)
    return analysis.analyze(inputs.raw_namespace(), inputs.scorer)


def sentiment_vs_approval_by_poll_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis stage at poll-day grain, joining on calendar year and week number."""
    inputs = Inputs(spark, folder)
    return analysis.analyze_by_poll_day(inputs.raw_namespace(), inputs.scorer)


def build_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis and reporting stages, and return the dashboard table."""
    inputs = Inputs(spark, folder)
    namespace = inputs.raw_namespace()
    analysis.analyze(namespace, inputs.scorer)
    return dashboard.build_dashboard(namespace)


def collect_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard table from all stored requests and poll pages via CSV export and ingestion."""
    inputs = Inputs(spark, folder)
    sources = study.Sources(*map(inputs.table, study.Sources._fields))
    return study.collect_and_report(
        sources,
        create_scratch_folder(spark, "study"),
        inputs.empty_namespace(),
        inputs.scorer,
    )


def original_settings_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how week numbering, poll-day weighting and duplicate posts affect each correlation with approval."""
    inputs = Inputs(spark, folder)
    return study.compare_settings(inputs.raw_namespace(), inputs.scorer, COMMUNITIES)


def join_lagged_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Join each poll day to the previous week's sentiment metrics. Weeks start on Monday."""
    inputs = Inputs(spark, folder)
    return weekly.join_lagged_sentiment(
        weekly.approval_by_week(inputs.daily, grain="day"), inputs.weekly
    )


def dashboard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard rows without accessing a catalog."""
    combined = Inputs(spark, folder).combined
    return reports.dashboard_table(
        reports.sentiment_approval_view(combined),
        reports.method_comparison_view(combined),
    )


def sentiment_approval_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly approval with the sentiment metrics used in dashboards."""
    return reports.sentiment_approval_view(Inputs(spark, folder).combined)


def method_comparison_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly approval with the unweighted and weighted sentiment indices."""
    return reports.method_comparison_view(Inputs(spark, folder).combined)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly approval and sentiment index with their values from the previous polled week."""
    combined = Inputs(spark, folder).combined
    return reports.lag_features(
        combined.select("week_start_date", "approving", "sentiment_index")
    )


def period_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in approval and sentiment between successive polled weeks."""
    return reports.period_changes(Inputs(spark, folder).combined)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of weekly approval, the sentiment index and the four category shares."""
    return correlations.correlation_matrix(Inputs(spark, folder).combined)


def compare_sentiment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how closely each of four sentiment metrics tracks approval."""
    return correlations.compare_sentiment_methods(Inputs(spark, folder).combined)


def lead_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-correlate sentiment and approval at lags from -4 to 8 weeks to show which series leads."""
    inputs = Inputs(spark, folder)
    return correlations.lead_lag_correlation(inputs.weekly, inputs.daily)


def rolling_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate sentiment and approval over a trailing 26-week window."""
    return correlations.rolling_correlation(Inputs(spark, folder).combined)


def linear_approval_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Regress approval on the previous week's sentiment, controlling for the previous week's approval."""
    return correlations.fit_linear_approval_model(Inputs(spark, folder).combined)

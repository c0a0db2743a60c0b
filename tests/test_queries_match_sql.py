"""Check each query's columns, types and rows against its SQL equivalent, if any, on generated, edge-case and empty data."""

import pytest

from pollmood.queries import (
    archive,
    archive_sql,
    collected,
    collected_sql,
    columns,
    columns_sql,
    communities,
    communities_sql,
    deliveries,
    deliveries_sql,
    discussion,
    discussion_sql,
    inputs_sql,
    model,
    model_sql,
    polls,
    polls_sql,
    reports,
    reports_sql,
    sentiment,
    sentiment_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, running

EQUIVALENT_SQL = {
    archive.collect_topic: archive_sql.TOPIC_COMMENTS,
    archive.collect_requests: archive_sql.REQUEST_OUTCOMES,
    archive.normalize_posts: archive_sql.NORMALIZED_POSTS,
    archive.search_posts: archive_sql.MATCHING_POSTS,
    archive.filter_date_range: archive_sql.POSTS_IN_STUDY_PERIOD,
    archive.filter_recent: archive_sql.POSTS_OF_LAST_YEAR,
    archive.posts_with_comments: archive_sql.POSTS_WITH_COMMENTS,
    archive.recent_post_counts: archive_sql.RECENT_POST_COUNTS,
    archive.cap_posts: archive_sql.CAPPED_POSTS,
    archive.flatten_threads: archive_sql.FLATTENED_THREADS,
    archive.normalize_comments: archive_sql.ARCHIVE_COMMENTS,
    archive.cap_comments_per_post: archive_sql.FIRST_COMMENTS_PER_POST,
    archive.union_post_sources: archive_sql.COMBINED_POSTS,
    archive.union_tables: archive_sql.COMBINED_COMMENTS,
    archive.tag_source: archive_sql.TAGGED_ARCHIVE_POSTS,
    collected.comments_for_posts: collected_sql.COMMENTS_FOR_POSTS,
    collected.collection_counts: collected_sql.COLLECTION_COUNTS,
    collected.top_comments: collected_sql.TOP_COMMENTS,
    collected.sort_and_preview_comments: collected_sql.NUMBERED_COMMENTS,
    collected.preview: collected_sql.EARLIEST_COMMENTS,
    collected.audit_comment_exports: collected_sql.COMMENT_QUALITY_COUNTS,
    collected.export_collection: collected_sql.EXPORT_CHECKSUMS,
    collected.upsert_posts: inputs_sql.CURRENT_POSTS,
    collected.upsert_comments: inputs_sql.CURRENT_COMMENTS,
    collected.refresh_weekly_late_rows: collected_sql.REFRESHED_WEEKS,
    deliveries.read_comment_files: deliveries_sql.INGESTED_COMMENTS,
    deliveries.read_post_files: deliveries_sql.INGESTED_POSTS,
    deliveries.ingest_raw_tables: deliveries_sql.FILE_MANIFEST,
    deliveries.load_batches: deliveries_sql.INGESTED_APPROVAL,
    deliveries.append_deliveries: deliveries_sql.BATCH_COUNTS,
    deliveries.files_to_dashboard: deliveries_sql.DASHBOARD_FROM_FILES,
    storage.write_csv: storage_sql.COMMENT_RECORDS,
    storage.read_csv: storage_sql.APPROVAL_DAYS,
    storage.read_csv_folder: storage_sql.POST_RECORDS_WITHOUT_EMPTY_TEXT,
    storage.read_table: inputs_sql.POSTS,
    storage.overwrite_table: storage_sql.APPROVAL_DAYS,
    storage.publish_view: storage_sql.NET_APPROVAL,
    polls.extract_html_table: polls_sql.TABLE_CELLS,
    polls.build_daily_approval: polls_sql.DAILY_APPROVAL_FROM_PAGES,
    polls.repair_values: polls_sql.REPAIRED_POLLS,
    polls.drop_missing: polls_sql.POLLS_WITH_START_AND_APPROVAL,
    polls.parse_mixed_dates: polls_sql.PARSED_START_DATES,
    polls.clean_polls: polls_sql.CLEANED_POLLS,
    polls.expand_poll_intervals: polls_sql.POLL_DAYS,
    polls.expand_intervals: polls_sql.POLLS_PER_DAY,
    polls.filter_after: polls_sql.DAYS_AFTER_CUTOFF,
    polls.sort_rows: polls_sql.SORTED_DAYS,
    polls.approval_summary_stats: polls_sql.ALL_APPROVAL_SUMMARIES,
    polls.approval_summary: polls_sql.APPROVAL_SUMMARY,
    polls.approval_by_party: polls_sql.APPROVAL_BY_PARTY,
    polls.approval_by_year: polls_sql.APPROVAL_BY_YEAR,
    polls.approval_by_party_year: polls_sql.APPROVAL_BY_PARTY_YEAR,
    polls.weekly_approval: polls_sql.WEEKLY_APPROVAL,
    polls.poll_coverage_runs: polls_sql.COVERAGE_RUNS,
    polls.smoothed_daily_approval: polls_sql.SMOOTHED_APPROVAL,
    polls.baseline_metrics: polls_sql.YEARLY_NAIVE_FORECAST_ERRORS,
    polls.approval_as_of_posts: polls_sql.APPROVAL_AS_OF_POSTS,
    polls.sentiment_before_polls: polls_sql.SENTIMENT_BEFORE_POLLS,
    sentiment.score_comments: sentiment_sql.COMMENT_SCORES,
    sentiment.score_posts: sentiment_sql.TITLE_SCORES,
    sentiment.score_sentiment: sentiment_sql.SELFTEXT_SCORES,
    sentiment.score_with_custom_scorer: sentiment_sql.COMMENT_EMPHASIS,
    sentiment.score_with_udf: sentiment_sql.TITLE_EMPHASIS,
    sentiment.weekly_post_stats: sentiment_sql.WEEKLY_POST_STATS,
    sentiment.weekly_comment_stats: sentiment_sql.WEEKLY_COMMENT_STATS,
    sentiment.fill_missing: sentiment_sql.FILLED_POST_COUNTS,
    sentiment.combine_weekly: sentiment_sql.NUMBERED_WEEK_SENTIMENT,
    sentiment.weekly_sentiment: sentiment_sql.WEEKLY_SENTIMENT,
    sentiment.deduplicated_weekly_sentiment: sentiment_sql.DEDUPLICATED_WEEKLY_SENTIMENT,
    sentiment.weekday_sentiment: sentiment_sql.WEEKDAY_SENTIMENT,
    sentiment.weekly_top_words: sentiment_sql.WEEKLY_TOP_WORDS,
    sentiment.unscored_words: sentiment_sql.UNSCORED_WORDS,
    sentiment.words_tracking_approval: sentiment_sql.WORDS_TRACKING_APPROVAL,
    reports.collect_and_report: reports_sql.DASHBOARD_FROM_REQUESTS,
    reports.original_settings_impact: reports_sql.SETTINGS_IMPACT,
    reports.sentiment_vs_approval: reports_sql.SENTIMENT_VS_APPROVAL,
    reports.sentiment_vs_approval_by_poll_day: reports_sql.SENTIMENT_VS_APPROVAL_BY_POLL_DAY,
    reports.build_dashboard: reports_sql.DASHBOARD,
    reports.join_lagged_sentiment: reports_sql.POLL_DAYS_WITH_SENTIMENT,
    reports.dashboard_table: reports_sql.DASHBOARD,
    reports.sentiment_approval_view: reports_sql.SENTIMENT_APPROVAL_VIEW,
    reports.method_comparison_view: reports_sql.METHOD_COMPARISON_VIEW,
    reports.lag_features: reports_sql.WEEKLY_LAG_FEATURES,
    reports.period_changes: reports_sql.PERIOD_CHANGES,
    reports.correlation_matrix: reports_sql.CORRELATION_MATRIX,
    reports.compare_sentiment_methods: reports_sql.SENTIMENT_METHOD_GAPS,
    reports.lead_lag_correlation: reports_sql.LEAD_LAG_CORRELATION,
    reports.rolling_correlation: reports_sql.ROLLING_CORRELATION,
    reports.linear_approval_fit: reports_sql.LINEAR_APPROVAL_FIT,
    communities.enrich_comments: communities_sql.ENRICHED_COMMENTS,
    communities.group_zscore: communities_sql.POST_SCORE_Z,
    communities.engagement_sentiment: communities_sql.COMMENT_ENGAGEMENT,
    communities.weekly_community_sentiment: communities_sql.WEEKLY_COMMUNITY_SENTIMENT,
    communities.past_only_engagement: communities_sql.PAST_ONLY_ENGAGEMENT,
    communities.sentiment_spikes: communities_sql.SENTIMENT_SPIKES,
    communities.topic_sentiment_rollup: communities_sql.TOPIC_SENTIMENT_ROLLUP,
    communities.community_approval_correlation: communities_sql.COMMUNITY_APPROVAL_CORRELATION,
    communities.community_author_overlap: communities_sql.COMMUNITY_AUTHOR_OVERLAP,
    discussion.post_reception: discussion_sql.POST_RECEPTION,
    discussion.reply_sentiment_transitions: discussion_sql.REPLY_SENTIMENT_TRANSITIONS,
    discussion.resolve_thread_roots: discussion_sql.THREAD_ROOTS,
    discussion.subtree_sentiment: discussion_sql.SUBTREE_SENTIMENT,
    discussion.author_influence: discussion_sql.AUTHOR_INFLUENCE,
    discussion.author_panel_shift: discussion_sql.AUTHOR_PANEL_SHIFT,
    model.pivot_communities: model_sql.COMMUNITY_FEATURES,
    model.join_features_labels: model_sql.FEATURES_WITH_LABELS,
    model.build_training_table: model_sql.TRAINING_TABLE,
    model.era_counts: model_sql.ERA_COUNTS,
    model.training_rows_for_era: model_sql.LATEST_ERA_ROWS,
    model.filter_era: model_sql.THIRD_ERA_ROWS,
    model.select_features: model_sql.FEATURE_COLUMNS,
    model.assemble_features: model_sql.FEATURE_VECTORS,
    model.regression_metrics: model_sql.NAIVE_FORECAST_ERRORS,
    streams.stream_ingest_comments: streams_sql.SCORED_DELIVERED_COMMENTS,
    streams.stream_dedupe_comments: streams_sql.DISTINCT_COMMENTS,
    streams.stream_enrich_comments: streams_sql.COMMENTS_WITH_RUN_COMMUNITY,
    streams.stream_weekly_sentiment: streams_sql.WEEKLY_SENTIMENT_WITH_COUNTS,
    streams.stream_sliding_topic_sentiment: streams_sql.SLIDING_TOPIC_SENTIMENT,
    streams.stream_thread_bursts: streams_sql.THREAD_BURSTS,
    streams.stream_weekly_approval: streams_sql.WEEKLY_APPROVAL_FROM_POLLS,
    columns.to_event_date: columns_sql.ISO_END_DATES,
    columns.day_of_week: columns_sql.COMMENT_WEEKDAYS,
    columns.monday_week: columns_sql.COMMENT_WEEKS,
    columns.year_week_key: columns_sql.WEEK_KEYS,
    columns.shift_year_week: columns_sql.SHIFTED_WEEK_KEYS,
    columns.week_start_from_key: columns_sql.WEEK_KEY_LABELS,
    columns.assign_era: columns_sql.POLL_DAY_ERAS,
    columns.encode_party: columns_sql.PARTY_CODES,
    columns.classify_sentiment: columns_sql.TITLE_CATEGORIES,
    columns.weighted_sentiment: columns_sql.WEIGHTED_INDEX,
    columns.sentiment_index: columns_sql.PLAIN_INDEX,
    columns.approval_gap: columns_sql.APPROVAL_GAPS,
    columns.to_percent: columns_sql.PERCENT_SHARES,
}


@pytest.fixture(
    scope="module", params=["generated_tables", "awkward_tables", "empty_tables"]
)
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables, awkward_tables):
    """Run the selected queries concurrently. Disable auto-broadcast on edge-case tables to test large-table join plans."""
    session = spark.newSession()
    if tables == awkward_tables:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with running(session, dict.fromkeys(selected), tables) as futures:
        yield futures


@pytest.mark.parametrize("query", EQUIVALENT_SQL, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(tables, results, query):
    assert_matches_sql(results[query].result(), EQUIVALENT_SQL[query], tables)

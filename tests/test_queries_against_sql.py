"""Tests that each query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from hitloom.operators.ordering import RANGES_CONF_KEY
from hitloom.queries import (
    feature_tables,
    features,
    geo,
    ingest,
    sessions,
    streams,
    traffic,
)
from tests.comparing import assert_matches_sql

CASES = [
    (ingest.ingest_logs, ingest.PARSED_REQUESTS_SQL),
    (ingest.ingest_append_restart, ingest.STORE_AFTER_INGEST_SQL),
    (ingest.log_parse, ingest.PARSED_REQUESTS_SQL),
    (ingest.cast_size, ingest.RESPONSE_SIZES_SQL),
    (ingest.log_rejects, ingest.REJECTED_LINES_SQL),
    (ingest.parquet_write, ingest.STORED_REQUESTS_SQL),
    (ingest.parquet_read, ingest.STORED_REQUESTS_SQL),
    (ingest.ingest_audit, ingest.FILE_AUDIT_SQL),
    (ingest.reject_breakdown, ingest.REJECT_BREAKDOWN_SQL),
    (ingest.reject_attribution, ingest.ATTRIBUTED_REJECTS_SQL),
    (ingest.reject_history_merge, ingest.REJECT_HISTORY_SQL),
    (ingest.reject_recovery, ingest.RECOVERED_REQUESTS_SQL),
    (ingest.parse_log_time, ingest.INSTANTS_SQL),
    (ingest.repeated_requests, ingest.REPEATED_REQUESTS_SQL),
    (ingest.late_requests, ingest.LATE_REQUESTS_SQL),
    (ingest.log_silences, ingest.SILENCES_SQL),
    (geo.add_country_code, geo.REQUEST_COUNTRIES_SQL),
    (geo.geo_cache_load, geo.CACHE_FILE_ENTRIES_SQL),
    (geo.geo_resolve_misses, geo.RESOLVED_MISSES_SQL),
    (geo.geo_cache_save, geo.GROWN_CACHE_SQL),
    (geo.geo_cache_merge, geo.MERGED_CACHE_SQL),
    (geo.geo_retry_errors, geo.RETRIED_CACHE_SQL),
    (geo.geo_cache_hit_rate, geo.CACHE_HIT_RATE_SQL),
    (feature_tables.log_to_explore_table, feature_tables.EXPLORE_TABLE_SQL),
    (feature_tables.log_to_feature_table, feature_tables.LOG_FEATURE_TABLE_SQL),
    (feature_tables.log_to_top_sessions, feature_tables.LOG_TOP_SESSIONS_SQL),
    (feature_tables.log_to_feature_profile, feature_tables.FEATURE_PROFILE_SQL),
    (feature_tables.store_to_feature_table, feature_tables.STORE_FEATURE_TABLE_SQL),
    (feature_tables.log_to_run_report, feature_tables.RUN_REPORT_SQL),
    (feature_tables.feature_table_upsert, feature_tables.UPDATED_FEATURES_SQL),
    (features.drop_incomplete_rows, features.COMPLETE_REQUESTS_SQL),
    (features.renumber_rows, features.LOG_ORDER_NUMBERS_SQL),
    (features.drop_column, features.ANONYMOUS_REQUESTS_SQL),
    (features.missing_value_report, features.MISSING_VALUES_SQL),
    (features.table_info, features.COLUMN_INFO_SQL),
    (features.table_shape, features.TABLE_SHAPE_SQL),
    (features.describe_numeric, features.NUMERIC_STATISTICS_SQL),
    (features.feature_correlations, features.CORRELATIONS_SQL),
    (features.minmax_scale, features.SCALED_NUMBERS_SQL),
    (features.one_hot_encode, features.HOT_COLUMNS_SQL),
    (features.apply_fitted_features, features.APPLIED_FEATURES_SQL),
    (features.clean_scale_encode_events, features.ENCODED_EVENTS_SQL),
    (features.feature_drift, features.CATEGORY_DRIFT_SQL),
    (sessions.request_delta, sessions.REQUEST_GAPS_SQL),
    (sessions.sessionize, sessions.SESSION_LABELS_SQL),
    (sessions.sessionize_events, sessions.EVENT_SESSIONS_SQL),
    (sessions.session_delta, sessions.SESSION_GAPS_SQL),
    (sessions.requests_per_session, sessions.SESSION_COUNTS_SQL),
    (sessions.top_sessions, sessions.TOP_SESSIONS_SQL),
    (sessions.sort_by_client_time, sessions.CLIENT_TIME_ORDER_SQL),
    (sessions.head_rows, sessions.FIRST_REQUESTS_SQL),
    (sessions.busiest_session_activity, sessions.BUSIEST_SESSION_SQL),
    (sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    (sessions.session_features, sessions.SESSION_FEATURES_SQL),
    (sessions.session_table_upsert, sessions.UPDATED_SESSIONS_SQL),
    (sessions.session_gap_sweep, sessions.IDLE_LIMIT_SWEEP_SQL),
    (sessions.top_sessions_per_country, sessions.COUNTRY_TOP_SESSIONS_SQL),
    (sessions.concurrent_sessions, sessions.CONCURRENT_SESSIONS_SQL),
    (traffic.client_activity, traffic.CRAWLER_REQUESTS_SQL),
    (traffic.client_profile, traffic.CLIENT_PROFILE_SQL),
    (traffic.client_request_bursts, traffic.REQUEST_BURSTS_SQL),
    (traffic.hourly_traffic, traffic.HOURLY_TRAFFIC_SQL),
    (traffic.country_daily_traffic, traffic.COUNTRY_TRAFFIC_SQL),
    (traffic.top_paths_daily, traffic.TOP_PATHS_SQL),
    (traffic.path_transitions, traffic.PATH_TRANSITIONS_SQL),
    (traffic.session_funnel, traffic.PURCHASE_FUNNEL_SQL),
    (streams.stream_ingest, streams.ROUTED_LINES_SQL),
    (streams.stream_country_codes, streams.LOCATED_REQUESTS_SQL),
    (streams.stream_request_delta, streams.ARRIVAL_GAPS_SQL),
    (streams.stream_sessions, streams.LOG_SESSIONS_SQL),
    (streams.stream_top_sessions, streams.SESSION_RANKING_SQL),
    (streams.stream_traffic_windows, streams.TRAFFIC_WINDOWS_SQL),
    (streams.stream_flood_alerts, streams.FLOOD_ALERTS_SQL),
    (streams.stream_running_profile, streams.METHOD_PROFILE_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_queries
def test_matches_sql_on_typical_traffic(spark, small_site, query, sql):
    assert_matches_sql(query(spark, small_site), sql, small_site)


@parametrize_queries
def test_matches_sql_on_edge_cases_without_broadcasts(
    spark, awkward_site, no_broadcasts, configure, query, sql
):
    configure(RANGES_CONF_KEY, 40)
    assert_matches_sql(query(spark, awkward_site), sql, awkward_site)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_site, query, sql):
    assert_matches_sql(query(spark, empty_site), sql, empty_site)


def test_daily_totals_match_sql(spark, awkward_site):
    daily_totals_df = ingest.store_by_day(spark, awkward_site)
    assert_matches_sql(
        daily_totals_df.drop("file_count"), ingest.DAY_TOTALS_SQL, awkward_site
    )
    assert daily_totals_df.where("file_count NOT BETWEEN 1 AND row_count").isEmpty()

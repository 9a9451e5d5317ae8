"""End-to-end queries that build a feature table, profile or ranking from a raw log or request store."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.plans import feature_table as job
from hitloom.plans.feature_store import FeatureStore
from hitloom.plans.whole_job import run_pipeline
from hitloom.queries import shared_sql as sql
from hitloom.queries.inputs import (
    load_log_lines,
    recorded_service,
    stored_requests,
    working_cache,
)
from hitloom.scratch import new_scratch_path
from hitloom.sources.datasets import table_path

_PASSTHROUGH_COLUMNS = "* EXCEPT (seq, indicators, hot_places, hot_columns)"
_IS_COMPLETE = "datetime_delta_ms IS NOT NULL AND size_in_bytes IS NOT NULL AND country_code IS NOT NULL"


def _build_settings(spark: SparkSession, data_dir: str) -> job.JobSettings:
    return job.JobSettings(
        recorded_service(spark, data_dir),
        cache_path=working_cache(spark, data_dir).table.path,
    )


def _pack_indicators(features: job.FeatureTable) -> DataFrame:
    """Pack the one-hot columns into an array plus the active column's name, since they vary with the data."""
    return features.packed().selectExpr(
        "seq", "hot_columns[0] AS hot_column", "indicators", _PASSTHROUGH_COLUMNS
    )


def _explore_table_sql(requests: str) -> str:
    return f"""
    SELECT seq, {sql.SCALED_NUMERIC_COLUMNS}, datetime, method, request, status, referer, user_agent, country_code,
           session_global_id
    FROM {sql.with_resolved_country(sql.with_gaps(requests, 20))}
    WHERE {_IS_COMPLETE}"""


def _feature_table_sql(requests: str) -> str:
    return f"""
    WITH explored AS ({_explore_table_sql(requests)})
    SELECT seq, 'method_' || method AS hot_column, [(m = method)::DOUBLE FOR m IN methods] AS indicators,
           * EXCLUDE (seq, method, methods)
    FROM (SELECT *, (SELECT list(DISTINCT method ORDER BY method) FROM explored) AS methods FROM explored)"""


def log_to_explore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an enriched, cleaned and scaled request table from the raw log, leaving `method` unencoded."""
    lines = load_log_lines(spark, data_dir)
    output_dir = new_scratch_path(spark, "ingest")
    table = job.log_to_explore_table(
        spark, lines, output_dir, _build_settings(spark, data_dir)
    )
    return table.selectExpr("seq", "* EXCEPT (seq)")


EXPLORE_TABLE_SQL = _explore_table_sql(sql.ACCEPTED)


def log_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the raw log, scaling numeric columns and one-hot encoding `method`."""
    lines = load_log_lines(spark, data_dir)
    output_dir = new_scratch_path(spark, "ingest")
    return _pack_indicators(
        job.log_to_feature_table(
            spark, lines, output_dir, _build_settings(spark, data_dir)
        )
    )


LOG_FEATURE_TABLE_SQL = _feature_table_sql(sql.ACCEPTED)


def store_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the feature table from stored requests, without parsing logs again."""
    store_path = table_path(data_dir, "stored_requests")
    output_path = new_scratch_path(spark, "features")
    return _pack_indicators(
        job.store_to_feature_table(
            spark, store_path, output_path, _build_settings(spark, data_dir)
        )
    )


STORE_FEATURE_TABLE_SQL = _feature_table_sql("stored_requests")


def log_to_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log's feature table: shape, column order, types, non-null counts and statistics."""
    lines = load_log_lines(spark, data_dir)
    output_dir = new_scratch_path(spark, "ingest")
    return job.log_to_feature_table(
        spark, lines, output_dir, _build_settings(spark, data_dir)
    ).profile()


FEATURE_PROFILE_SQL = f"""
WITH explored AS ({EXPLORE_TABLE_SQL}),
listed AS (
    SELECT coalesce(list(DISTINCT 'method_' || method ORDER BY 'method_' || method), [])
           || ['datetime_delta_ms', 'datetime_delta_ms_in_session', 'size_in_bytes'] AS numbers,
           numbers || ['datetime', 'request', 'status', 'referer', 'user_agent', 'country_code', 'session_global_id']
               AS names,
           count(*) AS row_count
    FROM explored),
cells AS (
    SELECT column_name,
           CASE column_name WHEN 'datetime_delta_ms' THEN datetime_delta_ms WHEN 'size_in_bytes' THEN size_in_bytes
                WHEN 'datetime_delta_ms_in_session' THEN datetime_delta_ms_in_session
                ELSE (column_name = 'method_' || method)::DOUBLE END AS value
    FROM (SELECT *, unnest((SELECT numbers FROM listed)) AS column_name FROM explored))
SELECT column_name, list_position(names, column_name) AS column_no,
       CASE WHEN column_name IN numbers THEN 'double' WHEN column_name = 'datetime' THEN 'timestamp'
            ELSE 'string' END AS data_type,
       row_count, len(names)::INT AS column_count, row_count AS non_null, mean, std, min_value, p25, p50, p75, max_value
FROM (SELECT *, unnest(names) AS column_name FROM listed)
LEFT JOIN (SELECT column_name, {sql.STATISTICS} FROM cells GROUP BY column_name) USING (column_name)"""


def log_to_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log's top 50 sessions by number of complete requests."""
    lines = load_log_lines(spark, data_dir)
    output_dir = new_scratch_path(spark, "ingest")
    return job.log_to_top_sessions(
        spark, lines, output_dir, _build_settings(spark, data_dir)
    )


LOG_TOP_SESSIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, session_global_id)::INT AS place, session_global_id,
       count(*) AS num_requests
FROM ({EXPLORE_TABLE_SQL}) GROUP BY session_global_id QUALIFY place <= 50"""


def log_to_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw log and return a one-row report of line and lookup counts."""
    lines = load_log_lines(spark, data_dir)
    output_dir = new_scratch_path(spark, "job")
    return run_pipeline(
        spark, lines, output_dir, _build_settings(spark, data_dir)
    ).report


RUN_REPORT_SQL = f"""
WITH enriched AS (
    SELECT *, CASE WHEN datetime IS NULL THEN 'time' WHEN datetime_delta_ms IS NULL THEN 'gap'
                   WHEN size_in_bytes IS NULL THEN 'size' WHEN country_code IS NULL THEN 'country'
                   ELSE 'kept' END AS fate,
           client NOT IN (SELECT ip FROM geo_cache) AS looked_up
    FROM {sql.with_resolved_country(sql.with_gaps(sql.ACCEPTED, 20))}),
top AS (SELECT count(*) AS n FROM enriched WHERE fate = 'kept' GROUP BY session_global_id ORDER BY n DESC LIMIT 50)
SELECT (SELECT count(*) FROM access_log) AS line_count, (SELECT count(*) FROM {sql.REJECTED}) AS rejected,
       count(*) FILTER (fate = 'time') AS dropped_time, count(*) FILTER (fate = 'gap') AS dropped_gap,
       count(*) FILTER (fate = 'size') AS dropped_size, count(*) FILTER (fate = 'country') AS dropped_country,
       count(*) FILTER (fate = 'kept') AS feature_rows,
       (10 + count(DISTINCT method) FILTER (fate = 'kept'))::INT AS feature_columns,
       count(DISTINCT client) FILTER (looked_up) AS lookups,
       count(DISTINCT client) FILTER (looked_up AND country_code = 'Error') AS failed_lookups,
       count(DISTINCT session_global_id) AS sessions,
       count(DISTINCT session_global_id) FILTER (fate = 'kept') AS kept_sessions,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM top) AS top_requests,
       coalesce((list(seq ORDER BY client, datetime, seq) FILTER (fate = 'kept'))[1:5], []) AS preview
FROM enriched"""


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored requests' feature table, upsert the new log into it, and read it back."""
    store = FeatureStore(
        spark,
        new_scratch_path(spark, "feature-store"),
        _build_settings(spark, data_dir),
    )
    store.start_from(stored_requests(spark, data_dir))
    store.add_log(load_log_lines(spark, data_dir))
    packed = store.fitted().pack_encoded(store.read())
    return packed.selectExpr(
        "seq",
        "indicators",
        "hot_places[0] IS NULL AS unseen_method",
        _PASSTHROUGH_COLUMNS,
    )


UPDATED_FEATURES_SQL = f"""
WITH cleaned AS (FROM {sql.with_resolved_country(sql.with_gaps("stored_requests", 20))} WHERE {_IS_COMPLETE}),
fitted AS {sql.fitted("cleaned")}
SELECT seq, {sql.FITTED_FEATURES}, datetime, request, status, referer, user_agent, country_code, client, session_start,
       is_new
FROM (SELECT *, (SELECT fitted FROM fitted) AS f
      FROM {sql.with_resolved_country(sql.session_steps(sql.STORE_AFTER_INGEST))} WHERE {_IS_COMPLETE})"""

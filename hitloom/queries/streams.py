"""Streaming queries. Each replays the new log in three micro-batches, restarting the job before each batch."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.queries import shared_sql as sql
from hitloom.queries.inputs import (
    cached_countries,
    load_log_lines,
    recorded_service,
    train_and_reload_classifier,
    load_latest_labels,
    working_cache,
)
from hitloom.scratch import new_scratch_path
from hitloom.sources.keyed_tables import DEFAULT_NUM_BUCKETS
from hitloom.streaming.aggregates import (
    ProfileStream,
    ScoringStream,
    TrafficWindowStream,
)
from hitloom.streaming.alerts import FloodAlertStream
from hitloom.streaming.job import StreamJob
from hitloom.streaming.replay import replay
from hitloom.streaming.requests import CountryStream, GapStream, IngestStream
from hitloom.streaming.sessions import SessionStream, TopSessionStream


def _replay_log(
    spark: SparkSession, data_dir: str, job_class: type[StreamJob], *settings: object
) -> DataFrame:
    # These jobs end with the replay, so state partitions only need to be sized for the current cluster.
    job = job_class(spark, new_scratch_path(spark, "stream"), *settings)
    return replay(
        load_log_lines(spark, data_dir),
        job,
        partitions=spark.sparkContext.defaultParallelism,
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log lines into the request store or quarantine with exactly-once semantics."""
    return _replay_log(spark, data_dir, IngestStream)


ROUTED_LINES_SQL = f"""
SELECT seq, {sql.REQUEST_COLUMNS} FROM {sql.ACCEPTED} UNION ALL BY NAME SELECT seq, line, reason FROM {sql.REJECTED}"""


def stream_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming requests with country codes, looking up each new IP address once."""
    cache = working_cache(spark, data_dir, DEFAULT_NUM_BUCKETS)
    return _replay_log(
        spark, data_dir, CountryStream, cache, recorded_service(spark, data_dir)
    )


LOCATED_REQUESTS_SQL = f"""
SELECT seq, client, country_code,
       seq = min(seq) OVER (PARTITION BY client) AND client NOT IN (SELECT ip FROM geo_cache) AS looked_up
FROM {sql.with_resolved_country(sql.ACCEPTED)}"""


def stream_request_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since the previous request in arrival order, globally and per client."""
    return _replay_log(spark, data_dir, GapStream)


ARRIVAL_GAPS_SQL = f"""
SELECT seq, client, datetime,
       (epoch_ms(datetime) - epoch_ms(lag(datetime) OVER (ORDER BY seq)))::DOUBLE AS datetime_delta_ms,
       (epoch_ms(datetime) - epoch_ms(lag(datetime) OVER (PARTITION BY client ORDER BY seq)))::DOUBLE AS client_delta_ms
FROM {sql.with_timestamps(sql.ACCEPTED)}"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update sessions incrementally from the stream, including late-arriving data."""
    return _replay_log(spark, data_dir, SessionStream)


LOG_SESSIONS_SQL = f"""
SELECT client, session_start, session_end, num_requests, total_bytes, entry_request FROM {sql.sessions(sql.ACCEPTED)}"""


def stream_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running ranking of the top 50 sessions by request count."""
    return _replay_log(spark, data_dir, TopSessionStream)


SESSION_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY num_requests DESC, client, session_start)::INT AS place,
       client, session_start, session_end, num_requests
FROM {sql.sessions(sql.ACCEPTED)} QUALIFY place <= 50"""


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request, byte and server error counts per country over ten-minute sliding windows."""
    return _replay_log(
        spark, data_dir, TrafficWindowStream, cached_countries(spark, data_dir)
    )


TRAFFIC_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTES, datetime) - to_minutes(shift) AS window_start, country_code,
       count(*) AS num_requests, {sql.BYTES} AS total_bytes, count(*) FILTER (status[1] = '5') AS server_errors
FROM (SELECT *, unnest([0, 5]) AS shift FROM {sql.with_cached_country(sql.timed(sql.ACCEPTED))})
GROUP BY window_start, country_code"""


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a client reaches 30 requests in a one-minute tumbling window."""
    return _replay_log(spark, data_dir, FloodAlertStream)


FLOOD_ALERTS_SQL = f"""
SELECT client, date_trunc('minute', datetime) AS minute_start, count(*) AS num_requests, {sql.FAILED_COUNT} AS failed,
       list(seq ORDER BY seq)[30] AS alert_seq
FROM {sql.timed(sql.ACCEPTED)} GROUP BY client, minute_start HAVING count(*) >= 30"""


def stream_running_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running null counts and scaling bounds per HTTP method."""
    return _replay_log(spark, data_dir, ProfileStream)


METHOD_PROFILE_SQL = f"""
SELECT method, count(*) AS num_requests, min(seq) AS first_seq, count(*) - count(datetime) AS unreadable_times,
       count(*) - count(size_in_bytes) AS null_sizes, min(size_in_bytes) AS min_size, max(size_in_bytes) AS max_size,
       avg(size_in_bytes) AS mean_size, stddev_samp(size_in_bytes) AS size_std
FROM {sql.with_timestamps(sql.ACCEPTED)} GROUP BY method"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests with a saved classifier and maintain a running prediction per client."""
    predictions = _replay_log(
        spark, data_dir, ScoringStream, train_and_reload_classifier(spark, data_dir)
    )
    labelled_predictions = predictions.join(
        load_latest_labels(spark, data_dir), "client", "left"
    )
    return labelled_predictions.select(
        "client", "num_requests", "label", "prediction", "votes"
    )

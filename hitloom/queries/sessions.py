"""Request gap, ordering and sessionization queries over the stored requests."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators.gaps import (
    REQUEST_GAP,
    SESSION_GAP,
    add_request_gap,
    add_session_gap,
    add_sessions,
)
from hitloom.operators.ordering import add_row_index
from hitloom.operators.parsing import parse_timestamps
from hitloom.operators.ranking import top_n
from hitloom.plans.session_table import SessionTable
from hitloom.queries import shared_sql as sql
from hitloom.queries.inputs import cached_countries, load_log_lines, stored_requests
from hitloom.reports import sessions as reports
from hitloom.reports.sketches import session_quantiles
from hitloom.scratch import materialize, new_scratch_path
from hitloom.sources.datasets import load
from hitloom.sources.tables import Table

CLIENT_TIME_ORDER = ("client", "datetime", "seq")

_SESSIONS = sql.sessions("stored_requests")
_STEPS = sql.session_steps("stored_requests")
_LABELLED = sql.with_gaps("stored_requests")


def _load_client_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_requests(spark, data_dir).select("seq", "client", "datetime")


def request_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the milliseconds between consecutive requests in global log order."""
    return add_request_gap(stored_requests(spark, data_dir)).select(
        "seq", "datetime", REQUEST_GAP
    )


REQUEST_GAPS_SQL = f"SELECT seq, datetime, datetime_delta_ms FROM {_LABELLED}"


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a session ID and in-session gap to each request, using a 30-minute inactivity timeout."""
    return add_sessions(_load_client_times(spark, data_dir))


SESSION_LABELS_SQL = f"""
SELECT seq, client, datetime, session_global_id, client_session_no, datetime_delta_ms_in_session FROM {_LABELLED}"""


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gaps and sessions for timezone-naive `events` with a 30-minute timeout, then recompute at 20 minutes."""
    order_columns = ["event_id", "ts", "user_id"]
    # Rows can tie on all three columns. Materialize the row index so both gaps use the same tie-breaker.
    indexed_events = materialize(
        add_row_index(
            load(spark, data_dir, "events").select(*order_columns), order_columns, "seq"
        ),
        "events",
    )
    events = indexed_events.selectExpr("*", "string(user_id) AS user", "ts AS time")
    for idle_minutes in (30, 20):
        events = add_sessions(
            add_request_gap(events, time="time"),
            idle_minutes,
            client="user",
            time="time",
        )
    return events.select(
        "event_id", "user_id", "ts", REQUEST_GAP, "session_global_id", SESSION_GAP
    )


EVENT_SESSIONS_SQL = """
WITH numbered AS (
    SELECT event_id, user_id, ts, user_id::VARCHAR AS client, epoch_us(ts) AS micros,
           row_number() OVER (ORDER BY event_id, ts NULLS LAST, user_id NULLS LAST) AS seq
    FROM events),
gaps AS (
    SELECT *, (micros - lag(micros) OVER (ORDER BY seq)) / 1000 AS datetime_delta_ms,
           if(client IS NULL, NULL, micros - lag(micros) OVER (PARTITION BY client ORDER BY ts NULLS LAST, seq)) / 1000
               AS idle,
           coalesce(idle > 1200000, false)::INT AS is_break
    FROM numbered)
SELECT event_id, user_id, ts, datetime_delta_ms,
       client || '_' || sum(is_break) OVER (ORDER BY client, ts NULLS LAST, seq) AS session_global_id,
       if(is_break = 1, 0, coalesce(idle, 0))::DOUBLE AS datetime_delta_ms_in_session
FROM gaps"""


def session_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the milliseconds since the previous request in the session, without the cost of assigning session IDs."""
    return add_session_gap(_load_client_times(spark, data_dir)).select(
        "seq", SESSION_GAP
    )


SESSION_GAPS_SQL = f"SELECT seq, datetime_delta_ms_in_session FROM {_LABELLED}"


def requests_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests for each session ID assigned by `sessionize`."""
    return reports.requests_per_session(sessionize(spark, data_dir))


SESSION_COUNTS_SQL = f"SELECT session_global_id, count(*) AS num_requests FROM {_LABELLED} GROUP BY session_global_id"


def top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 stored sessions by request count."""
    return reports.top_sessions(requests_per_session(spark, data_dir))


TOP_SESSIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY num_requests DESC, session_global_id)::INT AS place, *
FROM ({SESSION_COUNTS_SQL}) QUALIFY place <= 50"""


def sort_by_client_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request a global row index, ordered by client and timestamp."""
    indexed_requests = add_row_index(
        parse_timestamps(_load_client_times(spark, data_dir)), CLIENT_TIME_ORDER
    )
    return indexed_requests.select("row_index", "seq", "client", "datetime")


CLIENT_TIME_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY client, datetime NULLS LAST, seq) - 1 AS row_index, seq, client, datetime
FROM {sql.with_timestamps("stored_requests")}"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five requests, ordered by client and timestamp."""
    return top_n(
        parse_timestamps(stored_requests(spark, data_dir)),
        CLIENT_TIME_ORDER,
        5,
        name="row_index",
        start=0,
    )


FIRST_REQUESTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY client, datetime NULLS LAST, seq) - 1)::INT AS row_index, seq, {sql.REQUEST_COLUMNS}
FROM {sql.with_timestamps("stored_requests")} QUALIFY row_index < 5"""


def busiest_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request in the session with the highest request count."""
    return reports.busiest_session_activity(
        stored_requests(spark, data_dir).drop("userid", "referer", "user_agent")
    )


BUSIEST_SESSION_SQL = f"""
SELECT step_no, seq, client, datetime, method, request, status, size_in_bytes, datetime_delta_ms_in_session
FROM {_STEPS} SEMI JOIN (FROM {_SESSIONS} ORDER BY num_requests DESC, client, session_start LIMIT 1)
USING (client, session_start)"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its request count, duration, bytes, entry and exit requests, and country."""
    return reports.session_summary(
        stored_requests(spark, data_dir), cached_countries(spark, data_dir)
    )


SESSION_SUMMARY_SQL = f"SELECT * FROM {sql.with_cached_country(_SESSIONS)}"


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaled timing and behavioural features for each session."""
    return reports.session_features(stored_requests(spark, data_dir))


SESSION_FEATURES_SQL = f"""
WITH behaviour AS (
    SELECT client, session_start, count(*) AS num_requests, coalesce(avg(gap), 0) AS mean_gap,
           coalesce(max(gap), 0) AS max_gap, coalesce(stddev_pop(gap), 0) AS gap_std, avg(size_in_bytes) AS mean_size,
           avg((method = 'GET')::INT) AS get_share, {sql.FAILED_COUNT} / count(*) AS failed_share,
           avg((referer IN ('-', ''))::INT) AS no_referer_share
    FROM (SELECT *, if(step_no > 1, datetime_delta_ms_in_session, NULL) AS gap FROM {_STEPS})
    GROUP BY client, session_start)
SELECT * REPLACE ({", ".join(map(sql.scaled, ["num_requests", "mean_gap", "max_gap", "gap_std", "mean_size"]))})
FROM behaviour"""


def session_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a session table from the stored requests, then upsert sessions from the new log."""
    table = SessionTable(spark, new_scratch_path(spark, "sessions"))
    table.add_requests(stored_requests(spark, data_dir))
    table.add_log(load_log_lines(spark, data_dir))
    return table.read()


UPDATED_SESSIONS_SQL = f"""
SELECT client, session_start, max(datetime) AS session_end, count(*) AS num_requests, {sql.BYTES} AS total_bytes,
       count(*) FILTER (is_new) AS new_requests, count(DISTINCT old_start) AS old_sessions
FROM {sql.session_steps(sql.STORE_AFTER_INGEST)}
LEFT JOIN (SELECT seq, session_start AS old_start FROM {_STEPS}) USING (seq)
GROUP BY client, session_start"""


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session statistics across inactivity timeouts from 5 minutes to 12 hours."""
    return reports.idle_limit_sweep(stored_requests(spark, data_dir))


IDLE_LIMIT_SWEEP_SQL = " UNION ALL ".join(
    f"""
    SELECT {idle_minutes} AS limit_minutes, count(*) AS sessions,
           count(*) FILTER (num_requests = 1) AS single_request_sessions, max(num_requests) AS max_requests,
           avg(num_requests) AS mean_requests, avg(duration_s) AS mean_duration_s
    FROM {sql.sessions("stored_requests", idle_minutes)}"""
    for idle_minutes in (5, 10, 20, 30, 60, 720)
)


def top_sessions_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 50 sessions by request count, with their share of its traffic."""
    return reports.top_sessions_per_country(
        stored_requests(spark, data_dir), cached_countries(spark, data_dir)
    )


COUNTRY_TOP_SESSIONS_SQL = f"""
SELECT country_code,
       row_number() OVER (PARTITION BY country_code ORDER BY num_requests DESC, client, session_start)::INT AS place,
       client, session_start, num_requests,
       num_requests / sum(num_requests) OVER (PARTITION BY country_code) AS country_share
FROM {sql.with_cached_country(_SESSIONS)} QUALIFY place <= 50"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour for capacity planning."""
    return reports.concurrent_sessions(stored_requests(spark, data_dir))


CONCURRENT_SESSIONS_SQL = f"""
WITH sessions AS {_SESSIONS},
starts AS (
    SELECT session_start, count(*) AS started, sum(count(*)) OVER (ORDER BY session_start) AS opened
    FROM sessions GROUP BY session_start),
ends AS (SELECT session_end, sum(count(*)) OVER (ORDER BY session_end) AS closed FROM sessions GROUP BY session_end)
SELECT date_trunc('hour', session_start) AS hour_start, sum(started)::BIGINT AS sessions_started,
       max(opened - coalesce(closed, 0))::BIGINT AS peak_open,
       first(session_start ORDER BY opened - coalesce(closed, 0) DESC, session_start) AS peak_at
FROM starts ASOF LEFT JOIN ends ON session_start > session_end GROUP BY hour_start"""


def session_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of session duration (seconds) and request count per country."""
    return session_quantiles(
        stored_requests(spark, data_dir), cached_countries(spark, data_dir)
    )


def session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of complete sessions to a separate request store."""
    store = Table(spark, new_scratch_path(spark, "sample"))
    store.replace(reports.sample_sessions(stored_requests(spark, data_dir)))
    return parse_timestamps(store.read()).select(
        "seq", "client", "datetime", "session_start", "session_requests"
    )

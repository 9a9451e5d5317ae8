"""Client, traffic volume and site navigation queries over the stored requests."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.queries import shared_sql as sql
from hitloom.queries.inputs import cached_countries, stored_requests
from hitloom.reports import clients, navigation, sketches, traffic
from hitloom.scratch import new_scratch_path
from hitloom.sources.tables import Table

SITE_URL = "https://shop.example"
CRAWLER_IP = "198.51.100.23"
PURCHASE_FUNNEL = ("/p/*", "/cart", "/checkout", "/checkout/done")

_TIMESTAMPED_REQUESTS = sql.timed("stored_requests")
_STEPS = sql.session_steps("stored_requests")


def client_activity(
    spark: SparkSession, data_dir: str, client: str = CRAWLER_IP
) -> DataFrame:
    """Return all requests from `client`, which defaults to the site's busiest crawler."""
    return clients.client_activity(stored_requests(spark, data_dir), client)


CRAWLER_REQUESTS_SQL = f"SELECT seq, {sql.REQUEST_COLUMNS} FROM stored_requests WHERE client = '{CRAWLER_IP}'"


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, sessions, bytes and user agents per client to identify crawlers, proxies and heavy users."""
    return clients.client_profile(
        stored_requests(spark, data_dir), cached_countries(spark, data_dir)
    )


CLIENT_PROFILE_SQL = f"""
SELECT client, country_code, count(*) AS num_requests, count(DISTINCT session_start) AS sessions,
       min(datetime) AS first_seen, max(datetime) AS last_seen, count(DISTINCT datetime::DATE) AS active_days,
       {sql.BYTES} AS total_bytes, {sql.FAILED_COUNT} AS failed, count(DISTINCT user_agent) AS agents,
       first(user_agent ORDER BY uses DESC, user_agent) AS main_agent
FROM (SELECT *, count(*) OVER (PARTITION BY client, user_agent) AS uses FROM {sql.with_cached_country(_STEPS)})
GROUP BY client, country_code"""


def client_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's peak request count in any 60-second window, to detect floods and set rate limits."""
    return clients.request_bursts(stored_requests(spark, data_dir))


REQUEST_BURSTS_SQL = f"""
SELECT client, count(*) AS num_requests, max(burst) AS peak_requests,
       first(datetime ORDER BY burst DESC, datetime) AS peak_start
FROM (SELECT *, count(*) OVER (PARTITION BY client ORDER BY datetime
                               RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS burst
      FROM {_TIMESTAMPED_REQUESTS})
GROUP BY client"""


def visitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients that share accounts into visitors, since one person can use many IP addresses."""
    return clients.visitor_groups(stored_requests(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic and error counts with a trailing 24-hour baseline, to reveal spikes and incidents."""
    return traffic.hourly_traffic(stored_requests(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
WITH hours AS (
    SELECT date_trunc('hour', datetime) AS hour_start, count(*) AS num_requests, count(DISTINCT client) AS client_count,
           {sql.BYTES} AS total_bytes, count(*) FILTER (status[1] = '4') AS client_errors,
           count(*) FILTER (status[1] = '5') AS server_errors
    FROM {_TIMESTAMPED_REQUESTS} GROUP BY hour_start)
SELECT *, (SELECT coalesce(sum(num_requests), 0) / 24 FROM hours earlier
           WHERE date_diff('hour', earlier.hour_start, hours.hour_start) BETWEEN 1 AND 24) AS baseline
FROM hours"""


def country_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct clients, bytes and failures by day and country."""
    return traffic.country_daily_traffic(
        stored_requests(spark, data_dir), cached_countries(spark, data_dir)
    )


COUNTRY_TRAFFIC_SQL = f"""
SELECT datetime::DATE AS log_day, country_code, count(*) AS num_requests, count(DISTINCT client) AS client_count,
       {sql.BYTES} AS total_bytes, {sql.FAILED_COUNT} AS failed,
       num_requests / sum(num_requests) OVER (PARTITION BY log_day) AS day_share
FROM {sql.with_cached_country(_TIMESTAMPED_REQUESTS)} GROUP BY log_day, country_code"""


def top_paths_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most requested paths per day, with distinct client, byte and failure counts."""
    return traffic.top_paths_daily(stored_requests(spark, data_dir))


TOP_PATHS_SQL = f"""
WITH paths AS (
    SELECT datetime::DATE AS log_day, split_part(request, '?', 1) AS path, count(*) AS num_requests,
           count(DISTINCT client) AS client_count, {sql.BYTES} AS total_bytes, {sql.FAILED_COUNT} AS failed
    FROM {_TIMESTAMPED_REQUESTS} GROUP BY log_day, path)
SELECT log_day, row_number() OVER (PARTITION BY log_day ORDER BY num_requests DESC, path)::INT AS place,
       * EXCLUDE (log_day)
FROM paths QUALIFY place <= 20"""


def path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities within sessions."""
    return navigation.path_transitions(stored_requests(spark, data_dir))


PATH_TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT client, session_start, split_part(request, '?', 1) AS to_path,
           lag(to_path) OVER (PARTITION BY client, session_start ORDER BY step_no) AS from_path
    FROM {_STEPS} WHERE to_path LIKE '/%' AND regexp_matches(to_path, '/[^./]*$'))
SELECT from_path, to_path, count(*) AS transitions, count(DISTINCT (client, session_start)) AS sessions,
       transitions / sum(transitions) OVER (PARTITION BY from_path) AS probability
FROM steps WHERE from_path IS NOT NULL GROUP BY from_path, to_path"""


def path_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by inbound session traffic."""
    return navigation.path_rank(stored_requests(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily session conversion at each funnel step, from product page to completed order."""
    return navigation.session_funnel(stored_requests(spark, data_dir), PURCHASE_FUNNEL)


PURCHASE_FUNNEL_SQL = f"""
WITH trails AS (
    SELECT session_start::DATE AS log_day,
           string_agg(CASE WHEN starts_with(path, '/p/') THEN '1' WHEN path = '/cart' THEN '2'
                           WHEN path = '/checkout' THEN '3' WHEN path = '/checkout/done' THEN '4' ELSE '' END,
                      '' ORDER BY step_no) AS trail
    FROM (SELECT *, split_part(request, '?', 1) AS path FROM {_STEPS}) GROUP BY client, session_start)
SELECT log_day, step_no, count(*) FILTER (trail LIKE left('%1%2%3%4%', 2 * step_no - 1)) AS entered,
       count(*) FILTER (trail LIKE left('%1%2%3%4%', 2 * step_no + 1)) AS reached,
       reached / nullif(entered, 0) AS conversion
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step_no FROM trails) GROUP BY log_day, step_no"""


def referer_chains(
    spark: SparkSession, data_dir: str, site: str = SITE_URL
) -> DataFrame:
    """Trace each request's referer chain back to its root request."""
    return navigation.referer_chains(stored_requests(spark, data_dir), site)


def distinct_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct client counts per country from stored daily sketches."""
    table = Table(spark, new_scratch_path(spark, "audience"))
    table.replace(
        sketches.daily_audience_sketches(
            stored_requests(spark, data_dir), cached_countries(spark, data_dir)
        )
    )
    return sketches.rolling_audience(table.read(), days=7).withColumnRenamed(
        "span_clients", "week_clients"
    )


def heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients, request targets and user agents that each account for at least 0.5% of all requests."""
    return sketches.heavy_hitters(
        stored_requests(spark, data_dir), ["client", "request", "user_agent"]
    )

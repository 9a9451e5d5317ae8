"""Queries for IP geolocation and country cache maintenance."""

import os

from pyspark.sql import DataFrame, SparkSession

from hitloom.functions.sql import aliased_columns
from hitloom.geo import cache_files, enrich
from hitloom.geo.cache import CountryCache
from hitloom.geo.networks import CidrResolver
from hitloom.geo.resolvers import TOKEN_ENV_VAR, LiveResolver, make_http_lookup
from hitloom.operators.parsing import parse_lines
from hitloom.queries import shared_sql as sql
from hitloom.queries.inputs import (
    cached_countries,
    load_log_lines,
    load_new_requests,
    recorded_service,
    stored_requests,
    working_cache,
)
from hitloom.sources.datasets import load

SERVICE_URL_CONF_KEY = "spark.hitloom.geo.url"


def add_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a country code to each stored request, resolving and caching any uncached IP addresses."""
    resolver = recorded_service(spark, data_dir)
    cache = working_cache(spark, data_dir)
    return enrich.add_country_code(
        stored_requests(spark, data_dir).select("seq", "client"), resolver, cache
    )


REQUEST_COUNTRIES_SQL = f"SELECT seq, client, country_code FROM {sql.with_resolved_country('stored_requests')}"


def geo_resolve_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct uncached IP address in the new log once."""
    misses = enrich.resolve_cache_misses(
        load_new_requests(spark, data_dir),
        cached_countries(spark, data_dir),
        recorded_service(spark, data_dir),
    )
    return misses.select("ip", "num_requests", "reply_id", "country_code")


RESOLVED_MISSES_SQL = f"""
SELECT client AS ip, num_requests, reply_id, if(reply_id IS NULL, 'Error', country_code) AS country_code
FROM (SELECT client, count(*) AS num_requests FROM {sql.ACCEPTED} GROUP BY client)
LEFT JOIN (FROM {sql.GEO_RESPONSES} WHERE attempt = 1) a ON a.ip = client
WHERE client NOT IN (SELECT ip FROM geo_cache)"""


def geo_live_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the store's uncached clients against the live service, rate-limited to 200 calls per second.

    The Spark config `spark.hitloom.geo.url` holds the service URL, with an `{ip}` placeholder, and the
    HITLOOM_GEO_TOKEN environment variable holds the token. If the URL is unset, recorded responses are
    used and no IP address leaves the cluster. `answered_by` identifies the source. Live results are
    saved incrementally to a copy of the cache.
    """
    url = spark.conf.get(SERVICE_URL_CONF_KEY, None)
    resolver = (
        LiveResolver(make_http_lookup(url, os.environ[TOKEN_ENV_VAR]))
        if url
        else recorded_service(spark, data_dir)
    )
    clients = (
        stored_requests(spark, data_dir)
        .groupBy(*aliased_columns(ip="client"))
        .agg(*aliased_columns(num_requests="count(*)"))
    )
    misses = clients.join(
        working_cache(spark, data_dir).fill(clients.select("ip"), resolver), "ip"
    )
    return misses.selectExpr(
        "ip",
        "num_requests",
        "country_code",
        f"'{'live' if url else 'recorded'}' AS answered_by",
    )


def geo_cache_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the cache in two runs, from the store and then the new log, and return its entries."""
    resolver = recorded_service(spark, data_dir)
    cache_path = working_cache(spark, data_dir).table.path
    for requests in (
        stored_requests(spark, data_dir),
        load_new_requests(spark, data_dir),
    ):
        cache = CountryCache(spark, cache_path)
        cache.fill(requests.selectExpr("client AS ip").distinct(), resolver)
    return cache.entries().select("ip", "country_code", "added_in_run")


GROWN_CACHE_SQL = f"""
WITH seen AS (
    SELECT client, min(run) AS added_in_run
    FROM (SELECT ip AS client, 0 AS run FROM geo_cache
          UNION SELECT client, 1 FROM stored_requests UNION SELECT client, 2 FROM {sql.ACCEPTED})
    GROUP BY client)
SELECT client AS ip, country_code, added_in_run FROM {sql.with_resolved_country("seen")}"""


def geo_cache_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import JSON cache files as a table, treating missing or corrupt files as empty."""
    return cache_files.load_entries(load(spark, data_dir, "geo_cache_files")).drop(
        "saved_at"
    )


CACHE_FILE_ENTRIES_SQL = f"""
SELECT file_id, e.key AS ip, arg_max_null(e.value ->> '$', e.id) AS country_code
FROM (SELECT file_id, {sql.json_object("content")} AS document FROM geo_cache_files), json_each(document) e
GROUP BY file_id, e.key"""


def geo_cache_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cache files from multiple machines into the country cache and report conflicts."""
    return cache_files.merge_cache_files(
        working_cache(spark, data_dir), load(spark, data_dir, "geo_cache_files")
    )


MERGED_CACHE_SQL = f"""
SELECT ip, country_code, file_id, count(*) OVER (PARTITION BY ip) AS candidates,
       count(DISTINCT country_code) OVER (PARTITION BY ip) AS distinct_values
FROM (SELECT ip, country_code, file_id, saved_at FROM ({CACHE_FILE_ENTRIES_SQL}) JOIN geo_cache_files USING (file_id)
      UNION ALL SELECT ip, country_code, NULL, NULL FROM geo_cache)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY file_id IS NULL DESC, saved_at DESC NULLS LAST, file_id DESC) = 1"""


def geo_retry_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry IPs cached as `Error` after a transient failure, up to three times, and return the updated cache."""
    cache = working_cache(spark, data_dir)
    cache.retry_errors(recorded_service(spark, data_dir))
    return cache.entries().select("ip", "country_code", "replies_used")


RETRIED_CACHE_SQL = f"""
WITH tries AS (FROM {sql.GEO_RESPONSES} WHERE attempt <= 3),
last_tries AS (
    FROM tries QUALIFY attempt = coalesce(
        min(attempt) FILTER (country_code IS DISTINCT FROM 'Error') OVER (PARTITION BY ip),
        max(attempt) OVER (PARTITION BY ip)))
SELECT g.ip, if(t.ip IS NULL, g.country_code, t.country_code) AS country_code, coalesce(attempt, 0)::INT AS replies_used
FROM geo_cache g LEFT JOIN last_tries t ON t.ip = if(g.country_code = 'Error', g.ip, NULL)"""


def geo_cache_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service calls, cache hit rate and cache growth per log file, for quota planning."""
    requests = parse_lines(load_log_lines(spark, data_dir), keep=["log_file"])
    return enrich.count_lookups_per_file(requests, cached_countries(spark, data_dir))


CACHE_HIT_RATE_SQL = f"""
WITH files AS (
    SELECT log_file, count(*) AS num_requests, count(DISTINCT client) AS addresses,
           count(DISTINCT client) FILTER (log_file = first_file AND ip IS NULL) AS lookups
    FROM (SELECT *, min(log_file) OVER (PARTITION BY client) AS first_file FROM {sql.ACCEPTED})
    LEFT JOIN geo_cache ON ip = client GROUP BY log_file)
SELECT *, (num_requests - lookups) / num_requests AS hit_rate,
       ((SELECT count(*) FROM geo_cache) + sum(lookups) OVER (ORDER BY log_file))::BIGINT AS cache_size
FROM files"""


def geo_network_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all clients offline by longest-prefix match against the CIDR blocks in `geo_networks`."""
    clients = (
        stored_requests(spark, data_dir)
        .groupBy(*aliased_columns(ip="client"))
        .agg(*aliased_columns(num_requests="count(*)"))
    )
    return CidrResolver(load(spark, data_dir, "geo_networks"))(
        clients
    ).withColumnRenamed("ip", "client")

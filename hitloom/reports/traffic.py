"""Traffic volume over time, by country and by path. Days and hours are UTC."""

from pyspark.sql import DataFrame

from hitloom.functions.http import (
    IS_CLIENT_ERROR,
    IS_HTTP_ERROR,
    REQUEST_PATH,
    IS_SERVER_ERROR,
    TOTAL_BYTES,
)
from hitloom.functions.log_time import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_time,
    utc_date,
)
from hitloom.functions.sql import aliased_columns
from hitloom.geo.enrich import add_country_to_aggregates
from hitloom.operators.parsing import filter_valid_timestamps
from hitloom.operators.ranking import top_n_per_group

_VOLUME_AGGREGATES = {
    "num_requests": "count(*)",
    "client_count": "count(DISTINCT client)",
    "total_bytes": TOTAL_BYTES.of_rows(),
}


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate requests, clients, bytes and errors per hour, with the prior 24 hours' mean request count as `baseline`."""
    error_counts = {
        "client_errors": f"count_if({IS_CLIENT_ERROR})",
        "server_errors": f"count_if({IS_SERVER_ERROR})",
    }
    hourly_stats = (
        filter_valid_timestamps(requests)
        .groupBy(*aliased_columns(hour_start=floor_time("datetime", SECONDS_PER_HOUR)))
        .agg(*aliased_columns(**_VOLUME_AGGREGATES, **error_counts))
    )
    # The unpartitioned window processes only one row per hour, regardless of log size.
    trailing_window = f"ORDER BY unix_seconds(hour_start) RANGE BETWEEN {SECONDS_PER_DAY} PRECEDING AND 1 PRECEDING"
    return hourly_stats.selectExpr(
        "*", f"coalesce(sum(num_requests) OVER ({trailing_window}), 0) / 24 AS baseline"
    )


def country_daily_traffic(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate requests, clients, bytes and failures per day and country, with each country's share of daily requests."""
    client_days = (
        filter_valid_timestamps(requests)
        .groupBy("client", *aliased_columns(log_day=utc_date("datetime")))
        .agg(
            *aliased_columns(
                hits="count(*)",
                bytes=TOTAL_BYTES.of_rows(),
                failed=f"count_if({IS_HTTP_ERROR})",
            )
        )
    )
    total_bytes = TOTAL_BYTES.of_partials("bytes")
    totals = aliased_columns(
        num_requests="sum(hits)",
        client_count="count(*)",
        total_bytes=total_bytes,
        failed="sum(failed)",
    )
    return (
        add_country_to_aggregates(client_days, countries)
        .groupBy("log_day", "country_code")
        .agg(*totals)
        .selectExpr(
            "*",
            "num_requests / sum(num_requests) OVER (PARTITION BY log_day) AS day_share",
        )
    )


def top_paths_daily(requests: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most requested paths for each day, ignoring query strings."""
    path_stats = (
        filter_valid_timestamps(requests)
        .groupBy(*aliased_columns(log_day=utc_date("datetime"), path=REQUEST_PATH))
        .agg(
            *aliased_columns(**_VOLUME_AGGREGATES, failed=f"count_if({IS_HTTP_ERROR})")
        )
    )
    ranked = top_n_per_group(path_stats, "log_day", ["-num_requests", "path"], limit)
    return ranked.selectExpr("log_day", "place", "* EXCEPT (log_day, place)")

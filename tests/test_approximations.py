"""Test that approximate reports and samples stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from hitloom.queries import features, sessions, traffic
from hitloom.queries import shared_sql as sql
from hitloom.reports.sessions import sample_sessions
from hitloom.reports.sketches import daily_audience_sketches, rolling_audience
from hitloom.sources.datasets import load
from hitloom.sources.schemas import COUNTRIES_SCHEMA, REQUESTS_SCHEMA
from tests.comparing import connect, rows_of, fetch_sql_rows


@pytest.fixture(params=["medium_site", "awkward_site", "empty_site"])
def site(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    estimate: float | None, values: list[float], pct: int, rank_error: float
) -> None:
    if not values:
        assert estimate is None
        return
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (pct / 100 + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (pct / 100 - rank_error) * len(values) - 1
    )


def test_size_and_gap_percentiles_are_within_rank_error(spark, site):
    exact = (
        connect(site)
        .sql(f"SELECT * FROM {sql.with_gaps('stored_requests')}")
        .to_arrow_table()
    )
    actual = rows_of(features.describe_approx(spark, site))
    assert [row[:2] for row in actual] == [
        (column, pct) for column in sql.NUMERIC_COLUMNS for pct in (25, 50, 75, 95, 99)
    ]
    for column, pct, count, estimate in actual:
        values = exact[column].drop_null().to_pylist()
        assert count == len(values)
        assert_within_rank_error(estimate, values, pct, 0.001)


def test_session_length_percentiles_are_within_rank_error(spark, site):
    geolocated_sql = sql.with_cached_country(sql.sessions("stored_requests"))
    query = f"SELECT country_code, list(duration_s), list(num_requests) FROM {geolocated_sql} GROUP BY country_code"
    exact = {country: lengths for country, *lengths in fetch_sql_rows(site, query)}
    actual = rows_of(sessions.session_quantiles_approx(spark, site))
    assert [row[:2] for row in actual] == [
        (country, pct) for country in sorted(exact) for pct in (50, 90, 99)
    ]
    for country, pct, count, *estimates in actual:
        for estimate, values in zip(estimates, exact[country]):
            assert count == len(values)
            assert_within_rank_error(estimate, values, pct, 0.005)


def test_heavy_hitters(spark, site):
    requests = (
        connect(site)
        .sql("SELECT client, request, user_agent FROM stored_requests")
        .to_arrow_table()
    )
    expected = [
        (column, item, count, requests.num_rows)
        for column in requests.column_names
        for item, count in Counter(requests[column].to_pylist()).items()
        if count * 200 >= requests.num_rows
    ]
    assert rows_of(traffic.heavy_hitters_approx(spark, site)) == sorted(expected)


def test_low_cardinality_distinct_counts_are_exact(spark, site):
    geolocated_sql = sql.with_cached_country(sql.timed("stored_requests"))
    clients = defaultdict(list)
    for day, country, client in fetch_sql_rows(
        site, f"SELECT datetime::DATE, country_code, client FROM {geolocated_sql}"
    ):
        clients[day, country].append(client)
    expected = []
    for (day, country), daily_clients in clients.items():
        window_keys = [
            key
            for key in clients
            if key[1] == country and timedelta(0) <= day - key[0] <= timedelta(6)
        ]
        weekly_clients = {client for key in window_keys for client in clients[key]}
        expected.append(
            (
                day,
                country,
                len(daily_clients),
                len(set(daily_clients)),
                len(weekly_clients),
            )
        )
    assert rows_of(traffic.distinct_clients_approx(spark, site)) == sorted(expected)


def test_high_cardinality_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, frame
):
    # Three days of 100,000 clients each, of whom half return the next day.
    requests_df = spark.range(300_000, numPartitions=1).selectExpr(
        "id AS seq",
        "string(id - id div 100000 * 50000) AS client",
        "timestamp_seconds(id div 100000 * 86400) AS datetime",
    )
    baseline_counts, counts_with_duplicates = (
        rows_of(
            rolling_audience(daily_audience_sketches(df, frame(COUNTRIES_SCHEMA, []))),
            "span_clients",
            "day_clients",
        )
        for df in (requests_df, requests_df.union(requests_df).repartition(7))
    )
    assert baseline_counts == counts_with_duplicates
    assert baseline_counts == [
        pytest.approx((span_clients, 100_000), rel=0.05)
        for span_clients in (100_000, 150_000, 200_000)
    ]


def test_samples_about_ten_percent_of_sessions_with_all_their_requests(spark, site):
    session_size_sql = "count(*) OVER (PARTITION BY client, session_start)"
    steps_sql = sql.session_steps("stored_requests")
    all_rows = fetch_sql_rows(
        site,
        f"SELECT seq, client, datetime, session_start, {session_size_sql} FROM {steps_sql}",
    )
    sample = rows_of(sessions.session_sample(spark, site))
    sampled_sessions, all_sessions = (
        {(row[1], row[3]) for row in rows} for rows in (sample, all_rows)
    )
    assert (
        abs(len(sampled_sessions) - 0.1 * len(all_sessions))
        <= 1.5 * math.sqrt(len(all_sessions)) + 1
    )
    assert sample == sorted(
        row for row in all_rows if (row[1], row[3]) in sampled_sessions
    )


def test_sampling_preserves_rows_and_is_independent_of_partitioning(spark, small_site):
    requests_df = load(spark, small_site, "stored_requests")
    sample = rows_of(sample_sessions(requests_df), *REQUESTS_SCHEMA.names)
    assert sample and set(sample) <= set(rows_of(requests_df))
    assert (
        rows_of(
            sample_sessions(requests_df.repartition(5, "request")),
            *REQUESTS_SCHEMA.names,
        )
        == sample
    )

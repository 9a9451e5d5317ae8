"""Test each report's boundary cases on small synthetic inputs with hand-calculated expected results."""

from datetime import datetime, timedelta

import pytest

from hitloom.reports import clients, log_quality, navigation, sessions, traffic
from hitloom.sources.schemas import COUNTRIES_SCHEMA, LINES_SCHEMA, REQUESTS_SCHEMA
from tests.building import START_TIME, line, request
from tests.comparing import rows_of

SECONDS_PER_HOUR = 3600


def timestamp_at(seconds: int) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


@pytest.fixture
def visits(frame):
    """Return a factory that builds a requests DataFrame from (client, time[, overrides]) tuples in log order."""
    return lambda *rows: frame(
        REQUESTS_SCHEMA,
        [request(seq, *row[:2], **dict(*row[2:])) for seq, row in enumerate(rows)],
    )


@pytest.fixture
def countries(frame):
    return frame(COUNTRIES_SCHEMA, [("a", "ES"), ("b", None)])


def test_concurrent_sessions(visits):
    # Client a's session is active until 3600 inclusive; b and c have zero-duration sessions.
    requests = visits(
        ("a", 2400),
        ("a", SECONDS_PER_HOUR),
        ("b", SECONDS_PER_HOUR),
        ("c", SECONDS_PER_HOUR + 1),
        ("d", SECONDS_PER_HOUR + 9),
        ("e", SECONDS_PER_HOUR + 9),
    )
    assert rows_of(sessions.concurrent_sessions(requests)) == [
        (timestamp_at(0), 1, 1, timestamp_at(2400)),
        (timestamp_at(SECONDS_PER_HOUR), 4, 2, timestamp_at(SECONDS_PER_HOUR)),
    ]


def test_request_bursts(visits):
    times = [
        0,
        0,
        60,
        SECONDS_PER_HOUR - 1,
        SECONDS_PER_HOUR + 58,
        SECONDS_PER_HOUR + 58,
        SECONDS_PER_HOUR + 59,
        "never",
    ]
    requests = visits(*(("a", time) for time in times), ("b", 5), ("b", 65))
    assert rows_of(clients.request_bursts(requests)) == [
        ("a", 7, 3, timestamp_at(SECONDS_PER_HOUR - 1)),
        ("b", 2, 1, timestamp_at(5)),
    ]


def test_session_features(visits):
    requests = visits(
        ("a", 0, {"size_in_bytes": 10, "method": "POST"}),
        ("a", 10, {"size_in_bytes": None, "status": "404", "referer": ""}),
        ("a", 40, {"size_in_bytes": 30, "referer": "x"}),
        ("a", 1241, {"size_in_bytes": None}),
        ("b", 0),
        ("b", 60),
    )
    assert rows_of(sessions.session_features(requests)) == [
        ("a", timestamp_at(0), 1, pytest.approx(1 / 3), 0.5, 1, 0, 2 / 3, 1 / 3, 2 / 3),
        ("a", timestamp_at(1241), 0, 0, 0, 0, None, 1, 0, 1),
        ("b", timestamp_at(0), 0.5, 1, 1, 0, 1, 1, 0, 1),
    ]


def test_hourly_traffic(visits):
    requests = visits(
        ("a", 0, {"status": "404"}),
        ("A", SECONDS_PER_HOUR - 1, {"status": "503", "size_in_bytes": None}),
        ("a", 24 * SECONDS_PER_HOUR),
        ("a", 25 * SECONDS_PER_HOUR),
    )
    assert rows_of(traffic.hourly_traffic(requests)) == [
        (timestamp_at(0), 2, 2, 100, 1, 1, 0),
        (timestamp_at(24 * SECONDS_PER_HOUR), 1, 1, 100, 0, 0, 2 / 24),
        (timestamp_at(25 * SECONDS_PER_HOUR), 1, 1, 100, 0, 0, 1 / 24),
    ]


def test_find_traffic_gaps(visits):
    requests = visits(("a", 2401), ("b", 0), ("c", 1200), ("c", 1200), ("d", "never"))
    assert rows_of(log_quality.find_traffic_gaps(requests)) == [
        (timestamp_at(1200), timestamp_at(2401), 1201)
    ]


def test_path_transitions(visits):
    # The image request keeps the session active from /b to the second /a. The last /b exceeds the idle limit by one second.
    clickstream = [
        (0, "/a?x"),
        (0, "/b"),
        (1200, "/i.png"),
        (2400, "/a"),
        (2401, "/b"),
        (2402, "/b"),
        (3603, "/b"),
    ]
    requests = visits(
        *(("a", time, {"request": target}) for time, target in clickstream)
    )
    expected = [("/a", "/b", 2, 1, 1), ("/b", "/a", 1, 1, 0.5), ("/b", "/b", 1, 1, 0.5)]
    assert rows_of(navigation.path_transitions(requests)) == expected


def test_session_funnel(visits):
    clickstreams = {
        "a": ["/y", "/x1", "/z", "/y?q", "/y"],
        "b": ["/y", "/x2", "/y"],
        "c": ["/y", "/x"],
        "d": ["/X"],
    }
    page_views = [
        (client, 0, {"request": target})
        for client, clickstream in clickstreams.items()
        for target in clickstream
    ]
    requests = visits(
        *page_views, ("c", 1201, {"request": "/y"}), ("a", SECONDS_PER_HOUR)
    )
    today = timestamp_at(0).date()
    tomorrow = timestamp_at(SECONDS_PER_HOUR).date()
    assert rows_of(navigation.session_funnel(requests, ["/x*", "/y", "/y"])) == [
        *[(today, 1, 5, 3, 0.6), (today, 2, 3, 2, 2 / 3), (today, 3, 2, 1, 0.5)],
        *[(tomorrow, 1, 1, 0, 0), (tomorrow, 2, 0, 0, None), (tomorrow, 3, 0, 0, None)],
    ]


def test_reject_attribution(frame):
    valid_lines = [
        line(request(seq, "a", time)) for seq, time in enumerate([0, 1000, 3400])
    ]
    client_times = [
        ("a", 500),
        ("a", 2200),
        ("a", 2201),
        ("a", 4601),
        ("b", 0),
        ("a", "never"),
    ]
    lines_to_truncate = [
        line(request(seq, *client_time))
        for seq, client_time in enumerate(client_times, 10)
    ]
    lines = frame(
        LINES_SCHEMA,
        [
            *valid_lines,
            *((seq, name, text[:-9]) for seq, name, text in lines_to_truncate),
            (20, "a.log", None),
        ],
    )
    assert rows_of(log_quality.attribute_rejects(lines)) == [
        (10, "a", timestamp_at(500), timestamp_at(0), 2, 0),
        (11, "a", timestamp_at(2200), timestamp_at(0), 2, 1200),
        (12, "a", timestamp_at(2201), timestamp_at(3400), 1, 1199),
        (13, "a", timestamp_at(4601), None, None, None),
        (14, "b", timestamp_at(0), None, None, None),
        (15, "a", None, None, None, None),
        (20, None, None, None, None, None),
    ]


def test_session_summary_and_client_profile(visits, countries):
    requests = visits(
        (
            "a",
            SECONDS_PER_HOUR - 1,
            {"request": "/in", "referer": "r", "user_agent": "z"},
        ),
        ("a", SECONDS_PER_HOUR - 1, {"status": "500", "user_agent": "z"}),
        ("a", SECONDS_PER_HOUR + 1199, {"request": "/out", "size_in_bytes": None}),
        ("a", SECONDS_PER_HOUR + 2400),
    )
    assert rows_of(sessions.session_summary(requests, countries)) == [
        (
            "a",
            timestamp_at(SECONDS_PER_HOUR - 1),
            timestamp_at(SECONDS_PER_HOUR + 1199),
            1200,
            3,
            200,
            "/in",
            "r",
            "/out",
            "ES",
        ),
        (
            "a",
            timestamp_at(SECONDS_PER_HOUR + 2400),
            timestamp_at(SECONDS_PER_HOUR + 2400),
            0,
            1,
            100,
            "/a",
            "-",
            "/a",
            "ES",
        ),
    ]
    expected_profile = (
        "a",
        "ES",
        4,
        2,
        timestamp_at(SECONDS_PER_HOUR - 1),
        timestamp_at(SECONDS_PER_HOUR + 2400),
        2,
        300,
        1,
        2,
        "ua",
    )
    assert rows_of(clients.client_profile(requests, countries)) == [expected_profile]


def test_daily_reports(visits, countries):
    requests = visits(
        ("a", 0, {"request": "/b?x"}),
        ("b", 1, {"request": "/b"}),
        ("c", SECONDS_PER_HOUR - 1),
        ("a", SECONDS_PER_HOUR),
    )
    today = timestamp_at(0).date()
    tomorrow = timestamp_at(SECONDS_PER_HOUR).date()
    assert rows_of(traffic.country_daily_traffic(requests, countries)) == [
        (today, "ES", 1, 1, 100, 0, 1 / 3),
        (today, "Unknown", 2, 2, 200, 0, 2 / 3),
        (tomorrow, "ES", 1, 1, 100, 0, 1),
    ]
    assert rows_of(traffic.top_paths_daily(requests, 1), "log_day", "path") == [
        (today, "/b"),
        (tomorrow, "/a"),
    ]


def test_late_and_duplicate_requests(visits):
    requests = visits(
        ("a", 10), ("a", 10), ("b", "never"), ("b", 7), ("a", 10, {"referer": ""})
    )
    assert rows_of(log_quality.find_late_requests(requests)) == [
        (3, "b", timestamp_at(7), timestamp_at(10), 3000)
    ]
    assert rows_of(
        log_quality.find_duplicate_requests(requests), "first_seq", "last_seq", "copies"
    ) == [(0, 1, 2)]


@pytest.mark.parametrize(("broadcast_limit", "narrowed"), [("10m", True), (-1, False)])
def test_finds_same_duplicates_with_and_without_broadcast(
    visits, configure, broadcast_limit, narrowed
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    null_size_row = ("a", 10, {"size_in_bytes": None})
    duplicates = log_quality.find_duplicate_requests(
        visits(null_size_row, ("a", 10), ("A", 10), null_size_row, null_size_row)
    )
    assert rows_of(duplicates, "first_seq", "last_seq", "copies") == [(0, 4, 3)]
    assert any("/repeats-" in path for path in duplicates.inputFiles()) == narrowed


def test_idle_limit_sweep(visits):
    requests = visits(("a", 0), ("a", 300), ("a", 601))
    assert rows_of(sessions.idle_limit_sweep(requests, [5, 10])) == [
        (5, 2, 1, 2, 1.5, 150),
        (10, 1, 0, 3, 3, 601),
    ]


def test_total_bytes_is_null_on_int64_overflow(visits, countries):
    large_response = {"size_in_bytes": 9 * 10**18}
    requests = visits(
        ("a", 0, large_response),
        ("a", 1, large_response),
        ("a", 1200),
        ("b", SECONDS_PER_HOUR, large_response),
    )
    for report in (
        sessions.session_summary,
        clients.client_profile,
        traffic.country_daily_traffic,
    ):
        assert rows_of(report(requests, countries), "total_bytes") == [
            (9 * 10**18,),
            (None,),
        ]

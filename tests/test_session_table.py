from datetime import timedelta

import pytest

from hitloom.plans.session_table import SessionTable
from hitloom.sources.schemas import LINES_SCHEMA, REQUESTS_SCHEMA
from tests.building import START_TIME, line, request
from tests.comparing import rows_of
from tests.stopping import Stopped, stop_before_writing

EXISTING_REQUESTS = [
    request(1, "a", 0),
    request(2, "a", 2400),
    request(3, "a", 9000),
    request(4, "b", 5000),
    request(5, "c", 0),
]
NEW_REQUESTS = [
    request(5, "c", 1),
    request(6, "a", 1200),
    request(7, "b", 3800),
    request(8, "c", 1201),
    request(9, "d", "?"),
]


def make_session_row(
    client: str, start: int, end: int, num_requests: int, new: int, old_sessions: int
) -> tuple:
    times = (START_TIME + timedelta(seconds=start), START_TIME + timedelta(seconds=end))
    return (client, *times, num_requests, 100 * num_requests, new, old_sessions)


EXPECTED_SESSIONS = [
    make_session_row("a", 0, 2400, 3, new=1, old_sessions=2),
    make_session_row("a", 9000, 9000, 1, new=0, old_sessions=1),
    make_session_row("b", 3800, 5000, 2, new=1, old_sessions=1),
    make_session_row("c", 0, 0, 1, new=0, old_sessions=1),
    make_session_row("c", 1201, 1201, 1, new=1, old_sessions=0),
]


@pytest.fixture
def table(spark, frame, tmp_path) -> SessionTable:
    table = SessionTable(spark, str(tmp_path))
    table.add_requests(frame(REQUESTS_SCHEMA, EXISTING_REQUESTS))
    return table


def test_add_log_merges_extends_and_creates_sessions_idempotently(table, frame):
    for _ in range(2):
        table.add_log(frame(LINES_SCHEMA, [line(row) for row in NEW_REQUESTS]))
        assert rows_of(table.read()) == EXPECTED_SESSIONS


def test_crash_between_ledger_and_session_writes_loses_no_data(table, frame):
    with stop_before_writing("sessions"), pytest.raises(Stopped):
        table.add_requests(frame(REQUESTS_SCHEMA, NEW_REQUESTS))
    table.add_requests(frame(REQUESTS_SCHEMA, NEW_REQUESTS))
    assert rows_of(table.read()) == EXPECTED_SESSIONS

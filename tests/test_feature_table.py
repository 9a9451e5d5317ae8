"""Tests for the feature table job, using a synthetic log small enough to verify by hand."""

import logging

import pytest

from hitloom.geo.resolvers import LiveResolver
from hitloom.operators.features import FittedFeatures
from hitloom.operators.gaps import add_request_gap, add_sessions
from hitloom.plans import feature_table as job
from hitloom.sources.schemas import REQUESTS_SCHEMA
from hitloom.sources.stores import open_request_store
from hitloom.sources.tables import Table
from tests.building import line, request
from tests.comparing import rows_of
from tests.stopping import Stopped, stop_before_writing

LOG_ROWS = [
    request(1, "192.0.2.1", at=0, size_in_bytes=100),
    request(2, "198.51.100.7", at=5, size_in_bytes=300, method="POST"),
    request(3, "192.0.2.1", at=1200, size_in_bytes=500),
    request(4, "192.0.2.1", at=2401, size_in_bytes=0, method="HEAD"),
    request(5, "198.51.100.7", at=2399, size_in_bytes=1000),
    request(6, "203.0.113.9", at=2399, size_in_bytes=200),
    request(7, "203.0.113.9", at=2399, size_in_bytes=200),
]
EXPECTED_GAPS_MS = [None, 5000, 1195000, 1201000, -2000, 0, 0]
SCALED_COLUMNS = ["datetime_delta_ms", "datetime_delta_ms_in_session", "size_in_bytes"]
TEXT_COLUMNS = [
    "request",
    "status",
    "referer",
    "user_agent",
    "country_code",
    "session_global_id",
]


@pytest.fixture
def log_file(tmp_path) -> str:
    (tmp_path / "access.log").write_text(
        "".join(line(row)[2] + "\n" for row in LOG_ROWS) + "junk\n"
    )
    return str(tmp_path / "access.log")


def test_computes_request_gaps_and_session_ids(frame):
    sessionized_df = add_sessions(
        add_request_gap(frame(REQUESTS_SCHEMA, LOG_ROWS[::-1])), idle_minutes=20
    )
    assert [
        gap for _, gap in rows_of(sessionized_df, "seq", "datetime_delta_ms")
    ] == EXPECTED_GAPS_MS
    assert rows_of(
        sessionized_df,
        "seq",
        "session_global_id",
        "client_session_no",
        "datetime_delta_ms_in_session",
    ) == [
        (1, "192.0.2.1_0", 0, 0),
        (2, "198.51.100.7_1", 0, 0),
        (3, "192.0.2.1_0", 0, 1200000),
        (4, "192.0.2.1_1", 1, 0),
        (5, "198.51.100.7_2", 1, 0),
        (6, "203.0.113.9_2", 0, 0),
        (7, "203.0.113.9_2", 0, 0),
    ]


def test_rows_missing_client_or_timestamp_do_not_start_session(frame):
    visits = [(None, 0), (None, 9000), ("a", "?"), ("a", 0), ("a", 1801)]
    rows = [request(seq, *visit) for seq, visit in enumerate(visits, 1)]
    renamed_df = frame(REQUESTS_SCHEMA, rows).selectExpr(
        "seq AS n", "client AS who", "datetime AS at"
    )
    sessionized_df = add_sessions(renamed_df, client="who", time="at", seq="n")
    assert rows_of(sessionized_df, "n", "session_global_id") == [
        (1, None),
        (2, None),
        (3, "a_1"),
        (4, "a_0"),
        (5, "a_1"),
    ]


def test_reapplying_gap_and_session_transforms_overwrites_columns(frame):
    initial_df = add_sessions(
        add_request_gap(frame(REQUESTS_SCHEMA, LOG_ROWS)), idle_minutes=20
    )
    reapplied_df = add_sessions(
        add_request_gap(add_sessions(initial_df, idle_minutes=5)), idle_minutes=20
    )
    assert (reapplied_df.columns, rows_of(reapplied_df)) == (
        initial_df.columns,
        rows_of(initial_df),
    )


def test_timestamp_ntz_is_treated_as_utc(spark):
    # The test time zone skips this hour when daylight saving time starts.
    values_sql = "(1, TIMESTAMP_NTZ '2024-03-10 01:59:59.9995'), (2, TIMESTAMP_NTZ '2024-03-10 03:00:00')"
    gaps_df = add_request_gap(spark.sql(f"VALUES {values_sql} AS times(seq, datetime)"))
    assert rows_of(
        gaps_df.where("seq = 2"), "unix_seconds(datetime)", "datetime_delta_ms"
    ) == [(1710039600, 3600000.5)]


def test_builds_feature_table_from_log_file(spark, log_file, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "hitloom"):
        features_df = job.log_to_feature_table(
            spark, log_file, str(tmp_path / "out"), job.JobSettings()
        ).rows
    assert "6 rows, 11 columns" in caplog.text

    one_hot_columns = ["method_GET", "method_HEAD", "method_POST"]
    assert features_df.drop("seq").columns == [
        *one_hot_columns,
        *SCALED_COLUMNS,
        "datetime",
        *TEXT_COLUMNS,
    ]
    _, get, head, post, gap, session_gap, size = zip(
        *rows_of(features_df, "seq", *one_hot_columns, *SCALED_COLUMNS)
    )
    assert (get, head, post) == (
        (0, 1, 0, 1, 1, 1),
        (0, 0, 1, 0, 0, 0),
        (1, 0, 0, 0, 0, 0),
    )
    assert gap == pytest.approx(
        [(gap_ms + 2000) / 1203000 for gap_ms in EXPECTED_GAPS_MS[1:]]
    )
    assert session_gap == (0, 1, 0, 0, 0, 0)
    assert size == pytest.approx([0.3, 0.5, 0, 1, 0.2, 0.2])


def test_explore_table_keeps_method_and_drops_rows_with_null_text(frame):
    explore_df = job.build_explore_table(
        frame(REQUESTS_SCHEMA, [*LOG_ROWS, request(8, referer=None)]), job.JobSettings()
    )
    assert explore_df.drop("seq").columns == [
        *SCALED_COLUMNS,
        "datetime",
        "method",
        *TEXT_COLUMNS,
    ]
    assert rows_of(explore_df, "seq") == [(seq,) for seq in range(2, 8)]


def test_resumed_ranking_excludes_first_request_and_writes_all_session_counts(
    spark, log_file, tmp_path
):
    with stop_before_writing("session_counts"), pytest.raises(Stopped):
        job.log_to_top_sessions(
            spark, log_file, str(tmp_path / "out"), job.JobSettings()
        )
    ranking_df = job.log_to_top_sessions(
        spark, log_file, str(tmp_path / "out"), job.JobSettings(resume=True)
    )
    tied_sessions = ["192.0.2.1_0", "192.0.2.1_1", "198.51.100.7_1", "198.51.100.7_2"]
    assert rows_of(ranking_df) == [
        (1, "203.0.113.9_2", 2),
        *((rank, session_id, 1) for rank, session_id in enumerate(tied_sessions, 2)),
    ]
    assert Table(spark, str(tmp_path / "out" / "session_counts")).read().count() == 5


def test_rerun_after_interruption_is_idempotent_and_does_not_repeat_lookups(
    spark, frame, tmp_path
):
    call_log = tmp_path / "calls"

    def fake_lookup(ip: str) -> dict:
        with call_log.open("a") as log:
            log.write(f"{ip}\n")
        return {"country_code": "FR"}

    store_path = str(tmp_path / "store")
    output_path = str(tmp_path / "wide")
    open_request_store(spark, store_path).append(frame(REQUESTS_SCHEMA, LOG_ROWS))
    settings = job.JobSettings(
        LiveResolver(fake_lookup, workers=1), cache_path=str(tmp_path / "cache")
    )
    with stop_before_writing("wide"), pytest.raises(Stopped):
        job.store_to_feature_table(spark, store_path, output_path, settings)
    for _ in range(2):
        features_df = job.store_to_feature_table(
            spark, store_path, output_path, settings
        ).rows
        assert rows_of(features_df, "seq", "country_code") == [
            (seq, "FR") for seq in range(2, 8)
        ]
    assert len(call_log.read_text().split()) == 3
    assert FittedFeatures.load(spark, f"{output_path}/_fitted-1").bounds[
        "size_in_bytes"
    ] == [0, 1000]


def test_packed_output_is_independent_of_read_back_width_limit(
    frame, tmp_path, monkeypatch
):
    features = job.write_feature_table(
        job.build_feature_table(frame(REQUESTS_SCHEMA, LOG_ROWS), job.JobSettings()),
        str(tmp_path),
    )
    read_back_df = features.packed()
    monkeypatch.setattr(job, "_READ_BACK_WIDTH", 2)
    assert rows_of(features.packed(), *read_back_df.columns) == rows_of(read_back_df)

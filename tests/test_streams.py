"""Test that streaming results are unaffected by batch boundaries or a crash at any write."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hitloom.plans.rejects import recover_rejects
from hitloom.queries import inputs, streams
from hitloom.sources.schemas import (
    COUNTRIES_SCHEMA,
    LINES_SCHEMA,
    HISTORICAL_REJECTS_SCHEMA,
)
from hitloom.streaming.aggregates import ProfileStream, TrafficWindowStream
from hitloom.streaming.alerts import FloodAlertStream
from hitloom.streaming.job import StreamJob, read_line_stream
from hitloom.streaming.replay import replay
from hitloom.streaming.requests import CountryStream, GapStream, IngestStream
from hitloom.streaming.sessions import SessionStream, TopSessionStream
from tests.building import line, request
from tests.comparing import assert_matches_sql, rows_of
from tests.stopping import Stopped, stop_before_writing

# (job class, extra input loaders, last table written, SQL for the expected result)
JOBS = [
    (IngestStream, [], "rejects", streams.ROUTED_LINES_SQL),
    (
        CountryStream,
        [inputs.working_cache, inputs.recorded_service],
        "located",
        streams.LOCATED_REQUESTS_SQL,
    ),
    (GapStream, [], "last_requests", streams.ARRIVAL_GAPS_SQL),
    (SessionStream, [], "sessions", streams.LOG_SESSIONS_SQL),
    (TopSessionStream, [], "ranking", streams.SESSION_RANKING_SQL),
    (
        TrafficWindowStream,
        [inputs.cached_countries],
        "windows",
        streams.TRAFFIC_WINDOWS_SQL,
    ),
    (FloodAlertStream, [], "raised", streams.FLOOD_ALERTS_SQL),
    (ProfileStream, [], "profile", streams.METHOD_PROFILE_SQL),
]


def run(job: StreamJob, new_lines=None) -> None:
    input_dir = f"{job.folder}/inbox"
    if new_lines is not None:
        new_lines.write.mode("append").parquet(input_dir)
    job.start(
        read_line_stream(job.spark, input_dir), availableNow=True
    ).awaitTermination()


@pytest.mark.parametrize(
    ("job_class", "extras", "last_table", "sql"),
    JOBS,
    ids=[job[0].__name__ for job in JOBS],
)
def test_processes_records_exactly_once_across_crashes(
    spark, awkward_site, tmp_path, job_class, extras, last_table, sql
):
    class CrashAfterWriteJob(job_class):
        def write(self, batch, label):
            super().write(batch, label)
            raise Stopped(label)

    job_args = [
        spark,
        str(tmp_path),
        *(load_input(spark, awkward_site) for load_input in extras),
    ]
    lines = inputs.load_log_lines(spark, awkward_site)
    # Split early in the request flood so that its alert depends on both batches.
    (split_seq,) = rows_of(lines, "seq")[165]
    run(job_class(*job_args), lines.where(f"seq <= {split_seq}"))

    lines.where(f"seq > {split_seq}").write.mode("append").parquet(
        str(tmp_path / "inbox")
    )
    with stop_before_writing(last_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run(job_class(*job_args))
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run(CrashAfterWriteJob(*job_args))
    run(job_class(*job_args))
    assert_matches_sql(job_class(*job_args).result(), sql, awkward_site)


def test_late_line_merges_two_top_sessions_and_promotes_the_next(
    spark, frame, tmp_path
):
    job = TopSessionStream(spark, str(tmp_path), count=2)
    client_times = [("a", 0), ("a", 1), ("a", 2400), ("a", 2401), ("b", 90_000)]
    run(
        job,
        frame(
            LINES_SCHEMA,
            [
                line(request(seq, *client_time))
                for seq, client_time in enumerate(client_times)
            ],
        ),
    )
    assert rows_of(job.result(), "place", "client", "num_requests") == [
        (1, "a", 2),
        (2, "a", 2),
    ]
    run(job, frame(LINES_SCHEMA, [line(request(9, "a", 1200))]))
    assert rows_of(job.result(), "place", "client", "num_requests") == [
        (1, "a", 5),
        (2, "b", 1),
    ]


def test_alert_is_raised_once_and_counts_keep_updating(spark, frame, tmp_path):
    job = FloodAlertStream(spark, str(tmp_path), threshold=3)
    for seqs, expected_alerts in (([1, 2], []), ([3, 4], [(3, 4)]), ([5], [(3, 5)])):
        run(job, frame(LINES_SCHEMA, [line(request(seq, at=59)) for seq in seqs]))
        assert rows_of(job.result(), "alert_seq", "num_requests") == expected_alerts
        assert rows_of(job.raised.read(), "alert_seq") == [
            alert[:1] for alert in expected_alerts
        ]


def test_running_stream_keeps_gap_state_across_fully_rejected_batch(
    spark, frame, tmp_path
):
    job = GapStream(spark, str(tmp_path))
    input_dir = str(tmp_path / "inbox")
    Path(input_dir).mkdir()
    input_rows = [
        line(request(1, "a", 10)),
        line(request(2, "b", 15)),
        (3, "a.log", None),
        line(request(4, "a", 12)),
    ]
    query = job.start(read_line_stream(spark, input_dir))
    try:
        for row in input_rows:
            frame(LINES_SCHEMA, [row]).coalesce(1).write.mode("append").parquet(
                input_dir
            )
            query.processAllAvailable()
        # Wait again: the previous call may return based on a directory listing started before the file existed.
        query.processAllAvailable()
    finally:
        query.stop()
    gaps = rows_of(job.result(), "seq", "datetime_delta_ms", "client_delta_ms")
    assert gaps == [(1, None, None), (2, 5000, None), (4, -3000, 2000)]


def test_replayed_batch_is_detected_after_other_writers_commit(spark, frame, tmp_path):
    job = IngestStream(spark, str(tmp_path))
    with stop_before_writing("rejects"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run(job, frame(LINES_SCHEMA, [line(request(1)), line(request(2))]))
    recover_rejects(
        frame(HISTORICAL_REJECTS_SCHEMA, []),
        job.requests,
        str(tmp_path / "still-rejected"),
    )
    job.requests.compact()
    run(job)
    assert rows_of(job.result(), "seq") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("job_class", "extras", "state", "counted"),
    [
        (TopSessionStream, lambda frame: [], "sessions", "sum(num_requests)"),
        (FloodAlertStream, lambda frame: [1], "minutes", "sum(num_requests)"),
        (
            TrafficWindowStream,
            lambda frame: [frame(COUNTRIES_SCHEMA, [])],
            "windows",
            "sum(num_requests) / 2",
        ),
    ],
    ids=["sessions", "alerts", "windows"],
)
def test_late_lines_are_counted_without_reading_intermediate_partitions(
    spark, frame, tmp_path, monkeypatch, job_class, extras, state, counted
):
    monkeypatch.setattr("hitloom.sources.keyed_tables.RUNS_PER_FOLD", 2)
    job = job_class(spark, str(tmp_path), *extras(frame))
    seqs = count()

    def ingest_days(*days: int) -> None:
        run(
            job,
            frame(
                LINES_SCHEMA,
                [
                    line(request(next(seqs), at=day * 86_400, size_in_bytes=9 * 10**18))
                    for day in days
                ],
            ),
        )

    ingest_days(0, 2, 4)
    middle_partition_files = {
        path: path.read_bytes()
        for path in tmp_path.glob(f"{state}/*/_part=19793/*.parquet")
    }
    for path in middle_partition_files:
        # Deliberately corrupt this day's partition so that any read or rewrite of it fails.
        path.write_bytes(b"not a table")
    ingest_days(0, 4)
    for path, content in middle_partition_files.items():
        path.write_bytes(content)
    assert middle_partition_files and rows_of(job.result(), counted) == [(5,)]


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (SessionStream, streams.LOG_SESSIONS_SQL),
        (FloodAlertStream, streams.FLOOD_ALERTS_SQL),
    ],
    ids=["sessions", "alerts"],
)
def test_many_small_batches_with_compaction(
    spark, awkward_site, tmp_path, monkeypatch, job_class, sql
):
    monkeypatch.setattr("hitloom.sources.keyed_tables.RUNS_PER_FOLD", 2)
    result = replay(
        inputs.load_log_lines(spark, awkward_site),
        job_class(spark, str(tmp_path)),
        batches=8,
    )
    assert_matches_sql(result, sql, awkward_site)
    assert len(list(tmp_path.glob("*/run-*"))) > 8


def test_state_partition_count_is_configurable_without_changing_spark_conf(
    spark, frame, configure, tmp_path
):
    def count_state_partitions(name: str, **replay_kwargs: int) -> int:
        job = ProfileStream(spark, str(tmp_path / name))
        replay(frame(LINES_SCHEMA, [line(request(1))]), job, batches=1, **replay_kwargs)
        return len(list((tmp_path / name).glob("checkpoint/state/0/[0-9]*")))

    configure("spark.sql.shuffle.partitions", 3)
    assert (
        count_state_partitions("given", partitions=5),
        count_state_partitions("default"),
    ) == (5, 3)

"""Tests for log file reading, ingestion, resumption and reject handling. All log lines are synthetic."""

import gzip
from collections.abc import Callable
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from hitloom.plans.ingest import ingest_logs, read_ingested_lines
from hitloom.plans.rejects import RejectHistory, recover_rejects
from hitloom.scratch import unique_name
from hitloom.sources.log_files import LINES_PER_BLOCK, scan_log_files
from hitloom.sources.log_register import rotation_order
from hitloom.sources.schemas import (
    LINES_SCHEMA,
    HISTORICAL_REJECTS_SCHEMA,
    REQUESTS_SCHEMA,
)
from hitloom.sources.stores import open_quarantine_table, open_request_store
from hitloom.sources.tables import Table
from tests.building import line, request
from tests.comparing import rows_of
from tests.stopping import Stopped, stop_before_writing


def build_log_text(*targets: str) -> str:
    return "".join(line(request(0, request=target))[2] + "\n" for target in targets)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of input records reported by Spark's task metrics."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group = unique_name("measured")
    context.setJobGroup(job_group, job_group, False)
    try:
        action()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    executed_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in executed_stages
    )


@pytest.fixture
def paths(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "store"), str(tmp_path / "rejects")


@pytest.mark.parametrize("split_bytes", [700, 1_000_000])
def test_line_numbers_do_not_depend_on_splits(spark, configure, tmp_path, split_bytes):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 1)
    files = {
        "B.log": ["same", "", "same", "  padded  "],
        "a b+%41.log": [
            f"line {number} " + "x" * (number % 37) for number in range(300)
        ],
        "a!.log": ["last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(text + "\n" for text in lines))
    (tmp_path / "empty.log").touch()

    expected_lines = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    scanned_df = scan_log_files(spark, str(tmp_path))
    actual = rows_of(
        scanned_df, "log_no", "substring_index(log_file, '/', -1)", "line_no", "line"
    )
    assert actual == [(log_no, *row) for log_no, row in enumerate(expected_lines, 1)]


def test_scan_handles_invalid_utf8_line_endings_and_gzip(spark, tmp_path):
    (tmp_path / "1.log").write_bytes(b"dos\r\nbad \xff byte\nno terminator")
    (tmp_path / "2.log.gz").write_bytes(gzip.compress(b"packed\n"))
    expected = [
        (1, "dos"),
        (2, "bad \N{REPLACEMENT CHARACTER} byte"),
        (3, "no terminator"),
        (4, "packed"),
    ]
    assert rows_of(scan_log_files(spark, str(tmp_path)), "log_no", "line") == expected


def test_reingesting_files_in_any_grouping_appends_only_new_lines(
    spark, tmp_path, paths
):
    first_log = tmp_path / "1.log"
    second_log = tmp_path / "2.log"
    first_log.write_text(build_log_text("/1", "/1") + "junk\n")
    ingest_logs(spark, str(first_log), *paths)

    second_log.write_text(build_log_text("/3"))
    ingest_logs(spark, str(second_log), *paths, append=True)
    first_log.write_text(first_log.read_text() + build_log_text("/2"))
    stored_df = ingest_logs(
        spark, [str(second_log), str(first_log)], *paths, append=True
    )

    assert [target for _, target in rows_of(stored_df, "seq", "request")] == [
        "/1",
        "/1",
        "/2",
        "/3",
    ]
    [(log_file, text)] = rows_of(
        open_quarantine_table(spark, paths[1]).read(), "log_file", "line"
    )
    assert (Path(log_file).name, text) == ("1.log", "junk")


def test_tracks_log_rotation_when_files_have_identical_content(spark, tmp_path, paths):
    def ingest_and_get_targets() -> list[str]:
        stored_df = ingest_logs(
            spark, f"{tmp_path}/access.log*", *paths, append=True, order=rotation_order
        )
        return [target for _, target in rows_of(stored_df, "seq", "request")]

    active_log = tmp_path / "access.log"
    active_log.write_text(build_log_text("/1", "/2"))
    assert ingest_and_get_targets() == ["/1", "/2"]

    (tmp_path / "access.log.10.gz").write_bytes(
        gzip.compress(build_log_text("/1", "/2", "/3").encode())
    )
    (tmp_path / "access.log.2").write_text(build_log_text("/1", "/2"))
    active_log.write_text(build_log_text("/4"))
    assert ingest_and_get_targets() == ["/1", "/2", "/3", "/1", "/2", "/4"]

    active_log.rename(tmp_path / "access.log.1")
    with mock.patch(
        "hitloom.sources.log_register.scan_log_files",
        side_effect=AssertionError("nothing has changed"),
    ):
        assert len(ingest_and_get_targets()) == 6


def test_rereads_replaced_file_from_start_and_preserves_file_order(
    spark, tmp_path, paths
):
    first_log = tmp_path / "z.log"
    second_log = tmp_path / "a.log"
    first_log.write_text(build_log_text("/1", "/2"))
    ingest_logs(spark, str(first_log), *paths)
    first_log.write_text(build_log_text("/1", "/3", "/4"))
    second_log.write_text(build_log_text("/5"))
    with stop_before_writing("rejects"), pytest.raises(Stopped):
        ingest_logs(spark, [str(first_log), str(second_log)], *paths, append=True)
    stored_df = ingest_logs(
        spark, [str(first_log), str(second_log)], *paths, append=True
    )
    assert [target for _, target in rows_of(stored_df, "seq", "request")] == [
        "/1",
        "/2",
        "/1",
        "/3",
        "/4",
        "/5",
    ]


@pytest.mark.parametrize(
    ("first_appends", "missing"), [(True, 3), (False, 3), (False, 100)]
)
def test_partially_written_line_is_eventually_stored_once_in_full(
    spark, tmp_path, paths, first_appends, missing
):
    log_path = tmp_path / "access.log"
    log_path.write_text(build_log_text("/1", "/2")[:-missing])
    ingest_logs(spark, str(log_path), *paths, append=first_appends)
    log_path.write_text(build_log_text("/1", "/2"))
    ingest_logs(spark, str(log_path), *paths, append=True)
    actual = rows_of(
        read_ingested_lines(spark, *paths), "log_no", "request", "user_agent", "line"
    )
    assert actual == [(1, "/1", "ua", None), (2, "/2", "ua", None)]


def test_append_scans_new_lines_at_most_five_times_and_skips_unchanged_files(
    spark, tmp_path, paths
):
    def ingest() -> None:
        ingest_logs(spark, f"{tmp_path}/*.log", *paths, append=True)

    (tmp_path / "1.log").write_text(build_log_text("/old") * 2_000)
    ingest()
    (tmp_path / "2.log").write_text(build_log_text("/growing") * 2)
    ingest()
    (tmp_path / "2.log").write_text(build_log_text("/growing") * 5)
    (tmp_path / "3.log").write_text(build_log_text("/new") * 1_000)
    assert 1_000 < count_rows_read(spark, ingest) < 5_500
    assert open_request_store(spark, paths[0]).read().count() == 3_005


def test_ingested_lines_are_read_in_two_passes(spark, tmp_path, paths):
    (tmp_path / "1.log").write_text((build_log_text("/a") + "junk\n") * 300)
    (tmp_path / "2.log").write_text((build_log_text("/b") + "\n") * 200)
    ingest_logs(spark, f"{tmp_path}/*.log", *paths)
    actual = []
    assert (
        count_rows_read(
            spark, lambda: actual.extend(read_ingested_lines(spark, *paths).collect())
        )
        < 2_100
    )
    expected = [("/a", None), (None, "junk")] * 300 + [("/b", None), (None, "")] * 200
    assert sorted((row.log_no, (row.request, row.line)) for row in actual) == list(
        enumerate(expected, 1)
    )


def test_empty_duplicate_and_unterminated_lines_do_not_collide_with_rows_stored_between_runs(
    spark, frame, tmp_path, paths
):
    log_path = tmp_path / "it's 100%+.log"
    log_path.write_text("\njunk\njunk")
    ingest_logs(spark, str(log_path), *paths)
    ingest_logs(
        spark,
        frame(LINES_SCHEMA, [(2 * LINES_PER_BLOCK + 1, "other.log", None)]),
        *paths,
        append=True,
    )
    log_path.write_text("\njunk\njunk\n\njunk\n")
    (tmp_path / "next.log").write_text("last")
    (tmp_path / "empty.log").touch()
    for _ in range(2):
        ingest_logs(spark, f"{tmp_path}/*.log", *paths, append=True, closed=True)
    rejects = rows_of(open_quarantine_table(spark, paths[1]).read(), "seq", "line")
    assert [text for _, text in rejects] == [
        "",
        "junk",
        "junk",
        "",
        "junk",
        None,
        "last",
    ]
    assert rejects[-1][0] == 3 * LINES_PER_BLOCK + 1


def test_existing_output_raises_without_append(spark, frame, paths):
    ingest_logs(spark, frame(LINES_SCHEMA, [line(request(1))]), *paths)
    with pytest.raises(FileExistsError):
        ingest_logs(spark, frame(LINES_SCHEMA, [line(request(2))]), *paths)
    assert rows_of(open_request_store(spark, paths[0]).read()) == [request(1)]


@pytest.mark.parametrize("lost_write", ["store", "rejects"])
def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    spark, frame, paths, lost_write
):
    stored_request = request(1, request="/as-stored")
    open_request_store(spark, paths[0]).append(frame(REQUESTS_SCHEMA, [stored_request]))
    lines_df = frame(
        LINES_SCHEMA,
        [
            *(line(request(seq)) for seq in (1, 2, 3)),
            (4, "a.log", None),
            (5, "a.log", "junk"),
        ],
    )
    with stop_before_writing(lost_write), pytest.raises(Stopped):
        ingest_logs(spark, lines_df, *paths, append=True)
    for _ in range(2):
        assert rows_of(ingest_logs(spark, lines_df, *paths, append=True)) == [
            stored_request,
            request(2),
            request(3),
        ]
        assert rows_of(
            open_quarantine_table(spark, paths[1]).read(), "seq", "line"
        ) == [(4, None), (5, "junk")]


def test_reject_history_merge_is_idempotent(spark, frame, tmp_path):
    history = RejectHistory(spark, str(tmp_path))
    for _ in range(2):
        history.start_from(
            frame(
                HISTORICAL_REJECTS_SCHEMA,
                [(1, None, "old"), (1, None, "old"), (2, "gone", "old")],
            )
        )
        history.merge(
            frame(
                LINES_SCHEMA,
                [(1, "a.log", "other text"), (3, "a.log", "new"), line(request(2))],
            )
        )
        expected = [
            (1, None, "old", 2, True),
            (2, "gone", "old", 1, False),
            (3, "new", "no_match", 0, True),
        ]
        assert rows_of(history.read()) == expected


def test_reject_recovery_is_idempotent(spark, frame, paths):
    store = open_request_store(spark, paths[0])
    store.append(frame(REQUESTS_SCHEMA, [request(1)]))
    requests_with_spaces = [request(seq, request="/two words") for seq in (1, 2)]
    lines_by_seq = {
        1: line(requests_with_spaces[0])[2],
        2: line(requests_with_spaces[1])[2],
        3: "junk",
    }
    rejects_df = frame(
        HISTORICAL_REJECTS_SCHEMA,
        [(seq, text, "no_match") for seq, text in lines_by_seq.items()] * 2,
    )

    assert rows_of(recover_rejects(rejects_df, store, paths[1])) == [
        requests_with_spaces[1]
    ]
    assert recover_rejects(rejects_df, store, paths[1]).isEmpty()
    assert rows_of(store.read()) == [request(1), requests_with_spaces[1]]
    assert rows_of(Table(spark, paths[1]).read()) == [(3, "junk", "no_match")]

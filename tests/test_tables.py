"""Tests for table storage: appends, replays and interrupted writes."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from hitloom.folders import move
from hitloom.sources.day_store import DayPartitionedStore
from hitloom.sources.schemas import LONG, REQUESTS_SCHEMA, TEXT, columns
from hitloom.sources.stores import (
    read_requests,
    read_unnumbered_chunks,
    open_request_store,
)
from hitloom.sources.tables import Table
from tests.building import build_arrow_table, request
from tests.comparing import rows_of
from tests.stopping import Stopped

KEY_VALUE_SCHEMA = columns(key=LONG, value=TEXT)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "odd [name] {x}"), KEY_VALUE_SCHEMA, rows_per_file=2
    )


def test_missing_table_reads_as_empty(table):
    assert table.read().dtypes == [("key", "bigint"), ("value", "string")]
    assert table.read().isEmpty()


def test_exact_multiple_of_rows_per_file_splits_evenly(table, frame):
    rows = [(key, "x") for key in range(6)]
    table.append(frame(KEY_VALUE_SCHEMA, rows).coalesce(1))
    assert [
        pq.read_metadata(path).num_rows for path in Path(table.path).rglob("*.parquet")
    ] == [2, 2, 2]
    assert rows_of(table.read()) == rows


def test_labelled_append_is_idempotent(table, frame):
    for value in ("first", "replayed"):
        table.append(frame(KEY_VALUE_SCHEMA, [(1, value)]), label="batch-0")
    assert rows_of(table.read()) == [(1, "first")]


def test_writer_progress_persists_after_other_commits_and_commit_expiry(table, frame):
    table.append(frame(KEY_VALUE_SCHEMA, [(1, "stream")]), label="one-0")
    table.append(frame(KEY_VALUE_SCHEMA, [(2, "other stream")]), label="two-0")
    table.append(frame(KEY_VALUE_SCHEMA, [(3, "by hand")]))
    assert table.has("one-0")
    for _ in range(2):
        table.compact()
    assert len(table.superseded()) == 4
    for marker in sorted(Path(table.path).glob("commit=*/_SUCCESS"))[:-1]:
        marker.unlink()
    table.append(frame(KEY_VALUE_SCHEMA, [(1, "replayed")]), label="one-0")
    table.append(frame(KEY_VALUE_SCHEMA, [(4, "next batch")]), label="one-1")
    assert rows_of(table.read(), "key") == [(1,), (2,), (3,), (4,)]


def test_read_snapshot_is_isolated_from_later_writes(table, frame):
    table.append(frame(KEY_VALUE_SCHEMA, [(1, "old")]))
    snapshot = table.read()
    table.replace(frame(KEY_VALUE_SCHEMA, [(2, "new")]))
    assert (rows_of(snapshot), rows_of(table.read())) == ([(1, "old")], [(2, "new")])


def test_incomplete_commit_is_ignored(table, frame):
    table.append(frame(KEY_VALUE_SCHEMA, [(1, "kept")]))
    incomplete_commit_dir = Path(table.path) / "commit=0000000001.replace..00000000"
    incomplete_commit_dir.mkdir()
    pq.write_table(
        build_arrow_table(KEY_VALUE_SCHEMA, [(2, "half written")]),
        incomplete_commit_dir / "part-0.parquet",
    )
    table.append(frame(KEY_VALUE_SCHEMA, [(2, "written again")]))
    assert rows_of(table.read()) == [(1, "kept"), (2, "written again")]


def test_chunk_directory_supports_read_and_append(spark, frame, tmp_path):
    rows = [request(seq) for seq in range(3)]
    for name, row in zip(["chunk_250", "chunk_1000"], rows):
        pq.write_table(
            build_arrow_table(REQUESTS_SCHEMA, [row]), tmp_path / f"{name}.parquet"
        )
    assert rows_of(read_requests(spark, str(tmp_path))) == rows[:2]
    open_request_store(spark, str(tmp_path)).append(frame(REQUESTS_SCHEMA, rows[2:]))
    assert rows_of(read_requests(spark, str(tmp_path))) == rows


def test_schema_error_lists_invalid_request_columns(spark, frame, tmp_path):
    invalid_requests = frame(REQUESTS_SCHEMA, [request(1)]).selectExpr(
        "* EXCEPT (referer, status)", "200 AS status"
    )
    invalid_requests.write.parquet(str(tmp_path / "store"))
    with pytest.raises(
        ValueError,
        match="status should be string but is int; referer should be string but is absent",
    ):
        read_requests(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(
    ("read", "with_commits", "column", "wrong_type"),
    [
        (read_requests, False, "referer", None),
        (read_requests, True, "size_in_bytes", None),
        (read_requests, False, "size_in_bytes", "int32"),
        (read_unnumbered_chunks, False, "user_agent", None),
    ],
)
def test_schema_error_identifies_invalid_chunk(
    spark, frame, tmp_path, read, with_commits, column, wrong_type
):
    for seq in range(4):
        chunk = build_arrow_table(
            REQUESTS_SCHEMA, [request(seq, size_in_bytes=seq or None)]
        )
        if seq == 2:
            values = chunk[column]
            chunk = chunk.drop_columns(column)
            chunk = (
                chunk.append_column(column, values.cast(wrong_type))
                if wrong_type
                else chunk
            )
        pq.write_table(chunk, tmp_path / f"chunk {seq}.parquet")
    if with_commits:
        open_request_store(spark, str(tmp_path)).append(
            frame(REQUESTS_SCHEMA, [request(9)])
        )
    with pytest.raises(
        ValueError,
        match=rf"^file:\S+chunk 2.parquet is not a request table: {column} should be",
    ):
        read(spark, str(tmp_path))


def test_rewriting_a_day_overwrites_only_that_partition(spark, frame, tmp_path):
    store = DayPartitionedStore(spark, str(tmp_path))
    store.write(
        frame(
            REQUESTS_SCHEMA,
            [request(1, at=3599), request(2, at=3600), request(3, at="never")],
        )
    )
    original_contents = {path.read_bytes() for path in tmp_path.rglob("*.parquet")}

    def fail_on_staged_move(spark, path: str, new_path: str) -> None:
        if "/_incoming/" in path:
            raise Stopped
        move(spark, path, new_path)

    corrected_requests = frame(REQUESTS_SCHEMA, [request(4, at=7200)])
    with mock.patch(
        "hitloom.sources.day_store.move", fail_on_staged_move
    ), pytest.raises(Stopped):
        store.write(corrected_requests)
    assert rows_of(store.read(), "seq") == [(1,), (3,), (4,)]

    store.write(corrected_requests)
    assert rows_of(store.read(), "seq", "log_day") == [
        (1, "2024-03-09"),
        (3, "unknown"),
        (4, "2024-03-10"),
    ]
    assert rows_of(spark.read.parquet(f"{tmp_path}/log_day=2024-03-10")) == [
        request(4, at=7200)
    ]
    assert original_contents < {
        path.read_bytes() for path in tmp_path.rglob("*.parquet")
    }


def test_date_range_read_prunes_other_partitions(spark, frame, tmp_path):
    store = DayPartitionedStore(spark, str(tmp_path))
    store.write(
        frame(
            REQUESTS_SCHEMA,
            [request(1, at=0), request(2, at=3600), request(3, at="never")],
        )
    )
    for path in tmp_path.glob("log_day=2024-03-09/*.parquet"):
        # Deliberately corrupt the out-of-range partition so that reading it fails.
        path.write_bytes(b"not a table")
    assert rows_of(store.read(between=(date(2024, 3, 10), date(2024, 3, 31)))) == [
        (*request(2, at=3600), "2024-03-10")
    ]

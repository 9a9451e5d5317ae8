"""Tests for keyed table upserts, deletes and replayed writes, and the files each one reads or rewrites."""

from pathlib import Path
from unittest import mock

import pytest

from hitloom.sources.keyed_tables import TOMBSTONE_COLUMN, KeyedTable
from hitloom.sources.schemas import LONG, TEXT, columns
from tests.comparing import rows_of
from tests.stopping import Stopped

KEY_VALUE_SCHEMA = columns(key=LONG, value=TEXT)


@pytest.fixture
def table(spark, tmp_path, monkeypatch) -> KeyedTable:
    monkeypatch.setattr("hitloom.sources.keyed_tables.RUNS_PER_FOLD", 2)
    return KeyedTable(
        spark,
        str(tmp_path / "odd [name] {x}"),
        KEY_VALUE_SCHEMA,
        ["key"],
        "floor(key / 5)",
        cluster_by=["value"],
    )


def test_upserts_deletes_and_compaction_match_dict_semantics(table, frame):
    expected = {}
    assert table.read().dtypes == [("key", "bigint"), ("value", "string")]
    for step in range(7):
        changes = [
            (step, f"new {step}", False),
            (step - 1, None, False),
            (step - 3, None, True),
        ]
        table.upsert(
            frame(f"key long, value string, {TOMBSTONE_COLUMN} boolean", changes)
        )
        expected.update({step: f"new {step}", step - 1: None})
        expected.pop(step - 3, None)
        assert dict(rows_of(table.read())) == expected
    table.upsert(frame(KEY_VALUE_SCHEMA, [(0, "back again")]))
    table.compact()
    assert dict(rows_of(table.read())) == {**expected, 0: "back again"}
    assert (
        len(table.superseded()) == len(list(Path(table.path).glob("run-*/_part=*"))) - 3
    )


def test_labelled_write_is_idempotent_after_compaction(table, frame):
    for value in ("first", "replayed"):
        table.insert(frame(KEY_VALUE_SCHEMA, [(1, value)]), label="batch-0")
        table.compact()
    assert rows_of(table.read()) == [(1, "first")]


def test_write_without_committed_index_is_not_visible(table, frame):
    table.insert(frame(KEY_VALUE_SCHEMA, [(1, "kept")]))
    with mock.patch(
        "hitloom.sources.keyed_tables.move", side_effect=Stopped
    ), pytest.raises(Stopped):
        table.upsert(frame(KEY_VALUE_SCHEMA, [(1, "half written")]))
    table.upsert(frame(KEY_VALUE_SCHEMA, [(2, "next")]))
    assert rows_of(table.read()) == [(1, "kept"), (2, "next")]
    assert rows_of(table.written_since(1)) == [(2, "next")]


def test_prunes_unrelated_partitions_and_limits_write_amplification(
    spark, table, frame
):
    table.insert(frame(KEY_VALUE_SCHEMA, [(0, "oldest"), (100, "elsewhere")]))
    for path in Path(table.path).glob("run-*/_part=20/*.parquet"):
        # Deliberately corrupt the unrelated partition so that any read of it fails.
        path.write_bytes(b"not a table")
    for step in range(7):
        table.upsert(frame(KEY_VALUE_SCHEMA, [(1, str(step))]))
    assert rows_of(table.find(frame("key long", [(0,), (1,), (7,)]))) == [
        (0, "oldest"),
        (1, "6"),
    ]
    files_with_oldest_row = [
        path
        for path in Path(table.path).rglob("*.parquet")
        if b"oldest" in path.read_bytes()
    ]
    assert len(files_with_oldest_row) == 1 + 3


def test_read_shuffles_only_updated_partitions(spark, tmp_path, frame):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], "floor(key / 5)"
    )
    table.upsert(frame(KEY_VALUE_SCHEMA, [(0, "old"), (5, "settled")]))
    table.upsert(frame(KEY_VALUE_SCHEMA, [(0, "new"), (10, "added")]))
    assert dict(rows_of(table.read())) == {0: "new", 5: "settled", 10: "added"}
    with mock.patch.object(
        KeyedTable, "_scan", autospec=True, side_effect=KeyedTable._scan
    ) as scan_spy:
        table.read()
    assert [sorted(call.args[1]) for call in scan_spy.call_args_list] == [
        ["1", "2"],
        ["0"],
    ]


def test_failure_before_commit_leaves_table_unchanged(table, frame):
    def fail_before_commit(staged_df) -> None:
        assert rows_of(staged_df, "key", "value") == [(0, "new")]
        raise Stopped

    table.upsert(frame(KEY_VALUE_SCHEMA, [(0, "old")]))
    with pytest.raises(Stopped):
        table.upsert(
            frame(KEY_VALUE_SCHEMA, [(0, "new")]),
            gathered=True,
            before_commit=fail_before_commit,
        )
    assert rows_of(table.read()) == [(0, "old")]

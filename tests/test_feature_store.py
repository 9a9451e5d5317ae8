"""Tests that incremental feature store updates match a full rebuild with the same fit, using a synthetic log."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hitloom.plans.feature_store import FeatureStore
from hitloom.plans.feature_table import SCALED_COLUMNS, JobSettings
from hitloom.sources.schemas import LINES_SCHEMA, REQUESTS_SCHEMA
from tests.building import START_TIME, line, request
from tests.comparing import rows_of
from tests.stopping import Stopped, stop_before_writing

# Rows without missing values have request gaps of 0 to 2,000 s, in-session gaps of 0 to 100 s, and a constant size.
EXISTING_REQUESTS = [
    request(10, "a", 0),
    request(20, "a", 2000),
    request(30, "a", 2100),
    request(40, "b", 2100),
    request(50, "b", "never"),
    request(60, "c", 9000),
]
NEW_REQUESTS = [
    request(5, "c", 0),
    request(20, "ignored", 0),
    request(35, "d", "never"),
    request(55, "a", 1000, method="PUT", size_in_bytes=103),
]


def test_late_data_updates_inserts_and_deletes_rows_idempotently(
    spark, frame, tmp_path
):
    def collect_features() -> list[tuple]:
        rows = rows_of(
            store.read(),
            "seq",
            "method_GET",
            *SCALED_COLUMNS,
            "is_new",
            "session_start"
        )
        return [(*row[:-1], (row[-1] - START_TIME).total_seconds()) for row in rows]

    store = FeatureStore(spark, str(tmp_path), JobSettings())
    lines_df = frame(LINES_SCHEMA, list(map(line, NEW_REQUESTS)))
    store.start_from(frame(REQUESTS_SCHEMA, EXISTING_REQUESTS))
    assert collect_features() == [
        (20, 1, 1, 0, 0, False, 2000),
        (30, 1, 0.05, 1, 0, False, 2000),
        (40, 1, 0, 0, 0, False, 2100),
    ]

    with stop_before_writing("steps"), pytest.raises(Stopped):
        store.add_log(lines_df)
    for _ in range(2):
        store.add_log(lines_df)
        assert collect_features() == [
            (10, 1, 0, 0, 0, False, 0),
            (20, 1, 1, 10, 0, False, 0),
            (30, 1, 0.05, 1, 0, False, 0),
            (60, 1, 4, 0, 0, False, 9000),
        ]
    assert store.steps.next_number() == 2


def test_text_columns_are_shuffled_once_when_writing_both_tables(
    spark, frame, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain("formatted")
        original_write(writer, path)

    def count_text_shuffles() -> int:
        return len(
            re.findall(
                r"\) Exchange\nInput .*\b(user_agent|line|_right)#",
                capsys.readouterr().out,
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    store = FeatureStore(spark, str(tmp_path), JobSettings())
    store.start_from(frame(REQUESTS_SCHEMA, EXISTING_REQUESTS))
    assert count_text_shuffles() == 1
    store.add_log(frame(LINES_SCHEMA, list(map(line, NEW_REQUESTS))))
    assert count_text_shuffles() == 1


def test_new_requests_are_counted_and_sampled_once_across_sort_orders(
    spark, frame, tmp_path, monkeypatch
):
    existing_df = frame(REQUESTS_SCHEMA, EXISTING_REQUESTS)
    new_df = frame(
        LINES_SCHEMA, [line(request(100 + i, "c", 9001 + i)) for i in range(100)]
    )
    original_count = type(existing_df).count
    row_counts = []
    monkeypatch.setattr(
        type(existing_df),
        "count",
        lambda df: row_counts.append(original_count(df)) or row_counts[-1],
    )
    monkeypatch.setattr(
        type(existing_df),
        "repartitionByRange",
        lambda *_: pytest.fail("that samples the rows again"),
    )

    store = FeatureStore(spark, str(tmp_path), JobSettings())
    store.start_from(existing_df)
    assert row_counts == [len(EXISTING_REQUESTS)]
    store.add_log(new_df)
    assert [count for count in row_counts if count > len(EXISTING_REQUESTS)] == [100]
    assert rows_of(store.read().where("is_new"), "seq") == [
        (seq,) for seq in range(100, 200)
    ]

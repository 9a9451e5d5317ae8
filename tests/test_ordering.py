"""Tests that range-partitioned window calculations match a global sort, regardless of range boundaries."""

import json
import random
from datetime import timedelta

import pytest

from hitloom.functions.folds import max_of, min_of, total
from hitloom.operators.ordering import RANGES_CONF_KEY, OrderedFrame, add_row_index
from hitloom.operators.ranking import top_n, top_n_per_group
from tests.building import START_TIME
from tests.comparing import rows_of


@pytest.fixture
def rows() -> list[tuple]:
    rng = random.Random(1)
    groups = ["hot"] * 4 + [None, "", "a", "Z", "😀", "￮", "it's", "${x}"]
    timestamps = [
        None,
        *(START_TIME + timedelta(microseconds=step) for step in range(5)),
    ]
    values = [None, *range(-5, 9)]
    return [
        (2**62 + seq, rng.choice(groups), rng.choice(timestamps), rng.choice(values))
        for seq in range(300)
    ]


@pytest.mark.parametrize("ranges", [1, 2, 7, 64, 5000])
def test_lag_and_running_aggregates_match_global_sort(frame, configure, rows, ranges):
    configure(RANGES_CONF_KEY, ranges)
    df = frame("seq long, `the.group` string, time timestamp, x long", rows)
    result_df = (
        OrderedFrame.of(df, ["time", "seq"], group_by=["the.group"])
        .previous(seq_before="seq", time_before="time")
        .running(
            {"sum_all": total("x"), "max_all": max_of("x")},
            {"sum_own": total("x"), "min_own": min_of("x")},
        )
        .rows()
    )

    sorted_rows = sorted(
        rows,
        key=lambda row: (row[1] is not None, row[1], row[2] is None, row[2], row[0]),
    )
    expected = []
    for index, row in enumerate(sorted_rows):
        group_rows = [other for other in sorted_rows[: index + 1] if other[1] == row[1]]
        all_x, group_x = (
            [other[3] for other in window if other[3] is not None]
            for window in (sorted_rows[: index + 1], group_rows)
        )
        previous_row = group_rows[-2] if len(group_rows) > 1 else [None] * 4
        running_aggregates = (
            sum(all_x),
            max(all_x, default=None),
            sum(group_x),
            min(group_x, default=None),
        )
        expected.append((*row, previous_row[0], previous_row[2], *running_aggregates))
    assert rows_of(result_df) == sorted(expected)


def test_invalid_utf8_is_preserved_in_range_boundaries(spark, configure):
    configure(RANGES_CONF_KEY, 50)
    df = spark.range(60).selectExpr("id", "string(unhex(hex(200 + id div 6))) AS name")
    lagged_df = (
        OrderedFrame.of(df, ["id"], group_by=["name"]).previous(before="id").rows()
    )
    assert rows_of(lagged_df, "id", "before") == [
        (n, n - 1 if n % 6 else None) for n in range(60)
    ]


def test_skewed_group_with_identical_timestamps_is_split_across_ranges(
    spark, configure
):
    configure(RANGES_CONF_KEY, 32)
    df = spark.range(30_000).selectExpr(
        "id AS seq", "IF(id % 3 = 0, 'hot', string(id)) AS client", "0 AS time"
    )
    range_sizes_df = (
        OrderedFrame.of(df, ["time", "seq"], group_by=["client"])
        .frame.groupBy("_range")
        .count()
    )
    assert max(size for _, size in range_sizes_df.collect()) < 3_000


def test_add_row_index_assigns_distinct_indexes_to_duplicates(frame):
    df = frame(
        "x double", [(2.0,), (None,), (-0.0,), (0.0,), (float("inf"),), (2.0,), (-1.5,)]
    )
    expected = [
        (0, -1.5),
        (1, 0.0),
        (2, 0.0),
        (3, 2.0),
        (4, 2.0),
        (5, float("inf")),
        (6, None),
    ]
    assert rows_of(add_row_index(df, ["x"]), "row_index", "x") == expected


def test_top_n_overall_and_per_group(frame):
    df = frame(
        "team string, name string, n long",
        [("x", "b", 5), ("x", "a", 5), ("y", "c", 9), ("x", "d", None)],
    )
    assert rows_of(top_n(df, ["-n", "name"], 3), "place", "name") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]
    ranked_df = top_n_per_group(df, "team", ["-n", "name"], 2)
    assert rows_of(ranked_df, "team", "place", "name") == [
        ("x", 1, "a"),
        ("x", 2, "b"),
        ("y", 1, "c"),
    ]


@pytest.mark.parametrize(
    "ids",
    [
        pytest.param(
            [-(2**63), -100_000, -1, 0, 1, 131_071, 131_072, 131_073, 2**63 - 1],
            id="unbroken",
        ),
        pytest.param([1, 3, 100_001], id="hole"),
        pytest.param([1, 1, 3], id="repeat that makes up for a hole"),
        pytest.param([1, 2, None, None], id="nulls"),
        pytest.param([], id="empty"),
    ],
)
def test_block_size_does_not_affect_row_index(spark, ids):
    df = spark.sql(
        f"SELECT explode(from_json('{json.dumps(ids[::-1])}', 'array<bigint>')) AS id, '' AS text"
    )
    indexed_df = add_row_index(df, ["id"], "place", block_size=100_000)
    assert indexed_df.dtypes == [
        ("id", "bigint"),
        ("text", "string"),
        ("place", "bigint"),
    ]
    assert sorted((row.place, row.id) for row in indexed_df.collect()) == list(
        enumerate(ids)
    )

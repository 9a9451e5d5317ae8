"""Tests for physical query plans and the scratch directory for intermediate results."""

import re
from unittest import mock

import pytest

from hitloom.operators.gaps import add_sessions
from hitloom.plans.ingest import filter_new_rows
from hitloom.queries import feature_tables, inputs, sessions, traffic
from hitloom.scratch import get_scratch_dir
from hitloom.sources.schemas import REQUESTS_SCHEMA
from hitloom.sources.stores import open_request_store
from tests.building import request
from tests.comparing import rows_of


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_client_filter_is_pushed_down_to_scan(spark, small_site, plan_of):
    assert f"EqualTo(client,{traffic.CRAWLER_IP})" in plan_of(
        traffic.client_activity(spark, small_site)
    )


def test_parses_timestamps_once_and_prunes_unused_columns(spark, small_site, plan_of):
    plan = plan_of(sessions.concurrent_sessions(spark, small_site))
    assert plan.count("gettimestamp(") == 1
    assert "ReadSchema: struct<client:string,datetime:string>" in plan


def test_request_gaps_use_single_hash_partitioned_shuffle(spark, small_site, plan_of):
    plan = plan_of(sessions.request_delta(spark, small_site))
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(_range") == 1


def test_unused_session_columns_add_no_shuffle(spark, small_site, plan_of):
    assert "Exchange" not in plan_of(
        add_sessions(inputs.stored_requests(spark, small_site)).select("seq")
    )


def test_ranking_applies_partial_limit_before_shuffle(spark, small_site, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        traffic.top_paths_daily(spark, small_site)
    )


def test_filter_new_rows_joins_only_overlapping_seq_range(
    spark, frame, tmp_path, no_broadcasts, plan_of
):
    store = open_request_store(spark, str(tmp_path))
    store.append(frame(REQUESTS_SCHEMA, [request(seq) for seq in (1, 5, 7)]))
    assert "Exchange" not in plan_of(
        filter_new_rows(spark.range(8, 100).toDF("seq"), store)
    )

    new_df = filter_new_rows(spark.range(3, 10).toDF("seq"), store)
    assert rows_of(new_df) == [(3,), (4,), (6,), (8,), (9,)]
    assert re.search(r">= 5\) AND \(\S+ <= 7\)", plan_of(new_df))


def test_text_columns_rejoin_feature_table_with_sort_merge_join(
    spark, small_site, plan_of
):
    plan = plan_of(feature_tables.log_to_feature_table(spark, small_site))
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "SinglePartition")
    )
    # The two broadcast tables hold one row per category and one row per range, respectively.
    expected_joins = [
        ("BroadcastHashJoin", "_key0"),
        ("SortMergeJoin", "seq"),
        ("BroadcastHashJoin", "_range"),
    ]
    assert re.findall(r"(\w+Join) \[?(\w+)", plan) == expected_joins


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///shared"
    get_scratch_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")

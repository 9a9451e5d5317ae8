import pytest
from pyspark.sql import functions as F

from hitloom.operators.joins import fits_broadcast, range_partitioned_join, lookup_join
from hitloom.operators.ordering import MAX_RANGES, RowSample
from hitloom.operators.sessions import attach_sessions
from tests.comparing import rows_of


@pytest.fixture
def skewed(spark):
    return spark.range(30_000).selectExpr(
        "id AS seq", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 20_000, 2).selectExpr("id AS key", "string(id) AS value")


def test_fits_broadcast_measures_size_in_bytes(frame, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert fits_broadcast(frame("text string", [("x" * 900,)]))
    assert not fits_broadcast(
        frame("text string", [("x" * 900,), (None,), ("é" * 50,)])
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(skewed, lookup, no_broadcasts, how):
    expected = rows_of(skewed.join(lookup, "key", how), "seq", "key", "value")
    assert rows_of(lookup_join(skewed, lookup, ["key"], how)) == expected


def test_hot_key_is_distributed_across_partitions(skewed, lookup, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    partition_sizes_df = (
        lookup_join(skewed, lookup, ["key"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 30_000 / 5


def test_skewed_client_is_distributed_across_partitions_in_every_time_slice(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    timestamp_expr = "timestamp_seconds(id % 1000 * 1200) AS datetime"
    requests_df = spark.range(40_000).selectExpr(
        "id AS seq", "'crawler' AS client", timestamp_expr
    )
    slice_partitions_df = (
        attach_sessions(requests_df, requests_df)
        .selectExpr("datetime", "spark_partition_id() AS task")
        .distinct()
    )
    [(slice_count, min_partitions)] = rows_of(
        slice_partitions_df.groupBy("datetime").count(), "count(*)", "min(count)"
    )
    assert slice_count == 1000 and min_partitions >= 4


def test_range_partitioned_join_assigns_contiguous_keys_to_each_partition(
    spark, lookup
):
    keys_df = spark.range(3_000).selectExpr("id AS key", "-id AS seq")
    joined_df = range_partitioned_join(keys_df, lookup.union(lookup), ["key"], 3_000)
    rows = sorted(
        joined_df.selectExpr("key", "seq", "value", "spark_partition_id()").collect()
    )
    assert [row[:3] for row in rows] == [
        (key, -key, str(key)) for key in range(0, 3_000, 2)
    ]
    assert [row[3] for row in rows] == sorted(row[3] for row in rows)


def test_range_partitioned_join_with_sample_reads_once_and_balances_partitions(
    spark, lookup
):
    read_counter = spark.sparkContext.accumulator(0)
    details_df = lookup.withColumn(
        "value", F.udf(lambda value: read_counter.add(1) or value)("value")
    )
    keys_df = spark.range(20_000).selectExpr("id AS key", "-id AS seq")
    sample = RowSample.of(keys_df.where("key < 5000")).including(
        keys_df.where("key >= 5000")
    )
    joined_df = range_partitioned_join(keys_df, details_df, ["key"], sample=sample)
    rows = sorted(
        joined_df.selectExpr("key", "seq", "value", "spark_partition_id()").collect()
    )
    assert read_counter.value == 10_000
    assert [row[:3] for row in rows] == [
        (key, -key, str(key)) for key in range(0, 20_000, 2)
    ]
    partition_ids = [row[3] for row in rows]
    assert (
        partition_ids == sorted(partition_ids)
        and max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2
    )


@pytest.mark.parametrize(
    ("sampled", "ranges"), [("true", 2), ("false", 2), ("true", MAX_RANGES)]
)
def test_range_partitioned_join_handles_null_and_duplicate_keys_regardless_of_sample(
    frame, sampled, ranges
):
    keys_df = frame("key long, seq long", [(None, 1), (1, 2), (1, 3), (2, 4), (3, 5)])
    details_df = frame(
        "key long, value string", [(None, "a"), (1, "b"), (1, "c"), (2, None), (4, "d")]
    )
    sample = RowSample(keys_df.where(sampled), ranges).including(keys_df.where("false"))
    assert sample.ranges <= MAX_RANGES
    joined_df = range_partitioned_join(keys_df, details_df, ["key"], sample=sample)
    assert rows_of(joined_df, "seq", "key", "value") == [
        (1, None, "a"),
        (3, 1, "c"),
        (4, 2, None),
    ]

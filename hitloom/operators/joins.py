"""Joins that keep partitions balanced when join keys are skewed."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.sql import aliased_columns, quoted
from hitloom.operators.ordering import MAX_RANGES, RowSample, range_partition
from hitloom.session import get_shuffle_partitions

# A key is hot if it is among the most frequent in a sample and has at least this estimated row count.
_HOT_ROWS = 2_000
_MAX_HOT_KEYS = 256
_SAMPLED_SHARE = 0.01
_MAX_SALTS = 4_096
_ROWS_PER_RANGE = 500_000


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Measure a table of flat columns against `max_bytes`, by default `spark.sql.autoBroadcastJoinThreshold`.

    Spark's own check goes by an estimate, which is far off for aggregated or filtered tables.
    """
    threshold = max_bytes or _get_broadcast_threshold(df.sparkSession)
    size_exprs = [
        (
            f"16 + coalesce(octet_length({quoted(name)}), 0)"
            if data_type in ("string", "binary")
            else "8"
        )
        for name, data_type in df.dtypes
    ]
    return (
        threshold > 0
        and df.selectExpr(f"coalesce(sum(8L + {' + '.join(size_exprs)}), 0)").collect()[
            0
        ][0]
        <= threshold
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: str = "seq",
    max_bytes: int | None = None,
    hot_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to a lookup table with at most one row per key; `how` is `left` or `inner`.

    The lookup table is broadcast if its measured size allows. Otherwise hot keys are salted by
    hashing the SQL expression `spread_by`, and their lookup rows are replicated for each salt.
    Either side may be scanned twice, so both should be materialized or cheap to recompute.

    `hot_by` is the subset of join keys used to detect skew, for when one of their values yields many hot keys.
    """
    join_keys = list(on)
    output_columns = [
        *rows.columns,
        *(name for name in lookup_df.columns if name not in join_keys),
    ]
    if fits_broadcast(lookup_df, max_bytes):
        joined_df = rows.join(F.broadcast(lookup_df), join_keys, how)
    else:
        salt_count = salt_count_expr(rows, hot_by or join_keys)
        joined_df = add_salt(rows, salt_count, spread_by).join(
            replicate_by_salt(lookup_df, salt_count), [*join_keys, "_salt"], how
        )
    return joined_df.selectExpr(*map(quoted, output_columns))


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` on all columns of `keys_df`. A small `keys_df` is broadcast to avoid shuffling `df`."""
    matched_df = df.join(
        F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df,
        keys_df.columns,
        "left_semi",
    )
    return matched_df.selectExpr(*map(quoted, df.columns))


def range_partitioned_join(
    rows: DataFrame,
    details_df: DataFrame,
    on: Sequence[str],
    row_count: int | None = None,
    sample: RowSample | None = None,
) -> DataFrame:
    """Inner join two DataFrames, returning one row per key, range-partitioned by the join keys.

    This takes one shuffle, whereas a join followed by a sort takes two. If a side has duplicate keys,
    its maximum row is kept.

    With a `sample` of the keys, each side is scanned once. Without one, or if it has reached MAX_RANGES, Spark scans
    both twice, and `row_count`, the approximate key count, sets the partition count. It defaults to `rows.count()`.
    """
    join_keys = list(map(quoted, on))
    left_df, right_df = (
        side_df.select(
            *join_keys,
            F.struct(
                *(quoted(column) for column in side_df.columns if column not in on)
            ).alias(name),
        )
        for name, side_df in (("_left", rows), ("_right", details_df))
    )
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    if sample and sample.ranges < MAX_RANGES:
        grouped = range_partition(union_df, on, sample, "_stretch").groupBy(
            *join_keys, "_stretch"
        )
    else:
        num_partitions = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            (row_count or rows.count()) // _ROWS_PER_RANGE,
        )
        grouped = union_df.repartitionByRange(num_partitions, *join_keys).groupBy(
            *join_keys
        )
    paired_df = grouped.agg(*aliased_columns(_left="max(_left)", _right="max(_right)"))
    return paired_df.where("_left IS NOT NULL AND _right IS NOT NULL").select(
        *join_keys, "_left.*", "_right.*"
    )


def salt_count_expr(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL expression for the number of salts per key: many for a hot key, otherwise 1."""
    if rows.isStreaming:
        # A stream cannot be sampled. To salt hot keys, join its micro-batches or their aggregates instead.
        return "1"
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    key_counts_df = (
        rows.sample(_SAMPLED_SHARE, seed=0).groupBy(F.expr(key_hash)).count()
    )
    hot_keys_df = (
        key_counts_df.where(f"count >= {_HOT_ROWS * _SAMPLED_SHARE}")
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_hashes = ", ".join(str(hash_value) for hash_value, _ in hot_keys_df.collect())
    salt_count = min(4 * get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    return f"IF({key_hash} IN ({hot_hashes}), {salt_count}, 1)" if hot_hashes else "1"


def add_salt(rows: DataFrame, salt_count: str, spread_by: str) -> DataFrame:
    """Add a `_salt` column by hashing `spread_by`. The salt is deterministic, so task retries are safe."""
    return rows.selectExpr(
        "*", f"CAST(pmod(xxhash64({spread_by}), {salt_count}) AS INT) AS _salt"
    )


def replicate_by_salt(lookup_df: DataFrame, salt_count: str) -> DataFrame:
    """Replicate each row once per salt of its key."""
    return lookup_df.selectExpr("*", f"explode(sequence(0, {salt_count} - 1)) AS _salt")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)

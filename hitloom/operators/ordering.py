"""Distributed window calculations over a whole table or very large groups.

Spark evaluates each window partition in a single task, so a plain window does not scale to "the previous
row of the log" or "the previous request of this crawler". `OrderedFrame` instead splits the sort order
into ranges of roughly equal size, using sampled rows as boundaries. Windows run per range, and each range
needs only one summary row per preceding range. A skewed group with a third of the rows simply spans a third
of the ranges. The sample affects only load balancing, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.folds import Aggregate, total
from hitloom.functions.sql import aliased_exprs, aliased_columns, quoted, text
from hitloom.scratch import checkpoint, materialize
from hitloom.session import get_shuffle_partitions

RANGES_CONF_KEY = "spark.hitloom.orderRanges"
MAX_RANGES = 32_768

_SMALL_RANGE, _LARGE_RANGE = 500, 20_000
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 8
# Each partition is based on about 100 sampled rows, which limits it to roughly 250,000 rows.
_RANGES_PER_PARTITION = 12
_RANGE_COLUMN = "_range"
_JSON_OPTIONS = """map(
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timeZone', 'UTC')"""


@dataclass(frozen=True)
class RowSample:
    """A sample large enough to split a table into the given number of `ranges` in any sort order."""

    rows: DataFrame
    ranges: int

    @classmethod
    def of(cls, df: DataFrame) -> RowSample:
        row_count = df.count()
        range_count = _choose_range_count(df.sparkSession, row_count)
        return cls(
            df.sample(
                min(1.0, range_count * _SAMPLES_PER_RANGE / max(row_count, 1)), seed=0
            ),
            range_count,
        )

    def stored(self) -> RowSample:
        """Materialize the sample so that multiple sort orders share one scan of the table."""
        return replace(self, rows=materialize(self.rows, "sample"))

    def including(self, new_df: DataFrame) -> RowSample:
        """Extend the sample to cover `new_df`. Only the new rows are scanned, and they add to the range count."""
        new_sample = RowSample.of(new_df.selectExpr(*map(quoted, self.rows.columns)))
        return RowSample(
            self.rows.union(new_sample.rows), self.ranges + new_sample.ranges
        )._thinned()

    def _thinned(self) -> RowSample:
        if self.ranges <= MAX_RANGES:
            return self
        return RowSample(self.rows.sample(MAX_RANGES / self.ranges, seed=1), MAX_RANGES)


@dataclass(frozen=True)
class OrderedFrame:
    """A DataFrame split into ranges of a fixed sort order. Create it with `OrderedFrame.of`; get the result with `rows`."""

    frame: DataFrame
    cuts: _RangeBounds
    group_by: Sequence[str]
    order_by: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        group_by: Sequence[str] = (),
        sample: RowSample | None = None,
    ) -> OrderedFrame:
        """Order `df` by the `group_by` columns, then by `order_by` ascending with nulls last.

        Together the columns should uniquely identify a row. Unless a `sample` of its rows is given, `df` is counted
        and sampled eagerly. It must be deterministic, returning the same rows on every scan.
        """
        sample = sample or RowSample.of(
            df.selectExpr(*map(quoted, [*group_by, *order_by]))
        )
        bounds = _RangeBounds.among(sample, group_by, order_by)
        return cls(bounds.assign_ranges(df), bounds, group_by, order_by)

    def previous(self, **columns: str) -> OrderedFrame:
        """Add lag columns within each group. Each keyword maps an output name to the `order_by` column to lag."""
        same_group = (
            " AND ".join(
                f"{quoted(name)} <=> {self._lag(name)}" for name in self.group_by
            )
            or "true"
        )
        return self.derive(
            **{
                alias: f"IF({same_group}, {self._lag(name)}, NULL)"
                for alias, name in columns.items()
            }
        )

    def derive(self, **expressions: str) -> OrderedFrame:
        """Add row-level columns. An existing column with the same name is replaced and keeps its position."""
        column_exprs = {name: quoted(name) for name in self.frame.columns} | expressions
        return replace(
            self, frame=self.frame.selectExpr(*aliased_exprs(**column_exprs))
        )

    def running(
        self,
        overall: Mapping[str, Aggregate] | None = None,
        per_group: Mapping[str, Aggregate] | None = None,
        stored: bool = False,
    ) -> OrderedFrame:
        """Add running aggregates from the start of the table or group through the current row.

        The sorted rows are used twice. Spark reuses their shuffle only if they contain just the columns
        the aggregates use. Otherwise, set `stored` to materialize them once, eagerly.
        """
        overall = overall or {}
        per_group = per_group or {}
        continues_group = self._in_group_of_cut(f"{_RANGE_COLUMN} - 1")
        within_range_exprs, combined_exprs = {}, {}
        for name, aggregate in {**overall, **per_group}.items():
            is_grouped = name in per_group
            prefix_expr = (
                f"IF({continues_group}, _before{name}, NULL)"
                if is_grouped
                else f"_before{name}"
            )
            within_range_exprs[name] = (
                f"{aggregate.of_rows()} OVER ({self._window(is_grouped)} ROWS UNBOUNDED PRECEDING)"
            )
            combined_exprs[name] = aggregate.of_pair(name, prefix_expr)
        df = self.frame.selectExpr("*", *aliased_exprs(**within_range_exprs))
        if stored:
            df = materialize(df, "ordered")
            prefix_df = checkpoint(self._before_each_range(df, overall, per_group))
        else:
            prefix_df = self._before_each_range(self.frame, overall, per_group)
        df = df.join(F.broadcast(prefix_df), _RANGE_COLUMN, "left")
        df = df.selectExpr(
            *map(quoted, self.frame.columns), *aliased_exprs(**combined_exprs)
        )
        return replace(self, frame=df)

    def rows(self) -> DataFrame:
        return self.frame.drop(_RANGE_COLUMN)

    def _before_each_range(
        self,
        df: DataFrame,
        overall: Mapping[str, Aggregate],
        per_group: Mapping[str, Aggregate],
    ) -> DataFrame:
        """Compute the running aggregates at the start of each range. Returns at most MAX_RANGES rows."""
        # Only the last group in a range can continue into the next range.
        in_last_group = self._in_group_of_cut(_RANGE_COLUMN)
        last_group_keys = ", ".join(
            self.cuts.value(name, _RANGE_COLUMN) for name in self.group_by
        )
        partial_exprs = {
            name: aggregate.of_rows() for name, aggregate in overall.items()
        }
        cumulative_exprs = {
            name: f"{aggregate.of_partials(name)} OVER (ORDER BY {_RANGE_COLUMN})"
            for name, aggregate in overall.items()
        }
        for name, aggregate in per_group.items():
            partial_exprs[name] = aggregate.of_partials(
                f"IF({in_last_group}, {aggregate.value}, NULL)"
            )
            cumulative_exprs[name] = (
                f"{aggregate.of_partials(name)} OVER (PARTITION BY {last_group_keys} ORDER BY {_RANGE_COLUMN})"
            )
        return (
            df.groupBy(_RANGE_COLUMN)
            .agg(*aliased_columns(**partial_exprs))
            .selectExpr(_RANGE_COLUMN, *aliased_exprs(**cumulative_exprs))
            .selectExpr(
                _RANGE_COLUMN,
                *(
                    f"lag({name}) OVER (ORDER BY {_RANGE_COLUMN}) AS _before{name}"
                    for name in cumulative_exprs
                ),
            )
            # A provably unique join key lets Catalyst prune this whole branch when none of its results are used.
            .dropDuplicates([_RANGE_COLUMN])
        )

    def _window(self, per_group: bool = False) -> str:
        group_columns = [quoted(name) for name in self.group_by]
        sort_exprs = [f"{quoted(name)} NULLS LAST" for name in self.order_by]
        partition_columns, sort_exprs = (
            ([_RANGE_COLUMN, *group_columns], sort_exprs)
            if per_group
            else ([_RANGE_COLUMN], group_columns + sort_exprs)
        )
        return f"PARTITION BY {', '.join(partition_columns)} ORDER BY {', '.join(sort_exprs)}"

    def _lag(self, column: str) -> str:
        # The first row of a range takes its lag value from the previous range's sampled boundary row.
        window = self._window()
        boundary_value = self.cuts.value(column, f"{_RANGE_COLUMN} - 1")
        return f"IF(row_number() OVER ({window}) = 1, {boundary_value}, lag({quoted(column)}) OVER ({window}))"

    def _in_group_of_cut(self, range_index: str) -> str:
        return " AND ".join(
            f"{quoted(name)} <=> {self.cuts.value(name, range_index)}"
            for name in self.group_by
        )


@dataclass(frozen=True)
class _RangeBounds:
    """The sort keys that form the inclusive upper bound of every range except the last.

    Attributes:
        parts: The SQL expressions that make up a sort key, with their types.
        keys: The boundary rows' sort keys in ascending order, each as a JSON object.
    """

    parts: Mapping[str, str]
    keys: Sequence[str] = ()

    @classmethod
    def among(
        cls, sample: RowSample, group_by: Sequence[str], order_by: Sequence[str]
    ) -> _RangeBounds:
        sample_df = sample.rows.selectExpr(*map(quoted, [*group_by, *order_by]))
        key_parts = {}
        for name, data_type in sample_df.dtypes:
            if name in order_by:
                key_parts[f"isnull({quoted(name)})"] = "boolean"
            key_parts[quoted(name)] = data_type
        bounds = cls(key_parts)

        sampled_keys = (
            sample_df.selectExpr(f"{bounds._key()} AS key")
            .orderBy("key")
            .limit(2 * sample.ranges * _SAMPLES_PER_RANGE)
            .selectExpr(
                f"to_json(CAST(key AS {bounds._key_type(portable=True)}), {_JSON_OPTIONS})"
            )
            .collect()
        )
        quantile_keys = (
            sampled_keys[len(sampled_keys) * i // sample.ranges][0]
            for i in range(1, sample.ranges)
            if sampled_keys
        )
        return replace(bounds, keys=list(dict.fromkeys(quantile_keys)))

    def assign_ranges(self, df: DataFrame) -> DataFrame:
        """Add each row's range index using a binary search, unrolled into one expression per level.

        Do not filter on that index: Catalyst would inline the levels, doubling the expression size with each one.
        """
        search_exprs = {"_key": f"CAST({self._key()} AS {self._key_type()})"}
        node = "0"
        for level in reversed(range(len(self.keys).bit_length())):
            pivots = self._array(self.keys[2**level - 1 :: 2 ** (level + 1)])
            search_exprs[f"_node{level}"] = (
                f"2 * {node} + IF(_key > get({pivots}, {node}), 1, 0)"
            )
            node = f"_node{level}"
        return df.selectExpr(
            "*", *aliased_exprs(**search_exprs), f"{node} AS {_RANGE_COLUMN}"
        ).drop(*search_exprs)

    def value(self, column: str, range_index: str) -> str:
        """Return a SQL expression for `column` in the upper bound of range `range_index`; null if there is none."""
        return f"get({self._array(self.keys)}.k{list(self.parts).index(quoted(column))}, {range_index})"

    def _key(self) -> str:
        return f"struct({', '.join(f'{part} AS k{i}' for i, part in enumerate(self.parts))})"

    def _key_type(self, portable: bool = False) -> str:
        # Serialize strings as binary so they round-trip through JSON even if they are not valid UTF-8.
        types = [
            "binary" if portable and data_type == "string" else data_type
            for data_type in self.parts.values()
        ]
        return f"struct<{', '.join(f'k{i}: {data_type}' for i, data_type in enumerate(types))}>"

    def _array(self, keys: Sequence[str]) -> str:
        json_literal = text(f"[{','.join(keys)}]")
        parsed_expr = f"from_json({json_literal}, 'array<{self._key_type(portable=True)}>', {_JSON_OPTIONS})"
        return f"CAST({parsed_expr} AS array<{self._key_type()}>)"


def _choose_range_count(spark: SparkSession, row_count: int) -> int:
    """Choose the number of ranges. Ranges are hash-partitioned, so each task needs several to balance the load."""
    balanced_count = _RANGES_PER_TASK * get_shuffle_partitions(spark)
    default_count = min(
        max(balanced_count, row_count // _LARGE_RANGE), 2 + row_count // _SMALL_RANGE
    )
    return min(int(spark.conf.get(RANGES_CONF_KEY, str(default_count))), MAX_RANGES)


def range_partition(
    df: DataFrame, keys: Sequence[str], sample: RowSample, partition_column: str
) -> DataFrame:
    """Range-partition `df` by `keys` using an existing sample, and add the partition ID as `partition_column`.

    `repartitionByRange` would recompute all of `df` just to draw its own sample.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(sample.ranges / _RANGES_PER_PARTITION),
    )
    bounds = _RangeBounds.among(sample, keys, ())
    boundary_indices = sorted(
        {
            len(bounds.keys) * partition_id // num_partitions
            for partition_id in range(1, num_partitions)
        }
    )
    bounds = replace(
        bounds, keys=[bounds.keys[i] for i in boundary_indices if bounds.keys]
    )
    return (
        bounds.assign_ranges(df)
        .withColumnRenamed(_RANGE_COLUMN, partition_column)
        .repartitionById(len(bounds.keys) + 1, partition_column)
    )


def add_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "row_index",
    block_size: int | None = None,
) -> DataFrame:
    """Add a global, contiguous, zero-based row index.

    Pass `block_size` if the first sort column is an ID allocated in blocks of that size.
    If the blocks have no gaps or duplicates, the index is then computed without shuffling the rows.
    """
    if block_size:
        key = quoted(order_by[0])
        with_block_df = df.selectExpr("*", f"{key} div {block_size:d} AS _block")
        if (offsets_df := _compute_block_offsets(with_block_df, key)) is not None:
            joined_df = with_block_df.join(F.broadcast(offsets_df), "_block")
            return joined_df.withColumn(name, F.expr(f"{key} - _first + _before")).drop(
                *offsets_df.columns
            )
    with_counts = OrderedFrame.of(df, order_by).running({"_count": total("1")})
    return with_counts.derive(**{name: "_count - 1"}).rows().drop("_count")


def _compute_block_offsets(df: DataFrame, key: str) -> DataFrame | None:
    """Return each `_block` with its minimum key (`_first`) and the number of preceding rows (`_before`).

    Returns None if a key is null or duplicated, a block has a gap, or there are more than MAX_RANGES blocks.
    """
    # Bitmaps give an exact distinct count and, unlike count(DISTINCT), do not shuffle one row per key.
    distinct_count_expr = (
        f"bitmap_count(bitmap_construct_agg(bitmap_bit_position({key})))"
    )
    buckets_df = df.groupBy(
        "_block", *aliased_columns(_bucket=f"bitmap_bucket_number({key})")
    ).agg(
        *aliased_columns(
            _first=f"min({key})",
            _last=f"max({key})",
            _rows="count(*)",
            _keys=distinct_count_expr,
        )
    )
    block_aggregates = aliased_columns(
        _first="min(_first)", _last="max(_last)", _rows="sum(_rows)", _keys="sum(_keys)"
    )
    blocks_df = checkpoint(buckets_df.groupBy("_block").agg(*block_aggregates))
    [[block_count, contiguous_count]] = blocks_df.selectExpr(
        "count(*)", "count_if(_keys = _rows AND _last - _first < _keys)"
    ).collect()
    if contiguous_count < block_count or block_count > MAX_RANGES:
        return None
    return blocks_df.selectExpr(
        "_block", "_first", "sum(_rows) OVER (ORDER BY _block) - _rows AS _before"
    )

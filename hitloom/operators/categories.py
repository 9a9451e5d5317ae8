"""Indexed lookup table of categorical column values, with no limit on cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.missing import missing_to_null
from hitloom.functions.sql import aliased_exprs, quoted, text
from hitloom.operators.cleaning import require_columns
from hitloom.operators.joins import lookup_join
from hitloom.sources.schemas import INT, LONG, TEXT, columns

CATEGORIES_SCHEMA = columns(place=INT, column_no=INT, category=TEXT, rows=LONG)

_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class CategoryIndex:
    """Maps each category of the encoded columns to `place`, its zero-based index in the one-hot vector.

    Attributes:
        counts: The number of categories per column, with columns in index order.
        table: A materialized table with CATEGORIES_SCHEMA. Categories are stored as strings, sorted ascending
            by their original type with nulls last. `rows` holds the frequency of each category.
        size_bytes: The measured size of `table`.
    """

    counts: Mapping[str, int]
    table: DataFrame
    size_bytes: int

    @property
    def width(self) -> int:
        return sum(self.counts.values())

    def places(self) -> list[range]:
        """Return the range of indicator indices for each column."""
        ranges = [range(0)]
        for count in self.counts.values():
            ranges.append(range(ranges[-1].stop, ranges[-1].stop + count))
        return ranges[1:]

    def labelled(self) -> DataFrame:
        """Return the table with a `label` column of the form `<column>_<value>`, using `nan` for missing values."""
        prefix = (
            f"array({', '.join(text(f'{name}_') for name in self.counts)})[column_no]"
        )
        return self.table.selectExpr(
            "*", f"concat({prefix}, coalesce(category, 'nan')) AS label"
        )

    def labels(self) -> list[str]:
        """Collect all labels to the driver in index order. Only needed for a schema with one column per label."""
        return [
            label
            for _, label in sorted(self.labelled().select("place", "label").collect())
        ]

    def locate(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their indices (`hot_places`) and labels (`hot_columns`), null for unseen values."""
        require_columns(df, self.counts)
        join_keys = [
            _null_safe_key(f"CAST({missing_to_null(df.schema[name])} AS STRING)")
            for name in self.counts
        ]
        return self._look_up(df, join_keys, _null_safe_key("category")).drop(
            *self.counts
        )

    def locate_indicators(self, df: DataFrame) -> DataFrame:
        """Like `locate`, for rows that have an `indicators` array instead of the categorical columns."""
        hot_positions = (
            f"array_position(slice(indicators, {indices.start + 1}, {len(indices)}), 1D)"
            for indices in self.places()
        )
        join_keys = [
            f"CAST(nullif({position}, 0) + {indices.start - 1} AS INT)"
            for position, indices in zip(hot_positions, self.places())
        ]
        return self._look_up(df, join_keys, "place")

    def indicators(self) -> str:
        """Return a SQL expression that expands `hot_places` into the full one-hot array."""
        one_hot_exprs = [
            f"IF(hot_places[{column_index}] IS NULL, array_repeat(0D, {len(indices)}), "
            f"array_insert(array_repeat(0D, {len(indices) - 1}), hot_places[{column_index}] - {indices.start} + 1, 1D))"
            for column_index, indices in enumerate(self.places())
        ]
        return f"concat({', '.join(['array_repeat(0D, 0)', *one_hot_exprs])})"

    def _look_up(
        self, df: DataFrame, join_keys: Sequence[str], lookup_key: str
    ) -> DataFrame:
        """Join the category table once per column, so the per-row cost is independent of cardinality."""
        input_columns = list(map(quoted, df.columns))
        column_indices = range(len(join_keys))
        hashable_columns = (
            quoted(name) for name, data_type in df.dtypes if "map<" not in data_type
        )
        spread_by = "seq" if "seq" in df.columns else ", ".join(hashable_columns)
        df = df.selectExpr(
            "*", *(f"{key} AS _key{i}" for i, key in enumerate(join_keys))
        )
        for i in column_indices:
            aliases = {
                f"_key{i}": lookup_key,
                f"_place{i}": "place",
                f"_label{i}": "label",
            }
            lookup_df = (
                self.labelled()
                .where(f"column_no = {i}")
                .selectExpr(*aliased_exprs(**aliases))
            )
            if self.size_bytes <= _BROADCAST_BYTES:
                df = df.join(F.broadcast(lookup_df), f"_key{i}", "left")
            else:
                df = lookup_join(df, lookup_df, [f"_key{i}"], spread_by=spread_by)
        hot_exprs = aliased_exprs(
            hot_places=f"CAST(array({', '.join(f'_place{i}' for i in column_indices)}) AS ARRAY<INT>)",
            hot_columns=f"CAST(array({', '.join(f'_label{i}' for i in column_indices)}) AS ARRAY<STRING>)",
        )
        return df.selectExpr(*hot_exprs, *input_columns)


def _null_safe_key(value_expr: str) -> str:
    """Return a join key expression under which nulls match each other."""
    return f"coalesce(concat('+', {value_expr}), '')"

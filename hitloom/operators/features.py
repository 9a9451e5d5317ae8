"""Min-max scaling and one-hot encoding into flat columns.

The Spark ML equivalents operate on vectors, scale a constant column to 0.5, order categories by frequency
and drop the last one. These produce plain double columns, scale constants to 0 and keep all categories, sorted by value.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from hitloom.folders import escape_glob, read_text_file, write_text_file
from hitloom.functions.missing import missing_to_null
from hitloom.functions.sql import aliased_exprs, aliased_columns, number, quoted
from hitloom.operators.categories import CATEGORIES_SCHEMA, CategoryIndex
from hitloom.operators.cleaning import require_columns
from hitloom.operators.ordering import add_row_index
from hitloom.scratch import materialize
from hitloom.sources.schemas import conform_to_schema, create_empty_df

# Category tables up to this size are indexed in a single task and inlined in the plan. Larger ones are materialized.
_MAX_LOCAL_BYTES = 256 << 10


@dataclass(frozen=True)
class FittedFeatures:
    """Scaling bounds and categories fitted on `row_count` rows, used to transform the same or new data.

    Attributes:
        bounds: The minimum and maximum of each column to scale; both None if it had no values.
        categories: The category index for the columns to encode.
    """

    bounds: Mapping[str, Sequence[float | None]]
    categories: CategoryIndex
    row_count: int

    @classmethod
    def fit(
        cls, df: DataFrame, scale: Sequence[str] = (), encode: Sequence[str] = ()
    ) -> FittedFeatures:
        """Fit bounds and categories in a single pass. All categories are kept, regardless of cardinality."""
        require_columns(df, [*scale, *encode])
        if non_numeric := [
            name
            for name in scale
            if not isinstance(df.schema[name].dataType, NumericType)
        ]:
            raise TypeError(
                f"only numeric columns can be scaled, not {', '.join(non_numeric)}"
            )
        stats_df = _compute_category_stats(df, scale, encode)
        stats_df = materialize(stats_df, "categories") if encode else stats_df
        [[bounds, counts, size_bytes, row_count]] = stats_df.selectExpr(
            f"array({', '.join(f'array(min(low{i}), max(high{i}))' for i in range(len(scale)))})",
            f"array({', '.join(f'count_if(column_no = {i})' for i in range(len(encode)))})",
            "64 * count(*) + coalesce(sum(octet_length(category)), 0)",
            "coalesce(sum(IF(column_no = 0, rows, 0)), 0)",
        ).collect()
        categories_df = (
            _numbered(stats_df, len(encode), size_bytes)
            if encode
            else create_empty_df(df.sparkSession, CATEGORIES_SCHEMA)
        )
        return cls(
            dict(zip(scale, bounds)),
            CategoryIndex(dict(zip(encode, counts)), categories_df, size_bytes),
            row_count,
        )

    def scale(self, df: DataFrame) -> DataFrame:
        """Scale the fitted range to [0, 1] without clipping. Scaled columns come first; missing values yield null."""
        require_columns(df, self.bounds)
        scaled_exprs = {
            name: _minmax_scale_expr(missing_to_null(df.schema[name]), *bounds)
            for name, bounds in self.bounds.items()
        }
        return df.selectExpr(
            *aliased_exprs(**scaled_exprs),
            *(quoted(name) for name in df.columns if name not in scaled_exprs),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with 0.0/1.0 indicator columns, placed first. Unseen values encode as all zeros.

        Column names come from `labels`. If two names collide, as `x_a` and `x_A` do in Spark,
        the later one gets a numeric suffix.
        """
        indicator_exprs = [
            f"IF(hot_places[{column_index}] = {index}, 1D, 0D)"
            for column_index, indices in enumerate(self.categories.places())
            for index in indices
        ]
        passthrough_columns = [
            name for name in df.columns if name not in self.categories.counts
        ]
        encoded_df = self.categories.locate(df).selectExpr(
            *indicator_exprs, *map(quoted, passthrough_columns)
        )
        return encoded_df.toDF(
            *_deduplicate_names(self.labels(), passthrough_columns),
            *passthrough_columns,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale and encode `df`. Indicator columns come first, then scaled columns, then the rest."""
        return self.encode(self.scale(df))

    def labels(self) -> list[str]:
        """Return the `<column>_<value>` label of each indicator in order, using `nan` for missing values."""
        return self.categories.labels()

    def pack(self, df: DataFrame) -> DataFrame:
        """Encode into a fixed, data-independent schema without building the wide one.

        The fitted columns are replaced by an `indicators` array. For each fitted column, `hot_places` and
        `hot_columns` hold the zero-based index and the label of the active indicator, if any. When only those
        two are selected, the per-row cost is independent of the number of categories.
        """
        return self.categories.locate(df).selectExpr(
            f"{self.categories.indicators()} AS indicators", "*"
        )

    def pack_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Like `pack`, for a DataFrame whose leading columns are the indicators."""
        indicator_columns = [f"_indicator{i}" for i in range(self.categories.width)]
        passthrough_columns = encoded_df.columns[len(indicator_columns) :]
        indicators_expr = f"CAST(array({', '.join(indicator_columns)}) AS ARRAY<DOUBLE>) AS indicators"
        packed_df = encoded_df.toDF(
            *indicator_columns, *passthrough_columns
        ).selectExpr(indicators_expr, *map(quoted, passthrough_columns))
        return self.categories.locate_indicators(packed_df)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bounds and the category table to a new directory."""
        self.categories.table.write.parquet(f"{path}/categories")
        category_metadata = {
            "counts": self.categories.counts,
            "size_bytes": self.categories.size_bytes,
        }
        metadata = {
            "bounds": self.bounds,
            "categories": category_metadata,
            "row_count": self.row_count,
        }
        write_text_file(spark, f"{path}/fit.json", json.dumps(metadata, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedFeatures:
        metadata = json.loads(read_text_file(spark, f"{path}/fit.json"))
        categories_df = spark.read.schema(CATEGORIES_SCHEMA).parquet(
            f"{escape_glob(path)}/categories"
        )
        categories = CategoryIndex(table=categories_df, **metadata["categories"])
        return cls(metadata["bounds"], categories, metadata["row_count"])


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each of `columns` to [0, 1] using its minimum and maximum. Scans `df` twice."""
    return FittedFeatures.fit(df, scale=columns).scale(df)


def one_hot_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `columns` with one 0.0/1.0 column per distinct value. Scans `df` twice."""
    return FittedFeatures.fit(df, encode=columns).encode(df)


def _compute_category_stats(
    df: DataFrame, scale: Sequence[str], encode: Sequence[str]
) -> DataFrame:
    """Compute the row count and the min and max of the `scale` columns per value of each `encode` column."""
    agg_exprs = {"rows": "count(*)"}
    for i, name in enumerate(scale):
        value_expr = f"CAST({missing_to_null(df.schema[name])} AS DOUBLE)"
        agg_exprs |= {f"low{i}": f"min({value_expr})", f"high{i}": f"max({value_expr})"}
    if not encode:
        return df.selectExpr(
            "0 AS column_no", "string(NULL) AS category", *aliased_exprs(**agg_exprs)
        )
    stack_rows = [
        f"{i}, {', '.join(missing_to_null(df.schema[name]) if name == current_column else 'NULL' for name in encode)}"
        for i, current_column in enumerate(encode)
    ]
    slot_columns = _slot_column_names(len(encode))
    stacked_df = df.selectExpr(
        "*",
        f"stack({len(encode)}, {', '.join(stack_rows)}) AS (_column_no, {', '.join(slot_columns)})",
    )
    category_expr = (
        f"coalesce({', '.join(f'CAST({slot} AS STRING)' for slot in slot_columns)})"
    )
    return stacked_df.groupBy(
        *aliased_columns(column_no="_column_no"), *slot_columns
    ).agg(*aliased_columns(category=category_expr, **agg_exprs))


def _slot_column_names(column_count: int) -> list[str]:
    """Return a separate value column name per encoded column, so each keeps its type and sort order."""
    return [f"_value{i}" for i in range(column_count)]


def _numbered(stats_df: DataFrame, column_count: int, size_bytes: int) -> DataFrame:
    sort_columns = ["column_no", *_slot_column_names(column_count)]
    if size_bytes > _MAX_LOCAL_BYTES:
        return materialize(
            conform_to_schema(
                add_row_index(stats_df, sort_columns, "place"), CATEGORIES_SCHEMA
            ),
            "categories",
        )
    index_expr = f"row_number() OVER (ORDER BY {', '.join(f'{name} NULLS LAST' for name in sort_columns)}) - 1 AS place"
    indexed_df = conform_to_schema(
        stats_df.coalesce(1).selectExpr("*", index_expr), CATEGORIES_SCHEMA
    )
    return stats_df.sparkSession.createDataFrame(indexed_df.toArrow())


def _minmax_scale_expr(value_expr: str, low: float | None, high: float | None) -> str:
    if low is None:
        return number(None)
    value_expr = f"CAST({value_expr} AS DOUBLE)"
    if math.isinf(high - low):
        # Halve the operands to avoid overflow when the range exceeds the largest double.
        value_expr = f"{value_expr} / 2"
        low = low / 2
        high = high / 2
    return f"({value_expr} - {number(low)}) / {number(high - low or 1)}"


def _deduplicate_names(
    names: Sequence[str], existing_names: Sequence[str]
) -> list[str]:
    used = {name.lower() for name in existing_names}
    reserved = {name.lower() for name in names}
    unique_names = []
    for name in names:
        if name.lower() in used:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used | reserved
            )
        used.add(name.lower())
        unique_names.append(name)
    return unique_names

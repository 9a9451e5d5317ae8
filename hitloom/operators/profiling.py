"""Column-level profiling for any DataFrame. Null and NaN both count as missing."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hitloom.functions.folds import total
from hitloom.functions.missing import missing_to_null
from hitloom.functions.sql import (
    aliased_exprs,
    aliased_columns,
    number,
    quoted,
    text,
    string_array_literal,
)
from hitloom.operators.categories import CategoryIndex
from hitloom.operators.ordering import OrderedFrame
from hitloom.scratch import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A single task merges the sketches from all partitions, so the partition count must be capped.
MAX_PARTIAL_SKETCHES = 8_192


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the table's `row_count` and `column_count`."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position, type and non-missing count, along with the table's shape."""
    row_exprs = (
        {
            "column_name": text(name),
            "column_no": str(col_index + 1),
            "data_type": text(data_type),
            "non_null": f"count(c{col_index})",
            "row_count": "count(*)",
            "column_count": str(len(df.columns)),
        }
        for col_index, (name, data_type) in enumerate(df.dtypes)
    )
    return _aggregate_into_rows(_rename_by_position(df), row_exprs)


def missing_value_report(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values per column. The percentage is null for an empty table."""
    # rint rounds half to even, so 1 of 32 is 3.12.
    missing_pct_expr = (
        "rint(try_divide(100D * (row_count - non_null), row_count) * 100) / 100"
    )
    return table_info(df).selectExpr(
        "column_name",
        *aliased_exprs(
            missing_count="row_count - non_null", missing_pct=missing_pct_expr
        ),
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles per numeric column.

    Spark's `percentile` collects all distinct values in one task. This function counts and ranks them
    in parallel, then derives each quartile from the cumulative counts.
    """
    numeric_df, col_indices = _select_numeric_columns(df)
    value_counts = checkpoint(
        numeric_df.selectExpr(
            f"posexplode(array({', '.join(f'c{col_index}' for col_index in col_indices)})) AS (place, value)"
        )
        .where("value IS NOT NULL")
        .groupBy("place", "value")
        .agg(*aliased_columns(copies="count(*)"))
    )
    moments = value_counts.groupBy("place").agg(
        *aliased_columns(n="sum(copies)", mean="sum(value * copies) / sum(copies)")
    )
    cumulative_counts = OrderedFrame.of(
        value_counts, ["value"], group_by=["place"]
    ).running(per_group={"reached": total("copies")})
    statistics = (
        cumulative_counts.rows()
        .join(F.broadcast(moments), "place")
        .groupBy("place", "n", "mean")
        .agg(
            *aliased_columns(
                std="sqrt(try_divide(sum(copies * (value - mean) * (value - mean)), n - 1))",
                min_value="min(value)",
                **{
                    name: _interpolated_quantile_expr(quantile)
                    for name, quantile in QUARTILES.items()
                },
                max_value="max(value)",
            )
        )
    )
    names_expr = string_array_literal(
        df.columns[col_index] for col_index in col_indices
    )
    return (
        df.sparkSession.sql(f"SELECT posexplode({names_expr}) AS (place, column_name)")
        .join(F.broadcast(statistics), "place", "left")
        .selectExpr(
            "column_name",
            "coalesce(n, 0) AS n",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def describe_approx(
    df: DataFrame, pcts: Sequence[int] = (25, 50, 75, 95, 99), accuracy: int = 5_000
) -> DataFrame:
    """Estimate percentiles of each numeric column in one pass, with a relative rank error of at most 1/`accuracy`."""
    numeric_df, col_indices = _select_numeric_columns(df)
    quantiles = ", ".join(number(pct / 100) for pct in pcts)
    row_exprs = (
        {
            "column_name": text(df.columns[col_index]),
            "pct": str(pct),
            "n": f"count(c{col_index})",
            "estimate": f"percentile_approx(c{col_index}, array({quantiles}), {accuracy:d})[{pct_index}]",
        }
        for col_index in col_indices
        for pct_index, pct in enumerate(pcts)
    )
    return _aggregate_into_rows(numeric_df.coalesce(MAX_PARTIAL_SKETCHES), row_exprs)


def correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns, using rows where both are present.

    The result is null if either column is constant on those rows.
    """
    numeric_df, col_indices = _select_numeric_columns(df)
    row_exprs = []
    for a, b in combinations(sorted(col_indices, key=df.columns.__getitem__), 2):
        x = f"IF(c{b} IS NULL, NULL, c{a})"
        y = f"IF(c{a} IS NULL, NULL, c{b})"
        # The built-in corr fails on a constant column in ANSI mode.
        pearson_expr = (
            f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        )
        row_exprs.append(
            {
                "column_a": text(df.columns[a]),
                "column_b": text(df.columns[b]),
                "n": f"count({x})",
                "correlation": f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {pearson_expr}, NULL)",
            }
        )
    if not row_exprs:
        raise ValueError("correlations need two numeric columns")
    return _aggregate_into_rows(numeric_df, row_exprs)


def profile(df: DataFrame) -> DataFrame:
    """Join `table_info` with the statistics from `describe`, which are null for non-numeric columns."""
    info_df = table_info(df).selectExpr("* EXCEPT (non_null)", "non_null")
    return info_df.join(F.broadcast(describe(df).drop("n")), "column_name", "left")


def profile_encoded(
    df: DataFrame, categories: CategoryIndex, row_count: int
) -> DataFrame:
    """Return the `profile` of `df` as if one-hot encoded with the `categories` fitted on its `row_count` rows.

    An indicator column's statistics can all be derived from its count of ones, so the wide table is never built.
    """
    passthrough_profile = profile(df.drop(*categories.counts))
    column_count = len(df.columns) - len(categories.counts) + categories.width
    zero_count = f"({row_count} - rows)"
    last_index = f"{row_count - 1}D"
    stat_exprs = aliased_exprs(
        column_name="label",
        column_no="place + 1",
        data_type="'double'",
        row_count=f"{row_count}L",
        non_null=f"{row_count}L",
        mean=f"try_divide(rows, {row_count})",
        std=f"sqrt(try_divide(double(rows) * {zero_count}, {row_count} * {last_index}))",
        **{
            name: f"least(greatest({number(quantile)} * {last_index} - {zero_count} + 1, 0), 1)"
            for name, quantile in {"min_value": 0, **QUARTILES, "max_value": 1}.items()
        },
    )
    shifted_profile = passthrough_profile.withColumn(
        "column_no", F.col("column_no") + categories.width
    )
    combined_profile = shifted_profile.unionByName(
        categories.labelled().selectExpr(*stat_exprs), allowMissingColumns=True
    )
    return combined_profile.withColumn("column_count", F.lit(column_count))


def category_drift(
    stored: DataFrame, new: DataFrame, columns: Sequence[str], copies: str = "1"
) -> DataFrame:
    """Compare the value frequencies of `columns` between two tables, weighting each row by `copies`.

    `distance` is a column's total variation distance: 0 for identical distributions, 1 for disjoint ones.
    Shares and distance are null if a table is empty.
    """
    stack_args = ", ".join(
        f"{text(name)}, CAST({quoted(name)} AS STRING)" for name in columns
    )
    unpivot_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, category)"
    counts = checkpoint(
        stored.selectExpr(unpivot_expr, f"{copies} AS stored_count", "0 AS new_count")
        .union(new.selectExpr(unpivot_expr, "0", copies))
        .groupBy("column_name", "category")
        .agg(
            *aliased_columns(
                stored_count="sum(stored_count)", new_count="sum(new_count)"
            )
        )
    )
    totals = counts.groupBy("column_name").agg(
        *aliased_columns(stored_rows="sum(stored_count)", new_rows="sum(new_count)")
    )
    shares = counts.join(F.broadcast(totals), "column_name").selectExpr(
        *counts.columns,
        *aliased_exprs(
            stored_share="try_divide(stored_count, stored_rows)",
            new_share="try_divide(new_count, new_rows)",
        ),
    )
    distance_expr = "sum(abs(stored_share - new_share)) / 2"
    distances = shares.groupBy("column_name").agg(
        *aliased_columns(distance=f"IF({distance_expr} > 1, 1, {distance_expr})")
    )
    return shares.join(F.broadcast(distances), "column_name")


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to c0, c1, ... to keep data-derived names out of SQL, and replace NaN with null."""
    renamed_df = df.toDF(*(f"c{col_index}" for col_index in range(len(df.columns))))
    return renamed_df.selectExpr(
        *(f"{missing_to_null(field)} AS {field.name}" for field in renamed_df.schema)
    )


def _select_numeric_columns(df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the numeric columns, cast to double and named by position, and their original indices."""
    col_indices = [
        col_index
        for col_index, field in enumerate(df.schema)
        if isinstance(field.dataType, NumericType)
    ]
    if not col_indices:
        raise ValueError("the table has no numeric column")
    return (
        _rename_by_position(df).selectExpr(
            *(
                f"CAST(c{col_index} AS DOUBLE) AS c{col_index}"
                for col_index in col_indices
            )
        ),
        col_indices,
    )


def _aggregate_into_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Evaluate aggregate expressions in a single pass over `df`, returning one row per mapping in `row_exprs`."""
    structs = ", ".join(
        f"struct({', '.join(aliased_exprs(**exprs))})" for exprs in row_exprs
    )
    return df.selectExpr(f"array({structs}) AS results").selectExpr("inline(results)")


def _interpolated_quantile_expr(quantile: float) -> str:
    rank = f"({number(quantile)} * (n - 1))"
    lower, upper = (
        f"min(IF(reached > {round_fn}({rank}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({rank} - floor({rank})))"

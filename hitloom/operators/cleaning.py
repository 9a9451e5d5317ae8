"""Helpers for dropping incomplete rows and unwanted columns from a DataFrame."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from hitloom.functions.missing import is_floating, missing_to_null
from hitloom.functions.sql import quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise KeyError if any of `columns` is missing from `df`. Names are case-sensitive."""
    if missing_columns := [name for name in columns if name not in df.columns]:
        raise KeyError(
            f"no such column: {', '.join(missing_columns)}; the table has {', '.join(df.columns)}"
        )


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, this raises KeyError for an unknown column."""
    require_columns(df, columns)
    return df.drop(*columns)


def drop_incomplete_rows(df: DataFrame, finite: bool = False) -> DataFrame:
    """Drop rows with a null or NaN in any column. If `finite` is set, also drop rows with infinite values.

    Use `ordering.add_row_index` to index the remaining rows.
    """
    if not isinstance(df, DataFrame):
        raise TypeError(f"expected a Spark DataFrame, got {type(df).__name__}")
    conditions = [f"{missing_to_null(field)} IS NOT NULL" for field in df.schema]
    if finite:
        conditions += [
            f"abs({quoted(field.name)}) < double('inf')"
            for field in df.schema
            if is_floating(field)
        ]
    return df.where(" AND ".join(conditions))

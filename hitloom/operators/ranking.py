"""Top-k rankings. Each task applies the limit locally, which keeps the shuffle small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.sql import quoted


def top_n(
    df: DataFrame,
    order_by: Sequence[str],
    count: int,
    name: str = "place",
    start: int = 1,
) -> DataFrame:
    """Return the top `count` rows, numbered from `start`. Prefix a column with `-` to sort it descending."""
    sort_cols = [
        (
            F.desc_nulls_last(quoted(column[1:]))
            if column.startswith("-")
            else F.asc_nulls_last(quoted(column))
        )
        for column in order_by
    ]
    rank_expr = (
        f"row_number() OVER (ORDER BY {_order_by_clause(order_by)}) + {start - 1}"
    )
    return (
        df.orderBy(*sort_cols)
        .limit(count)
        .selectExpr(f"{rank_expr} AS {quoted(name)}", "*")
    )


def top_n_per_group(
    df: DataFrame, group: str, order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the top `count` rows of each group, with their 1-based rank in `place`.

    Spark applies a limit of up to `spark.sql.optimizer.windowGroupLimitThreshold` rows before the
    shuffle, so no task receives all rows of a large group.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {quoted(group)} ORDER BY {_order_by_clause(order_by)})"
    return df.selectExpr("*", f"{rank_expr} AS place").where(f"place <= {count:d}")


def _order_by_clause(order_by: Sequence[str]) -> str:
    return ", ".join(
        f"{quoted(column.removeprefix('-'))} {'DESC' if column.startswith('-') else 'ASC'} NULLS LAST"
        for column in order_by
    )

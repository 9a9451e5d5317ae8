"""Helpers for safely embedding identifiers and literals in SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape $ because Spark applies variable substitution to ${...} in SQL, and such strings are common in attack traffic.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as an identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Return an escaped SQL string literal."""
    return "CAST(NULL AS STRING)" if value is None else f"'{value.translate(_ESCAPES)}'"


def string_array_literal(values: Iterable[str | None]) -> str:
    """Return a SQL array of string literals, which may be empty."""
    return f"CAST(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"


def number(value: float | None) -> str:
    """Return a full-precision SQL double literal."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def aliased_exprs(**expressions: str) -> list[str]:
    """Alias each expression to its keyword, returning SQL strings for `selectExpr`."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def aliased_columns(**expressions: str) -> list[Column]:
    """Alias each expression to its keyword, returning columns for `groupBy` and `agg`."""
    return [F.expr(expression) for expression in aliased_exprs(**expressions)]

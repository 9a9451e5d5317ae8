"""Mergeable aggregates, whose partial results are combined by applying the same aggregate again.

This lets a job split the aggregation of a very large group across multiple tasks.
"""

from typing import NamedTuple

_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class Aggregate(NamedTuple):
    """An aggregate `function` applied to the SQL expression `value`."""

    function: str
    value: str

    def of_rows(self) -> str:
        """Return the expression that aggregates input rows."""
        return f"{self.function}({self.value})"

    def of_partials(self, column: str) -> str:
        """Return the expression that merges a column of partial aggregates."""
        if self.function == "try_sum":
            return f"IF(count({column}) = count(*), try_sum({column}), NULL)"
        return f"{self.function}({column})"

    def of_pair(self, left: str, right: str) -> str:
        """Return the expression that merges two partial aggregates, either of which may be null."""
        return _MERGE_TEMPLATES[self.function].format(left, right)


def total(expr: str) -> Aggregate:
    return Aggregate("sum", expr)


def sum_or_null(expr: str) -> Aggregate:
    """Build a sum that is null on overflow. Input values must be non-null and non-negative."""
    return Aggregate("try_sum", expr)


def count_where(condition: str) -> Aggregate:
    return Aggregate("sum", f"IF({condition}, 1, 0)")


def min_of(expr: str) -> Aggregate:
    return Aggregate("min", expr)


def max_of(expr: str) -> Aggregate:
    return Aggregate("max", expr)

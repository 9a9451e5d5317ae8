"""Sessionize requests by aggregation instead of sorting each client's requests.

Requests are bucketed into time slices as wide as the session timeout. A session cannot time out within
a slice, so each (client, slice) belongs to exactly one session and is pre-aggregated into a partial
session before any shuffle. With a 20-minute timeout, even the busiest client has at most 72 partial
sessions per day, which a window function merges into full sessions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hitloom.functions.folds import Aggregate, max_of, min_of, total
from hitloom.functions.log_time import seconds_between
from hitloom.functions.sql import aliased_columns
from hitloom.operators.joins import lookup_join
from hitloom.operators.parsing import filter_valid_timestamps
from hitloom.scratch import checkpoint

SESSION_TIMEOUT_MINUTES = 20
DURATION = seconds_between("session_start", "session_end")

# Aggregates computed for every partial and merged session.
SESSION_AGGREGATES = {
    "session_start": min_of("datetime"),
    "session_end": max_of("datetime"),
    "num_requests": total("1"),
}


def summarize_sessions(
    requests: DataFrame,
    idle_minutes: float = SESSION_TIMEOUT_MINUTES,
    measures: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Return one row per session with `client`, `session_start`, `session_end`, `num_requests` and `measures`.

    A gap of exactly `idle_minutes` does not end a session. Requests with invalid timestamps are dropped.
    """
    return merge_partial_sessions(
        build_partial_sessions(requests, idle_minutes, measures), idle_minutes, measures
    )


def slice_width_micros(idle_minutes: float) -> int:
    """Return the width of a time slice in microseconds."""
    return max(int(idle_minutes * 60_000_000), 1)


def time_slice_expr(timestamp_col: str, idle_minutes: float) -> str:
    """Build a SQL expression for the start of the slice containing `timestamp_col`, in epoch microseconds."""
    return f"unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {slice_width_micros(idle_minutes)})"


def build_partial_sessions(
    requests: DataFrame,
    idle_minutes: float,
    measures: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Aggregate requests into one row per client and time slice, with the same columns as a session."""
    aggregates = {**SESSION_AGGREGATES, **(measures or {})}
    grouped = filter_valid_timestamps(requests).groupBy(
        "client", *aliased_columns(_slice=time_slice_expr("datetime", idle_minutes))
    )
    return grouped.agg(
        *aliased_columns(**{name: agg.of_rows() for name, agg in aggregates.items()})
    ).drop("_slice")


def link_partial_sessions(
    partial_sessions: DataFrame,
    idle_minutes: float | str,
    by: Sequence[str] = ("client",),
) -> DataFrame:
    """Add `merged_start`, the start of the full session that each partial session belongs to.

    Partial sessions may overlap or already be complete. `idle_minutes` may name one of the `by` columns.
    """
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY session_start"
    max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_same_session = f"unix_micros(session_start) - unix_micros({max_previous_end}) <= {idle_minutes} * 60000000L"
    return (
        partial_sessions.selectExpr(
            "*", f"IF({is_same_session}, NULL, session_start) AS _opens"
        )
        .selectExpr("*", f"max(_opens) OVER ({window_spec}) AS merged_start")
        .drop("_opens")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame,
    idle_minutes: float | str,
    measures: Mapping[str, Aggregate] | None = None,
    by: Sequence[str] = ("client",),
) -> DataFrame:
    """Merge partial sessions that are at most `idle_minutes` apart into full sessions."""
    aggregates = {**SESSION_AGGREGATES, **(measures or {})}
    grouped = link_partial_sessions(partial_sessions, idle_minutes, by).groupBy(
        *by, "merged_start"
    )
    return grouped.agg(
        *aliased_columns(
            **{name: agg.of_partials(name) for name, agg in aggregates.items()}
        )
    ).drop("merged_start")


def sessions_by_slice(requests: DataFrame, idle_minutes: float) -> DataFrame:
    """Return `session_start`, `session_end` and `session_requests` for each `client` and `_slice` with a request."""
    session_window = "OVER (PARTITION BY client, merged_start)"
    return link_partial_sessions(
        build_partial_sessions(requests, idle_minutes), idle_minutes
    ).selectExpr(
        "client",
        f"{time_slice_expr('session_start', idle_minutes)} AS _slice",
        "merged_start AS session_start",
        f"max(session_end) {session_window} AS session_end",
        f"sum(num_requests) {session_window} AS session_requests",
    )


def join_session_slices(df: DataFrame, session_slices: DataFrame) -> DataFrame:
    """Join `df` to a materialized `sessions_by_slice`. Hot keys are detected per client, across all its slices."""
    return lookup_join(
        df, session_slices, ["client", "_slice"], "inner", hot_by=["client"]
    ).drop("_slice")


def attach_sessions(
    df: DataFrame,
    requests: DataFrame,
    idle_minutes: float = SESSION_TIMEOUT_MINUTES,
    where: str = "true",
) -> DataFrame:
    """Add `session_start` and `session_requests` to `df`, a subset of `requests` with parsed timestamps.

    Only rows whose session matches `where`, a predicate on `client` and those two columns, are kept.
    """
    sliced_df = df.selectExpr(
        "*", f"{time_slice_expr('datetime', idle_minutes)} AS _slice"
    )
    return join_session_slices(
        sliced_df,
        checkpoint(
            sessions_by_slice(requests, idle_minutes).drop("session_end").where(where)
        ),
    )

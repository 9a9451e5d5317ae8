"""Session reports: summaries, rankings, behavioural features, concurrency and sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.folds import Aggregate, max_of, min_of, count_where, total
from hitloom.functions.http import IS_HTTP_ERROR, HAS_NO_REFERER, TOTAL_BYTES
from hitloom.functions.log_time import SECONDS_PER_HOUR, floor_time
from hitloom.functions.sql import aliased_exprs, aliased_columns, number
from hitloom.geo.enrich import add_country_to_aggregates
from hitloom.operators.features import minmax_scale
from hitloom.operators.gaps import SESSION_GAP, add_session_gap, mark_session_boundaries
from hitloom.operators.parsing import filter_valid_timestamps
from hitloom.operators.ranking import top_n, top_n_per_group
from hitloom.operators.sessions import (
    DURATION,
    SESSION_TIMEOUT_MINUTES,
    attach_sessions,
    merge_partial_sessions,
    summarize_sessions,
)
from hitloom.scratch import checkpoint

TOP_SESSIONS_LIMIT = 50
SESSION_RANK_ORDER = ("-num_requests", "client", "session_start")
DEFAULT_IDLE_LIMITS = (5, 10, 20, 30, 60, 720)


def requests_per_session(sessionized: DataFrame) -> DataFrame:
    """Count the requests for each `session_global_id` as `num_requests`."""
    return sessionized.groupBy("session_global_id").agg(
        *aliased_columns(num_requests="count(*)")
    )


def top_sessions(
    request_counts: DataFrame, limit: int = TOP_SESSIONS_LIMIT
) -> DataFrame:
    """Return the top rows of `requests_per_session` with their rank as `place`; ties go to the smaller id."""
    return top_n(request_counts, ["-num_requests", "session_global_id"], limit)


def session_summary(
    requests: DataFrame,
    countries: DataFrame,
    idle_minutes: float = SESSION_TIMEOUT_MINUTES,
) -> DataFrame:
    """Summarize each session's duration, request count, bytes, entry and exit requests, and country."""
    measures = {
        "total_bytes": TOTAL_BYTES,
        "entry": min_of("struct(datetime, seq, request, referer)"),
        "exit": max_of("struct(datetime, seq, request)"),
    }
    sessions = summarize_sessions(requests, idle_minutes, measures).selectExpr(
        "client",
        "session_start",
        "session_end",
        f"{DURATION} AS duration_s",
        "num_requests",
        "total_bytes",
        *aliased_exprs(
            entry_request="entry.request",
            entry_referer="entry.referer",
            exit_request="exit.request",
        ),
    )
    return add_country_to_aggregates(sessions, countries)


def top_sessions_per_country(
    requests: DataFrame,
    countries: DataFrame,
    limit: int = TOP_SESSIONS_LIMIT,
    idle_minutes: float = SESSION_TIMEOUT_MINUTES,
) -> DataFrame:
    """Return each country's top sessions by request count, with their share of that country's requests."""
    sessions = checkpoint(
        add_country_to_aggregates(summarize_sessions(requests, idle_minutes), countries)
    )
    country_totals = sessions.groupBy("country_code").agg(
        *aliased_columns(country_requests="sum(num_requests)")
    )
    ranked = top_n_per_group(sessions, "country_code", SESSION_RANK_ORDER, limit).join(
        country_totals, "country_code"
    )
    share_expr = "num_requests / country_requests AS country_share"
    return ranked.selectExpr(
        "country_code", "place", "client", "session_start", "num_requests", share_expr
    )


def busiest_session_activity(
    requests: DataFrame, idle_minutes: float = SESSION_TIMEOUT_MINUTES
) -> DataFrame:
    """Return the busiest session's requests, each with a 1-based `step_no` and the gap since the previous one."""
    busiest = top_n(summarize_sessions(requests, idle_minutes), SESSION_RANK_ORDER, 1)
    session_bounds = busiest.selectExpr(
        "client", "unix_micros(session_start)", "unix_micros(session_end)"
    ).collect()
    client, start, end = session_bounds[0] if session_bounds else (None, 0, 0)
    session_requests = filter_valid_timestamps(
        requests.where(F.col("client") == client)
    ).where(f"unix_micros(datetime) BETWEEN {start} AND {end}")
    numbered = mark_session_boundaries(
        checkpoint(session_requests), idle_minutes
    ).running({"step_no": total("1")})
    return numbered.rows().selectExpr("step_no", *requests.columns, SESSION_GAP)


def compute_session_ratios(
    requests: DataFrame,
    conditions: Mapping[str, str],
    idle_minutes: float = SESSION_TIMEOUT_MINUTES,
    measures: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Return sessions with their `duration_s` and the fraction of requests matching each named condition."""
    condition_counts = {
        name: count_where(condition) for name, condition in conditions.items()
    }
    sessions = summarize_sessions(
        requests, idle_minutes, {**condition_counts, **(measures or {})}
    )
    metric_exprs = aliased_exprs(
        duration_s=DURATION, **{name: f"{name} / num_requests" for name in conditions}
    )
    return sessions.selectExpr(
        *(name for name in sessions.columns if name not in conditions), *metric_exprs
    )


def session_features(
    requests: DataFrame, idle_minutes: float = SESSION_TIMEOUT_MINUTES
) -> DataFrame:
    """Build per-session model features: size and timing metrics scaled to [0, 1], plus three request ratios."""
    conditions = {
        "get_share": "method = 'GET'",
        "failed_share": IS_HTTP_ERROR,
        "no_referer_share": HAS_NO_REFERER,
    }
    gap = f"CAST({SESSION_GAP} AS BIGINT)"
    measures = {
        "gap_sum": total(gap),
        "gap_squares": total(f"{gap} * {gap}"),
        "max_gap": max_of(gap),
        "size_sum": total("CAST(size_in_bytes AS DOUBLE)"),
        "sizes": count_where("size_in_bytes IS NOT NULL"),
    }
    sessions = compute_session_ratios(
        add_session_gap(requests, idle_minutes), conditions, idle_minutes, measures
    )

    gap_count = "greatest(num_requests - 1, 1)"
    # Use exact integer arithmetic so that equal gaps give a standard deviation of exactly 0.
    variance_numerator = f"CAST(gap_squares AS DECIMAL(38)) * {gap_count} - CAST(gap_sum AS DECIMAL(38)) * gap_sum"
    features_to_scale = {
        "num_requests": "num_requests",
        "mean_gap": f"gap_sum / {gap_count}",
        "max_gap": "max_gap",
        "gap_std": f"sqrt({variance_numerator}) / {gap_count}",
        "mean_size": "try_divide(size_sum, sizes)",
    }
    unscaled = checkpoint(
        sessions.selectExpr(
            "client", "session_start", *aliased_exprs(**features_to_scale), *conditions
        )
    )
    return minmax_scale(unscaled, list(features_to_scale)).selectExpr(*unscaled.columns)


def idle_limit_sweep(
    requests: DataFrame, timeouts: Sequence[int] = DEFAULT_IDLE_LIMITS
) -> DataFrame:
    """Compute session statistics for each timeout (in minutes) in a single pass over the requests."""
    timeouts_expr = f"explode(array({', '.join(f'{timeout:d}' for timeout in sorted(set(timeouts)))})) AS limit_minutes"
    # A longer timeout can only merge the sessions produced by a shorter one.
    base_sessions = summarize_sessions(requests, min(timeouts)).selectExpr(
        "*", timeouts_expr
    )
    sessions = merge_partial_sessions(
        base_sessions, "limit_minutes", by=["client", "limit_minutes"]
    )
    return (
        sessions.unionByName(
            requests.sparkSession.sql(f"SELECT {timeouts_expr}"),
            allowMissingColumns=True,
        )
        .groupBy("limit_minutes")
        .agg(
            *aliased_columns(
                sessions="count(num_requests)",
                single_request_sessions="count_if(num_requests = 1)",
                max_requests="max(num_requests)",
                mean_requests="avg(num_requests)",
                mean_duration_s=f"avg({DURATION})",
            )
        )
    )


def concurrent_sessions(
    requests: DataFrame, idle_minutes: float = SESSION_TIMEOUT_MINUTES
) -> DataFrame:
    """Return peak concurrency, measured at session starts, and its time for each UTC hour in which sessions start."""
    # A session is still open during the second of its last request.
    deltas = (
        summarize_sessions(requests, idle_minutes)
        .selectExpr(
            "stack(2, session_start, 1, session_end + INTERVAL 1 SECOND, -1) AS (time, change)"
        )
        .groupBy(
            "time", *aliased_columns(hour_start=floor_time("time", SECONDS_PER_HOUR))
        )
        .agg(*aliased_columns(started="count_if(change = 1)", change="sum(change)"))
    )
    # The time of an hour's peak does not depend on how many sessions are already open, so each hour is
    # aggregated independently and the global running sum processes only one row per hour.
    hourly_stats = (
        deltas.selectExpr(
            "*", "sum(change) OVER (PARTITION BY hour_start ORDER BY time) AS rise"
        )
        .groupBy("hour_start")
        .agg(
            *aliased_columns(
                sessions_started="sum(started)",
                change="sum(change)",
                peak="min_by(struct(rise, time), struct(-rise, time)) FILTER (WHERE started > 0)",
            )
        )
    )
    open_at_hour_start = "sum(change) OVER (ORDER BY hour_start) - change"
    peak_exprs = aliased_exprs(
        peak_open=f"{open_at_hour_start} + peak.rise", peak_at="peak.time"
    )
    return hourly_stats.selectExpr("hour_start", "sessions_started", *peak_exprs).where(
        "sessions_started > 0"
    )


def sample_sessions(
    requests: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
    idle_minutes: float = SESSION_TIMEOUT_MINUTES,
) -> DataFrame:
    """Sample a `fraction` of sessions and return all their requests unchanged, plus `session_start` and `session_requests`.

    Sampling hashes each session's client and start time, so it is deterministic regardless of file layout.
    """
    sample_predicate = f"pmod(xxhash64(client, session_start, {seed:d}), {2**32}) < {number(fraction * 2**32)}"
    valid_requests = filter_valid_timestamps(
        requests.selectExpr("*", "datetime AS _logged")
    )
    sample = attach_sessions(
        valid_requests, requests, idle_minutes, where=sample_predicate
    )
    return sample.withColumn("datetime", F.expr("_logged")).drop("_logged")

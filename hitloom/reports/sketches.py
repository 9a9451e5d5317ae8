"""Approximate reports that use bounded-size sketches instead of tracking every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hitloom.functions.log_time import utc_date
from hitloom.functions.sql import aliased_exprs, aliased_columns, number, quoted, text
from hitloom.geo.enrich import add_country_to_aggregates
from hitloom.operators.parsing import filter_valid_timestamps
from hitloom.operators.profiling import MAX_PARTIAL_SKETCHES
from hitloom.operators.sessions import (
    DURATION,
    SESSION_TIMEOUT_MINUTES,
    summarize_sessions,
)

# A sketch retains 2^14 hashes, 128 KB at most, for a standard error of 0.8%.
SKETCH_BITS = 14

_CANDIDATE_MARGIN = 0.8


def daily_audience_sketches(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute `num_requests` and a storable theta sketch of `clients` per UTC day and country.

    Unlike a HyperLogLog estimate, a theta estimate depends only on the set of clients, not on input
    order or duplicates, and it is exact for small sets.
    """
    client_days = (
        filter_valid_timestamps(requests)
        .groupBy("client", *aliased_columns(log_day=utc_date("datetime")))
        .agg(*aliased_columns(hits="count(*)"))
    )
    return (
        add_country_to_aggregates(client_days, countries).groupBy(
            "log_day", "country_code"
        )
        # Hash the client first because the sketch ignores empty strings.
        .agg(
            *aliased_columns(
                num_requests="sum(hits)",
                clients=f"theta_sketch_agg(xxhash64(client), {SKETCH_BITS})",
            )
        )
    )


def rolling_audience(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct clients per day (`day_clients`) and over the trailing `days` (`span_clients`) from daily sketches."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {days - 1:d})) AS age")
        .groupBy(*aliased_columns(log_day="date_add(log_day, age)"), "country_code")
        .agg(
            *aliased_columns(
                num_requests="sum(IF(age = 0, num_requests, NULL))",
                day_clients="sum(IF(age = 0, theta_sketch_estimate(clients), NULL))",
                span_clients=f"theta_sketch_estimate(theta_union_agg(clients, {SKETCH_BITS}))",
            )
        )
        .where("num_requests IS NOT NULL")
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find the values in each of `columns` that occur in at least a `min_support` fraction of rows.

    The first pass finds a few hundred candidates per column in bounded memory, with no false negatives. The
    second pass counts only those candidates, so `estimate` is exact and very little data is shuffled.
    """
    hash_exprs = [f"xxhash64({quoted(name)})" for name in columns]
    hashed = df.selectExpr(
        *(f"{hash_expr} AS c{i}" for i, hash_expr in enumerate(hash_exprs))
    )
    [candidates] = (
        hashed.coalesce(MAX_PARTIAL_SKETCHES)
        .freqItems(hashed.columns, _CANDIDATE_MARGIN * min_support)
        .collect()
    )
    stack_args = [
        f"{text(name)}, IF({hash_expr} IN ({', '.join(map(str, candidate_hashes)) or 'NULL'}), string({quoted(name)}), NULL)"
        for name, hash_expr, candidate_hashes in zip(columns, hash_exprs, candidates)
    ]
    total_rows = df.count()
    return (
        df.selectExpr(
            f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, item)"
        )
        .where("item IS NOT NULL")
        .groupBy("column_name", "item")
        .agg(*aliased_columns(estimate="count(*)", total_rows=f"{total_rows}L"))
        .where(f"try_divide(estimate, total_rows) >= {number(min_support)}")
    )


def session_quantiles(
    requests: DataFrame,
    countries: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2_000,
    idle_minutes: float = SESSION_TIMEOUT_MINUTES,
) -> DataFrame:
    """Estimate percentiles of session duration (seconds) and request count per country, with rank error up to 1/`accuracy`."""
    quantiles_expr = f"array({', '.join(number(pct / 100) for pct in percentiles)})"
    metrics = {"duration_s": DURATION, "num_requests": "num_requests"}
    estimates = {
        name: f"percentile_approx(double({expr}), {quantiles_expr}, {accuracy:d})"
        for name, expr in metrics.items()
    }
    return (
        add_country_to_aggregates(summarize_sessions(requests, idle_minutes), countries)
        .groupBy("country_code")
        .agg(*aliased_columns(sessions="count(*)", **estimates))
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, pct)",
        )
        .selectExpr(
            "country_code",
            "pct",
            "sessions",
            *aliased_exprs(**{name: f"{name}[place]" for name in metrics}),
        )
    )

"""Client reports: activity profiles, request bursts and visitor identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.folds import count_where
from hitloom.functions.http import IS_ANONYMOUS, IS_HTTP_ERROR, TOTAL_BYTES
from hitloom.functions.log_time import SECONDS_PER_HOUR, utc_date
from hitloom.functions.sql import aliased_exprs, aliased_columns
from hitloom.geo.enrich import add_country_to_aggregates
from hitloom.operators.graphs import connected_components
from hitloom.operators.joins import lookup_join
from hitloom.operators.parsing import filter_valid_timestamps
from hitloom.operators.sessions import (
    SESSION_AGGREGATES,
    SESSION_TIMEOUT_MINUTES,
    link_partial_sessions,
    time_slice_expr,
)
from hitloom.scratch import checkpoint


def client_activity(requests: DataFrame, client: str) -> DataFrame:
    """Return all requests from `client`."""
    return requests.where(F.col("client") == client)


def client_profile(
    requests: DataFrame,
    countries: DataFrame,
    idle_minutes: float = SESSION_TIMEOUT_MINUTES,
) -> DataFrame:
    """Aggregate requests, sessions, active days, bytes, failures and user agents per client."""
    aggregates = {
        **SESSION_AGGREGATES,
        "total_bytes": TOTAL_BYTES,
        "failed": count_where(IS_HTTP_ERROR),
    }
    partial_aggregates = checkpoint(
        filter_valid_timestamps(requests)
        .groupBy(
            "client",
            "user_agent",
            *aliased_columns(
                slice=time_slice_expr("datetime", idle_minutes),
                day=utc_date("datetime"),
            ),
        )
        .agg(
            *aliased_columns(
                **{name: aggregate.of_rows() for name, aggregate in aggregates.items()}
            )
        )
    )
    partial_sessions = partial_aggregates.groupBy("client", "slice", "day").agg(
        *aliased_columns(
            **{
                name: aggregate.of_partials(name)
                for name, aggregate in aggregates.items()
            }
        )
    )
    activity = (
        link_partial_sessions(partial_sessions, idle_minutes)
        .groupBy("client")
        .agg(
            *aliased_columns(
                num_requests="sum(num_requests)",
                sessions="count_if(session_start = merged_start)",
                first_seen="min(session_start)",
                last_seen="max(session_end)",
                active_days="count(DISTINCT day)",
                total_bytes=TOTAL_BYTES.of_partials("total_bytes"),
                failed="sum(failed)",
            )
        )
    )
    user_agent_stats = (
        partial_aggregates.groupBy("client", "user_agent")
        .agg(*aliased_columns(uses="sum(num_requests)"))
        .groupBy("client")
        .agg(
            *aliased_columns(
                agents="count(*)",
                main_agent="min(struct(-uses, user_agent)).user_agent",
            )
        )
    )
    profile = add_country_to_aggregates(
        activity.join(user_agent_stats, "client"), countries
    )
    return profile.selectExpr(
        "client", "country_code", "* EXCEPT (client, country_code)"
    )


def request_bursts(requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Return each client's peak request count over a sliding window, and the start of the earliest peak.

    Requests are pre-aggregated per second and partitioned by client and time block (one hour, or
    `window_seconds` if longer), which bounds each window partition to a few thousand rows by default.
    The first seconds of each block are replicated into the previous one so windows can cross the boundary.
    """
    block_seconds = max(SECONDS_PER_HOUR, window_seconds)
    block_start = f"second - pmod(second, {block_seconds})"
    target_blocks = f"IF(pmod(second, {block_seconds}) < {window_seconds - 1}, array({block_start}, {block_start} - {block_seconds}), array({block_start}))"
    window_spec = f"PARTITION BY client, block ORDER BY second RANGE BETWEEN CURRENT ROW AND {window_seconds - 1} FOLLOWING"
    return (
        filter_valid_timestamps(requests)
        .groupBy("client", *aliased_columns(second="unix_seconds(datetime)"))
        .agg(*aliased_columns(requests="count(*)"))
        .selectExpr("*", f"posexplode({target_blocks}) AS (lent, block)")
        .selectExpr("*", f"sum(requests) OVER ({window_spec}) AS in_span")
        .where("lent = 0")
        .groupBy("client")
        .agg(
            *aliased_columns(
                num_requests="sum(requests)",
                peak_requests="max(in_span)",
                peak_start="timestamp_seconds(min(struct(-in_span, second)).second)",
            )
        )
    )


def visitor_groups(requests: DataFrame) -> DataFrame:
    """Group clients that are transitively linked by shared accounts, using connected components.

    Each client gets its group's minimum `client` value as `visitor_id`, plus the group's client and
    account counts. A client that never signed in forms its own group.
    """
    client_accounts = checkpoint(requests.select("client", "userid").distinct())
    # Prefix node IDs so an account and a client with the same name do not collide.
    edges = client_accounts.where(f"NOT {IS_ANONYMOUS}").selectExpr(
        "'account ' || userid AS a", "'client ' || client AS b"
    )
    members = connected_components(edges).selectExpr(
        "component",
        "IF(startswith(node, 'client '), substr(node, length('client ') + 1), NULL) AS client",
    )
    groups = members.groupBy("component").agg(
        *aliased_columns(
            visitor_id="min(client)",
            group_clients="count(client)",
            group_accounts="count_if(client IS NULL)",
        )
    )
    linked_clients = lookup_join(
        members.where("client IS NOT NULL"),
        checkpoint(groups),
        ["component"],
        spread_by="client",
    )
    return (
        client_accounts.select("client")
        .distinct()
        .join(linked_clients, "client", "left")
        .selectExpr(
            "client",
            *aliased_exprs(
                visitor_id="coalesce(visitor_id, client)",
                group_clients="coalesce(group_clients, 1)",
                group_accounts="coalesce(group_accounts, 0)",
            ),
        )
    )

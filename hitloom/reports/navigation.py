"""Reports on how visitors navigate the site within their sessions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hitloom.functions.folds import max_of, count_where, total
from hitloom.functions.http import REQUEST_PATH, is_page
from hitloom.functions.log_time import utc_date
from hitloom.functions.sql import aliased_exprs, aliased_columns, text
from hitloom.operators.gaps import mark_session_boundaries
from hitloom.operators.graphs import NO_PARENT, page_rank, trace_to_roots
from hitloom.operators.joins import lookup_join
from hitloom.operators.ordering import OrderedFrame
from hitloom.operators.parsing import parse_timestamps, filter_valid_timestamps
from hitloom.operators.sessions import (
    SESSION_TIMEOUT_MINUTES,
    attach_sessions,
    join_session_slices,
    sessions_by_slice,
    time_slice_expr,
)
from hitloom.scratch import checkpoint, materialize


def path_transitions(
    requests: DataFrame, idle_minutes: float = SESSION_TIMEOUT_MINUTES
) -> DataFrame:
    """Compute the count, distinct sessions and probability of each page-to-page transition.

    Requests for images and other assets keep a session alive but do not count as transitions.
    """
    pages = requests.selectExpr(
        "seq", "client", "datetime", f"{REQUEST_PATH} AS to_path"
    ).where(is_page("to_path"))
    ordered = OrderedFrame.of(
        parse_timestamps(pages), ["datetime", "seq", "to_path"], group_by=["client"]
    )
    page_pairs = ordered.previous(from_path="to_path", from_time="datetime").rows()
    transitions = checkpoint(
        attach_sessions(page_pairs, requests, idle_minutes)
        .where("from_time >= session_start")
        .groupBy("from_path", "to_path")
        .agg(
            *aliased_columns(
                transitions="count(*)", sessions="count(DISTINCT client, session_start)"
            )
        )
    )
    outgoing_totals = transitions.groupBy("from_path").agg(
        *aliased_columns(leaving="sum(transitions)")
    )
    with_totals = lookup_join(
        transitions, outgoing_totals, ["from_path"], spread_by="to_path"
    )
    return with_totals.selectExpr(
        *transitions.columns, "transitions / leaving AS probability"
    )


def path_rank(
    requests: DataFrame, idle_minutes: float = SESSION_TIMEOUT_MINUTES
) -> DataFrame:
    """Compute each page's PageRank `score` over the `path_transitions` graph."""
    edges = path_transitions(requests, idle_minutes).withColumnsRenamed(
        {"from_path": "source", "to_path": "target"}
    )
    return page_rank(edges).withColumnRenamed("node", "path")


def session_funnel(
    requests: DataFrame,
    pages: Sequence[str],
    idle_minutes: float = SESSION_TIMEOUT_MINUTES,
) -> DataFrame:
    """Count the sessions that `entered` and `reached` each funnel step, by session start date.

    A step is an exact path, or a path prefix followed by `*`. A session reaches a step if it visits all steps
    up to it in order, not necessarily consecutively. Greedily taking the earliest matching visit is optimal,
    so each step is a single aggregation and no task has to collect all of a session's requests.
    """
    if not pages:
        raise ValueError("a funnel has at least one step")
    predicates = [
        (
            f"startswith(path, {text(page[:-1])})"
            if page[-1:] == "*"
            else f"path = {text(page)}"
        )
        for page in pages
    ]
    session_key = ["client", "session_start"]
    slices = materialize(sessions_by_slice(requests, idle_minutes), "slices")
    visits = filter_valid_timestamps(
        requests.selectExpr(
            "seq", "client", "datetime", f"{REQUEST_PATH} AS path"
        ).where(" OR ".join(predicates))
    )
    visits = join_session_slices(
        visits.selectExpr(
            "*", f"{time_slice_expr('datetime', idle_minutes)} AS _slice"
        ),
        slices,
    )
    visits = eligible_visits = materialize(
        visits.select(*session_key, "datetime", "seq", "path"), "visits"
    )

    stages = [slices.select(*session_key).distinct()]
    for step_no, predicate in enumerate(predicates, 1):
        if step_no > 1:
            candidates = lookup_join(
                visits.where(predicate),
                stages[-1],
                session_key,
                "inner",
                hot_by=["client"],
            )
            eligible_visits = candidates.where(
                "datetime > since OR datetime = since AND seq > since_seq"
            )
        first_visits = (
            eligible_visits.where(predicate)
            .groupBy(*session_key)
            .agg(*aliased_columns(first="min(struct(datetime, seq))"))
        )
        stages.append(
            checkpoint(
                first_visits.selectExpr(
                    *session_key,
                    *aliased_exprs(since="first.datetime", since_seq="first.seq"),
                )
            )
        )

    log_day = f"{utc_date('session_start')} AS log_day"
    dated_stages = (
        stage.selectExpr(log_day, f"{n} AS step") for n, stage in enumerate(stages)
    )
    counts_expr = (
        f"array({', '.join(f'count_if(step = {n})' for n in range(len(stages)))})"
    )
    daily_counts = (
        reduce(DataFrame.union, dated_stages)
        .groupBy("log_day")
        .agg(*aliased_columns(counts=counts_expr))
    )
    metric_exprs = aliased_exprs(
        entered="counts[step_no - 1]", reached="counts[step_no]"
    )
    steps = daily_counts.selectExpr(
        "*", f"explode(sequence(1, {len(pages)})) AS step_no"
    )
    return steps.selectExpr(
        "log_day",
        "step_no",
        *metric_exprs,
        "try_divide(reached, entered) AS conversion",
    )


def referer_chains(
    requests: DataFrame, base_url: str, idle_minutes: float = SESSION_TIMEOUT_MINUTES
) -> DataFrame:
    """Trace each request to the root of its referer chain, returning `seq`, `parent_seq`, `root_seq` and `depth`.

    A request's parent is the most recent earlier request in the same session whose URL (`base_url` followed
    by the request target) equals its referer.
    """
    counters = {
        "position": total("1"),
        "session": count_where("_break OR _previous IS NULL"),
    }
    referer_target = f"IF(startswith(referer, {text(base_url)}), substr(referer, {len(base_url) + 1}), NULL)"
    sessionized = materialize(
        mark_session_boundaries(requests, idle_minutes)
        .running(counters)
        .rows()
        .where("datetime IS NOT NULL")
        .selectExpr("seq", *counters, "request", f"{referer_target} AS came_from"),
        "steps",
    )
    # As-of join: each request emits a probe row for its referer, then a candidate row for its own target.
    # Each probe row matches the latest preceding candidate.
    events = sessionized.selectExpr(
        "seq",
        *counters,
        "stack(2, came_from, false, request, true) AS (target, offers)",
    )
    latest_candidate = max_of("IF(offers, struct(position, seq), NULL)")
    matched = OrderedFrame.of(
        events, ["position", "offers"], ["session", "target"]
    ).running(per_group={"offer": latest_candidate})
    parent_exprs = aliased_exprs(
        parent=f"coalesce(offer.position, {NO_PARENT})", parent_seq="offer.seq"
    )
    forest = (
        matched.rows().where("NOT offers").selectExpr("seq", "position", *parent_exprs)
    )
    return trace_to_roots(forest).select("seq", "parent_seq", "root_seq", "depth")

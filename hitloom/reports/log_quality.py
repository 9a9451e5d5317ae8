"""Log data quality reports: rejected lines, duplicates, out-of-order requests and traffic gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.folds import max_of
from hitloom.functions.log_format import (
    first_invalid_field,
    is_well_formed,
    has_client_and_time,
)
from hitloom.functions.log_time import millis_between, seconds_between
from hitloom.functions.sql import aliased_columns
from hitloom.operators.joins import fits_broadcast
from hitloom.operators.ordering import OrderedFrame
from hitloom.operators.parsing import (
    parse_lines,
    parse_timestamps,
    get_rejected_lines,
    extract_request_fields,
    filter_valid_timestamps,
)
from hitloom.operators.sessions import (
    SESSION_TIMEOUT_MINUTES,
    join_session_slices,
    sessions_by_slice,
    time_slice_expr,
    slice_width_micros,
)
from hitloom.scratch import materialize
from hitloom.sources.schemas import REQUESTS_SCHEMA


def audit_files(lines: DataFrame) -> DataFrame:
    """Reconcile each `log_file`: total, accepted, rejected and incomplete lines, distinct clients and time range."""
    masked_lines = lines.selectExpr(
        "log_file", f"IF({is_well_formed('line')}, line, NULL) AS line"
    )
    return (
        parse_timestamps(extract_request_fields(masked_lines, keep=["log_file"]))
        .groupBy("log_file")
        .agg(
            *aliased_columns(
                line_count="count(*)",
                accepted="count(client)",
                rejected="count(*) - count(client)",
                null_sizes="count(client) - count(size_in_bytes)",
                unreadable_times="count(client) - count(datetime)",
                client_count="count(DISTINCT client)",
                first_time="min(datetime)",
                last_time="max(datetime)",
            )
        )
    )


def count_rejects_by_kind(lines: DataFrame) -> DataFrame:
    """Count malformed lines by `kind` (the first invalid field), with the earliest line as `example`."""
    return (
        get_rejected_lines(lines)
        .groupBy("line")
        .agg(*aliased_columns(copies="count(*)", seq="min(seq)"))
        .groupBy(*aliased_columns(kind=first_invalid_field("line")))
        .agg(
            *aliased_columns(
                line_count="sum(copies)",
                distinct_lines="count(line)",
                first_seq="min(seq)",
                example="min_by(line, seq)",
            )
        )
    )


def attribute_rejects(
    lines: DataFrame, idle_minutes: float = SESSION_TIMEOUT_MINUTES
) -> DataFrame:
    """Parse `client` and `datetime` from each malformed line's prefix and match it to that client's nearest session.

    The session must be within the session timeout, and ties go to the earlier one. Any such session has a
    request in the line's time slice or an adjacent one, so an equi-join on three slices replaces a range join.
    """
    masked_rejects = get_rejected_lines(lines).selectExpr(
        "seq", f"IF({has_client_and_time('line')}, line, NULL) AS line"
    )
    rejects = materialize(
        parse_timestamps(extract_request_fields(masked_rejects, ["seq"])).select(
            "seq", "client", "datetime"
        ),
        "rejects",
    )
    slice_expr = time_slice_expr("datetime", idle_minutes)
    width = slice_width_micros(idle_minutes)
    probes = rejects.selectExpr(
        "*",
        f"explode(sequence({slice_expr} - {width}, {slice_expr} + {width}, {width})) AS _slice",
    )

    seconds_before = seconds_between("datetime", "session_start")
    seconds_after = seconds_between("session_end", "datetime")
    nearest_sessions = (
        join_session_slices(
            probes,
            materialize(sessions_by_slice(parse_lines(lines), idle_minutes), "slices"),
        )
        .selectExpr(
            "*", f"greatest({seconds_before}, {seconds_after}, 0) AS distance_s"
        )
        .where(f"distance_s <= {idle_minutes * 60}")
        .groupBy("seq")
        .agg(
            *aliased_columns(
                session="min(struct(distance_s, session_start, session_requests))"
            )
        )
    )
    session_columns = (
        f"session.{name}"
        for name in ("session_start", "session_requests", "distance_s")
    )
    return rejects.join(nearest_sessions, "seq", "left").select(
        *rejects.columns, *session_columns
    )


def find_duplicate_requests(requests: DataFrame) -> DataFrame:
    """Find groups of requests that are identical except for `seq`, such as lines that were shipped twice.

    The first pass shuffles only hashes. If the duplicate hashes are small enough to broadcast, only matching
    rows are shuffled and compared. Otherwise all rows are, which is cheaper than joining them to the hashes.
    """
    key_columns = [name for name in REQUESTS_SCHEMA.names if name != "seq"]
    hashed = requests.withColumn("_hash", F.xxhash64(*key_columns))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "repeats"
    )
    if fits_broadcast(duplicate_hashes):
        requests = hashed.join(F.broadcast(duplicate_hashes), "_hash", "left_semi")
    return (
        requests.groupBy(*key_columns)
        .agg(
            *aliased_columns(
                first_seq="min(seq)", last_seq="max(seq)", copies="count(*)"
            )
        )
        .where("copies > 1")
        .selectExpr(
            "first_seq", "last_seq", "copies", "client", "datetime", "method", "request"
        )
    )


def find_late_requests(requests: DataFrame) -> DataFrame:
    """Find out-of-order requests, with the maximum preceding timestamp as `latest_before` and the delay as `late_ms`."""
    # The running maximum includes the current row, which does not affect the result for late rows.
    ordered = OrderedFrame.of(parse_timestamps(requests), ["seq"]).running(
        {"latest_before": max_of("datetime")}
    )
    late_ms = f"CAST({millis_between('datetime', 'latest_before')} AS BIGINT)"
    late_requests = ordered.rows().where("datetime < latest_before")
    return late_requests.selectExpr(
        "seq", "client", "datetime", "latest_before", f"{late_ms} AS late_ms"
    )


def find_traffic_gaps(requests: DataFrame, threshold_minutes: int = 20) -> DataFrame:
    """Find gaps between requests longer than `threshold_minutes`, which suggest outages or missing files."""
    # A qualifying gap cannot fit inside a slice of that width, so the window needs only one row per time slice.
    active_slices = (
        filter_valid_timestamps(requests)
        .groupBy(*aliased_columns(slice=time_slice_expr("datetime", threshold_minutes)))
        .agg(*aliased_columns(first_after="min(datetime)", last="max(datetime)"))
    )
    return (
        active_slices.selectExpr(
            "lag(last) OVER (ORDER BY slice) AS last_before", "first_after"
        )
        .selectExpr("*", f"{seconds_between('last_before', 'first_after')} AS silent_s")
        .where(f"silent_s > {threshold_minutes * 60}")
    )

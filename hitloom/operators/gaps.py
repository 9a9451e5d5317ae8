"""Time gaps between requests, and sessionization based on those gaps.

All rows are preserved, and rerunning a step overwrites its columns. See `OrderedFrame.of` for `sample`.
"""

from pyspark.sql import DataFrame

from hitloom.functions.folds import count_where
from hitloom.functions.log_time import millis_between
from hitloom.functions.sql import number, quoted
from hitloom.operators.ordering import OrderedFrame, RowSample
from hitloom.operators.parsing import parse_timestamps

REQUEST_GAP = "datetime_delta_ms"
CLIENT_GAP = "client_delta_ms"
SESSION_GAP = "datetime_delta_ms_in_session"
DEFAULT_IDLE_MINUTES = 30


def add_request_gap(
    df: DataFrame,
    name: str = REQUEST_GAP,
    time: str = "datetime",
    seq: str = "seq",
    sample: RowSample | None = None,
) -> DataFrame:
    """Add the milliseconds since the previous log row from any client, and parse `time` to a timestamp.

    The gap is negative for rows logged out of order. It is null for the first row and when either
    timestamp is unparseable.
    """
    ordered = OrderedFrame.of(parse_timestamps(df, time), [seq, time], sample=sample)
    return _add_gap_column(ordered, time, name).rows().drop("_previous")


def add_client_gap(
    df: DataFrame,
    name: str = CLIENT_GAP,
    client: str = "client",
    time: str = "datetime",
    seq: str = "seq",
) -> DataFrame:
    """Like `add_request_gap`, but measured from the same client's previous log row."""
    ordered = OrderedFrame.of(
        parse_timestamps(df, time), [seq, time], group_by=[client]
    )
    return _add_gap_column(ordered, time, name).rows().drop("_previous")


def add_session_gap(
    df: DataFrame,
    idle_minutes: float = DEFAULT_IDLE_MINUTES,
    client: str = "client",
    time: str = "datetime",
    seq: str = "seq",
) -> DataFrame:
    """Add the milliseconds since the session's previous request, and parse `time` to a timestamp.

    The gap is 0 for a session's first request and for unparseable timestamps.
    """
    return (
        mark_session_boundaries(df, idle_minutes, client, time, seq)
        .rows()
        .drop("_previous", "_idle_ms", "_break")
    )


def add_sessions(
    df: DataFrame,
    idle_minutes: float = DEFAULT_IDLE_MINUTES,
    client: str = "client",
    time: str = "datetime",
    seq: str = "seq",
    sample: RowSample | None = None,
    stored: bool = False,
) -> DataFrame:
    """Assign each request to a session. A session ends when its client is idle for more than `idle_minutes`.

    Adds the gap from `add_session_gap` and two session IDs. `client_session_no` is the zero-based session
    number per client. `session_global_id` is `<client>_<n>`, where n is the running count of session breaks
    across all clients, ordered by client and time, so it can change when other clients' rows are added.
    Requests with unparseable timestamps go to their client's last session. See `OrderedFrame.running` for `stored`.
    """
    break_count = count_where("_break")
    with_boundaries = mark_session_boundaries(
        df, idle_minutes, client, time, seq, sample
    )
    with_counts = with_boundaries.running(
        {"_all": break_count}, per_group={"_own": break_count}, stored=stored
    )
    id_exprs = {
        "session_global_id": f"concat({quoted(client)}, '_', _all)",
        "client_session_no": "_own",
    }
    return (
        with_counts.derive(**id_exprs)
        .rows()
        .selectExpr(*map(quoted, dict.fromkeys([*df.columns, *id_exprs, SESSION_GAP])))
    )


def mark_session_boundaries(
    df: DataFrame,
    idle_minutes: float,
    client: str = "client",
    time: str = "datetime",
    seq: str = "seq",
    sample: RowSample | None = None,
) -> OrderedFrame:
    """Order requests by client and time, and flag session boundaries.

    Adds the client's previous timestamp (`_previous`), the time elapsed since then (`_idle_ms`), a flag
    for a break between two of its sessions (`_break`), and the gap within the session.
    """
    ordered = _add_gap_column(
        OrderedFrame.of(parse_timestamps(df, time), [time, seq], [client], sample),
        time,
        "_idle_ms",
    )
    timed_out = f"IF({quoted(client)} IS NULL, NULL, _idle_ms > {number(idle_minutes * 60_000)})"
    return ordered.derive(
        _break=f"coalesce({timed_out}, false)",
        **{SESSION_GAP: f"IF(NOT {timed_out}, _idle_ms, 0)"},
    )


def _add_gap_column(ordered: OrderedFrame, time: str, name: str) -> OrderedFrame:
    return ordered.previous(_previous=time).derive(
        **{name: millis_between("_previous", quoted(time))}
    )

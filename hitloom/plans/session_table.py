"""A persisted session table, updated incrementally from new and late-arriving requests."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitloom.functions.folds import Aggregate, total
from hitloom.functions.http import TOTAL_BYTES
from hitloom.functions.log_time import SECONDS_PER_DAY, build_time_predicate
from hitloom.functions.sql import aliased_columns
from hitloom.operators.parsing import parse_lines, parse_timestamps
from hitloom.operators.sessions import (
    SESSION_AGGREGATES,
    SESSION_TIMEOUT_MINUTES,
    link_partial_sessions,
    build_partial_sessions,
    summarize_sessions,
)
from hitloom.plans.ingest import filter_new_rows
from hitloom.sources.keyed_tables import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    day_partition_expr,
)
from hitloom.sources.schemas import LONG, TEXT, TIME, columns
from hitloom.sources.tables import NARROW_ROWS_PER_FILE, Commit, Table

SESSION_DAY_PARTITION = day_partition_expr("session_start")
LEDGER_SCHEMA = columns(seq=LONG, client=TEXT, datetime=TIME, size_in_bytes=LONG)
SESSIONS_SCHEMA = columns(
    client=TEXT,
    session_start=TIME,
    session_end=TIME,
    num_requests=LONG,
    total_bytes=LONG,
    new_requests=LONG,
    old_sessions=LONG,
)


def open_session_store(
    spark: SparkSession, path: str, schema: StructType
) -> KeyedTable:
    """Open a session table that is partitioned by start day and tracks each partition's latest `session_end`."""
    key_columns = ["client", "session_start"]
    end_time_expr = "unix_micros(session_end)"
    return KeyedTable(
        spark,
        path,
        schema,
        key_columns,
        SESSION_DAY_PARTITION,
        end_time_expr,
        cluster_by=["session_end"],
    )


def find_extendable_sessions(
    store: KeyedTable, requests: DataFrame, idle_minutes: float
) -> DataFrame:
    """Return the stored sessions that `requests` could extend. Request timestamps must already be parsed.

    Time ranges are computed per request day, so a very late request adds only the partitions that
    overlap its own range to the scan, not every day in between.
    """
    if not (max_end_by_day := store.reaches()):
        return store.read()
    idle_micros = math.ceil(idle_minutes * 60_000_000)
    bounds = aliased_columns(
        first=f"min(unix_micros(datetime)) - {idle_micros}",
        last=f"max(unix_micros(datetime)) + {idle_micros}",
    )
    time_ranges = (
        requests.where("datetime IS NOT NULL")
        .groupBy(F.expr(day_partition_expr("datetime")))
        .agg(*bounds)
        .collect()
    )
    days = {
        day
        for day, max_end in max_end_by_day.items()
        if any(
            day * SECONDS_PER_DAY * 1_000_000 <= time_range.last
            and max_end >= time_range.first
            for time_range in time_ranges
        )
    }
    overlap_predicate = " OR ".join(
        f"{build_time_predicate('session_end', '>=', time_range.first)} AND {build_time_predicate('session_start', '<=', time_range.last)}"
        for time_range in time_ranges
    )
    clients = requests.select("client").distinct()
    return store.read(
        days,
        lambda df: df.where(overlap_predicate).join(clients, "client", "left_semi"),
    )


def compute_session_upserts(
    extendable_sessions: DataFrame,
    requests: DataFrame,
    idle_minutes: float,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Return the upserts that merge `requests` into the stored sessions. Timestamps must already be parsed.

    `extendable_sessions` (see `find_extendable_sessions`) are treated as partial sessions and merged
    with the new ones. The result contains each new or changed session, plus a tombstone for each stored
    session that was merged into one with an earlier start. Previously processed requests are never read.
    """
    partial_sessions = build_partial_sessions(
        requests, idle_minutes, measures
    ).selectExpr("*", "true AS is_new")
    linked = link_partial_sessions(
        partial_sessions.unionByName(
            extendable_sessions.selectExpr("*", "false AS is_new")
        ),
        idle_minutes,
    )

    # Aggregate each partial session under its merged key. If a stored session's key changed, also tombstone the old key.
    keys_expr = "IF(is_new OR session_start = merged_start, array(merged_start), array(merged_start, session_start))"
    agg_exprs = {
        name: aggregate.of_partials(name)
        for name, aggregate in {**SESSION_AGGREGATES, **measures}.items()
    }
    return (
        linked.selectExpr("*", f"posexplode({keys_expr}) AS (absorbed, key_start)")
        .groupBy(
            "client",
            "key_start",
            *aliased_columns(**{TOMBSTONE_COLUMN: "absorbed = 1"}),
        )
        .agg(*aliased_columns(**agg_exprs, touched="bool_or(is_new)"))
        .where(f"touched OR {TOMBSTONE_COLUMN}")
        .drop("key_start", "touched")
    )


class SessionTable:
    """A session table under `base_dir`, with a ledger of processed requests to prevent double counting.

    `new_requests` and `old_sessions` count the requests and stored sessions merged in a session's last update.
    """

    _MEASURES = {
        "total_bytes": TOTAL_BYTES,
        "new_requests": total("1"),
        "old_sessions": total("0"),
    }
    _AS_OLD = (
        "* EXCEPT (new_requests, old_sessions)",
        "0L AS new_requests",
        "1L AS old_sessions",
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        idle_minutes: float = SESSION_TIMEOUT_MINUTES,
    ):
        self.sessions = open_session_store(
            spark, f"{base_dir}/sessions", SESSIONS_SCHEMA
        )
        self.ledger = Table(
            spark, f"{base_dir}/counted", LEDGER_SCHEMA, NARROW_ROWS_PER_FILE
        )
        self.idle_minutes = idle_minutes

    def add_requests(self, requests: DataFrame) -> None:
        """Update sessions from `requests`, skipping any `seq` already in the ledger."""
        self._count(filter_new_rows(requests, self.ledger))

    def add_log(self, lines: DataFrame) -> None:
        """Update sessions from well-formed log lines, skipping any `seq` already in the ledger."""
        self._count(parse_lines(filter_new_rows(lines, self.ledger)))

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _count(self, new_requests: DataFrame) -> None:
        self.ledger.append(parse_timestamps(new_requests))
        # A failure between the ledger append and the session upsert leaves a commit that the next call applies.
        last_applied_commit = int(self.sessions.last_label() or -1)
        for commit in self.ledger.commits():
            if commit.number > last_applied_commit:
                self._apply(commit)

    def _apply(self, commit: Commit) -> None:
        requests = self.ledger.read_commits([commit])
        if commit.number == 0:
            upserts = summarize_sessions(
                requests, self.idle_minutes, self._MEASURES
            ).selectExpr(*self._AS_OLD)
        else:
            extendable_sessions = find_extendable_sessions(
                self.sessions, requests, self.idle_minutes
            ).selectExpr(*self._AS_OLD)
            upserts = compute_session_upserts(
                extendable_sessions, requests, self.idle_minutes, self._MEASURES
            )
        self.sessions.upsert(upserts, label=str(commit.number))

"""Streaming jobs for incremental sessionization.

Spark's `session_window` emits a session only after the watermark has closed it, and drops late data.
These jobs upsert instead, so open sessions are visible and a late record can still merge two existing sessions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.folds import min_of
from hitloom.functions.http import TOTAL_BYTES
from hitloom.operators.parsing import parse_lines, filter_valid_timestamps
from hitloom.operators.ranking import top_n, top_n_per_group
from hitloom.operators.sessions import SESSION_TIMEOUT_MINUTES
from hitloom.plans.session_table import (
    SESSION_DAY_PARTITION,
    compute_session_upserts,
    open_session_store,
    find_extendable_sessions,
)
from hitloom.reports.sessions import SESSION_RANK_ORDER, TOP_SESSIONS_LIMIT
from hitloom.sources.schemas import INT, LONG, TEXT, TIME, columns
from hitloom.streaming.job import StreamJob

SESSIONS_SCHEMA = columns(
    client=TEXT,
    session_start=TIME,
    session_end=TIME,
    num_requests=LONG,
    total_bytes=LONG,
    entry=columns(datetime=TIME, seq=LONG, request=TEXT),
)
DAILY_TOP_SESSIONS_SCHEMA = columns(
    day=LONG, client=TEXT, session_start=TIME, session_end=TIME, num_requests=LONG
)
RANKING_SCHEMA = columns(
    place=INT, client=TEXT, session_start=TIME, session_end=TIME, num_requests=LONG
)

_MEASURES = {
    "total_bytes": TOTAL_BYTES,
    "entry": min_of("struct(datetime, seq, request)"),
}


class SessionStream(StreamJob):
    """Maintains one row per session, whether open or closed."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        idle_minutes: float = SESSION_TIMEOUT_MINUTES,
    ):
        super().__init__(spark, output_dir)
        self.sessions = open_session_store(
            spark, f"{output_dir}/sessions", SESSIONS_SCHEMA
        )
        self.idle_minutes = idle_minutes

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return filter_valid_timestamps(parse_lines(lines_df)).select(
            "seq", "client", "datetime", "request", "size_in_bytes"
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        existing_df = find_extendable_sessions(
            self.sessions, batch_df, self.idle_minutes
        )
        self.sessions.upsert(
            compute_session_upserts(
                existing_df, batch_df, self.idle_minutes, _MEASURES
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.sessions.read().selectExpr(
            "* EXCEPT (entry)", "entry.request AS entry_request"
        )


class TopSessionStream(SessionStream):
    """Maintains sessions and publishes the top sessions by request count after every batch.

    The overall ranking is computed from the daily top sessions in `leaders`. Each batch re-ranks only the day
    partitions it modified, which keeps the ranking exact when sessions merge without scanning other partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        idle_minutes: float = SESSION_TIMEOUT_MINUTES,
        count: int = TOP_SESSIONS_LIMIT,
    ):
        super().__init__(spark, output_dir, idle_minutes)
        self.leaders = self.table("leaders", DAILY_TOP_SESSIONS_SCHEMA)
        self.ranking = self.table("ranking", RANKING_SCHEMA)
        self.count = count

    def write(self, batch_df: DataFrame, label: str) -> None:
        super().write(batch_df, label)
        updated_days = self.sessions.last_touched()
        sessions_df = self.sessions.read(updated_days).selectExpr(
            f"{SESSION_DAY_PARTITION} AS day", *DAILY_TOP_SESSIONS_SCHEMA.names[1:]
        )
        daily_top_df = top_n_per_group(
            sessions_df, "day", SESSION_RANK_ORDER, self.count
        ).drop("place")
        self.leaders.replace(
            self.leaders.read()
            .where(~F.col("day").isin(updated_days))
            .unionByName(daily_top_df),
            label,
        )
        self.ranking.replace(
            top_n(self.leaders.read(), SESSION_RANK_ORDER, self.count), label
        )

    def result(self) -> DataFrame:
        return self.ranking.read()

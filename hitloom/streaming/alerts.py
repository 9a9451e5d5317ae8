"""Streaming alerts for request floods."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.functions.http import IS_HTTP_ERROR
from hitloom.functions.log_time import SECONDS_PER_MINUTE, floor_time
from hitloom.functions.sql import aliased_exprs, aliased_columns
from hitloom.operators.parsing import parse_lines, filter_valid_timestamps
from hitloom.scratch import cached
from hitloom.sources.keyed_tables import day_partition_expr
from hitloom.sources.schemas import LONG, TEXT, TIME, columns
from hitloom.streaming.job import StreamJob

FLOOD_REQUEST_THRESHOLD = 30
MINUTE_COUNTS_SCHEMA = columns(
    client=TEXT, minute_start=TIME, num_requests=LONG, failed=LONG, alert_seq=LONG
)
RAISED_ALERTS_SCHEMA = columns(client=TEXT, minute_start=TIME, alert_seq=LONG)

_CLIENT_MINUTE_KEY = ["client", "minute_start"]


class FloodAlertStream(StreamJob):
    """Raises an alert when a client reaches `threshold` requests within one UTC clock minute.

    Each alert is appended to `raised` once, in the micro-batch that triggers it; use that table for
    notifications. `minutes` holds running counts, including late data. `alert_seq` identifies the
    request that reached the threshold, provided that micro-batches arrive in `seq` order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = FLOOD_REQUEST_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.raised = self.table("raised", RAISED_ALERTS_SCHEMA)
        self.minutes = self.keyed_table(
            "minutes",
            MINUTE_COUNTS_SCHEMA,
            _CLIENT_MINUTE_KEY,
            part=day_partition_expr("minute_start"),
        )
        self.threshold = threshold

    def transform(self, lines: DataFrame) -> DataFrame:
        derived_exprs = aliased_exprs(
            minute_start=floor_time("datetime", SECONDS_PER_MINUTE),
            is_failed=IS_HTTP_ERROR,
        )
        return filter_valid_timestamps(parse_lines(lines)).selectExpr(
            "seq", "client", *derived_exprs
        )

    def write(self, batch: DataFrame, label: str) -> None:
        # The `seq` of the request that reaches the threshold; null if it was reached earlier or not yet.
        alert_seq_expr = f"get(first_seqs, CAST(greatest({self.threshold - 1} - coalesce(num_requests, 0), -1) AS INT))"
        update_exprs = aliased_exprs(
            num_requests="coalesce(num_requests, 0) + new_requests",
            failed="coalesce(failed, 0) + new_failed",
            alert_seq=f"coalesce(alert_seq, {alert_seq_expr})",
            just_raised=f"{alert_seq_expr} IS NOT NULL",
        )
        stored_counts = self.minutes.find(batch.select(*_CLIENT_MINUTE_KEY).distinct())
        with cached(
            self._count(batch)
            .join(stored_counts, _CLIENT_MINUTE_KEY, "left")
            .selectExpr(*_CLIENT_MINUTE_KEY, *update_exprs)
        ) as updated:
            self.raised.append(updated.where("just_raised"), label)
            self.minutes.upsert(updated, label)

    def result(self) -> DataFrame:
        """Return all alerts with their current counts."""
        return self.minutes.read(only=lambda df: df.where("alert_seq IS NOT NULL"))

    def _count(self, batch: DataFrame) -> DataFrame:
        """Count requests per client and minute, and collect the lowest `threshold` values of `seq` as `first_seqs`."""
        counts = batch.groupBy(*_CLIENT_MINUTE_KEY).agg(
            *aliased_columns(new_requests="count(*)", new_failed="count_if(is_failed)")
        )
        # Spark applies this limit before the shuffle, so a request flood does not cause a skewed task.
        row_number_expr = (
            "row_number() OVER (PARTITION BY client, minute_start ORDER BY seq)"
        )
        earliest = batch.selectExpr("*", f"{row_number_expr} AS place").where(
            f"place <= {self.threshold:d}"
        )
        return counts.join(
            earliest.groupBy(*_CLIENT_MINUTE_KEY).agg(
                *aliased_columns(first_seqs="sort_array(collect_list(seq))")
            ),
            _CLIENT_MINUTE_KEY,
        )

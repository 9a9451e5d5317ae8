"""Track quarantined lines across runs and reprocess those that lenient parsing can recover."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.functions.log_format import is_recoverable
from hitloom.functions.sql import aliased_exprs, aliased_columns
from hitloom.operators.parsing import parse_lines, get_rejected_lines
from hitloom.plans.ingest import filter_new_rows
from hitloom.scratch import checkpoint
from hitloom.session import run_concurrently
from hitloom.sources.keyed_tables import KeyedTable
from hitloom.sources.schemas import (
    BOOLEAN,
    LONG,
    HISTORICAL_REJECTS_SCHEMA,
    TEXT,
    columns,
)
from hitloom.sources.tables import Table

HISTORY_SCHEMA = columns(
    seq=LONG, line=TEXT, reason=TEXT, past_copies=LONG, rejected_now=BOOLEAN
)


class RejectHistory:
    """A persisted table with one record per rejected log line."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, HISTORY_SCHEMA, key=["seq"])

    def start_from(self, historical_rejects: DataFrame) -> None:
        """Initialize the history with deduplicated rejects, counting occurrences in `past_copies`. No-op if it exists."""
        if self.table.next_number() == 0:
            deduplicated_df = historical_rejects.groupBy("seq", "line", "reason").agg(
                *aliased_columns(past_copies="count(*)")
            )
            self.table.insert(deduplicated_df.selectExpr("*", "false AS rejected_now"))

    def merge(self, lines: DataFrame) -> None:
        """Upsert a log's malformed lines with `rejected_now` set. Existing records keep their `line` and `reason`."""
        rejected_df = get_rejected_lines(lines).selectExpr(
            "seq", "line AS new_line", "reason AS new_reason"
        )
        changed_df = rejected_df.join(self.read(), "seq", "left").where(
            "rejected_now IS NOT TRUE"
        )
        merge_exprs = aliased_exprs(
            line="IF(past_copies IS NULL, new_line, line)",
            reason="IF(past_copies IS NULL, new_reason, reason)",
            past_copies="coalesce(past_copies, 0)",
            rejected_now="true",
        )
        self.table.upsert(changed_df.selectExpr("seq", *merge_exprs))

    def read(self) -> DataFrame:
        return self.table.read()


def recover_rejects(
    rejects: DataFrame, store: Table, still_rejected_path: str
) -> DataFrame:
    """Insert quarantined lines in Common Log Format, or with spaces in the request target, into the request store.

    Lines whose `seq` is already stored are skipped. Lines that still fail to parse are deduplicated
    and written to `still_rejected_path`. Returns the inserted requests.
    """
    lines = checkpoint(rejects.selectExpr(*HISTORICAL_REJECTS_SCHEMA.names).distinct())
    still_rejected = Table(store.spark, still_rejected_path, HISTORICAL_REJECTS_SCHEMA)
    insert_commit, _ = run_concurrently(
        store.spark,
        lambda: store.append(filter_new_rows(parse_lines(lines, lenient=True), store)),
        lambda: still_rejected.append(
            filter_new_rows(lines, still_rejected).where(
                f"NOT {is_recoverable('line')}"
            )
        ),
    )
    return store.read_commits([insert_commit])

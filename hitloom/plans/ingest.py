"""Ingest raw logs into the request store and the quarantine table."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from hitloom.operators.ordering import add_row_index
from hitloom.operators.parsing import parse_lines, get_rejected_lines
from hitloom.session import run_concurrently
from hitloom.sources.log_files import LINES_PER_BLOCK
from hitloom.sources.log_register import FileOrder, LogFileRegistry, RereadFilter
from hitloom.sources.stores import open_quarantine_table, open_request_store
from hitloom.sources.tables import Table

# A DataFrame with `seq`, `log_file` and `line` columns, or one or more text file paths.
LogSource = DataFrame | str | Sequence[str]


def ingest_logs(
    spark: SparkSession,
    log: LogSource,
    store_path: str,
    rejects_path: str,
    append: bool = False,
    order: FileOrder | None = None,
    closed: bool = False,
) -> DataFrame:
    """Write a log's well-formed lines to the request store, quarantine the rest, and return the store's contents.

    Existing output raises an error unless `append` is set. Appending skips lines whose `seq` is
    already stored, so an interrupted run can be resumed by rerunning it.

    Text files are sorted by the key `order`, such as `rotation_order`. By default they are read in the order given,
    and by name within a directory or glob. Files may grow, be renamed or be replaced between appends. An append
    defers an unterminated last line to a later run, unless `closed` marks the files as complete.
    """
    store = open_request_store(spark, store_path)
    rejects = open_quarantine_table(spark, rejects_path)
    for table in (store, rejects):
        if not append and table.latest():
            raise FileExistsError(
                f"{table.path} holds the output of an earlier run; append to it or use a new path"
            )

    with _open_log_source(
        log, store, rejects, order, growing=append and not closed
    ) as (lines, reread_filter):
        run_concurrently(
            spark,
            lambda: store.append(
                parse_lines(filter_new_rows(lines, store, reread_filter))
            ),
            lambda: quarantine_rejects(lines, rejects, reread_filter),
        )
    return store.read()


def read_ingested_lines(
    spark: SparkSession, store_path: str, rejects_path: str
) -> DataFrame:
    """Return all ingested lines with a 1-based `log_no` and their request fields, or the raw `line` if rejected."""
    rejected_df = (
        open_quarantine_table(spark, rejects_path).read().select("seq", "line")
    )
    lines = (
        open_request_store(spark, store_path)
        .read()
        .unionByName(rejected_df, allowMissingColumns=True)
    )
    indexed_df = add_row_index(lines, ["seq"], block_size=LINES_PER_BLOCK)
    return indexed_df.selectExpr("row_index + 1 AS log_no", "* EXCEPT (seq, row_index)")


def quarantine_rejects(
    lines: DataFrame, rejects: Table, reread_filter: RereadFilter | None = None
) -> None:
    """Append malformed lines to the quarantine table, skipping those it already contains."""
    rejects.append(get_rejected_lines(filter_new_rows(lines, rejects, reread_filter)))


def filter_new_rows(
    df: DataFrame, table: Table, reread_filter: RereadFilter | None = None
) -> DataFrame:
    """Return the rows whose `seq` is not yet in `table`.

    Only the overlapping `seq` range is anti-joined. Other rows, which for a new log means all of them,
    avoid the shuffle, and Parquet statistics prune the rest of the table. Passing
    `reread_filter` avoids scanning `df` to find its `seq` range.
    """
    if table.latest() is None:
        return df
    existing_keys = (
        table.read()
        .select("seq")
        .where(reread_filter.seqs if reread_filter else _seq_range_predicate(df))
    )
    overlap_predicate = (
        f"{reread_filter.files} AND {_seq_range_predicate(existing_keys)}"
        if reread_filter
        else _seq_range_predicate(existing_keys)
    )
    return df.where(f"NOT ({overlap_predicate})").unionByName(
        df.where(overlap_predicate).join(existing_keys, "seq", "left_anti")
    )


def _seq_range_predicate(df: DataFrame) -> str:
    """Build a SQL predicate matching the range from the minimum to the maximum `seq` in `df`."""
    [[min_seq, max_seq]] = df.selectExpr("min(seq)", "max(seq)").collect()
    return "false" if min_seq is None else f"seq BETWEEN {min_seq} AND {max_seq}"


def _open_log_source(
    log: LogSource, store: Table, rejects: Table, order: FileOrder | None, growing: bool
) -> AbstractContextManager[tuple[DataFrame, RereadFilter | None]]:
    if isinstance(log, DataFrame):
        return nullcontext((log, None))

    def delete_truncated_lines(seqs: Sequence[int]) -> None:
        # This rewrites the table, but is only needed if a file previously treated as closed has grown.
        is_truncated = f"seq IN ({', '.join(map(str, seqs))})"
        for table in (store, rejects):
            if not table.read().where(is_truncated).isEmpty():
                table.replace(table.read().where(f"NOT {is_truncated}"))

    existing_keys = store.read().select("seq").union(rejects.read().select("seq"))
    return LogFileRegistry(
        store.spark, f"{store.path}/_log_files", delete_truncated_lines
    ).reading(log, existing_keys, order, growing)

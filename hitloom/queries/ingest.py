"""Queries for ingesting log lines into the request store and auditing rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.http import TOTAL_BYTES
from hitloom.functions.log_time import utc_offset_minutes
from hitloom.functions.sql import aliased_columns
from hitloom.operators.parsing import parse_timestamps
from hitloom.plans import ingest, rejects
from hitloom.queries import shared_sql as sql
from hitloom.queries.inputs import (
    load_log_lines,
    load_new_requests,
    stored_requests,
    copy_request_store,
)
from hitloom.reports import log_quality
from hitloom.scratch import new_scratch_path
from hitloom.sources import stores
from hitloom.sources.datasets import load, table_path
from hitloom.sources.day_store import DayPartitionedStore


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log into a new request store, quarantining malformed lines."""
    output_dir = new_scratch_path(spark, "ingest")
    return ingest.ingest_logs(
        spark,
        load_log_lines(spark, data_dir),
        f"{output_dir}/requests",
        f"{output_dir}/rejects",
    )


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line into its nine fields, without storing anything."""
    return load_new_requests(spark, data_dir)


PARSED_REQUESTS_SQL = f"SELECT seq, {sql.REQUEST_COLUMNS} FROM {sql.ACCEPTED}"


def cast_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each well-formed line's response size to a long, returning null for `-` or on 64-bit overflow."""
    return load_new_requests(spark, data_dir).select("seq", "size_in_bytes")


RESPONSE_SIZES_SQL = f"SELECT seq, size_in_bytes FROM {sql.ACCEPTED}"


def parquet_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored requests to a new store of size-limited Parquet files, and read it back."""
    return copy_request_store(spark, data_dir).read()


def parquet_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored requests' Parquet files as one table, validating its schema."""
    return stores.read_requests(spark, table_path(data_dir, "stored_requests"))


STORED_REQUESTS_SQL = f"SELECT seq, {sql.REQUEST_COLUMNS} FROM stored_requests"


def ingest_append_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to the store in three runs: a partial run, a resumed run and a no-op rerun."""
    store = copy_request_store(spark, data_dir)
    rejects_path = new_scratch_path(spark, "rejects")
    [initial_commit] = store.commits()
    lines = load_log_lines(spark, data_dir)
    [[first_file]] = lines.selectExpr("min(log_file)").collect()
    for batch in (lines.where(F.col("log_file") == first_file), lines, lines):
        ingest.ingest_logs(spark, batch, store.path, rejects_path, append=True)
    existing_requests = store.read_commits([initial_commit])
    new_requests = store.read_commits(store.commits()[1:])
    return existing_requests.selectExpr("*", "false AS is_new").union(
        new_requests.selectExpr("*", "true AS is_new")
    )


STORE_AFTER_INGEST_SQL = f"SELECT * FROM {sql.STORE_AFTER_INGEST}"


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every line that is not in combined log format."""
    quarantine = stores.open_quarantine_table(spark, new_scratch_path(spark, "rejects"))
    ingest.quarantine_rejects(load_log_lines(spark, data_dir), quarantine)
    return quarantine.read()


REJECTED_LINES_SQL = f"SELECT seq, log_file, line, reason FROM {sql.REJECTED}"


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each log file: counts of read, accepted, rejected and incomplete lines, and its time range."""
    return log_quality.audit_files(load_log_lines(spark, data_dir))


FILE_AUDIT_SQL = f"""
SELECT l.log_file, count(*) AS line_count, count(r.seq) AS accepted, count(*) - count(r.seq) AS rejected,
       count(r.seq) FILTER (size_in_bytes IS NULL) AS null_sizes,
       count(r.seq) FILTER (datetime IS NULL) AS unreadable_times,
       count(DISTINCT client) AS client_count, min(datetime) AS first_time, max(datetime) AS last_time
FROM access_log l LEFT JOIN {sql.with_timestamps(sql.ACCEPTED)} r ON r.seq = l.seq GROUP BY l.log_file"""


def reject_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by the first log field that fails to parse."""
    return log_quality.count_rejects_by_kind(load_log_lines(spark, data_dir))


REJECT_BREAKDOWN_SQL = rf"""
WITH checked AS (
    SELECT *, '^{sql.TOKEN_PATTERN} {sql.TOKEN_PATTERN} {sql.TOKEN_PATTERN}' AS p1, p1 || ' \[[^\]]+\]' AS p2,
           p2 || ' "[A-Z]+ [^ "]* HTTP/[0-9.]+"' AS p3, p3 || ' \d\d\d' AS p4, p4 || ' (\d+|-)' AS p5,
           p5 || ' "[^"]*"' AS p6
    FROM {sql.REJECTED})
SELECT CASE WHEN line IS NULL OR regexp_full_match(line, ' *') THEN 'blank'
            WHEN NOT regexp_matches(line, p1 || '( |$)') THEN 'identity'
            WHEN NOT regexp_matches(line, p2 || '( |$)') THEN 'time'
            WHEN NOT regexp_matches(line, p3 || '( |$)') THEN 'request'
            WHEN NOT regexp_matches(line, p4 || '( |$)') THEN 'status'
            WHEN NOT regexp_matches(line, p5 || '( |$)') THEN 'size'
            WHEN NOT regexp_matches(line, p6 || '( |$)') THEN 'referer'
            ELSE 'agent' END AS kind,
       count(*) AS line_count, count(DISTINCT line) AS distinct_lines, min(seq) AS first_seq,
       arg_min_null(line, seq) AS example
FROM checked GROUP BY kind"""


def reject_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute rejected lines, including attack attempts, to their originating client and session."""
    return log_quality.attribute_rejects(load_log_lines(spark, data_dir))


ATTRIBUTED_REJECTS_SQL = rf"""
WITH heads AS (
    SELECT seq, nullif(regexp_extract(line, head, 1), '') AS client, regexp_extract(line, head, 2) AS datetime
    FROM (SELECT *, '^({sql.TOKEN_PATTERN}) {sql.TOKEN_PATTERN} {sql.TOKEN_PATTERN} \[([^\]]+)\]' AS head FROM {sql.REJECTED})),
rejects AS (SELECT seq, client, datetime FROM {sql.with_timestamps("heads")}),
distances AS (
    SELECT seq, session_start, num_requests AS session_requests,
           greatest(date_diff('second', datetime, session_start), date_diff('second', session_end, datetime), 0)
               AS distance_s
    FROM rejects JOIN {sql.sessions(sql.ACCEPTED)} USING (client) WHERE datetime IS NOT NULL),
nearest AS (
    FROM distances WHERE distance_s <= 1200
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY distance_s, session_start) = 1)
FROM rejects LEFT JOIN nearest USING (seq)"""


def reject_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log's rejects into the accumulated reject history, deduplicating to one record per line."""
    history = rejects.RejectHistory(spark, new_scratch_path(spark, "reject-history"))
    history.start_from(load(spark, data_dir, "past_rejects"))
    history.merge(load_log_lines(spark, data_dir))
    return history.read()


REJECT_HISTORY_SQL = f"""
SELECT coalesce(p.seq, n.seq) AS seq, if(p.seq IS NULL, n.line, p.line) AS line, coalesce(p.reason, n.reason) AS reason,
       coalesce(p.copies, 0) AS past_copies, n.seq IS NOT NULL AS rejected_now
FROM (SELECT seq, line, reason, count(*) AS copies FROM past_rejects GROUP BY ALL) p
FULL JOIN {sql.REJECTED} n ON n.seq = p.seq"""


def reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert past rejects into the store if they are in common log format or have spaces in the request target."""
    past_rejects = load(spark, data_dir, "past_rejects")
    return rejects.recover_rejects(
        past_rejects,
        copy_request_store(spark, data_dir),
        new_scratch_path(spark, "still-rejected"),
    )


RECOVERED_REQUESTS_SQL = f"""
SELECT DISTINCT seq, {sql.REQUEST_COLUMNS} FROM {sql.parse_lines("past_rejects", sql.LENIENT_PATTERN)}
WHERE seq NOT IN (SELECT seq FROM stored_requests)"""


def parse_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged time into a timestamp and UTC offset; both are null if parsing fails."""
    offset_expr = (
        f"IF(instant IS NULL, NULL, {utc_offset_minutes('datetime')}) AS offset_minutes"
    )
    requests = parse_timestamps(stored_requests(spark, data_dir), into="instant")
    return requests.selectExpr("seq", "datetime", "instant", offset_expr)


INSTANTS_SQL = f"""
SELECT seq, logged AS datetime, r.datetime AS instant, offset_minutes FROM {sql.with_timestamps("stored_requests")} r"""


def store_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the request store partitioned by day, then read it back and summarize each partition."""
    store = DayPartitionedStore(spark, new_scratch_path(spark, "days"))
    store.write(stored_requests(spark, data_dir))
    agg_exprs = aliased_columns(
        row_count="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
        total_bytes=TOTAL_BYTES.of_rows(),
        file_count="count(DISTINCT _metadata.file_name)",
    )
    return store.read().groupBy("log_day").agg(*agg_exprs)


DAY_TOTALS_SQL = f"""
SELECT coalesce(strftime(datetime, '%Y-%m-%d'), 'unknown') AS log_day, count(*) AS row_count,
       min(seq) AS first_seq, max(seq) AS last_seq, {sql.BYTES} AS total_bytes
FROM {sql.with_timestamps("stored_requests")} GROUP BY log_day"""


def repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stored requests, which occur when log lines are shipped or ingested twice."""
    return log_quality.find_duplicate_requests(stored_requests(spark, data_dir))


REPEATED_REQUESTS_SQL = f"""
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies, client, datetime, method, request
FROM stored_requests GROUP BY {sql.REQUEST_COLUMNS} HAVING count(*) > 1"""


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order requests, which cause negative gaps, and report how late each one was."""
    return log_quality.find_late_requests(stored_requests(spark, data_dir))


LATE_REQUESTS_SQL = f"""
SELECT seq, client, datetime,
       max(datetime) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before,
       epoch_ms(latest_before) - epoch_ms(datetime) AS late_ms
FROM {sql.timed("stored_requests")} QUALIFY datetime < latest_before"""


def log_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic gaps longer than 20 minutes across the store and the new log combined."""
    return log_quality.find_traffic_gaps(
        stored_requests(spark, data_dir).union(load_new_requests(spark, data_dir))
    )


SILENCES_SQL = f"""
SELECT lag(datetime) OVER (ORDER BY datetime) AS last_before, datetime AS first_after,
       date_diff('second', last_before, first_after) AS silent_s
FROM (SELECT datetime FROM {sql.timed("stored_requests")} UNION SELECT datetime FROM {sql.timed(sql.ACCEPTED)})
QUALIFY silent_s > 1200"""

"""DuckDB SQL fragments shared by the `*_SQL` constants. Subqueries include their enclosing parentheses."""

REQUEST_COLUMNS = "client, userid, datetime, method, request, status, size_in_bytes, referer, user_agent"
BYTES = "sum(coalesce(size_in_bytes, 0))::BIGINT"
FAILED_COUNT = "count(*) FILTER (status[1] IN ('4', '5'))"

# Regexes for a token (no Unicode whitespace), a Combined Log Format line (strict and lenient) and a log timestamp.
TOKEN_PATTERN = r"[^\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_LINE_PREFIX_PATTERN = (
    rf'^({TOKEN_PATTERN}) {TOKEN_PATTERN} ({TOKEN_PATTERN}) \[([^\]]+)\] "([A-Z]+) '
)
LINE_PATTERN = (
    _LINE_PREFIX_PATTERN
    + r'([^ "]*) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-)( "([^"]*)" "([^"]*))'
)
LENIENT_PATTERN = (
    _LINE_PREFIX_PATTERN
    + r'([^"]*) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-)($| "([^"]*)" "([^"]*))'
)
_TIME_PATTERN = r"^(\d\d?)/([A-Za-z]{3})/(\d{4}):(\d\d):([0-5]\d):([0-5]\d) (?:Z|([+-])(\d\d):?([0-5]\d))$"


def parse_lines(lines: str, pattern: str = LINE_PATTERN) -> str:
    """Build a subquery that extracts request fields from lines matching `pattern`."""
    return f"""(
    SELECT * EXCLUDE (line, f), f.client, f.userid, f.datetime, f.method, f.request, f.status,
           try_cast(nullif(f.size, '-') AS BIGINT) AS size_in_bytes,
           if(f.tail = '', '-', f.referer) AS referer, if(f.tail = '', '-', f.agent) AS user_agent
    FROM (SELECT *, regexp_extract(line, '{pattern}', ['client', 'userid', 'datetime', 'method', 'request',
                                                       'status', 'size', 'tail', 'referer', 'agent']) AS f
          FROM {lines} WHERE regexp_matches(line, '{pattern}')))"""


def with_timestamps(requests: str) -> str:
    """Build a subquery that parses `datetime` to UTC (null if invalid) and adds `logged` (raw text) and `offset_minutes`."""
    return f"""(
    WITH pieces AS (
        SELECT *,
               regexp_extract(datetime, '{_TIME_PATTERN}', ['d', 'mon', 'y', 'h', 'mi', 's', 'sign', 'oh', 'om']) AS t
        FROM {requests}),
    clocks AS (
        SELECT *,
               list_position(string_split('jan feb mar apr may jun jul aug sep oct nov dec', ' '), lower(t.mon)) AS m,
               if(t.y > '0000' AND t.h < '24',
                  try_cast(t.y || '-' || m || '-' || t.d || ' ' || t.h || ':' || t.mi || ':' || t.s AS TIMESTAMP),
                  NULL) AS clock,
               coalesce(try_cast(t.oh AS INT) * 60 + try_cast(t.om AS INT), 0) * if(t.sign = '-', -1, 1) AS east
        FROM pieces)
    SELECT * EXCLUDE (t, m, clock, east) REPLACE (if(abs(east) <= 1080, clock - to_minutes(east), NULL) AS datetime),
           datetime AS logged, if(abs(east) <= 1080 AND clock IS NOT NULL, east, NULL) AS offset_minutes
    FROM clocks)"""


def timed(requests: str) -> str:
    """Build a subquery that keeps only requests with a valid timestamp."""
    return f"(FROM {with_timestamps(requests)} WHERE datetime IS NOT NULL)"


def with_gaps(requests: str, idle_minutes: int = 30) -> str:
    """Build a subquery that parses timestamps and adds global and in-session gaps and session IDs to every request."""
    return f"""(
    WITH gaps AS (
        SELECT *,
               (epoch_ms(datetime) - epoch_ms(lag(datetime) OVER (ORDER BY seq)))::DOUBLE AS datetime_delta_ms,
               epoch_ms(datetime)
                   - epoch_ms(lag(datetime) OVER (PARTITION BY client ORDER BY datetime NULLS LAST, seq)) AS idle,
               coalesce(idle > {idle_minutes * 60_000}, false)::INT AS is_break
        FROM {with_timestamps(requests)})
    SELECT * EXCLUDE (idle, is_break),
           client || '_' || sum(is_break) OVER (ORDER BY client, datetime NULLS LAST, seq) AS session_global_id,
           (sum(is_break) OVER (PARTITION BY client ORDER BY datetime NULLS LAST, seq))::BIGINT AS client_session_no,
           if(is_break = 1, 0, coalesce(idle, 0))::DOUBLE AS datetime_delta_ms_in_session
    FROM gaps)"""


def session_steps(requests: str, idle_minutes: int = 20) -> str:
    """Build a subquery of requests with valid timestamps, adding `session_start` and `step_no`."""
    return f"""(
    SELECT *, min(datetime) OVER own_session AS session_start, row_number() OVER own_session AS step_no
    FROM {with_gaps(requests, idle_minutes)} WHERE datetime IS NOT NULL
    WINDOW own_session AS (PARTITION BY client, client_session_no ORDER BY datetime, seq))"""


def sessions(requests: str, idle_minutes: int = 20) -> str:
    """Build a subquery that aggregates requests to one row per session."""
    return f"""(
    SELECT client, session_start, max(datetime) AS session_end,
           date_diff('second', session_start, max(datetime)) AS duration_s,
           count(*) AS num_requests, {BYTES} AS total_bytes, arg_min(request, step_no) AS entry_request,
           arg_min(referer, step_no) AS entry_referer, arg_max(request, step_no) AS exit_request
    FROM {session_steps(requests, idle_minutes)} GROUP BY client, session_start)"""


def with_cached_country(relation: str, keep_nulls: bool = False) -> str:
    """Build a subquery that adds each client's cached country, defaulting to `Unknown`."""
    is_missing = "g.ip IS NULL" if keep_nulls else "g.country_code IS NULL"
    return f"""(
    SELECT r.*, if({is_missing}, 'Unknown', g.country_code) AS country_code
    FROM {relation} r LEFT JOIN geo_cache g ON g.ip = r.client)"""


def with_resolved_country(relation: str) -> str:
    """Build a subquery that adds each client's country, using the geo service's first response on a cache miss."""
    return f"""(
    SELECT r.*, CASE WHEN g.ip IS NOT NULL THEN g.country_code WHEN a.ip IS NULL THEN 'Error'
                     ELSE a.country_code END AS country_code
    FROM {relation} r LEFT JOIN geo_cache g ON g.ip = r.client
                  LEFT JOIN (FROM {GEO_RESPONSES} WHERE attempt = 1) a ON a.ip = r.client)"""


def json_object(json_expr: str) -> str:
    """Build an expression that returns `json_expr` if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({json_expr}) THEN if(json_type({json_expr}) = 'OBJECT', {json_expr}, NULL) END"


def scaled(column: str) -> str:
    """Build a SELECT expression that min-max scales `column` to [0, 1] over all rows."""
    min_expr = f"(min({column}) OVER ())::DOUBLE"
    max_expr = f"(max({column}) OVER ())::DOUBLE"
    return f"({column} - {min_expr}) / if({max_expr} = {min_expr}, 1, {max_expr} - {min_expr}) AS {column}"


def fitted(relation: str) -> str:
    """Build a single-row subquery of the distinct `methods` and each numeric column's minimum (`low`) and range (`span`)."""
    return f"""(
    SELECT coalesce(list(DISTINCT method ORDER BY method), []) AS methods,
           [{", ".join(f"min({column})::DOUBLE" for column in NUMERIC_COLUMNS)}] AS low,
           [{", ".join(f"coalesce(nullif(max({column})::DOUBLE - min({column}), 0), 1)" for column in NUMERIC_COLUMNS)}] AS span
    FROM {relation})"""


# SELECT expressions that expect the result of `fitted` to be available as `f`.
FITTED_FEATURES = """[(m = method)::DOUBLE FOR m IN f.methods] AS indicators, method NOT IN f.methods AS unseen_method,
    (datetime_delta_ms - f.low[1]) / f.span[1] AS datetime_delta_ms,
    (datetime_delta_ms_in_session - f.low[2]) / f.span[2] AS datetime_delta_ms_in_session,
    (size_in_bytes - f.low[3]) / f.span[3] AS size_in_bytes"""
NUMERIC_COLUMNS = ("datetime_delta_ms", "datetime_delta_ms_in_session", "size_in_bytes")
SCALED_NUMERIC_COLUMNS = ", ".join(map(scaled, NUMERIC_COLUMNS))
STATISTICS = """avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value"""
ACCEPTED = parse_lines("access_log")
REJECTED = f"""(
    SELECT *, 'no_match' AS reason FROM access_log WHERE regexp_matches(line, '{LINE_PATTERN}') IS NOT TRUE)"""
STORE_AFTER_INGEST = f"""(
    SELECT seq, {REQUEST_COLUMNS}, false AS is_new FROM stored_requests
    UNION ALL
    SELECT seq, {REQUEST_COLUMNS}, true FROM {ACCEPTED} WHERE seq NOT IN (SELECT seq FROM stored_requests))"""
GEO_RESPONSES = f"""(
    WITH replies AS (SELECT *, {json_object("body")} AS document FROM geo_replies),
    codes AS (
        SELECT reply_id, arg_max_null(e.value ->> '$', e.id) AS code
        FROM replies, json_each(document) e WHERE e.key = 'country_code' GROUP BY reply_id)
    SELECT replies.reply_id, ip, row_number() OVER (PARTITION BY ip ORDER BY replies.reply_id) AS attempt,
           CASE WHEN elapsed_ms > 5000 OR document IS NULL THEN 'Error' WHEN codes.reply_id IS NULL THEN 'Unknown'
                ELSE code END AS country_code
    FROM replies LEFT JOIN codes ON codes.reply_id = replies.reply_id)"""

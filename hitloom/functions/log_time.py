"""Logged times, such as `05/Mar/2024:10:00:00 +0100`, and UTC calendar arithmetic."""

from hitloom.functions.sql import text

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# The log timestamp format, as a Spark datetime pattern and as a strict validation regex.
LOG_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss [XX][XXX]"
LOG_TIME_PATTERN = (
    r"^[0-9]{1,2}/[A-Za-z]{3}/(?!0000)[0-9]{4}:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r" (?:[+-](?:(?:0[0-9]|1[0-7]):?[0-5][0-9]|18:?00)|Z)\z"
)


def parse_log_time(log_time: str) -> str:
    """Parse a log time string into a timestamp, or null if it is invalid."""
    return f"IF({log_time} RLIKE {text(LOG_TIME_PATTERN)}, try_to_timestamp({log_time}, {text(LOG_TIME_FORMAT)}), NULL)"


def ntz_to_utc_timestamp(ntz_ts: str) -> str:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC. A cast would use the session time zone."""
    return f"timestamp_seconds(CAST({ntz_ts} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(20, 6)))"


def utc_offset_minutes(log_time: str) -> str:
    """Extract the offset in minutes east of UTC from a log time string that is known to be valid."""
    hhmm = (
        f"try_cast(translate(substring_index({log_time}, ' ', -1), 'Z:', '0') AS INT)"
    )
    return f"CAST({hhmm} div 100 * 60 + {hhmm} % 100 AS INT)"


def build_time_predicate(ts: str, operator: str, micros: int) -> str:
    """Compare a timestamp column with epoch microseconds, in a form that allows Parquet predicate pushdown.

    Spark rebases pushed-down literals to the Julian calendar, which lacks some historical dates, so
    values at or before the epoch are compared as integers instead.
    """
    return (
        f"{ts} {operator} timestamp_micros({micros})"
        if micros > 0
        else f"unix_micros({ts}) {operator} {micros}"
    )


def floor_time(ts: str, seconds: int) -> str:
    """Round `ts` down to the start of its UTC-aligned interval of the given length."""
    return (
        f"timestamp_seconds(unix_seconds({ts}) - pmod(unix_seconds({ts}), {seconds}))"
    )


def utc_date(ts: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({ts}) / {SECONDS_PER_DAY}) AS INT))"


def seconds_between(start: str, end: str) -> str:
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def millis_between(start: str, end: str) -> str:
    """Return the elapsed milliseconds as a double, negative if `end` is before `start`."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1000)"

"""Parse raw log lines into requests and log time strings into timestamps. All functions also support streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from hitloom.functions.log_format import (
    REQUEST_FIELDS,
    is_recoverable,
    is_well_formed,
    build_split_exprs,
)
from hitloom.functions.log_time import parse_log_time, ntz_to_utc_timestamp
from hitloom.functions.sql import aliased_exprs, quoted

NO_MATCH = "no_match"


def parse_lines(
    lines: DataFrame, keep: Sequence[str] = ("seq",), lenient: bool = False
) -> DataFrame:
    """Parse each well-formed `line`, returning the `keep` columns followed by the nine request fields.

    Malformed lines are dropped. `lenient` also accepts plain Common Log Format and spaces in the request target.
    """
    is_parsable = is_recoverable("line") if lenient else is_well_formed("line")
    return extract_request_fields(lines.where(is_parsable), keep)


def extract_request_fields(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Extract the request fields from lines already validated against the log format."""
    return lines.selectExpr(
        *keep, *aliased_exprs(**build_split_exprs("line"))
    ).selectExpr(*keep, *aliased_exprs(**REQUEST_FIELDS))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines that `parse_lines` drops, with a `reason` column."""
    return lines.where(f"NOT {is_well_formed('line')}").selectExpr(
        "*", f"'{NO_MATCH}' AS reason"
    )


def parse_timestamps(
    df: DataFrame,
    column: str = "datetime",
    into: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse log times as timestamps, in place or `into` a new column.

    An invalid value becomes null, or fails the job if `strict`. Existing timestamps pass through, and those
    without a time zone are interpreted as UTC.
    """
    source_col = quoted(column)
    parsed_expr = _timestamp_expr(df, column)
    if strict:
        error_expr = f"raise_error(concat('unreadable log time: ', {source_col}))"
        parsed_expr = (
            f"IF({source_col} IS NULL, NULL, coalesce({parsed_expr}, {error_expr}))"
        )
    return df.withColumn(into or column, F.expr(parsed_expr))


def filter_valid_timestamps(df: DataFrame, column: str = "datetime") -> DataFrame:
    """Parse `column` as a timestamp and drop rows where it is null or invalid."""
    # Without the generator, Catalyst inlines the conversion into the filter and each value is parsed twice.
    parsed_df = df.withColumn(
        column, F.expr(f"explode(array({_timestamp_expr(df, column)}))")
    )
    return parsed_df.where(f"{quoted(column)} IS NOT NULL")


def _timestamp_expr(df: DataFrame, column: str) -> str:
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return quoted(column)
    if isinstance(data_type, TimestampNTZType):
        return ntz_to_utc_timestamp(quoted(column))
    if isinstance(data_type, StringType):
        return parse_log_time(quoted(column))
    raise TypeError(
        f"{column} must hold logged times or timestamps, not {data_type.simpleString()}"
    )

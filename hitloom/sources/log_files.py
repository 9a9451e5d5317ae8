"""Read text log files into a single sequence of numbered lines.

Lines are never sorted or shuffled. Lines within an input split get consecutive IDs at read time,
so one offset row per split is enough to convert IDs to line numbers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitloom.functions.sql import aliased_exprs, aliased_columns
from hitloom.operators.joins import lookup_join
from hitloom.scratch import checkpoint, materialize

LINES_PER_BLOCK = 2**38

# Fits one row per split for about 200 TB of input. Broadcasting that is far cheaper than shuffling the log.
MAX_LISTING_BYTES = 256 * 1024 * 1024


def scan_log_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, directories or glob patterns into `log_file`, `line_no`, `log_no` and `line` columns.

    `line_no` is the 1-based line number within a file; `log_no` is the line number across all files
    in path order. Neither depends on how Spark splits the files. Invalid UTF-8 bytes become U+FFFD.
    Filtering on `log_file` skips the lines of other files without reading them.
    """
    lines, splits = _scan(spark, paths)
    offsets = splits.select("log_file", "_split", "_to_line_no", "_to_log_no")
    joined = lookup_join(
        lines,
        offsets,
        ["log_file", "_split"],
        spread_by="_id",
        max_bytes=MAX_LISTING_BYTES,
    )
    return joined.selectExpr(
        "log_file", "_id + _to_line_no AS line_no", "_id + _to_log_no AS log_no", "line"
    )


def _scan(
    spark: SparkSession, paths: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with their IDs, and the per-split offsets that convert IDs to line numbers."""
    scanned = spark.read.text(
        paths if isinstance(paths, str) else list(paths)
    ).selectExpr(
        *aliased_exprs(
            log_file="url_decode(replace(_metadata.file_path, '+', '%2B'))",
            _split="_metadata.file_block_start",
            _id="monotonically_increasing_id()",
            line="make_valid_utf8(value)",
        )
    )
    # Materialize the IDs: a rescan could assign splits to different partitions and generate different ones.
    lines = materialize(scanned, "lines")
    splits = lines.groupBy("log_file", "_split").agg(
        *aliased_columns(_lines="count(*)", _last_id="max(_id)")
    )
    offset_exprs = aliased_exprs(
        _to_log_no="sum(_lines) OVER (ORDER BY log_file, _split) - _last_id",
        _to_line_no="sum(_lines) OVER (PARTITION BY log_file ORDER BY _split) - _last_id",
    )
    return lines, checkpoint(splits.selectExpr("*", *offset_exprs))

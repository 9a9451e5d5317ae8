"""Read and merge JSON country cache files, each a single object mapping IP address to country code."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hitloom.folders import glob_paths
from hitloom.functions.json_objects import parse_object_entries
from hitloom.functions.sql import aliased_exprs, aliased_columns
from hitloom.geo.cache import CountryCache
from hitloom.scratch import checkpoint

logger = logging.getLogger(__name__)


def read_cache_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Return one row per file matching the paths or glob patterns: `file_id`, `path`, `saved_at`, `content`.

    A pattern with no matches yields a row with null content. A file that is not valid UTF-8 yields a row
    with empty content.
    """
    paths_by_pattern = {
        pattern: list(glob_paths(spark, pattern)) for pattern in patterns
    }
    # Spark's file scan skips empty files, so build the rows from the listing.
    exists_by_path = {
        path: bool(paths)
        for pattern, paths in paths_by_pattern.items()
        for path in paths or [pattern]
    }
    listing = [
        (file_id, path, exists_by_path[path])
        for file_id, path in enumerate(sorted(exists_by_path))
    ]
    binary_files = spark.read.load(
        [pattern for pattern, paths in paths_by_pattern.items() if paths], "binaryFile"
    )
    content = "IF(present, coalesce(try_validate_utf8(string(content)), ''), NULL)"
    return (
        spark.createDataFrame(listing, "file_id BIGINT, path STRING, present BOOLEAN")
        .join(binary_files, "path", "left")
        .selectExpr(
            "file_id",
            "path",
            *aliased_exprs(saved_at="modificationTime", content=content),
        )
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files that are not a valid JSON object, with `problem` set to `absent` or `damaged`."""
    unreadable = files.where(f"{parse_object_entries('content')} IS NULL")
    return unreadable.selectExpr(
        "* EXCEPT (content)", "IF(content IS NULL, 'absent', 'damaged') AS problem"
    )


def load_entries(files: DataFrame) -> DataFrame:
    """Return one row per file and address: `file_id`, `saved_at`, `ip` and the file's last `country_code` for it.

    Unreadable files are skipped entirely, never partially parsed, and their count is logged as a warning.
    """
    for problem, count in (
        find_unreadable_files(files).groupBy("problem").count().collect()
    ):
        logger.warning("treating %d %s country cache files as empty", count, problem)
    return (
        files.selectExpr(
            "file_id",
            "saved_at",
            f"posexplode({parse_object_entries('content')}) AS (place, entry)",
        )
        .groupBy("file_id", "saved_at", *aliased_columns(ip="entry.key"))
        .agg(*aliased_columns(country_code="max_by(entry.value, place)"))
    )


def merge_cache_files(cache: CountryCache, files: DataFrame) -> DataFrame:
    """Merge the files' entries into `cache` and return a reconciliation report with one row per address.

    An existing cache entry takes precedence, then the most recently modified file, then the highest `file_id`.
    The report contains the selected `country_code`, its `file_id` (null for the cache), and the number of
    `candidates` and of `distinct_values` among them.
    """
    cache_entries = cache.countries().selectExpr("*", "true AS cached")
    file_entries = load_entries(files).selectExpr("*", "false AS cached")
    report = checkpoint(
        cache_entries.unionByName(file_entries, allowMissingColumns=True)
        .groupBy("ip", "country_code")
        .agg(
            *aliased_columns(
                candidates="count(*)", source="max(struct(cached, saved_at, file_id))"
            )
        )
        .groupBy("ip")
        .agg(
            *aliased_columns(
                winner="max(struct(source, country_code))",
                candidates="sum(candidates)",
                distinct_values="count(country_code)",
            )
        )
        .selectExpr(
            "ip",
            *aliased_exprs(
                country_code="winner.country_code", file_id="winner.source.file_id"
            ),
            "candidates",
            "distinct_values",
        )
    )
    cache.add(report.where("file_id IS NOT NULL"))
    return report

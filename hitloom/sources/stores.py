"""The request store and the quarantine table for rejected lines."""

from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitloom.folders import escape_glob, glob_paths
from hitloom.functions.sql import aliased_columns
from hitloom.operators.joins import lookup_join
from hitloom.scratch import checkpoint
from hitloom.sources.log_files import LINES_PER_BLOCK, MAX_LISTING_BYTES
from hitloom.sources.schemas import REJECTS_SCHEMA, REQUESTS_SCHEMA
from hitloom.sources.tables import Table


def open_request_store(spark: SparkSession, path: str) -> Table:
    """Open the table of parsed requests: one row per `seq`, at most 250,000 rows per file."""
    return Table(spark, path, REQUESTS_SCHEMA)


def open_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Open the table of raw malformed lines: one row per `seq`."""
    return Table(spark, path, REJECTS_SCHEMA)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read a request store, or any directory of Parquet files, into one DataFrame.

    Raises ValueError, naming the file and column, if a request column is missing or has the wrong type in any file.
    """
    if not any(glob_paths(spark, f"{escape_glob(path)}/commit=*")):
        return _read_validated(spark, [escape_glob(path)], REQUESTS_SCHEMA)
    if not (commits := open_request_store(spark, path).commits()):
        raise FileNotFoundError(f"no complete table in {path}")
    return _read_validated(spark, [commit.files for commit in commits], REQUESTS_SCHEMA)


def read_unnumbered_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet request files written by another tool without a `seq` column, and assign one.

    Log order is inferred from the last number in each file name, then from row order within the file,
    so `part_250000` comes before `part_1000000`. Files are validated as in `read_requests`.
    """
    source_schema = StructType(
        [field for field in REQUESTS_SCHEMA if field.name != "seq"]
    )
    df = _read_validated(spark, [escape_glob(path)], source_schema)
    indexed = df.selectExpr(
        "*", "_metadata.file_name AS chunk", "_metadata.row_index AS row_no"
    )
    chunk_number_expr = r"try_cast(regexp_extract(chunk, r'(\d+)\D*$') AS BIGINT)"
    blocks = (
        indexed.select("chunk")
        .distinct()
        .selectExpr(
            "*", f"row_number() OVER (ORDER BY {chunk_number_expr}, chunk) AS block"
        )
    )
    joined = lookup_join(
        indexed,
        checkpoint(blocks),
        ["chunk"],
        spread_by="row_no",
        max_bytes=MAX_LISTING_BYTES,
    )
    return joined.selectExpr(
        f"block * {LINES_PER_BLOCK} + row_no AS seq", *source_schema.names
    )


def validate_requests(df: DataFrame) -> DataFrame:
    """Select the request columns of `df`. Raises ValueError listing any that are missing or have the wrong type."""
    _require_columns(df, REQUESTS_SCHEMA, "this")
    return df.selectExpr(*REQUESTS_SCHEMA.names)


def _read_validated(
    spark: SparkSession, patterns: Sequence[str], schema: StructType
) -> DataFrame:
    df = spark.read.schema(schema).parquet(*patterns).select(*schema.names)
    if not (files := df.inputFiles()):
        raise FileNotFoundError(f"no Parquet files in {', '.join(patterns)}")
    _validate_parquet_footers(spark, sorted(files), schema)
    if len(files) > 1:
        for [file] in _find_files_with_possible_missing_columns(df).toLocalIterator():
            _validate_parquet_footers(spark, [file], schema)
    return df


def _validate_parquet_footers(
    spark: SparkSession, uris: Sequence[str], schema: StructType
) -> None:
    """Validate the files' merged schema. On a type conflict, bisect the list to locate the invalid files."""
    paths = list(map(unquote, uris))
    try:
        merged = spark.read.option("mergeSchema", True).parquet(
            *map(escape_glob, paths)
        )
    except Py4JJavaError as exc:
        if "CANNOT_MERGE_SCHEMAS" not in str(exc):
            raise
        for half in (uris[: len(uris) // 2], uris[len(uris) // 2 :]):
            _validate_parquet_footers(spark, half, schema)
    else:
        _require_columns(
            merged,
            schema,
            paths[0] if len(paths) == 1 else f"one of {paths[0]} to {paths[-1]}",
        )


def _find_files_with_possible_missing_columns(df: DataFrame) -> DataFrame:
    """Find files that may be missing a column, which Spark reads as null.

    Only `size_in_bytes` normally contains nulls, so Parquet statistics let the scan skip all other data.
    """
    indexed = df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS row_no"
    )
    any_null = " OR ".join(
        f"{name} IS NULL" for name in df.columns if name != "size_in_bytes"
    )
    files_without_sizes = (
        indexed.groupBy("file")
        .agg(*aliased_columns(sizes="count(size_in_bytes)"))
        .where("sizes = 0")
    )
    return (
        indexed.where(f"row_no = 0 AND ({any_null})")
        .select("file")
        .union(files_without_sizes.select("file"))
        .distinct()
    )


def _require_columns(df: DataFrame, schema: StructType, source: str) -> None:
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"{source} is not a request table: " + "; ".join(errors))

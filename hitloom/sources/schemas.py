"""Schemas of the tables shared between jobs.

`seq` is a line's position in the log. It is unique and increases in write order, but may have
gaps. It is the only source of log order: row order within a file is not significant.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hitloom.functions.sql import quoted

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    return df.selectExpr(
        *(_cast_to_field(quoted(field.name), field) for field in schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as an empty relation."""
    return spark.sql(
        f"SELECT {', '.join(_cast_to_field('NULL', field) for field in schema)} WHERE false"
    )


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def _cast_to_field(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"


LINES_SCHEMA = columns(seq=LONG, log_file=TEXT, line=TEXT)
REQUESTS_SCHEMA = columns(
    seq=LONG,
    client=TEXT,
    userid=TEXT,
    datetime=TEXT,
    method=TEXT,
    request=TEXT,
    status=TEXT,
    size_in_bytes=LONG,
    referer=TEXT,
    user_agent=TEXT,
)
REJECTS_SCHEMA = columns(seq=LONG, log_file=TEXT, line=TEXT, reason=TEXT)
HISTORICAL_REJECTS_SCHEMA = columns(seq=LONG, line=TEXT, reason=TEXT)
COUNTRIES_SCHEMA = columns(ip=TEXT, country_code=TEXT)
CACHE_FILES_SCHEMA = columns(file_id=LONG, saved_at=TIME, content=TEXT)
SERVICE_RESPONSES_SCHEMA = columns(
    reply_id=LONG, ip=TEXT, http_status=INT, elapsed_ms=INT, body=TEXT
)
NETWORKS_SCHEMA = columns(network=TEXT, country_code=TEXT)
CLIENT_LABELS_SCHEMA = columns(label_id=LONG, client=TEXT, label=TEXT, labelled_at=TIME)

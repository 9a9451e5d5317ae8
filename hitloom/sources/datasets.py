"""A site's input tables, stored in a single directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.sources import schemas

SCHEMAS = {
    "access_log": schemas.LINES_SCHEMA,
    "stored_requests": schemas.REQUESTS_SCHEMA,
    "past_rejects": schemas.HISTORICAL_REJECTS_SCHEMA,
    "geo_cache": schemas.COUNTRIES_SCHEMA,
    "geo_cache_files": schemas.CACHE_FILES_SCHEMA,
    "geo_replies": schemas.SERVICE_RESPONSES_SCHEMA,
    "geo_networks": schemas.NETWORKS_SCHEMA,
    "client_labels": schemas.CLIENT_LABELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Known tables use an explicit schema, which avoids a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))

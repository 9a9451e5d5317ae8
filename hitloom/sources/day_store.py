"""A request store partitioned by UTC day, so that jobs can read only the date range they need.

Writes are staged in `_incoming`. Once a write completes, each staged partition replaces the matching
`log_day=<day>` partition, and the previous version is moved to `_replaced`. Rewriting a day therefore
never duplicates rows, and no files are deleted.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hitloom.folders import escape_glob, exists, glob_paths, move
from hitloom.functions.log_time import parse_log_time, utc_date
from hitloom.sources.schemas import REQUESTS_SCHEMA
from hitloom.sources.stores import validate_requests
from hitloom.sources.tables import ROWS_PER_FILE

UNKNOWN_DAY = "unknown"


class DayPartitionedStore:
    """A request store at `path`. Requests with an unparseable timestamp go to the `unknown` partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, requests: DataFrame) -> None:
        """Overwrite the day partitions present in `requests`, leaving all other partitions unchanged."""
        self._publish_incoming()
        log_day = f"coalesce(CAST({utc_date(parse_log_time('datetime'))} AS STRING), '{UNKNOWN_DAY}') AS log_day"
        # Rebalance to avoid small files and to split large days across multiple tasks.
        rebalanced = (
            validate_requests(requests)
            .selectExpr("*", log_day)
            .hint("rebalance", "log_day")
        )
        writer = rebalanced.write.partitionBy("log_day").option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.path}/_incoming/{uuid.uuid4().hex}")
        self._publish_incoming()

    def read(self, between: tuple[date, date] | None = None) -> DataFrame:
        """Read requests with their `log_day`, optionally pruning partitions to the inclusive date range `between`."""
        self._publish_incoming()
        requests = self.spark.read.schema(
            f"{REQUESTS_SCHEMA.toDDL()}, log_day STRING"
        ).parquet(escape_glob(self.path))
        return (
            requests
            if between is None
            else requests.where(requests.log_day.between(*map(date.isoformat, between)))
        )

    def _publish_incoming(self) -> None:
        """Publish staged partitions from completed writes, including any left by an interrupted job."""
        for staged_path in glob_paths(
            self.spark, f"{escape_glob(self.path)}/_incoming/*/log_day=*"
        ):
            write_id, partition_dir = staged_path.split("/")[-2:]
            if exists(self.spark, f"{self.path}/_incoming/{write_id}/_SUCCESS"):
                if exists(self.spark, f"{self.path}/{partition_dir}"):
                    move(
                        self.spark,
                        f"{self.path}/{partition_dir}",
                        f"{self.path}/_replaced/{write_id}/{partition_dir}",
                    )
                move(self.spark, staged_path, f"{self.path}/{partition_dir}")

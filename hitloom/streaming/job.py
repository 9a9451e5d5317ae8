"""Shared streaming infrastructure: the file source, checkpointing and exactly-once micro-batch writes."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hitloom.folders import escape_glob, read_text_file
from hitloom.scratch import cached
from hitloom.session import clone_session
from hitloom.sources.keyed_tables import KeyedTable
from hitloom.sources.schemas import LINES_SCHEMA
from hitloom.sources.tables import NARROW_ROWS_PER_FILE, Table


def read_line_stream(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Stream Parquet files with `seq`, `log_file` and `line` columns from `input_dir`, oldest first.

    `partitions` sets the number of shuffle and state store partitions for a job on this stream, and defaults
    to the session's `spark.sql.shuffle.partitions`. It cannot be changed after the job's first start, so size
    it for future traffic.
    """
    if partitions is not None:
        spark = clone_session(spark, {"spark.sql.shuffle.partitions": str(partitions)})
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(escape_glob(input_dir))


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under `folder` and resume from the checkpoint there.

    After a restart, Spark replays the unfinished micro-batch. Every write includes the batch's
    label, so tables that have already committed it are skipped. A write that depends on a table's
    pre-batch state must therefore run before the write to that table.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, lines: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query on a stream of lines; `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = (
            self.transform(lines)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    @abstractmethod
    def transform(self, lines: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write(self, batch: DataFrame, label: str) -> None:
        """Update the tables with one micro-batch of `transform` output. The batch is cached and non-empty."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def table(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, NARROW_ROWS_PER_FILE)

    def keyed_table(
        self, name: str, schema: StructType, key: Sequence[str], **layout: Any
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key, **layout)

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # count() evaluates the whole batch, which Spark's state store requires even if every write is skipped.
            if batch.count():
                query_id = json.loads(
                    read_text_file(self.spark, f"{self.folder}/checkpoint/metadata")
                )["id"]
                self.write(batch, f"{query_id}-{batch_id}")

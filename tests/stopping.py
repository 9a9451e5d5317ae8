"""Fault injection helpers that fail a job at a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_writing(table_name: str) -> Iterator[None]:
    """Raise `Stopped` before any Parquet write under a directory named `table_name`."""
    original_write = DataFrameWriter.parquet

    def failing_write(writer: DataFrameWriter, path: str) -> None:
        if f"/{table_name}/" in path:
            raise Stopped(table_name)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", failing_write):
        yield

"""Parquet tables with atomic append and replace, which an interrupted job cannot corrupt.

A plain append is unsafe: Spark's next write to a directory also publishes the output of committed tasks
from a failed job. Each write therefore goes to a new subdirectory, `commit=<number>.<kind>.<label>.<random>`,
and becomes visible only once Spark writes its `_SUCCESS` marker. Nothing is overwritten or deleted.
Concurrent writers are not supported. For upserts, see `keyed_tables`.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitloom.folders import (
    escape_glob,
    exists,
    glob_paths,
    read_text_file,
    write_text_file,
)
from hitloom.sources.schemas import conform_to_schema, create_empty_df

ROWS_PER_FILE = 250_000
NARROW_ROWS_PER_FILE = 5_000_000

_APPEND, _REPLACE = "append", "replace"


@dataclass(frozen=True)
class Commit:
    """A completed write. `files` is a glob pattern matching its data files."""

    number: int
    kind: str
    label: str
    files: str


@dataclass(frozen=True)
class Table:
    """A table in the directory `path`, which need not exist yet. If omitted, `schema` is inferred from the files.

    A write may include a `label` of the form `<writer>-<number>`, without dots or slashes. The write is
    skipped if that writer has already committed the same or a higher number, regardless of later writes
    or compactions. This makes replaying a micro-batch idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    rows_per_file: int = ROWS_PER_FILE

    def latest(self) -> Commit | None:
        return next(self._newest_first(), None)

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first: the latest full snapshot and all commits after it."""
        return list(self._live())[::-1]

    def superseded(self) -> list[Commit]:
        """Return the commits that new reads no longer need, for the operator's retention job."""
        return list(self._newest_first())[len(self.commits()) :]

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the result."""
        return self.read_commits(self.commits())

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        if commits:
            reader = (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            )
            return reader.parquet(*(commit.files for commit in commits))
        if self.schema is None:
            raise FileNotFoundError(f"no complete table in {self.path}")
        return create_empty_df(self.spark, self.schema)

    def append(self, rows: DataFrame, label: str = "") -> Commit:
        return self._commit(rows, _APPEND, label)

    def replace(self, rows: DataFrame, label: str = "") -> Commit:
        """Atomically replace the table's contents with `rows`. Readers see the old data until the write completes."""
        return self._commit(rows, _REPLACE, label)

    def compact(self) -> Commit:
        """Rewrite the table as one commit, so that reads open fewer files."""
        return self.replace(self.read())

    def has(self, label: str) -> bool:
        """Return whether a write with this label would be skipped as already committed."""
        writer_id, number = _parse_label(label)
        return number <= next(
            (
                last_committed
                for name, last_committed in self._progress()
                if name == writer_id
            ),
            -1,
        )

    def _commit(self, rows: DataFrame, kind: str, label: str) -> Commit:
        latest = self.latest()
        if label and self.has(label):
            return latest
        number = latest.number + 1 if latest else 0
        commit_dir = (
            f"{self.path}/commit={number:010d}.{kind}.{label}.{uuid.uuid4().hex[:8]}"
        )
        commit = Commit(number, kind, label, escape_glob(commit_dir))
        # Carry writer progress over to the full snapshot, because earlier commits may be expired.
        if kind == _REPLACE and (progress := dict(reversed(list(self._progress())))):
            write_text_file(
                self.spark, self._progress_file(commit), json.dumps(progress)
            )
        writer = (
            rows if self.schema is None else conform_to_schema(rows, self.schema)
        ).write
        writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            commit_dir
        )
        return commit

    def _progress(self) -> Iterator[tuple[str, int]]:
        """Yield committed `(writer ID, number)` pairs, with each writer's highest number first."""
        for commit in self._live():
            if commit.label:
                yield _parse_label(commit.label)
            if commit.kind == _REPLACE and exists(
                self.spark, self._progress_file(commit)
            ):
                yield from json.loads(
                    read_text_file(self.spark, self._progress_file(commit))
                ).items()

    def _progress_file(self, commit: Commit) -> str:
        return f"{self.path}/_labels/{commit.number:010d}.{commit.files.rpartition('.')[2]}.json"

    def _live(self) -> Iterator[Commit]:
        for commit in self._newest_first():
            yield commit
            if commit.kind == _REPLACE:
                return

    def _newest_first(self) -> Iterator[Commit]:
        root = escape_glob(self.path)
        for commit_dir in glob_paths(self.spark, f"{root}/commit=*"):
            if exists(self.spark, f"{commit_dir}/_SUCCESS"):
                number, kind, label, _ = commit_dir.rpartition("commit=")[2].split(".")
                yield Commit(int(number), kind, label, escape_glob(commit_dir))
        # Parquet files directly under the table root predate all commits.
        root_files = f"{root}/[^._]*.parquet"
        if any(glob_paths(self.spark, root_files)):
            yield Commit(-1, _APPEND, "", root_files)


def _parse_label(label: str) -> tuple[str, int]:
    writer_id, _, number = label.rpartition("-")
    return writer_id, int(number)

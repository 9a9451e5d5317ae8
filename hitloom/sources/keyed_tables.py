"""Merge-on-read Parquet tables for mutable data such as sessions or streaming state. Write cost scales with the change.

Rows are partitioned, for example by day. A write stores only its input rows, appending one segment to
each affected partition, and a read scans only the requested partitions. When a partition accumulates
several segments of the same tier they are compacted into one, so a row is rewritten a logarithmic number
of times, and only when its own partition is written to.

A small manifest file, written last, lists every partition's segments and commits the write. Files are
never overwritten or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitloom.folders import (
    escape_glob,
    glob_paths,
    move,
    read_text_file,
    write_text_file,
)
from hitloom.functions.log_time import SECONDS_PER_DAY
from hitloom.functions.sql import quoted
from hitloom.operators.joins import filter_by_keys
from hitloom.session import clone_session
from hitloom.sources.schemas import (
    BOOLEAN,
    LONG,
    columns,
    conform_to_schema,
    create_empty_df,
)
from hitloom.sources.tables import NARROW_ROWS_PER_FILE

TOMBSTONE_COLUMN = "_removed"
RUNS_PER_FOLD = 8
DEFAULT_NUM_BUCKETS = 16

_SINGLE_PARTITION = "0"
_PART, _VERSION = "_part", "_version"
# Use small splits: a write sorts each task's rows, which take over ten times their Parquet size in memory.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

RowFilter = Callable[[DataFrame], DataFrame]
ChangeCallback = Callable[[DataFrame], None]


def day_partition_expr(timestamp_expr: str) -> str:
    """Return a partition expression for UTC days since the Unix epoch. Null timestamps map to day 0."""
    return f"coalesce(floor(unix_seconds({timestamp_expr}) / {SECONDS_PER_DAY}), 0)"


def hash_partition_expr(column: str, num_buckets: int = DEFAULT_NUM_BUCKETS) -> str:
    return (
        f"pmod(xxhash64({column}), {num_buckets:d})"
        if num_buckets > 1
        else _SINGLE_PARTITION
    )


class _Segment(NamedTuple):
    """Files in one partition: their directory, how many writes they cover, and whether they may supersede older rows."""

    folder: str
    writes: int
    overrules: bool


@dataclass
class _Manifest:
    """Table state as of commit `number`, including that commit's `label` and the partitions it `touched`."""

    part: str
    number: int = -1
    label: str = ""
    touched: list[str] = field(default_factory=list)
    runs: dict[str, list[_Segment]] = field(default_factory=dict)
    reaches: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored at `path`, which need not exist yet.

    A write is skipped if the previous one had the same `label`, which makes streaming replays idempotent.

    Attributes:
        key: The primary key columns, which must not be null.
        part: An integer SQL expression for a row's partition. Its value must not change when the row is updated.
            An existing table keeps the expression it was created with.
        reach: An integer SQL expression whose maximum is tracked per partition as a high-water mark.
        cluster_by: Columns to sort each segment by, enabling data skipping for filters on them.
        skip_damaged: Whether to ignore corrupt files. Use only to salvage data that can be rebuilt.
        codec: The compression codec for new files. Defaults to the session setting.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    part: str = _SINGLE_PARTITION
    reach: str | None = None
    cluster_by: Sequence[str] = ()
    skip_damaged: bool = False
    codec: str | None = None

    def next_number(self) -> int:
        """Return the next commit number. Numbering starts at 0."""
        return self._index().number + 1

    def last_label(self) -> str:
        return self._index().label

    def last_touched(self) -> list[int]:
        """Return the partitions affected by the last write."""
        return list(map(int, self._index().touched))

    def reaches(self) -> dict[int, int]:
        return {
            int(partition): high_water_mark
            for partition, high_water_mark in self._index().reaches.items()
        }

    def superseded(self) -> list[str]:
        """List directories not referenced by the current manifest, for a retention job. Call only between writes."""
        live_dirs = {
            f"{segment.folder}/{_PART}={partition}"
            for partition, segments in self._index().runs.items()
            for segment in segments
        }
        written_paths = glob_paths(
            self.spark, f"{escape_glob(self.path)}/run-*/{_PART}=*"
        )
        return [
            path
            for path in written_paths
            if "/".join(path.split("/")[-2:]) not in live_dirs
        ]

    def read(
        self, partitions: Collection[int] | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read a snapshot of the given partitions, or of all by default. Later writes do not change the result.

        `only` filters rows before deduplication. If it keeps a version of a row, it must keep all later versions.
        """
        return (
            self._newest_versions(self._runs(partitions), only)
            .where(f"NOT {TOMBSTONE_COLUMN}")
            .drop(TOMBSTONE_COLUMN, _VERSION)
        )

    def versions(self, partitions: Collection[int]) -> DataFrame:
        """Read every stored row version in `partitions`. This avoids a shuffle and suits immutable columns."""
        return self._scan(self._runs(partitions)).drop(_VERSION)

    def written_since(self, commit_number: int) -> DataFrame:
        """Read the rows written at or after `commit_number`. Older segments are not scanned."""
        min_dir_prefix = f"run-{commit_number:010d}"
        recent_segments = {
            partition: [
                segment for segment in segments if segment.folder >= min_dir_prefix
            ]
            for partition, segments in self._index().runs.items()
        }
        return (
            self._newest_versions(recent_segments)
            .where(f"NOT {TOMBSTONE_COLUMN} AND {_VERSION} >= {commit_number}")
            .drop(TOMBSTONE_COLUMN, _VERSION)
        )

    def find(self, keys: DataFrame) -> DataFrame:
        """Look up rows matching `keys`, a materialized or cheap DataFrame of key columns that determine the partition."""
        partitions = {
            partition
            for [partition] in keys.selectExpr(self._index().part).distinct().collect()
        }
        return self.read(partitions, lambda df: filter_by_keys(df, keys))

    def insert(self, df: DataFrame, label: str = "") -> None:
        """Append rows whose keys have never been in the table, so reads do not need to deduplicate them."""
        self._commit(df, label, overrules=False)

    def upsert(
        self,
        df: DataFrame,
        label: str = "",
        gathered: bool = False,
        before_commit: ChangeCallback | None = None,
    ) -> None:
        """Insert or replace rows, one per key. Rows with `TOMBSTONE_COLUMN` set to true delete their key.

        Set `gathered` to skip the shuffle when each task already holds rows for only a few table partitions.
        `before_commit` receives the written rows, read back in that layout. If it fails, the table is unchanged.
        """
        self._commit(
            df, label, overrules=True, gathered=gathered, before_commit=before_commit
        )

    def compact(self) -> None:
        """Compact each partition into a single segment."""
        manifest = self._index()
        manifest.number += 1
        self._fold(manifest, dict(manifest.runs))
        self._publish(manifest)

    def _commit(
        self,
        df: DataFrame,
        label: str,
        overrules: bool,
        gathered: bool = False,
        before_commit: ChangeCallback | None = None,
    ) -> None:
        manifest = self._index()
        if label and label == manifest.label:
            return
        manifest.number, manifest.label = manifest.number + 1, label
        metadata_exprs = [
            f"{manifest.number}L AS {_VERSION}",
            *(
                []
                if TOMBSTONE_COLUMN in df.columns
                else [f"false AS {TOMBSTONE_COLUMN}"]
            ),
        ]
        segment_dir, manifest.touched = self._write(
            df.selectExpr("*", *metadata_exprs), manifest, gathered
        )
        for partition in manifest.touched:
            manifest.runs.setdefault(partition, []).append(
                _Segment(segment_dir, 1, overrules)
            )
        new_segments = {
            partition: manifest.runs[partition][-1:] for partition in manifest.touched
        }
        if before_commit:
            before_commit(
                replace(self, spark=clone_session(self.spark, _SMALL_SPLIT_CONF))
                ._scan(new_segments)
                .drop(_VERSION)
            )
        if self.reach:
            written_rows = self._scan(new_segments)
            for partition, batch_max in (
                written_rows.groupBy(F.expr(manifest.part))
                .agg(F.expr(f"max({self.reach})"))
                .collect()
            ):
                manifest.reaches[str(partition)] = max(
                    batch_max, manifest.reaches.get(str(partition), batch_max)
                )

        while to_compact := {
            partition: segments
            for partition in manifest.touched
            if (segments := _select_segments_to_compact(manifest.runs[partition]))
        }:
            self._fold(manifest, to_compact)
        self._publish(manifest)

    def _fold(
        self, manifest: _Manifest, trailing_segments: Mapping[str, Sequence[_Segment]]
    ) -> None:
        """Replace the given trailing segments of each partition with one compacted segment."""
        segment_dir, written_partitions = self._write(
            self._newest_versions(trailing_segments), manifest
        )
        for partition, segments in trailing_segments.items():
            compacted = _Segment(
                segment_dir,
                sum(segment.writes for segment in segments),
                any(segment.overrules for segment in segments),
            )
            manifest.runs[partition] = manifest.runs[partition][: -len(segments)] + [
                compacted
            ] * (partition in written_partitions)

    def _write(
        self, df: DataFrame, manifest: _Manifest, gathered: bool = False
    ) -> tuple[str, list[str]]:
        """Write `df` to a new directory and return the directory name and the partitions written."""
        segment_dir = f"run-{manifest.number:010d}-{uuid.uuid4().hex[:8]}"
        df = conform_to_schema(df, self._stored_schema()).selectExpr(
            "*", f"CAST({manifest.part} AS BIGINT) AS {_PART}"
        )
        if manifest.part != _SINGLE_PARTITION:
            # Rebalance to avoid small files and to split large partitions across multiple tasks.
            df = (df if gathered else df.hint("rebalance", _PART)).sortWithinPartitions(
                _PART, *self.cluster_by
            )
        writer = df.write.partitionBy(_PART).option(
            "maxRecordsPerFile", NARROW_ROWS_PER_FILE
        )
        (writer.option("compression", self.codec) if self.codec else writer).parquet(
            f"{self.path}/{segment_dir}"
        )
        written_paths = glob_paths(
            self.spark, f"{escape_glob(self.path)}/{segment_dir}/{_PART}=*"
        )
        return segment_dir, [path.rpartition("=")[2] for path in written_paths]

    def _runs(self, partitions: Collection[int] | None) -> dict[str, list[_Segment]]:
        return {
            partition: segments
            for partition, segments in self._index().runs.items()
            if partitions is None or int(partition) in partitions
        }

    def _newest_versions(
        self,
        segments_by_partition: Mapping[str, Sequence[_Segment]],
        only: RowFilter | None = None,
    ) -> DataFrame:
        to_deduplicate = {
            partition: segments
            for partition, segments in segments_by_partition.items()
            if any(segment.overrules for segment in segments[1:])
        }
        already_unique = {
            partition: segments
            for partition, segments in segments_by_partition.items()
            if partition not in to_deduplicate
        }
        if to_deduplicate and already_unique and not only:
            # Rows never change partition, so partitions without updates can skip the deduplication shuffle.
            return self._scan(already_unique).union(
                self._newest_versions(to_deduplicate)
            )
        df = (
            only(self._scan(segments_by_partition))
            if only and segments_by_partition
            else self._scan(segments_by_partition)
        )
        if not to_deduplicate:
            return df
        version_rank = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, self.key))} ORDER BY {_VERSION} DESC)"
        return (
            df.selectExpr("*", f"{version_rank} AS _age").where("_age = 1").drop("_age")
        )

    def _scan(
        self, segments_by_partition: Mapping[str, Sequence[_Segment]]
    ) -> DataFrame:
        paths = [
            f"{escape_glob(self.path)}/{segment.folder}/{_PART}={partition}"
            for partition, segments in segments_by_partition.items()
            for segment in segments
        ]
        reader = self.spark.read.schema(self._stored_schema()).option(
            "ignoreCorruptFiles", self.skip_damaged
        )
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self._stored_schema())
        )

    def _stored_schema(self) -> StructType:
        return StructType(
            [*self.schema, *columns(**{TOMBSTONE_COLUMN: BOOLEAN, _VERSION: LONG})]
        )

    def _index(self) -> _Manifest:
        latest_path = next(
            glob_paths(self.spark, f"{escape_glob(self.path)}/_index/*.json"), None
        )
        manifest = (
            _Manifest(**json.loads(read_text_file(self.spark, latest_path)))
            if latest_path
            else _Manifest(self.part)
        )
        manifest.runs = {
            partition: [_Segment(*segment) for segment in segments]
            for partition, segments in manifest.runs.items()
        }
        return manifest

    def _publish(self, manifest: _Manifest) -> None:
        temp_path = f"{self.path}/_index/{uuid.uuid4().hex}.draft"
        write_text_file(self.spark, temp_path, json.dumps(asdict(manifest)))
        move(self.spark, temp_path, f"{self.path}/_index/{manifest.number:010d}.json")


def _select_segments_to_compact(segments: Sequence[_Segment]) -> Sequence[_Segment]:
    candidates = segments[-RUNS_PER_FOLD:]
    return (
        candidates
        if len(candidates) == RUNS_PER_FOLD
        and candidates[0].writes <= candidates[-1].writes
        else []
    )

"""Track text log files across runs as they are appended to, renamed and rotated.

Each file is assigned a permanent block of `seq` numbers. Files are identified by content, not name: a
file matches a registry entry if it starts with all the lines previously read for that entry. A file whose
size and modification time are already recorded is not opened. The registry has one small row per file.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import count
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hitloom.folders import FileStatus, escape_glob, get_file_status, read_last_byte
from hitloom.functions.sql import aliased_columns, text
from hitloom.operators.joins import lookup_join
from hitloom.session import run_concurrently
from hitloom.sources.log_files import LINES_PER_BLOCK, MAX_LISTING_BYTES, scan_log_files
from hitloom.sources.schemas import (
    LINES_SCHEMA,
    LONG,
    TEXT,
    columns,
    create_literal_df,
    create_empty_df,
)
from hitloom.sources.tables import Table

logger = logging.getLogger(__name__)

# A sort key that puts paths in write order, oldest first.
FileOrder = Callable[[str], Any]

_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".zstd", ".lz4", ".snappy", ".deflate")
# A digest is the XOR of the line hashes.
_LINE_HASH = "xxhash64(line_no, line)"
_REGISTRY_SCHEMA = columns(
    block=LONG,
    log_file=TEXT,
    size=LONG,
    modified=LONG,
    lines=LONG,
    first_line=LONG,
    digest=LONG,
    cut_digest=LONG,
)


def rotation_order(path: str) -> tuple[str, int]:
    """Oldest first among rotated logs: `access.log.10.gz`, `access.log.2`, `access.log.1`, `access.log`."""
    match = re.fullmatch(r"(.*)\.([0-9]+)(?:\.[a-z][a-z0-9]*)?", path)
    return (match[1], -1 - int(match[2])) if match else (path, 0)


class RereadFilter(NamedTuple):
    """Predicates on `log_file` and `seq`. Both match every line that a previous run may have stored."""

    files: str = "false"
    seqs: str = "false"


class _RegistryEntry(NamedTuple):
    """The recorded state of one log file.

    Attributes:
        size, modified: The file status after all its lines were stored; None until then.
        first_line, digest: The hash of the first line, and the digest of all complete `lines`.
        cut_digest: The digest including the unterminated last line, if one was stored.
    """

    block: int
    log_file: str
    size: int | None
    modified: int | None
    lines: int
    first_line: int | None
    digest: int | None
    cut_digest: int | None


class LogFileRegistry:
    """Registry of the files ingested into a store, persisted as a table at `path`.

    `withdraw` is called with the `seq` values of lines that were stored while partially written, and must delete them.
    """

    def __init__(
        self, spark: SparkSession, path: str, withdraw: Callable[[Sequence[int]], None]
    ):
        self.spark = spark
        self.table = Table(spark, path, _REGISTRY_SCHEMA)
        self.withdraw = withdraw

    @contextmanager
    def reading(
        self,
        paths: str | Sequence[str],
        stored: DataFrame,
        sort_key: FileOrder | None = None,
        growing: bool = False,
    ) -> Iterator[tuple[DataFrame, RereadFilter]]:
        """Yield the numbered lines of new and changed files, and a filter for lines that may already be stored.

        The lines are marked as stored when the context exits without an error. A line gets the same `seq`
        in every run. New files are assigned blocks after all those in `stored`, ordered by `sort_key`.
        The default is the order of `paths`, then by name within a directory or glob pattern. Set `growing`
        if files may still be appended to; an unterminated last line is then deferred to a later run.
        """
        registry = {
            row.block: _RegistryEntry(*row)
            for row in sorted(self.table.read().collect())
        }
        changed, unchanged = self._compare_statuses(
            self._list(paths, sort_key), registry.values()
        )
        if not changed:
            yield create_empty_df(self.spark, LINES_SCHEMA), RereadFilter()
            if registry != registry | unchanged:
                self._save(registry | unchanged)
            return

        lines = scan_log_files(self.spark, [escape_glob(file.path) for file in changed])
        files = self._describe(changed, lines)
        first_block = _find_next_free_block(stored, max(registry, default=None))
        unmatched_entries = [
            entry for block, entry in registry.items() if block not in unchanged
        ]
        entries, stale_seqs = self._identify(
            files, lines, unmatched_entries, first_block, growing
        )
        if stale_seqs:
            self.withdraw(stale_seqs)
        reread_filter = _build_reread_filter(
            [entry for entry in entries if entry.block in registry]
        )

        # Persist block assignments before storing any lines, so an interrupted run can be retried.
        registry |= unchanged | {entry.block: entry for entry in entries}
        self._save(registry)
        yield self._numbered(lines, entries, growing), reread_filter
        for entry in entries:
            if (file := files[entry.log_file]).is_complete:
                registry[entry.block] = entry._replace(
                    size=file.status.size, modified=file.status.modified
                )
        self._save(registry)

    def _list(
        self, paths: str | Sequence[str], sort_key: FileOrder | None
    ) -> list[FileStatus]:
        """List the non-empty files in sorted order."""
        paths = [paths] if isinstance(paths, str) else list(paths)
        listing = self.spark.read.format("binaryFile").load(paths)
        statuses = listing.selectExpr(
            "path", "length", "unix_millis(modificationTime)"
        ).collect()
        path_indexes = {}
        for index, path in enumerate([] if sort_key else paths):
            for uri in self.spark.read.text(path).inputFiles():
                path_indexes.setdefault(unquote(uri).replace(":///", ":/"), index)
        sort_key = sort_key or (lambda path: (path_indexes.get(path, len(paths)), path))
        return sorted(
            (FileStatus(*status) for status in statuses),
            key=lambda file: sort_key(file.path),
        )

    def _compare_statuses(
        self, files: Sequence[FileStatus], known_entries: Iterable[_RegistryEntry]
    ) -> tuple[list[FileStatus], dict[int, _RegistryEntry]]:
        """Return the new or changed files, and the entries of unchanged files with their current paths."""
        by_status = defaultdict(list)
        changed = []
        unchanged = {}
        for entry in known_entries:
            by_status[entry.size, entry.modified].append(entry)
        for file in files:
            candidates = sorted(
                by_status[file.size, file.modified],
                key=lambda entry: entry.log_file != file.path,
            )
            for entry in candidates:
                if entry.block not in unchanged and self._may_be_at(entry, file.path):
                    unchanged[entry.block] = entry._replace(log_file=file.path)
                    break
            else:
                changed.append(file)
        return changed, unchanged

    def _may_be_at(self, entry: _RegistryEntry, path: str) -> bool:
        """Check whether the entry's file could be at `path`. A file unchanged at its recorded path was not renamed."""
        recorded_status = FileStatus(entry.log_file, entry.size, entry.modified)
        return (
            entry.log_file == path
            or get_file_status(self.spark, entry.log_file) != recorded_status
        )

    def _describe(
        self, changed: Sequence[FileStatus], lines: DataFrame
    ) -> dict[str, _ScannedFile]:
        def is_complete(file: FileStatus) -> bool:
            if get_file_status(self.spark, file.path) != file:
                return False
            return (
                file.path.endswith(_COMPRESSED_EXTENSIONS)
                or read_last_byte(self.spark, file) in b"\r\n"
            )

        aggregations = aliased_columns(
            lines="count(*)",
            first_line="max(IF(line_no = 1, xxhash64(line), NULL))",
            digest="bit_xor(line_hash)",
            last_line_hash="max_by(line_hash, line_no)",
        )
        hashed = lines.selectExpr("*", f"{_LINE_HASH} AS line_hash")
        file_stats = {
            path: stats
            for path, *stats in hashed.groupBy("log_file").agg(*aggregations).collect()
        }
        changed = [file for file in changed if file.path in file_stats]
        complete_flags = run_concurrently(
            self.spark, *(partial(is_complete, file) for file in changed)
        )
        return {
            file.path: _ScannedFile(file, *file_stats[file.path], complete)
            for file, complete in zip(changed, complete_flags)
        }

    def _identify(
        self,
        files: dict[str, _ScannedFile],
        lines: DataFrame,
        known_entries: list[_RegistryEntry],
        first_block: int,
        growing: bool,
    ) -> tuple[list[_RegistryEntry], list[int]]:
        """Return an entry for each file with lines to store, and the `seq` values of stored lines that have changed.

        Each file is matched to an entry by longest prefix. Files and entries are both in write order, so
        identical files each match their own entry. An entry with no complete lines is matched by path.
        """
        by_match_key = defaultdict(list)
        for entry in known_entries:
            by_match_key[entry.first_line if entry.lines else entry.log_file].append(
                entry
            )
        candidates = {
            path: by_match_key[file.first_line] + by_match_key[path]
            for path, file in files.items()
        }
        digests = {
            (path, length): digest
            for path, file in files.items()
            for length, digest in file.digests()
        }
        prefixes = {
            (path, entry.lines + extra)
            for path in files
            for entry in candidates[path]
            for extra in (0, 1)
        }
        if missing_prefixes := {
            (path, length)
            for path, length in prefixes - digests.keys()
            if 0 < length < files[path].lines
        }:
            digests |= self._digests(lines, missing_prefixes)

        entries = {}
        stale_seqs = []
        free_blocks = count(first_block)
        for path, file in files.items():
            matches = (
                entry
                for entry in candidates[path]
                if digests.get((path, entry.lines)) == entry.digest
            )
            unassigned = (
                entry
                for entry in matches
                if entry.block not in entries and self._may_be_at(entry, path)
            )
            previous = max(unassigned, key=lambda entry: entry.lines, default=None)
            ingest_count = file.whole_lines if growing else file.lines
            if ingest_count < file.lines:
                logger.warning(
                    "the last line of %s is unfinished, and waits for a later run", path
                )
            if not ingest_count:
                continue
            block = previous.block if previous else next(free_blocks)
            cut_digest = previous and previous.cut_digest
            if cut_digest is not None and ingest_count > previous.lines:
                if digests[path, previous.lines + 1] != cut_digest:
                    stale_seqs.append(block * LINES_PER_BLOCK + previous.lines + 1)
                cut_digest = None
            if ingest_count > file.whole_lines:
                cut_digest = digests[path, ingest_count]
            digest = digests.get((path, file.whole_lines))
            entries[block] = _RegistryEntry(
                block,
                path,
                None,
                None,
                file.whole_lines,
                file.first_line,
                digest,
                cut_digest,
            )
        return list(entries.values()), stale_seqs

    def _digests(
        self, lines: DataFrame, prefixes: set[tuple[str, int]]
    ) -> dict[tuple[str, int], int]:
        """Compute the digest of each `(path, line count)` prefix, omitting prefixes longer than the file."""
        grouped_prefixes = create_literal_df(
            self.spark, columns(log_file=TEXT, length=LONG), prefixes
        ).groupBy("log_file")
        lengths_by_file = grouped_prefixes.agg(
            *aliased_columns(lengths="concat_ws(',', collect_list(string(length)))")
        )
        prefix_digests = (
            self._with_file_columns(
                lines.where(_log_file_predicate(path for path, _ in prefixes)),
                lengths_by_file,
            )
            .selectExpr(
                "*", "explode(CAST(split(lengths, ',') AS ARRAY<BIGINT>)) AS length"
            )
            .where("line_no <= length")
            .groupBy("log_file", "length")
            .agg(
                *aliased_columns(
                    digest="bit_xor(xxhash64(line_no, line))", lines="count(*)"
                )
            )
        )
        return {
            (row.log_file, row.length): row.digest
            for row in prefix_digests.where("lines = length").collect()
        }

    def _numbered(
        self, lines: DataFrame, entries: Sequence[_RegistryEntry], growing: bool
    ) -> DataFrame:
        blocks = create_literal_df(self.spark, _REGISTRY_SCHEMA, entries).select(
            "log_file", "block", "lines"
        )
        lines_to_ingest = self._with_file_columns(lines, blocks).where(
            "line_no <= lines" if growing else "true"
        )
        return lines_to_ingest.selectExpr(
            f"block * {LINES_PER_BLOCK} + line_no AS seq", "log_file", "line"
        )

    def _with_file_columns(
        self, lines: DataFrame, file_metadata: DataFrame
    ) -> DataFrame:
        return lookup_join(
            lines,
            file_metadata,
            ["log_file"],
            "inner",
            spread_by="line_no",
            max_bytes=MAX_LISTING_BYTES,
        )

    def _save(self, entries: dict[int, _RegistryEntry]) -> None:
        self.table.replace(
            create_literal_df(self.spark, _REGISTRY_SCHEMA, entries.values()).coalesce(
                1
            )
        )


class _ScannedFile(NamedTuple):
    """A file scanned in this run. `is_complete` means its last line is terminated and it has not changed since."""

    status: FileStatus
    lines: int
    first_line: int
    digest: int
    last_line_hash: int
    is_complete: bool

    @property
    def whole_lines(self) -> int:
        return self.lines if self.is_complete else self.lines - 1

    def digests(self) -> Iterator[tuple[int, int]]:
        """Yield `(line count, digest)` for the whole file, then for all but its last line."""
        yield self.lines, self.digest
        if self.lines > 1:
            yield self.lines - 1, self.digest ^ self.last_line_hash


def _find_next_free_block(stored: DataFrame, last_block: int | None) -> int:
    """Return the next unused block. Filtering past the last registered block lets Parquet statistics skip the rest."""
    unregistered = (
        stored
        if last_block is None
        else stored.where(f"seq >= {(last_block + 1) * LINES_PER_BLOCK}")
    )
    [[last_seq]] = unregistered.selectExpr("max(seq)").collect()
    return 1 + ((last_block or 0) if last_seq is None else last_seq // LINES_PER_BLOCK)


def _build_reread_filter(resumed_entries: Sequence[_RegistryEntry]) -> RereadFilter:
    if not resumed_entries:
        return RereadFilter()
    min_seq = min(entry.block for entry in resumed_entries) * LINES_PER_BLOCK + 1
    # Add 1 because `entry.lines` excludes an unterminated last line, even if it is ingested.
    max_seq = max(
        entry.block * LINES_PER_BLOCK + entry.lines + 1 for entry in resumed_entries
    )
    return RereadFilter(
        _log_file_predicate(entry.log_file for entry in resumed_entries),
        f"seq BETWEEN {min_seq} AND {max_seq}",
    )


def _log_file_predicate(paths: Iterable[str]) -> str:
    return f"log_file IN ({', '.join(map(text, sorted(set(paths))))})"

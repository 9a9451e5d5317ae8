"""A two-level index of an archive's captures, modeled on ZipNum CDX.

Each capture is a line that starts with its URL key. The sorted lines are stored in compressed blocks,
and a sparse directory records the first line of each block. A lookup is a binary search of the directory,
a range read of a block, and a binary search within that block. The index is sharded, with one directory
per shard, so that tasks can write it in parallel and a reader loads only the directories it needs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

from hitloom.llm.warc import MemberReader, MemberWriter, Page, MemberRange

_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^/?#\]]*\]|[^/?#:]*)([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORTS = (":80", ":443")
# Upper bound for prefix searches: sorts after every character in an index line.
_MAX_ASCII_CHAR = "\x7f"

# The first line of a block or shard, and the location of that block or of the shard's directory.
IndexEntry = tuple[str, MemberRange]


def url_key(uri: str) -> str:
    """`https://www.Shop.example/a?y=2&x=1#top` gives `example,shop)/a?x=1&y=2`, so that sites sort together."""
    host, port, path, query = _URL_PATTERN.match(uri.lower()).groups("")
    labels = host.strip(".").removeprefix("www.").split(".")
    host_key = host if labels[-1].isdigit() else ",".join(reversed(labels))
    query = "&".join(sorted(query.split("&")))
    return f"{host_key}{'' if port in _DEFAULT_PORTS else port}){path or '/'}{query and '?'}{query}"


def page_key_prefix(page: Page) -> str:
    """Return the prefix shared by the index lines of a page's captures."""
    return f"{url_key(page.uri)} {'-' if page.page_id is None else page.page_id} "


class Capture(NamedTuple):
    url_key: str
    page_id: int | None
    record_type: str
    digest: str
    file: str
    offset: int
    length: int

    @classmethod
    def parse(cls, line: str) -> Capture:
        key, page_id, record_type, digest, file, offset, length = line.split(" ")
        return cls(
            key,
            None if page_id == "-" else int(page_id),
            record_type,
            digest,
            file,
            int(offset),
            int(length),
        )

    @property
    def range(self) -> MemberRange:
        return MemberRange(self.file, self.offset, self.length)


def format_capture_line(
    page: Page, record_type: str, digest: str, location: MemberRange
) -> str:
    return f"{page_key_prefix(page)}{record_type} {digest} {location.file} {location.offset} {location.length}"


def write_shards(
    lines: Iterator[str], writer: MemberWriter, block_lines: int, shard_blocks: int
) -> Iterator[IndexEntry]:
    """Write sorted lines as shards (blocks followed by a directory), and yield one entry per shard."""

    def write_blocks() -> Iterator[IndexEntry]:
        while block := list(islice(lines, block_lines)):
            yield block[0], writer.append("\n".join(block).encode())

    entries = write_blocks()
    while directory := list(islice(entries, shard_blocks)):
        rows = (
            f"{first_line}\t{location.file}\t{location.offset}\t{location.length}"
            for first_line, location in directory
        )
        yield directory[0][0], writer.append("\n".join(rows).encode())


class IndexReader:
    """Searches the index within one task. Directories and blocks are LRU-cached, so sort lookups by key."""

    def __init__(self, member_reader: MemberReader, shards: Sequence[IndexEntry]):
        self._members = member_reader
        self._shards = shards
        self._directory = lru_cache(8)(self._read_directory)
        self._block = lru_cache(32)(self._read_lines)

    def blocks_for(self, prefix: str) -> Iterator[MemberRange]:
        """Yield the blocks that may contain lines with this prefix."""
        for shard in _find_ranges_for_prefix(self._shards, prefix):
            yield from _find_ranges_for_prefix(self._directory(shard), prefix)

    def captures_in(self, block: MemberRange, prefix: str) -> Iterable[Capture]:
        lines = self._block(block)
        return map(
            Capture.parse,
            lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _MAX_ASCII_CHAR
                )
            ],
        )

    def captures(self, prefix: str) -> Iterator[Capture]:
        for block in self.blocks_for(prefix):
            yield from self.captures_in(block, prefix)

    def _read_lines(self, location: MemberRange) -> list[str]:
        return self._members.read(location).decode().split("\n")

    def _read_directory(self, location: MemberRange) -> list[IndexEntry]:
        rows = (line.split("\t") for line in self._read_lines(location))
        return [
            (first_line, MemberRange(file, int(offset), int(length)))
            for first_line, file, offset, length in rows
        ]


def _find_ranges_for_prefix(
    entries: Sequence[IndexEntry], prefix: str
) -> list[MemberRange]:
    """Return the ranges of entries that start with the prefix, plus the preceding one, where matches may begin."""
    start, end = (
        bisect_left(entries, bound, key=itemgetter(0))
        for bound in (prefix, prefix + _MAX_ASCII_CHAR)
    )
    return [location for _, location in entries[max(start - 1, 0) : end]]

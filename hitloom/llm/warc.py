"""Read and write WARC 1.1 records and multi-member gzip files, with random access to members by byte range."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

RESPONSE, REVISIT = "response", "revisit"
NO_URI = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP, _GZIP_LEVEL = 31, 3
_MAX_OPEN_FILES = 16


class MemberRange(NamedTuple):
    """The location of a gzip member. The file path is relative so that an archive can be moved."""

    file: str
    offset: int
    length: int


class Page(NamedTuple):
    page_id: int | None
    uri: str

    def record_id(self, digest: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.uri} {self.page_id} {digest}')}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so that the URL is a valid header value."""
    return re.sub(r"[^!-~]+", lambda match: quote(match[0]), url) if url else NO_URI


@dataclass(frozen=True)
class WarcRecord:
    """A response or revisit record. Page ids are stored in two extension fields."""

    headers: Mapping[str, str]
    block: bytes

    @classmethod
    def of(
        cls, page: Page, payload: bytes, digest: str, date: str, original: Page | None
    ) -> WarcRecord:
        """Build a response record, or a revisit record without the payload if the page duplicates `original`."""
        headers = {
            "WARC-Type": REVISIT if original else RESPONSE,
            "WARC-Record-ID": page.record_id(digest),
            "WARC-Date": date,
            "WARC-Target-URI": page.uri,
            "WARC-Page-ID": page.page_id,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": original.record_id(digest),
                "WARC-Refers-To-Date": date,
                "WARC-Refers-To-Target-URI": original.uri,
                "WARC-Refers-To-Page-ID": original.page_id,
            }
        block = _HTTP_HEAD % len(payload) + (b"" if original else payload)
        return cls(
            {name: str(value) for name, value in headers.items() if value is not None},
            block,
        )

    @classmethod
    def parse(cls, data: bytes) -> WarcRecord:
        header_bytes, _, body = data.partition(_HEADER_TERMINATOR)
        version, *fields = header_bytes.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        headers = dict(field.split(": ", 1) for field in fields)
        length = int(headers.pop("Content-Length"))
        if body[length:] != _HEADER_TERMINATOR:
            raise ValueError(
                f"record {headers['WARC-Record-ID']} is not as long as it says"
            )
        return cls(headers, body[:length])

    def to_bytes(self) -> bytes:
        fields = "".join(f"{name}: {value}\r\n" for name, value in self.headers.items())
        return (
            f"WARC/1.1\r\n{fields}Content-Length: {len(self.block)}\r\n\r\n".encode()
            + self.block
            + _HEADER_TERMINATOR
        )

    @property
    def payload(self) -> bytes:
        return self.block.partition(_HEADER_TERMINATOR)[2]

    @property
    def page(self) -> Page:
        return self._page("WARC")

    @property
    def original(self) -> Page | None:
        return (
            self._page("WARC-Refers-To")
            if self.headers["WARC-Type"] == REVISIT
            else None
        )

    def _page(self, prefix: str) -> Page:
        page_id = self.headers.get(f"{prefix}-Page-ID")
        return Page(page_id and int(page_id), self.headers[f"{prefix}-Target-URI"])


class MemberWriter:
    """Appends gzip members to new files in a directory, rolling over once a file reaches `file_bytes`.

    File names are random, so a retried task never overwrites the output of an earlier attempt.
    """

    def __init__(self, root_uri: str, directory: str, suffix: str, file_bytes: int):
        self._file_system, self._root = FileSystem.from_uri(root_uri)
        self._folder = directory
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._stream, self._name, self._size = None, "", 0

    def append(self, content: bytes) -> MemberRange:
        if self._stream is None or self._size >= self._file_bytes:
            self.close()
            self._name, self._size = (
                f"{self._folder}/{uuid.uuid4().hex}{self._suffix}",
                0,
            )
            self._file_system.create_dir(f"{self._root}/{self._folder}")
            self._stream = self._file_system.open_output_stream(
                f"{self._root}/{self._name}", None, 1 << 20
            )
        member = zlib.compress(content, _GZIP_LEVEL, _GZIP)
        self._stream.write(member)
        self._size += len(member)
        return MemberRange(self._name, self._size - len(member), len(member))

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()


class MemberReader:
    """Reads gzip members by byte range, caching a limited number of open file handles."""

    def __init__(self, root_uri: str):
        self._file_system, self._root = FileSystem.from_uri(root_uri)
        self._files: dict[str, pa.NativeFile] = {}

    def read(self, location: MemberRange) -> bytes:
        if location.file not in self._files:
            if len(self._files) == _MAX_OPEN_FILES:
                self.close()
            self._files[location.file] = self._file_system.open_input_file(
                f"{self._root}/{location.file}"
            )
        return zlib.decompress(
            self._files[location.file].read_at(location.length, location.offset), _GZIP
        )

    def close(self) -> None:
        while self._files:
            self._files.popitem()[1].close()

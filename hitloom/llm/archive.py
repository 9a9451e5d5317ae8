"""Distributed reading and writing of web pages as a WARC archive with a capture index.

    records/   WARC files, one gzip member per record
    index/     the compressed blocks and directories of `capture_index`
    shards/    a Parquet table with the first line of each index shard

`shards` is written last and commits the archive. Orphan files from failed tasks are not indexed, so they
are never read. Tasks access storage through PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from hitloom.folders import escape_glob, exists, qualified_uri
from hitloom.functions.sql import aliased_columns
from hitloom.llm.capture_index import (
    Capture,
    IndexReader,
    format_capture_line,
    page_key_prefix,
    url_key,
    write_shards,
)
from hitloom.llm.tasks import broadcast_model
from hitloom.llm.warc import (
    RESPONSE,
    MemberReader,
    MemberWriter,
    Page,
    MemberRange,
    WarcRecord,
    encode_target_uri,
)
from hitloom.operators.joins import lookup_join
from hitloom.scratch import materialize
from hitloom.session import get_shuffle_partitions
from hitloom.sources.schemas import LONG, TEXT, columns

_RANGE_FIELDS = {"file": TEXT, "offset": LONG, "length": LONG}
_INDEX_LINE_SCHEMA = columns(line=TEXT)
_SHARD_SCHEMA = columns(first_line=TEXT, **_RANGE_FIELDS)
_BLOCK_SCHEMA = columns(prefix=TEXT, **_RANGE_FIELDS)
_CAPTURE_SCHEMA = columns(
    url_key=TEXT, page_id=LONG, record_type=TEXT, digest=TEXT, **_RANGE_FIELDS
)
_PAGE_SCHEMA = columns(
    page_id=LONG, url=TEXT, record_type=TEXT, refers_to=LONG, payload=BinaryType()
)

_ROWS_PER_BATCH = 256
# Files are split into spans of this size. The records in a span are read sequentially by a single task.
_READ_SPAN_BYTES = 1 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    block_lines: int = 512,
    shard_blocks: int = 4_096,
) -> Archive:
    """Write one record per row (`page_id`, `url`, `html`) to a new archive, timestamped with `date` (default: now).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored
    as a response and the others as revisit records. Rows tied for the largest id are all responses, and a row
    with a null id is never a revisit target. Null html becomes an empty payload, and a null or empty URL becomes
    `about:blank`. Pages are shuffled only if the table of duplicate payloads is too large to broadcast.
    """
    spark = pages.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    root = qualified_uri(spark, path)
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    records = _add_revisit_targets(pages, min_revisit_bytes)
    index_lines = materialize(
        records.mapInArrow(
            partial(_write_records, root, timestamp, file_bytes), _INDEX_LINE_SCHEMA
        ),
        "captures",
    )
    write_index = partial(_write_index, root, file_bytes, block_lines, shard_blocks)
    index_lines.orderBy("line").mapInArrow(write_index, _SHARD_SCHEMA).write.parquet(
        f"{path}/shards"
    )
    return Archive(spark, path)


class Archive:
    """Reader for a stored archive. Opening it loads one index line per shard (two million captures by default)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = qualified_uri(spark, path)
        shards = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(f"{escape_glob(path)}/shards")
            .collect()
        )
        self._shards = broadcast_model(
            spark,
            sorted(
                (first_line, MemberRange(*location)) for first_line, *location in shards
            ),
        )

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return the distinct captures of each `url`, matched by `url_key`. Unknown URLs produce no rows."""

        @F.arrow_udf("string")
        def to_key_prefix(urls: pa.Array) -> pa.Array:
            return pa.array(
                [f"{url_key(encode_target_uri(url))} " for url in urls.to_pylist()],
                pa.string(),
            )

        prefixes = urls.select(
            to_key_prefix(F.expr("make_valid_utf8(url)")).alias("prefix")
        )
        return self._find(prefixes.distinct())

    def find_site(self, host: str) -> DataFrame:
        """Return the captures of a host and all its subdomains."""
        host_key = url_key(encode_target_uri(host)).partition(")")[0]
        return self._find(
            self._spark.createDataFrame(
                pa.table({"prefix": [host_key + delimiter for delimiter in "),:"]})
            )
        )

    def captures(self) -> DataFrame:
        """Return every capture in the index."""
        return self._find(self._spark.sql("SELECT '' AS prefix"))

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the given captures as `page_id`, `url`, `record_type`, `refers_to` and the full `payload`.

        The payload of a revisit record is loaded from the response it refers to, which is looked up in the
        index. The read fails if a payload does not match its digest.
        """
        with_spans = captures.selectExpr(
            *Capture._fields, f"offset div {_READ_SPAN_BYTES} AS stretch"
        )
        # Set the partition count explicitly, or Spark would size tasks by the captures rather than their much larger records.
        partitioned = with_spans.repartition(
            get_shuffle_partitions(self._spark), "file", "stretch"
        ).drop("stretch")
        ordered = partitioned.sortWithinPartitions("file", "offset")
        return ordered.mapInArrow(
            partial(_read_records, self._root, self._shards), _PAGE_SCHEMA
        )

    def _find(self, prefixes: DataFrame) -> DataFrame:
        # Repartition by block between the two index levels to spread a URL with many captures across tasks.
        blocks = prefixes.orderBy("prefix").mapInArrow(
            partial(_find_blocks, self._root, self._shards), _BLOCK_SCHEMA
        )
        by_block = blocks.repartition("file", "offset").sortWithinPartitions(
            "file", "offset"
        )
        return by_block.mapInArrow(partial(_search_blocks, self._root), _CAPTURE_SCHEMA)


def _add_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """For each page with a duplicated payload, add the id and URL of the copy with the largest id."""
    payload_expr = "CAST(coalesce(html, '') AS BINARY)"
    hashed_pages = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "make_valid_utf8(url) AS url",
        f"{payload_expr} AS payload",
        # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
        f"sha2({payload_expr}, 256) AS content",
    )
    large_pages = hashed_pages.where(
        f"length(payload) >= {min_revisit_bytes:d}"
    ).select("content", "page_id", "url")
    groups = large_pages.groupBy("content").agg(
        *aliased_columns(last="max(struct(page_id, url))", copies="count(*)")
    )
    originals = groups.where("copies > 1").selectExpr(
        "content", "last.page_id AS last_id", "last.url AS last_url"
    )
    joined = lookup_join(
        hashed_pages,
        materialize(originals, "originals"),
        ["content"],
        spread_by="page_id, url",
    )
    return joined.drop("content")


def _write_records(
    root: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_record(
        page_id: int,
        url: str,
        payload: bytes,
        original_id: int | None,
        original_url: str | None,
    ) -> tuple[str]:
        page = Page(page_id, encode_target_uri(url))
        digest = hashlib.sha1(payload).hexdigest()
        original = (
            None
            if original_id in (None, page_id)
            else Page(original_id, encode_target_uri(original_url))
        )
        record = WarcRecord.of(page, payload, digest, date, original)
        return (
            format_capture_line(
                page,
                record.headers["WARC-Type"],
                digest,
                writer.append(record.to_bytes()),
            ),
        )

    with closing(MemberWriter(root, "records", ".warc.gz", file_bytes)) as writer:
        yield from _to_record_batches(
            (write_record(*row) for row in _iter_rows(batches)), _INDEX_LINE_SCHEMA
        )


def _write_index(
    root: str,
    file_bytes: int,
    block_lines: int,
    shard_blocks: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with closing(MemberWriter(root, "index", ".cdx.gz", file_bytes)) as writer:
        shards = write_shards(
            (line for [line] in _iter_rows(batches)), writer, block_lines, shard_blocks
        )
        yield from _to_record_batches(
            ((first_line, *location) for first_line, location in shards), _SHARD_SCHEMA
        )


def _find_blocks(
    root: str, shards: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(MemberReader(root)) as reader:
        index = IndexReader(reader, shards.value)
        blocks = (
            (prefix, *block)
            for [prefix] in _iter_rows(batches)
            for block in index.blocks_for(prefix)
        )
        yield from _to_record_batches(blocks, _BLOCK_SCHEMA)


def _search_blocks(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(MemberReader(root)) as reader:
        index = IndexReader(reader, shards=[])
        captures = (
            capture
            for prefix, *block in _iter_rows(batches)
            for capture in index.captures_in(MemberRange(*block), prefix)
        )
        yield from _to_record_batches(captures, _CAPTURE_SCHEMA)


def _read_records(
    root: str, shards: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(16)
    def load_original_payload(original: Page, digest: str) -> bytes:
        for capture in index.captures(
            f"{page_key_prefix(original)}{RESPONSE} {digest} "
        ):
            return WarcRecord.parse(reader.read(capture.range)).payload
        raise LookupError(
            f"page {original.page_id} is revisited, but the archive has no response for it"
        )

    def read_record(capture: Capture) -> tuple:
        record = WarcRecord.parse(reader.read(capture.range))
        original = record.original
        payload = (
            load_original_payload(original, capture.digest)
            if original
            else record.payload
        )
        if (
            record.headers["WARC-Payload-Digest"]
            != f"sha1:{hashlib.sha1(payload).hexdigest()}"
        ):
            raise ValueError(
                f"the payload at byte {capture.offset} of {capture.file} does not match its digest"
            )
        return (
            *record.page,
            record.headers["WARC-Type"],
            original and original.page_id,
            payload,
        )

    with closing(MemberReader(root)) as reader:
        index = IndexReader(reader, shards.value)
        yield from _to_record_batches(
            (read_record(Capture(*row)) for row in _iter_rows(batches)), _PAGE_SCHEMA
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )


def _to_record_batches(
    rows: Iterator[Sequence], schema: StructType
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=to_arrow_schema(schema))

import gzip
from datetime import datetime, timezone

import pytest

from hitloom.llm import queries
from hitloom.llm.archive import Archive, write_archive
from hitloom.llm.capture_index import (
    IndexReader,
    format_capture_line,
    url_key,
    write_shards,
)
from hitloom.llm.warc import MemberReader, MemberWriter, Page, MemberRange, WarcRecord
from tests.comparing import assert_matches_sql, rows_of
from tests.llm.corpus import table

HOSTS = (
    "shop.example",
    "www.shop.example",
    "blog.shop.example",
    "shopping.example",
    "other.example",
)
LARGE_TEXT = "é" * 500
PAGES = [
    *(
        (page_id, f"https://{HOSTS[page_id % 5]}/p{page_id}", f"<p>{page_id}</p>")
        for page_id in range(100)
    ),
    *(
        (page_id, "https://other.example/busy", LARGE_TEXT)
        for page_id in range(100, 160)
    ),
    (None, None, LARGE_TEXT),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "with space"
    pages_df = spark.createDataFrame(table("pages", PAGES))
    capture_date = datetime(2024, 3, 9, tzinfo=timezone.utc)
    write_archive(
        pages_df,
        str(path),
        capture_date,
        file_bytes=5_000,
        block_lines=4,
        shard_blocks=5,
    )
    return path


def test_warc_round_trip_matches_sql(spark, any_corpus):
    assert_matches_sql(
        queries.warc_round_trip(spark, any_corpus),
        queries.ARCHIVED_PAGES_SQL,
        any_corpus,
    )


def test_round_trip_preserves_all_payloads(spark, folder):
    archive = Archive(spark, str(folder))
    assert rows_of(
        archive.read(archive.captures()),
        "page_id",
        "url",
        "string(payload)",
        "refers_to",
    ) == [
        (
            page_id,
            url or "about:blank",
            html,
            159 if html == LARGE_TEXT and page_id != 159 else None,
        )
        for page_id, url, html in PAGES
    ]


def test_finds_captures_by_url_and_site(spark, folder):
    archive = Archive(spark, str(folder))
    urls = [
        "http://WWW.shop.example:80/p0#top",
        "https://shop.example/p0",
        "other.example/busy",
        "http://no.example",
    ]
    matches_df = archive.find_urls(
        spark.createDataFrame(table("pages", [(None, url) for url in urls]))
    )
    assert rows_of(matches_df, "page_id") == [
        (page_id,) for page_id in (0, *range(100, 160))
    ]
    assert rows_of(archive.find_site("shop.example"), "page_id") == [
        (n,) for n in range(100) if n % 5 < 3
    ]


def test_writes_gzipped_warc_with_large_payloads_deduplicated(folder):
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in folder.glob("records/*.warc.gz")
    ]
    assert len(file_contents) > 1 and all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: ") for content in file_contents
    )
    content = b"".join(file_contents)
    assert content.count(b"\r\nWARC-Date: 2024-03-09T00:00:00Z\r\n") == len(PAGES)
    assert (
        content.count(b"WARC-Type: revisit"),
        content.count(LARGE_TEXT.encode()),
    ) == (60, 1)


def test_write_raises_if_archive_exists(spark, folder):
    with pytest.raises(FileExistsError):
        write_archive(spark.createDataFrame(table("pages", PAGES)), str(folder))


def test_lookup_reads_one_shard_directory_and_one_block(tmp_path):
    pages = (
        Page(page_id, f"http://h{page_id:04}.example/") for page_id in range(1_000)
    )
    writer = MemberWriter(tmp_path.as_uri(), "index", ".gz", 1 << 20)
    lines = (
        format_capture_line(page, "response", "0", MemberRange("f", 0, 1))
        for page in pages
    )
    shards = list(write_shards(lines, writer, block_lines=10, shard_blocks=10))
    writer.close()
    reads = []

    class CountingReader(MemberReader):
        def read(self, member_range: MemberRange) -> bytes:
            reads.append(member_range)
            return super().read(member_range)

    captures = IndexReader(CountingReader(tmp_path.as_uri()), shards).captures(
        "example,h0555)/ "
    )
    assert ([capture.page_id for capture in captures], len(shards), len(reads)) == (
        [555],
        10,
        2,
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Shop.example/a?y=2&x=1#top", "example,shop)/a?x=1&y=2"),
        ("http://user@m.shop.example:8080", "example,shop,m:8080)/"),
        ("https://10.0.0.1:443/", "10.0.0.1)/"),
        ("http://[::1]/a", "[::1])/a"),
        ("?", ")/"),
    ],
)
def test_url_key_canonicalizes_to_surt(url, key):
    assert url_key(url) == key


def test_parse_rejects_truncated_record():
    record = WarcRecord.of(
        Page(1, "http://shop.example/"), b"body", "0", "2024-03-09T00:00:00Z", None
    )
    assert WarcRecord.parse(record.to_bytes()) == record
    with pytest.raises(ValueError, match="not as long"):
        WarcRecord.parse(record.to_bytes()[:-5])  # Intentionally truncated.

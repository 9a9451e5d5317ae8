"""Small test corpora. All texts, addresses and numbers are synthetic."""

import re
import zlib
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
SYLLABLES = {
    "aa": "ka ti mo ra nu se la po".split(),
    "bb": "sch ein ung ver te ach ö ra".split(),
    "cc": "до ро га ми ну сто ве ли".split(),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "block bucket score Score_ lang_pred fingerprint row _row _place place _measures _redacted _salt _key key size "
    "lot copies target spans content topic shard ids word held_out kept payload tile own excerpt before _turn a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def is_held_out(doc_id: int | None, modulus: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % modulus == 2


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables as Parquet, adding extra columns to expose column name collisions."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, []))
        for column_name in CONFLICTING_COLUMN_NAMES:
            arrow_table = arrow_table.append_column(
                column_name, pa.array(["extra"] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicate rows and IDs, ties, and empty and very long values."""
    rng = Random(1)
    shared_passage = generate_text(rng, 60)
    duplicate_text = generate_text(rng, 200, "bb")
    documents = [
        make_document(
            doc_id,
            generate_text(rng, rng.randint(5, 150), lang),
            lang,
            rng.choice(["web", "web", "Books", "é"]),
        )
        for doc_id, lang in enumerate(rng.choices(list(SYLLABLES), k=90))
    ]
    documents += [
        make_document(100, None),
        make_document(101, ""),
        make_document(102, " \t\r\n\x0b\x0c "),
        make_document(103, "12 34 !!", None, None),
        make_document(None, f"{shared_passage} {generate_text(rng, 30)}"),
        make_document(None, None, None, None),
        make_document(
            104,
            f"  {generate_text(rng, 9)}\n\n{shared_passage}\tKa\u00a0Ti \x1c \x00 É\r\n",
        ),
        make_document(
            105,
            f"{shared_passage}\n{generate_text(rng, 20)}\n{shared_passage}",
            source=None,
        ),
        make_document(-7, duplicate_text, "bb"),
        *[make_document(106, duplicate_text, "bb")] * 3,
        make_document(107, generate_text(rng, 40)),
        make_document(107, generate_text(rng, 40, "cc"), "cc", ""),
        make_document(2**62, generate_text(rng, 70_000)),
        make_document(108, "ka" * 3_000 + " 😀 <|endoftext|>"),
        make_document(109, "ti mo\n" * 400),
        make_document(
            110,
            f"{generate_text(rng, 20)} 😀 ann.lee@mail.example or +1 (202) 555-0143 from 10.0.0.1",
            None,
        ),
    ]
    vectors = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(12)]) for vec_id in range(120)
    ]
    vectors += [(vec_id, vectors[0][1]) for vec_id in range(120, 130)]
    vectors += [
        (150, None),
        (151, [None] * 12),
        (200, [float("nan")] * 12),
        (250, [float("inf")] + [0.0] * 11),
    ]
    large_html = "<p>é</p>" * 200
    url = "https://www.shop.example/a"
    pages = [
        (page_id, f"http://h{page_id % 7}.example/{page_id}", f"<p>{page_id}</p>")
        for page_id in range(30)
    ]
    pages += [
        (40, url, large_html),
        (41, url, large_html),
        (42, None, large_html),
        (42, None, large_html),
        (43, "", None),
        (44, url, ""),
    ]
    pages += [
        (45, "http://é.example/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n" * 50_000)
    ]
    pages += [
        (page_id, url, "x" * size)
        for page_id, size in enumerate([999, 999, 1000, 1000], 50)
    ]
    labels = [(0, 1), (1, 1), (1, 0), (2, None), (None, 0), (109, 0), (999, 1)]
    return {
        "documents": documents,
        "labels": labels,
        "embeddings": vectors,
        "pages": pages,
    }

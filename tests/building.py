"""Test data builders. All addresses, accounts, attack strings and corrupted lines are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampNTZType

from hitloom.sources.datasets import SCHEMAS
from hitloom.sources.schemas import DOUBLE, LONG, REQUESTS_SCHEMA, TEXT, columns

START_TIME = datetime(2024, 3, 9, 23, 0)
CRAWLER_IP = "198.51.100.23"
SITE_URL = "https://shop.example"
EVENTS_SCHEMA = columns(
    event_id=LONG,
    ts=TimestampNTZType(),
    user_id=LONG,
    event_type=TEXT,
    value=DOUBLE,
    props=TEXT,
)

CLIENTS = [
    *(f"10.0.0.{host}" for host in range(1, 25)),
    *"a a_1 A hôte ￮ 😀 we\"ird] o'brien back\\slash ${env:HOME} kiosk 2001:db8::1 2001:DB8::1 010.0.0.1".split(),
]
REQUEST_TARGETS = [
    "/",
    "/a",
    "/A",
    "/a/",
    "/a?x=1",
    "/b?y=/c.d",
    "/v1.2/c",
    "/logo.png",
    "/é",
    "",
    "?",
    "*",
    "/.env",
]
INVALID_TIMESTAMPS = [
    "-",
    "30/Feb/2024:10:00:00 +0000",
    "05/Mar/2024:24:00:00 +0000",
    "05/Mar/2024:10:00:00",
    "05/Mär/2024:10:00:00 +0100",
    "05/Mar/2024:10:00:00 +1801",
]
EXTREME_TIMESTAMPS = [
    "2/jan/0001:00:00:00 Z",
    "10/Oct/1582:12:00:00 +0000",
    "31/Dec/1969:23:45:00 +0000",
    "31/Dec/1969:23:59:59 +0000",
    "01/Jan/1970:00:20:00 +0000",
    "30/Dec/9999:23:59:59 -18:00",
]
COUNTRY_CODES = [
    "ES",
    "us",
    "US",
    "NA",
    "nan",
    "a.b`c",
    "${env:HOME}",
    "",
    "Unknown",
    "Error",
    "Error",
    "Error",
    None,
]
RESPONSE_BODIES = [
    '{"country_code": "FR"}',
    '{\n "ip": "x",\n "country_code": "D\\u0045"\n}\n',
    '{"country_code": "IT", "country_code": "PT"}',
    '{"country_code": ""}',
    '{"country_code": null}',
    '{"country_code": 12}',
    '{"country_code": ["GR",true]}',
    '{"Country_Code": "FR", "nested": {"country_code": "FR"}}',
    "{}",
    '{"country_code": "FR"} trailing',
    '{"country_code": "FR"',
    '[{"country_code": "FR"}]',
    "<html></html>",
    "null",
    "",
    None,
]


def format_log_timestamp(seconds: float, utc_offset_minutes: int = 0) -> str:
    """Format the time `seconds` after START_TIME as an access log timestamp."""
    local_time = START_TIME + timedelta(seconds=seconds, minutes=utc_offset_minutes)
    month = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()[
        local_time.month - 1
    ]
    hours, minutes = divmod(abs(utc_offset_minutes), 60)
    return f"{local_time:%d}/{month}/{local_time:%Y:%H:%M:%S} {'-' if utc_offset_minutes < 0 else '+'}{hours:02d}{minutes:02d}"


def request(
    seq: int, client: str = "192.0.2.1", at: float | str = 0, **overrides
) -> tuple:
    """Build a request row. `at` is either seconds after START_TIME or a raw log timestamp."""
    timestamp = at if isinstance(at, str) else format_log_timestamp(at)
    defaults = dict(
        zip(
            REQUESTS_SCHEMA.names,
            (seq, client, "-", timestamp, "GET", "/a", "200", 100, "-", "ua"),
        )
    )
    return tuple({**defaults, **overrides}.values())


def line(row: tuple, log_file: str = "a.log") -> tuple:
    """Build the raw access log row that parses back into the given request."""
    (
        seq,
        client,
        userid,
        timestamp,
        method,
        target,
        status,
        size,
        referer,
        user_agent,
    ) = row
    size = "-" if size is None else size
    text = f'{client} - {userid} [{timestamp}] "{method} {target} HTTP/1.1" {status} {size} "{referer}" "{user_agent}"'
    return seq, log_file, text


def build_arrow_table(schema: StructType | str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_site(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all of a site's tables as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in {**SCHEMAS, "events": EVENTS_SCHEMA}.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a small dataset with client skew, a burst of duplicates, ties, special characters and malformed records."""
    rng = random.Random(seed)
    stored_requests = _generate_requests(
        rng, first_seq=-5_000, count=600, first_second=0
    )
    # These sequence numbers are large enough to collide if cast to double.
    new_requests = _generate_requests(
        rng,
        first_seq=2**60,
        count=500,
        first_second=9_000,
        methods=["GET", "GET", "PATCH", "POST"],
    )
    lines = [
        line(row, f"part-{'abBé'[i // 150]}.log")
        for i, row in enumerate(stored_requests[-5:] + new_requests)
    ]
    lines = [
        (seq, log_file, _corrupt_line(rng, text) if rng.random() < 0.15 else text)
        for seq, log_file, text in lines
    ]
    lines += [
        (2**61, "only rejects.log", None),
        (2**61 + 1, "_../" + "long" * 70, "\N{BYTE ORDER MARK}marked"),
    ]

    near_duplicate_rejects = [
        (seq + 2**59, _corrupt_line(rng, text), "no_match")
        for seq, _, text in map(line, stored_requests[:60])
    ]
    overlapping_rejects = [
        (seq, _corrupt_line(rng, line(stored_requests[0])[2]), "older")
        for seq, _, _ in lines[:80]
    ]
    addresses = [CRAWLER_IP, *CLIENTS, "203.0.113.1"]
    tables = {
        "stored_requests": stored_requests,
        "access_log": lines,
        "past_rejects": [
            row
            for row in near_duplicate_rejects + overlapping_rejects
            for _ in range(rng.randint(1, 3))
        ],
        "geo_cache": [
            (ip, COUNTRY_CODES[i % len(COUNTRY_CODES)])
            for i, ip in enumerate(addresses[::2])
        ],
        "geo_cache_files": [
            (file_id, *_generate_cache_file(rng, addresses)) for file_id in range(40)
        ],
        "geo_replies": [
            (
                reply_id,
                rng.choice(addresses[:-4]),
                200,
                rng.choice([20, 20, 20, 5000, 5001, None]),
                rng.choice(RESPONSE_BODIES),
            )
            for reply_id in range(150)
        ],
        "geo_networks": [
            ("10.0.0.0/8", "ES"),
            ("10.0.0.16/28", None),
            ("2001:db8::/32", "NL"),
            ("junk", "FR"),
        ],
        "client_labels": [
            (
                label_id,
                rng.choice(addresses),
                rng.choice(["human", "human", "crawler", "scanner", None]),
            )
            for label_id in range(-20, 60)
        ],
        "events": [_generate_event(rng) for _ in range(120)],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_requests(
    rng, first_seq, count, first_second, methods=("GET", "GET", "GET", "POST", "HEAD")
) -> list[tuple]:
    rows, seq, seconds_by_client = [], first_seq, {}
    for i in range(count):
        seq += rng.choice([1, 1, 2, 10**9])
        client = CRAWLER_IP if rng.random() < 1 / 3 else rng.choice(CLIENTS)
        seconds_by_client[client] = seconds_by_client.get(
            client, first_second
        ) + rng.choice([0, 0, 1, 1, 5, 59, 60, 1200, 1201, 1800, 1801])
        timestamp = format_log_timestamp(
            seconds_by_client[client] - rng.choice([0] * 9 + [2000]),
            rng.choice([0, 60, -210]),
        )
        row = request(
            seq,
            client,
            (
                rng.choice(INVALID_TIMESTAMPS + EXTREME_TIMESTAMPS)
                if rng.random() < 0.06
                else timestamp
            ),
            userid=(
                rng.choice(["kiosk", "Kiosk", "a", *"bcdefghijklm"])
                if rng.random() < 0.05
                else "-"
            ),
            method=rng.choice(methods),
            request=rng.choice(REQUEST_TARGETS),
            status=rng.choice(["200", "200", "304", "404", "500", "000"]),
            size_in_bytes=rng.choice([None, 0, 2**40, *range(100, 120)]),
            referer=rng.choice(
                [
                    "-",
                    "",
                    "junk] here",
                    *(SITE_URL + target for target in REQUEST_TARGETS),
                ]
            ),
            user_agent=rng.choice(["-", "", " padded ", "bot", "Bot", "naïve (x)"]),
        )
        in_duplicate_burst = count // 3 - 20 < i < count // 3 + 40
        rows.append(
            request(seq, CRAWLER_IP, first_second + 3599) if in_duplicate_burst else row
        )
    return rows


def _corrupt_line(rng, text: str) -> str | None:
    common_log_line = text.rsplit(' "', 2)[0]
    return rng.choice(
        [
            None,
            "",
            "  ",
            "\t",
            " " + text,
            text[: rng.randrange(len(text))],
            text[:-1],
            text + text,
            text + "\r\nmore",
            common_log_line,
            common_log_line.replace(" HTTP/", " two  words HTTP/"),
            text.rsplit(' "', 1)[0],
            text.replace(" HTTP/", " HTTP/1.0 x HTTP/"),
            text.replace(" - ", " a b ", 1),
            text.replace(" [", " (", 1),
            text.replace('1.1" ', '1.1" 1', 1),
            text.replace(" 200 ", " 200 " + "9" * 20, 1),
            text.replace(" 200 ", " 200 " + "0" * 25, 1),
            text.replace(" 200 ", " 200 ٣", 1),
            text.lower(),
        ]
    )


def _generate_cache_file(rng, addresses: list[str]) -> tuple:
    pairs = (
        f"{json.dumps(rng.choice(addresses))}: {json.dumps(rng.choice([*COUNTRY_CODES, 7]))}"
        for _ in range(8)
    )
    content = "{\n" + ",\n".join(pairs) + "\n}"
    content = rng.choice(
        [content] * 8 + [content[:-9], content + "]", f"[{content}]", "{}", "", None]
    )
    return rng.choice([None, START_TIME, START_TIME + timedelta(days=1)]), content


def _generate_event(rng) -> tuple:
    return (
        rng.randrange(40),
        rng.choice([START_TIME] * 9 + [None]),
        rng.choice([*range(9), None]),
        rng.choice(["click", "Click", " click", "", "a.b", "nan", None]),
        rng.choice(
            [
                -2.5,
                0.0,
                1.0,
                3.25,
                7.0,
                7.0,
                float("nan"),
                float("inf"),
                float("-inf"),
                None,
            ]
        ),
        rng.choice(["{}", "{}", "", None]),
    )

"""Tests for log line and timestamp parsing. All lines, including the malformed ones, are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from hitloom.functions.log_format import first_invalid_field
from hitloom.functions.log_time import utc_offset_minutes
from hitloom.operators.parsing import (
    parse_lines,
    parse_timestamps,
    get_rejected_lines,
    filter_valid_timestamps,
)
from tests.comparing import rows_of

LOG_TIMESTAMP = "05/Mar/2024:10:00:00 +0330"
HEAD = f"192.0.2.1 - - [{LOG_TIMESTAMP}]"

ACCEPTED_LINES = {
    f'{HEAD} "GET /a HTTP/1.1" 200 100 "-" "ua" "-"': (
        "GET",
        "/a",
        "200",
        100,
        "-",
        "ua",
    ),
    f'{HEAD} "GET  HTTP/1.1" 200 1 "-" "ua"': ("GET", "", "200", 1, "-", "ua"),
    f'{HEAD} "GET /a HTTP/1.1" 304 - "-" "ua"': ("GET", "/a", "304", None, "-", "ua"),
    f'{HEAD} "GET /a HTTP/1.1" 200 1 "-" "cut off': (
        "GET",
        "/a",
        "200",
        1,
        "-",
        "cut off",
    ),
    f'{HEAD} "GET /a HTTP/1.1" 200 1 "a ] b" "': ("GET", "/a", "200", 1, "a ] b", ""),
    f'{HEAD} "X /a%20b] HTTP/2" 000 007 "" "" "extra"': (
        "X",
        "/a%20b]",
        "000",
        7,
        "",
        "",
    ),
    f'{HEAD} "GET / HTTP/1.1" 200 {2**63 - 1} "-" " ua "': (
        "GET",
        "/",
        "200",
        2**63 - 1,
        "-",
        " ua ",
    ),
    f'{HEAD} "GET / HTTP/1.1" 200 {2**63} "-" "ua"': (
        "GET",
        "/",
        "200",
        None,
        "-",
        "ua",
    ),
}
REJECTED_LINES = {
    None: "blank",
    "": "blank",
    "   ": "blank",
    "\t": "identity",
    f' {HEAD} "GET /a HTTP/1.1" 200 1 "-" "ua"': "identity",
    f'a\N{NO-BREAK SPACE}b - - [{LOG_TIMESTAMP}] "GET /a HTTP/1.1" 200 1 "-" "ua"': "identity",
    f'- - [{LOG_TIMESTAMP}] "GET /a HTTP/1.1" 200 1 "-" "ua"': "time",
    f'{HEAD} "GET /a?q= two words HTTP/1.1" 400 166 "-" "ua"': "request",
    f'{HEAD} "\\x16\\x03\\x01" 400 166 "-" "-"': "request",
    f'{HEAD} "get /a HTTP/1.1" 200 1 "-" "ua"': "request",
    f'{HEAD} "GET HTTP/1.1" 200 1 "-" "ua"': "request",
    f'{HEAD} "GET /a HTTP/1.1" 2000 1 "-" "ua"': "status",
    f'{HEAD} "GET /a HTTP/1.1" 200 1k "-" "ua"': "size",
    f'{HEAD} "GET /a HTTP/1.1" 200 1\n': "size",
    f'{HEAD} "GET /a HTTP/1.1" 200 1': "referer",
    f'{HEAD} "GET /a HTTP/1.1" 200 1 "a"b" "ua"': "referer",
    f'{HEAD} "GET /a HTTP/1.1" 200 1 "-"': "agent",
}
VALID_TIMESTAMPS = {
    "05/Mar/2024:10:00:00 +0100": (datetime(2024, 3, 5, 9), 60),
    "5/mAR/2024:10:00:00 -03:30": (datetime(2024, 3, 5, 13, 30), -210),
    "29/Feb/2024:23:59:59 Z": (datetime(2024, 2, 29, 23, 59, 59), 0),
    "10/Mar/2024:02:30:00 -0030": (datetime(2024, 3, 10, 3), -30),
    "10/Oct/1582:00:00:00 +1800": (datetime(1582, 10, 9, 6), 1080),
    "01/Jan/0001:00:00:00 -0000": (datetime(1, 1, 1), 0),
}
INVALID_TIMESTAMPS = [
    "29/Feb/2023:10:00:00 +0000",
    "31/Apr/2024:10:00:00 +0000",
    "00/Mar/2024:10:00:00 +0000",
    "05/Mar/0000:10:00:00 +0000",
    "05/Abc/2024:10:00:00 +0000",
    "05/March/2024:10:00:00 +0000",
    "05/Mar/2024:24:00:00 +0000",
    "05/Mar/2024:10:00:60 +0000",
    "05/Mar/2024:10:00:00 +1801",
    "05/Mar/2024:10:00:00 +0160",
    "05/Mar/2024:10:00:00 +01",
    "05/Mar/2024:10:00:00 z",
    "05/Mar/2024:10:00:00",
    "05/Mar/2024:10:00:00 +0000\n",
    " 05/Mar/2024:10:00:00 +0000",
    "٠٥/Mar/2024:10:00:00 +0000",
    "",
]


@pytest.fixture
def numbered(frame):
    return lambda column, values: frame(
        f"seq long, {column} string", list(enumerate(values))
    )


def test_parses_well_formed_lines_into_fields(numbered):
    lines_df = numbered("line", ACCEPTED_LINES)
    expected = [
        (seq, "192.0.2.1", "-", LOG_TIMESTAMP, *fields)
        for seq, fields in enumerate(ACCEPTED_LINES.values())
    ]
    assert rows_of(parse_lines(lines_df)) == expected
    assert get_rejected_lines(lines_df).isEmpty()


def test_delimiters_inside_leading_fields_do_not_shift_later_fields(numbered):
    lines_df = numbered(
        "line", ['c"] i"] [u" [not "a [date] "GET /a HTTP/1.0" 200 1 "r" "ua"']
    )
    assert rows_of(parse_lines(lines_df)) == [
        (0, 'c"]', '[u"', 'not "a [date', "GET", "/a", "200", 1, "r", "ua")
    ]


def test_rejects_malformed_lines_and_reports_first_invalid_field(numbered):
    lines_df = numbered("line", REJECTED_LINES)
    expected = [
        (seq, text, "no_match", kind)
        for seq, (text, kind) in enumerate(REJECTED_LINES.items())
    ]
    assert (
        rows_of(get_rejected_lines(lines_df), "*", first_invalid_field("line"))
        == expected
    )
    assert parse_lines(lines_df).isEmpty()


def test_lenient_parsing_allows_spaces_and_common_log_format(numbered):
    lines_df = numbered(
        "line",
        [
            f'{HEAD} "GET  /a HTTP/1.0 b  HTTP/1.1" 200 1 "r" "ua"',
            f'{HEAD} "GET /a b HTTP/1.1" 200 -',
            f'{HEAD} "GET /a HTTP/1.1" 200 1 ',
            f'{HEAD} "GET /a"b HTTP/1.1" 200 1',
        ],
    )
    recovered = rows_of(
        parse_lines(lines_df, lenient=True),
        "seq",
        "request",
        "size_in_bytes",
        "referer",
        "user_agent",
    )
    assert recovered == [
        (0, " /a HTTP/1.0 b ", 1, "r", "ua"),
        (1, "/a b", None, "-", "-"),
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_valid_timestamps_and_returns_null_for_invalid(
    numbered, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    valid_df = parse_timestamps(numbered("datetime", VALID_TIMESTAMPS), into="instant")
    expected = [(seq, *result) for seq, result in enumerate(VALID_TIMESTAMPS.values())]
    assert (
        rows_of(valid_df, "seq", "instant", utc_offset_minutes("datetime")) == expected
    )

    invalid_df = numbered("datetime", INVALID_TIMESTAMPS)
    assert rows_of(parse_timestamps(invalid_df), "datetime") == [(None,)] * len(
        INVALID_TIMESTAMPS
    )
    assert filter_valid_timestamps(invalid_df).isEmpty()


def test_strict_mode_error_includes_invalid_timestamp(numbered):
    assert (
        len(
            parse_timestamps(
                numbered("datetime", [LOG_TIMESTAMP, None]), strict=True
            ).collect()
        )
        == 2
    )
    with pytest.raises(PySparkException, match="unreadable log time: not a date"):
        parse_timestamps(
            numbered("datetime", [LOG_TIMESTAMP, "not a date"]), strict=True
        ).collect()


def test_already_parsed_timestamps_pass_through(numbered):
    parsed_df = parse_timestamps(numbered("datetime", VALID_TIMESTAMPS))
    assert rows_of(parse_timestamps(parsed_df, strict=True)) == rows_of(parsed_df)
    with pytest.raises(TypeError):
        parse_timestamps(parsed_df, "seq")

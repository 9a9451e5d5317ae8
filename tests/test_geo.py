"""Tests for IP-to-country lookup. All addresses, responses and tokens are synthetic, and no test uses the network."""

import io
import ipaddress
import json
import logging
import random
import time
import urllib.error
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError

from hitloom.functions.json_objects import parse_object_entries
from hitloom.geo.cache import CountryCache
from hitloom.geo.cache_files import (
    load_entries,
    merge_cache_files,
    read_cache_files,
    find_unreadable_files,
)
from hitloom.geo.enrich import add_country_code
from hitloom.geo.networks import CidrResolver
from hitloom.geo.resolvers import TOKEN_ENV_VAR, LiveResolver, make_http_lookup
from hitloom.queries import geo
from hitloom.sources.datasets import load
from hitloom.sources.schemas import (
    CACHE_FILES_SCHEMA,
    COUNTRIES_SCHEMA,
    NETWORKS_SCHEMA,
)
from tests.building import request, write_site
from tests.comparing import rows_of
from tests.stopping import Stopped

CACHED_COUNTRIES = [("192.0.2.1", "ES"), ("192.0.2.2", "Error"), ("192.0.2.3", None)]
LOOKUP_RESULTS = [
    ("198.51.100.7", "FR"),
    ("203.0.113.10", "Error"),
    ("203.0.113.9", "Unknown"),
]


@pytest.fixture
def cache(spark, frame, tmp_path) -> CountryCache:
    cache = CountryCache(spark, str(tmp_path / "cache"))
    cache.add(frame(COUNTRIES_SCHEMA, CACHED_COUNTRIES))
    return cache


@pytest.fixture
def call_log(tmp_path) -> Path:
    (tmp_path / "calls").touch()
    return tmp_path / "calls"


@pytest.fixture
def service(call_log) -> LiveResolver:
    def fake_lookup(ip: str) -> dict:
        with call_log.open("a") as log:
            log.write(f"{ip}\n")
        return {
            "198.51.100.7": {"country_code": "FR"},
            "203.0.113.9": {},
            "192.0.2.2": {"country_code": "IT"},
        }[ip]

    return LiveResolver(fake_lookup, pause_seconds=0, workers=2)


@pytest.fixture
def visits(frame):
    return frame(
        "address string",
        [(ip,) for ip, _ in (CACHED_COUNTRIES + LOOKUP_RESULTS) * 2] + [(None,)],
    )


def test_uncached_addresses_are_looked_up_once_across_runs(
    spark, visits, cache, service, call_log
):
    for _ in range(2):
        enriched_df = add_country_code(
            visits,
            service,
            CountryCache(spark, cache.table.path),
            ip="address",
            name="land",
        )
        assert rows_of(enriched_df, "address", "land") == sorted(
            (CACHED_COUNTRIES + LOOKUP_RESULTS) * 2
        ) + [(None, None)]
    assert sorted(call_log.read_text().split()) == [ip for ip, _ in LOOKUP_RESULTS]
    assert rows_of(cache.countries()) == CACHED_COUNTRIES + LOOKUP_RESULTS


def test_lookups_without_cache_repeat_per_run_but_not_per_action(
    visits, service, call_log
):
    for run in (1, 2):
        enriched_df = add_country_code(visits, service, ip="address")
        assert rows_of(enriched_df) == rows_of(enriched_df)
        assert len(call_log.read_text().split()) == 6 * run


def test_cache_misses_without_resolver_are_unknown_and_not_cached(visits, cache):
    country_by_ip = dict(rows_of(add_country_code(visits, None, cache, ip="address")))
    assert country_by_ip == {
        **dict(CACHED_COUNTRIES),
        **{ip: "Unknown" for ip, _ in LOOKUP_RESULTS},
        None: None,
    }
    assert rows_of(cache.countries()) == CACHED_COUNTRIES


def test_cache_skips_corrupt_files_and_deduplicates_entries(spark, frame, cache):
    original_contents = {
        path: path.read_bytes() for path in Path(cache.table.path).rglob("*.parquet")
    }
    cache.add(frame(COUNTRIES_SCHEMA, LOOKUP_RESULTS))
    for path in original_contents:
        # Simulate a corrupt Parquet file.
        path.write_bytes(b"not a table")
    reopened_cache = CountryCache(spark, cache.table.path)
    assert rows_of(reopened_cache.countries()) == LOOKUP_RESULTS

    reopened_cache.add(frame(COUNTRIES_SCHEMA, CACHED_COUNTRIES))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert rows_of(reopened_cache.countries()) == CACHED_COUNTRIES + LOOKUP_RESULTS


def test_cache_write_failure_raises(spark, frame, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        CountryCache(spark, str(tmp_path / "file" / "cache")).add(
            frame(COUNTRIES_SCHEMA, CACHED_COUNTRIES)
        )


def test_retries_only_failed_lookups_and_stops_on_success(
    frame, cache, service, call_log
):
    cache.add(frame(COUNTRIES_SCHEMA, LOOKUP_RESULTS))
    cache.retry_errors(service)
    assert sorted(call_log.read_text().split()) == ["192.0.2.2"] + ["203.0.113.10"] * 3
    retried = rows_of(
        cache.entries().where("replies_used > 0"), "ip", "country_code", "replies_used"
    )
    assert retried == [("192.0.2.2", "IT", 1), ("203.0.113.10", "Error", 3)]
    assert cache.entries().count() == 6


def test_rate_limit_applies_across_workers(spark):
    addresses_df = spark.range(40).selectExpr("string(id) AS ip")
    timestamp_resolver = LiveResolver(
        lambda ip: {"country_code": str(time.time())}, pause_seconds=0.05, workers=4
    )
    call_times = [
        timestamp
        for (timestamp,) in rows_of(
            timestamp_resolver(addresses_df), "double(country_code)"
        )
    ]
    # Each worker's first call is not throttled.
    assert call_times[-1] - call_times[0] >= (40 - 4) * 0.05 * 0.99


@pytest.mark.parametrize(
    ("pause", "workers"), [(0.005, 16), (0.005, 7), (0.005, 500), (0.3, 2), (2.0, 16)]
)
def test_calls_per_second_never_exceed_rate_limit(pause, workers):
    num_tasks, interval = LiveResolver(str, pause, workers).pace()
    assert (
        num_tasks * (1 + int(1 / interval)) <= max(1 / pause, 1)
        and interval / num_tasks >= pause
    )


def test_slow_lookup_times_out(spark):
    slow_resolver = LiveResolver(
        lambda ip: time.sleep(float(ip)) or {"country_code": "FR"},
        workers=1,
        timeout_seconds=0.5,
    )
    start_time = time.monotonic()
    assert rows_of(
        slow_resolver(spark.sql("VALUES ('0'), ('600') AS addresses(ip)"))
    ) == [("0", "FR"), ("600", "Error")]
    assert time.monotonic() - start_time < 100


def test_interrupted_cache_fill_preserves_completed_batches(
    spark, cache, service, call_log
):
    batched_resolver = replace(service, round_size=10)
    requested_batches = []

    def fail_on_third_batch(batch_df):
        requested_batches.append(batch_df)
        if len(requested_batches) == 3:
            raise Stopped
        return batched_resolver(batch_df)

    fail_on_third_batch.round_size = 10
    addresses_df = spark.range(30).selectExpr("string(id) AS ip")
    with pytest.raises(Stopped):
        cache.fill(addresses_df, fail_on_third_batch)
    assert 0 < cache.fill(addresses_df, batched_resolver).count() < 20
    assert sorted(call_log.read_text().split(), key=int) == list(map(str, range(30)))


def test_http_lookup_sends_bearer_token_and_ignores_status_code():
    http_error = urllib.error.HTTPError(
        "https://geo.example", 429, "busy", {}, io.BytesIO(b'{"error": "quota"}')
    )
    with mock.patch("urllib.request.urlopen", side_effect=http_error) as urlopen:
        assert (
            make_http_lookup("https://geo.example/{ip}", "made-up-token")("../a?b")
            == '{"error": "quota"}'
        )
    (http_request,), kwargs = urlopen.call_args
    assert (http_request.full_url, kwargs) == (
        "https://geo.example/..%2Fa%3Fb",
        {"timeout": 5},
    )
    assert http_request.get_header("Authorization") == "Bearer made-up-token"


def test_live_lookup_calls_service_only_when_configured(
    spark, configure, monkeypatch, tmp_path
):
    tables = {
        "stored_requests": [
            request(seq, client) for seq, client in enumerate(["a", "a", "b", "cached"])
        ],
        "geo_cache": [("cached", None)],
        "geo_replies": [(1, "b", 200, 10, '{"country_code": "DE"}')],
    }
    site = write_site(tmp_path, tables)
    assert rows_of(geo.geo_live_lookup(spark, site)) == [
        ("a", 2, "Error", "recorded"),
        ("b", 1, "DE", "recorded"),
    ]

    (tmp_path / "a.json").write_text('{"country_code": "PT"}')
    configure(geo.SERVICE_URL_CONF_KEY, tmp_path.as_uri() + "/{ip}.json")
    monkeypatch.setenv(TOKEN_ENV_VAR, "made-up-token")
    assert rows_of(geo.geo_live_lookup(spark, site)) == [
        ("a", 2, "PT", "live"),
        ("b", 1, "Error", "live"),
    ]


def test_parse_object_entries_accepts_only_well_formed_json_objects(frame):
    valid = [
        "{}",
        ' \n{"a": "\\u00e9\\n", "": null, "A ": "x"}\t',
        '{"a": "1", "a": "2"}',
        '{"a": "}, {"}',
    ]
    non_objects = [None, "", " ", "null", "7", '"text"', "[]", '[{"a": "b"}]']
    truncated_or_trailing = [
        '{"a": "',
        '{"a": "b"',
        "{} x",
        "{} {}",
        "{}, {}",
        "{}]",
        '{}, {"": null}]',
    ]
    nonstandard = [
        '{"a": "b",}',
        "{a: 1}",
        "{'a': 'b'}",
        '{"a": NaN}',
        "/* */ {}",
        "\N{BYTE ORDER MARK}{}",
    ]
    bad_values = ['{"a": 01}', '{"a": "\t"}', '{"a": "\\x"}', '{"a": {"b": }}']
    bad_numbers = [
        '{1: "a"}',
        '{12 : "a"}',
        '{"a": 1.}',
        '{"a": -}',
        '{"a": 1e}',
        '{"a": +1}',
        '{"a": 1 2}',
    ]
    invalid = (
        non_objects + truncated_or_trailing + nonstandard + bad_values + bad_numbers
    )
    documents_df = frame("id long, document string", list(enumerate(valid + invalid)))
    parsed = [
        entries
        for _, entries in rows_of(documents_df, "id", parse_object_entries("document"))
    ]
    pairs = [
        [(entry["key"], entry["value"]) for entry in entries]
        for entries in parsed[: len(valid)]
    ]
    assert pairs == [json.loads(document, object_pairs_hook=list) for document in valid]
    assert parsed[len(valid) :] == [None] * len(invalid)


def test_json_number_formatting_is_preserved(frame):
    values = [
        "1.50",
        "1e400",
        "-0",
        "0.10E+02",
        "9" * 2_000,
        "true",
        '[1.50,"2.50",{"b":-1e2}]',
    ]
    members = [f'"k{i}": {value}' for i, value in enumerate(values)] + [
        r'"s": "\" 1.50 \\"'
    ]
    padding = ', "10.0.0.1": "ES"' * 20_000
    documents_df = frame(
        "document string", [(f'{{{", ".join(members)}{padding}, "last": 2.0}}',)]
    )
    [[entries]] = rows_of(documents_df, parse_object_entries("document"))
    assert [entry["value"] for entry in entries] == [
        *values,
        '" 1.50 \\',
        *["ES"] * 20_000,
        "2.0",
    ]


def test_reads_multiline_cache_files_and_reports_unreadable_files(
    spark, tmp_path, caplog
):
    (tmp_path / "good.json").write_text(
        json.dumps({"192.0.2.1": "ES", "hôte": None}, indent=2)
    )
    (tmp_path / "cut.json").write_text('{\n  "192.0.2.1": "FR",\n')
    (tmp_path / "empty.json").touch()
    (tmp_path / "latin.json").write_bytes(b'{"h\xf4te": "FR"}')
    files_df = read_cache_files(
        spark, [f"{tmp_path}/*.json", f"{tmp_path}/nowhere.json"]
    )

    with caplog.at_level(logging.WARNING):
        assert rows_of(load_entries(files_df), "ip", "country_code") == [
            ("192.0.2.1", "ES"),
            ("hôte", None),
        ]
    assert "3 damaged" in caplog.text and "1 absent" in caplog.text
    assert dict(
        rows_of(
            find_unreadable_files(files_df), "substring_index(path, '/', -1)", "problem"
        )
    ) == {
        "cut.json": "damaged",
        "empty.json": "damaged",
        "latin.json": "damaged",
        "nowhere.json": "absent",
    }
    assert load_entries(read_cache_files(spark, [f"{tmp_path}/nowhere.json"])).isEmpty()


def test_merge_cache_files_is_idempotent(frame, cache):
    files_df = frame(
        CACHE_FILES_SCHEMA,
        [(1, None, '{"192.0.2.3": "FR", "new": "IT"}'), (2, None, '{"new": "PT"}')],
    )
    for _ in range(2):
        merge_cache_files(cache, files_df)
        assert rows_of(cache.countries()) == CACHED_COUNTRIES + [("new", "PT")]


def find_longest_prefix_match(client: str, networks: list[tuple]) -> tuple:
    """Return the network and country code of the client's longest prefix match, using a linear scan."""
    address = parse_ip_or_none(client)
    matches = [
        (-network.prefixlen, cidr, code)
        for network, cidr, code in networks
        if address and address in network
    ]
    return min(matches)[1:] if matches else (None, "Unknown")


def parse_ip_or_none(text: str):
    try:
        return (
            None
            if ":" in text and set(text) & set(".%")
            else ipaddress.ip_address(text)
        )
    except ValueError:
        return None


def parse_valid_networks(networks: list[tuple]) -> list[tuple]:
    valid_networks = []
    for cidr, code in networks:
        address_text, _, prefix_length = cidr.partition("/")
        address = parse_ip_or_none(address_text)
        if (
            address
            and prefix_length.isascii()
            and prefix_length.isdigit()
            and int(prefix_length) <= address.max_prefixlen
        ):
            valid_networks.append(
                (ipaddress.ip_network(cidr, strict=False), cidr, code)
            )
    return valid_networks


def test_longest_prefix_match_handles_edge_case_addresses(frame, no_broadcasts):
    rng = random.Random(3)
    hextets = ["0", "1", "db8", "FFFF", "00a"]
    octets = ["0", "10", "129", "255", "256", "01"]
    hextet_pools = [hextets, [*hextets, "", ""], [*hextets, "", "12345", "g"]]
    clients = {
        ":".join(rng.choices(rng.choice(hextet_pools), k=rng.randint(2, 10)))
        for _ in range(1500)
    }
    clients |= {
        ".".join(rng.choices(octets, k=rng.choice([3, 4, 4, 5]))) for _ in range(400)
    }
    clients |= {
        "",
        "::",
        "1:2:3:4:5:6:7::",
        "::1.2.3.4",
        "::1%eth0",
        " 10.0.0.0",
        "10.0.0.0\n",
        "host.example",
    }
    base_ips = rng.choices(sorted(clients), k=600)
    networks = {
        f"{base_ip}/{rng.randint(1, rng.choice([34, 130]))}": rng.choice(["ES", None])
        for base_ip in base_ips
    }
    networks |= {
        "::/0": "V6",
        "0::/0": "TIE",
        **{f"10.0.0.0{suffix}": "X" for suffix in ("", "/", "/8/8", "/-1")},
    }

    resolved_df = CidrResolver(frame(NETWORKS_SCHEMA, list(networks.items())))(
        frame("ip string", [(ip,) for ip in clients])
    )
    valid_networks = parse_valid_networks(list(networks.items()))
    assert rows_of(resolved_df) == [
        (ip, *find_longest_prefix_match(ip, valid_networks)) for ip in sorted(clients)
    ]


def test_network_lookup_matches_reference_on_typical_traffic(spark, small_site):
    valid_networks = parse_valid_networks(
        rows_of(load(spark, small_site, "geo_networks"))
    )
    client_counts = rows_of(
        load(spark, small_site, "stored_requests").groupBy("client").count()
    )
    expected = [
        (client, count, *find_longest_prefix_match(client, valid_networks))
        for client, count in client_counts
    ]
    assert rows_of(geo.geo_network_lookup(spark, small_site)) == expected

"""Resolvers that look up the country code of each IP address in a DataFrame using a geolocation service."""

import json
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

from hitloom.functions.json_objects import parse_object_entries
from hitloom.operators.ranking import top_n_per_group

# Sentinel codes for a response without a country and for a failed lookup, followed by the request
# timeout and the minimum delay between requests.
UNKNOWN = "Unknown"
ERROR = "Error"
TIMEOUT_MS = 5_000
PAUSE_SECONDS = 0.005

TOKEN_ENV_VAR = "HITLOOM_GEO_TOKEN"

# Slightly longer than one second, so that a delayed request does not cause a burst over the rate limit.
_RATE_LIMIT_WINDOW_SECONDS = 1.05


class Resolver(Protocol):
    """Adds `country_code` to a DataFrame with one row per `ip`, preserving its rows and columns.

    `attempt` is 1 for an address's first lookup and increments with each retry. A resolver may add a
    boolean `replied` column, which is false where no response was available. Slow resolvers define
    `round_size`, the approximate number of addresses to resolve before the results are saved.
    """

    def __call__(self, addresses: DataFrame, attempt: int = 1) -> DataFrame: ...


@dataclass(frozen=True)
class ReplayResolver:
    """Replays recorded responses. An address's nth attempt gets its nth response, ordered by `reply_id`."""

    replies: DataFrame

    def __call__(self, addresses: DataFrame, attempt: int = 1) -> DataFrame:
        ranked = top_n_per_group(self.replies, "ip", ["reply_id"], attempt)
        responses = ranked.where(f"place = {attempt:d}").selectExpr(
            "ip", "reply_id", "elapsed_ms", "body"
        )
        return parse_responses(addresses.join(responses, "ip", "left")).selectExpr(
            "*", "reply_id IS NOT NULL AS replied"
        )


@dataclass(frozen=True)
class LiveResolver:
    """Calls a lookup function once per address on the executors, under a cluster-wide rate limit.

    A call that raises or times out yields `Error` for that address only. Task retries and speculative
    execution repeat the calls of the affected task.

    Attributes:
        call: Takes an IP address and returns the response as a JSON string or a mapping.
        pause_seconds: Sets the rate limit to 1 / `pause_seconds` calls per second (200 by default).
        workers: Maximum number of tasks making calls. Each gets an integer share of the rate limit.
        timeout_seconds: Total wall-clock timeout for each call.
        round_size: See `Resolver`. A round of the default size takes about four minutes.
    """

    call: Callable[[str], str | Mapping]
    pause_seconds: float = PAUSE_SECONDS
    workers: int = 16
    timeout_seconds: float = TIMEOUT_MS / 1000
    round_size: int = 50_000

    def pace(self) -> tuple[int, float]:
        """Return the number of tasks to use and the interval in seconds between calls within a task."""
        if not self.pause_seconds:
            return self.workers, 0.0
        calls_per_second = max(int(1 / self.pause_seconds), 1)
        workers = min(self.workers, calls_per_second)
        return workers, max(
            _RATE_LIMIT_WINDOW_SECONDS / (calls_per_second // workers),
            self.pause_seconds,
        )

    def __call__(self, addresses: DataFrame, attempt: int = 1) -> DataFrame:
        call, timeout, (workers, interval) = (
            self.call,
            self.timeout_seconds,
            self.pace(),
        )

        # Nested functions are pickled by value, so executors do not need this package installed.
        def lookup_ip(ip: str) -> tuple[int, str | None]:
            def fetch() -> None:
                with suppress(Exception):
                    response = call(ip)
                    bodies.append(
                        response if isinstance(response, str) else json.dumps(response)
                    )

            start_time, bodies = time.monotonic(), [None]
            thread = threading.Thread(target=fetch, daemon=True)
            thread.start()
            thread.join(timeout)
            elapsed = time.monotonic() - start_time
            body = bodies[-1]
            time.sleep(max(0.0, interval - elapsed))
            return int(elapsed * 1000), body

        def lookup_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                responses = [lookup_ip(ip) for ip in batch["ip"].to_pylist()]
                latencies = pa.array([elapsed for elapsed, _ in responses], pa.int64())
                bodies = pa.array([body for _, body in responses], batch["ip"].type)
                yield batch.append_column("elapsed_ms", latencies).append_column(
                    "body", bodies
                )

        schema = f"{addresses.schema.toDDL()}, elapsed_ms BIGINT, body STRING"
        return parse_responses(
            addresses.repartition(workers).mapInArrow(lookup_batches, schema)
        )


def make_http_lookup(url_template: str, token: str) -> Callable[[str], str]:
    """Build a `LiveResolver.call` that fetches `url_template`, with `{ip}` substituted, using a bearer token."""
    timeout = TIMEOUT_MS / 1000

    def lookup(ip: str) -> str:
        request = urllib.request.Request(
            url_template.format(ip=urllib.parse.quote(ip, safe=":"))
        )
        request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.read().decode()
        except urllib.error.HTTPError as error:
            # The result depends on the response body, regardless of the HTTP status.
            return error.read().decode()

    return lookup


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace the `elapsed_ms` and `body` columns with the parsed `country_code`.

    The code is `Error` if the request timed out or the body is not a JSON object, and `Unknown` if the object
    has no `country_code` key. Otherwise it is the last value for that key, even if null or empty.
    """
    codes_expr = (
        f"filter({parse_object_entries('body')}, entry -> entry.key = 'country_code')"
    )
    country_expr = f"""CASE
        WHEN elapsed_ms > {TIMEOUT_MS} OR _codes IS NULL THEN '{ERROR}'
        WHEN size(_codes) = 0 THEN '{UNKNOWN}'
        ELSE try_element_at(_codes, -1).value
    END"""
    return responses.selectExpr(
        "*", f"{codes_expr} AS _codes", f"{country_expr} AS country_code"
    ).drop("_codes", "elapsed_ms", "body")

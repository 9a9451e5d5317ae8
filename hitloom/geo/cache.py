"""Persistent IP-to-country cache, shared across runs so that each address is looked up only once."""

import logging
import math
from dataclasses import replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from hitloom.functions.sql import aliased_exprs
from hitloom.geo.resolvers import ERROR, Resolver
from hitloom.scratch import checkpoint
from hitloom.sources.keyed_tables import (
    DEFAULT_NUM_BUCKETS,
    KeyedTable,
    hash_partition_expr,
)
from hitloom.sources.schemas import INT, LONG, TEXT, columns

logger = logging.getLogger(__name__)

CACHE_SCHEMA = columns(
    ip=TEXT, country_code=TEXT, added_in_run=INT, first_seq=LONG, replies_used=INT
)
MAX_RETRIES = 3


class CountryCache:
    """A persistent table keyed by `ip`. Any entry counts as a cache hit, even `Unknown`, `Error` or null.

    Besides `country_code`, each entry records the write that added it (`added_in_run`, zero-based), the
    request that triggered its lookup if known (`first_seq`), and how many responses its last retry consumed
    (`replies_used`). A missing cache is treated as empty, and entries in files found corrupt when the cache
    is opened are looked up again. A failed write raises. A new cache is hash-partitioned by address into
    `num_buckets` buckets, so that small lookups avoid a full scan.
    """

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int = DEFAULT_NUM_BUCKETS
    ):
        self.table = KeyedTable(
            spark, path, CACHE_SCHEMA, ["ip"], hash_partition_expr("ip", num_buckets)
        )
        if self.table.next_number():
            self._repair_if_damaged()

    def entries(self) -> DataFrame:
        return self.table.read()

    def entries_of(self, addresses: DataFrame) -> DataFrame:
        """Return the cache entries for `addresses`, one row per `ip`."""
        return self.table.find(addresses.select("ip"))

    def countries(self) -> DataFrame:
        return self.entries().selectExpr("ip", "country_code")

    def add(self, countries: DataFrame) -> None:
        """Insert the rows of `countries` (one per `ip`) that are not already cached."""
        self._save(self.misses(countries), self.table.next_number())

    def misses(self, addresses: DataFrame) -> DataFrame:
        """Return the rows of `addresses` whose `ip` is not cached."""
        return addresses.join(self.entries(), "ip", "left_anti")

    def fill(self, addresses: DataFrame, resolver: Resolver) -> DataFrame:
        """Resolve and save the cache misses in `addresses` (one row per `ip`), and return their new entries."""
        return self.resolve(self.misses(addresses), resolver)

    def resolve(self, misses: DataFrame, resolver: Resolver) -> DataFrame:
        """Resolve and save addresses that are known to be uncached, and return their new entries.

        A slow resolver is called in batches. Each batch is saved, so an interruption loses at most one batch of calls.
        """
        run_number = self.table.next_number()
        for batch in _split_into_batches(misses, resolver):
            self._save(resolver(batch), run_number)
        return self.table.written_since(run_number)

    def retry_errors(self, resolver: Resolver, max_attempts: int = MAX_RETRIES) -> None:
        """Retry each address cached as `Error` up to `max_attempts` times, stopping at its first non-error result."""
        is_error = f"country_code <=> '{ERROR}'"
        errors = (
            self.entries()
            .where(is_error)
            .selectExpr("* EXCEPT (replies_used)", "0 AS replies_used")
        )
        for pending in _split_into_batches(errors, resolver):
            resolved = []
            for attempt in range(1, max_attempts + 1):
                results = resolver(pending.drop("country_code"), attempt)
                replies_used = (
                    "replies_used + CAST(replied AS INT)"
                    if "replied" in results.columns
                    else "replies_used + 1"
                )
                # Checkpoint so that the two filters below do not call the service twice.
                results = checkpoint(
                    results.selectExpr(
                        *CACHE_SCHEMA.names[:-1], f"{replies_used} AS replies_used"
                    )
                )
                resolved.append(results.where(f"NOT {is_error}"))
                pending = results.where(is_error)
            self.table.upsert(reduce(DataFrame.unionByName, resolved, pending))

    def _repair_if_damaged(self) -> None:
        # Compact once rather than skip corrupt files on every read: a file that becomes readable again would
        # duplicate addresses re-added in the meantime, and a duplicate key fans out that client's requests in joins.
        try:
            self.entries().selectExpr("max(xxhash64(*))").collect()
        except Py4JJavaError as exc:
            if "FAILED_READ_FILE" not in str(exc):
                raise
            logger.warning(
                "the country cache in %s is damaged; keeping the entries that can be read",
                self.table.path,
            )
            replace(self.table, skip_damaged=True).compact()

    def _save(self, new_entries: DataFrame, run_number: int) -> None:
        first_seq = "first_seq" if "first_seq" in new_entries.columns else "NULL"
        audit_exprs = aliased_exprs(
            added_in_run=str(run_number), first_seq=first_seq, replies_used="0"
        )
        self.table.insert(new_entries.selectExpr("ip", "country_code", *audit_exprs))


def _split_into_batches(addresses: DataFrame, resolver: Resolver) -> list[DataFrame]:
    if not (batch_size := getattr(resolver, "round_size", None)):
        return [addresses]
    addresses = checkpoint(addresses)
    num_batches = math.ceil(addresses.count() / batch_size)
    return [
        addresses.where(f"pmod(hash(ip), {num_batches}) = {batch_id}")
        for batch_id in range(num_batches)
    ]
